"""Packing documents into training sequences by bin completion.

Texts become token ids followed by one separator. A document longer than a
sequence is cut into full sequences, its first piece being the shorter one.
Everything below a full sequence is packed: each new sequence starts with the
longest piece left, and a branch-and-bound search over the lengths that are
left completes it. Fillings are tried from long pieces to short ones, so those
that others dominate come last; a branch is left as soon as it can't waste less
than the best filling so far. The first descent is the best fit, which stands
as the answer until a better one is found.

Pieces are dealt at random over a few large shares, one task each. A share
loses at most part of its last sequence against packing everything at once.

Defined cases: a null or empty text is a document of one separator; a text of
exactly one sequence stays whole; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.vocabulary import column_encoder, read_vocabulary
from demandlake.llm.words import small_slices
from demandlake.shipping import ship_package
from demandlake.sources.tables import materialize

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_lengths(total: int, capacity: int) -> list[int]:
    """The lengths of a document's pieces: all full but the first."""
    first = total % capacity
    return [first] * (first > 0) + [capacity] * (total // capacity)


def cut_documents(batches: Iterator[pa.RecordBatch], pieces: tuple, special: tuple, capacity: int,
                  separator: int) -> Iterator[pa.RecordBatch]:
    encoder = column_encoder(pieces, special)
    for batch in small_slices(batches, max_bytes=500_000):
        ids, ends = encoder.encode(batch.column("text"))
        rows: list[tuple] = []
        for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            own = np.append(ids[ends[row]:ends[row + 1]], separator).astype("<u4")
            start = 0
            for piece, length in enumerate(cut_lengths(len(own), capacity)):
                rows.append((doc_id, piece, start, length, zlib.crc32(own[start:start + length].tobytes())))
                start += length
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
            names=["doc_id", "piece", "start", "length", "ids_crc32"])


class Lengths:
    """How many pieces of each length are left."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self.left = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.known = np.unique(lengths).tolist()

    def take(self, length: int) -> None:
        self.left[length] -= 1
        if not self.left[length]:
            self.known.remove(length)

    def put(self, length: int) -> None:
        if not self.left[length]:
            insort(self.known, length)
        self.left[length] += 1


def complete(lengths: Lengths, room: int, nodes: int = 300) -> list[int]:
    """The lengths that fill ``room`` with the least waste, longest first.

    ``nodes`` bounds the search; past it the best filling so far stands, which
    is never worse than the best fit.
    """
    best, waste = [], room
    chosen: list[int] = []

    def search(room: int, longest: int) -> None:
        nonlocal best, waste, nodes
        nodes -= 1
        if room < waste:
            best, waste = list(chosen), room
        at = bisect_right(lengths.known, min(room, longest)) - 1
        while at >= 0 and waste and nodes > 0:
            length = lengths.known[at]
            # Near the end, all shorter pieces together may be too few to beat the best filling.
            if at < 3 and room - sum(x * lengths.left[x] for x in lengths.known[:at + 1]) >= waste:
                return
            lengths.take(length)
            chosen.append(length)
            search(room - length, length)
            chosen.pop()
            lengths.put(length)
            at = bisect_right(lengths.known, length - 1) - 1

    search(room, room)
    return best


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of lengths; every given length is used once."""
    left, sequences = Lengths(lengths, capacity), []
    while left.known:
        longest = left.known[-1]
        left.take(longest)
        filling = complete(left, capacity - longest)
        for length in filling:
            left.take(length)
        sequences.append([longest, *filling])
    return sequences


def _pack_share(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return
    share = pa.Table.from_batches(batches).combine_chunks()
    lengths = share.column("length").to_numpy()
    sequences = pack_lengths(lengths, capacity)
    flat = np.fromiter((x for s in sequences for x in s), np.int64, len(lengths))
    size = np.fromiter(map(len, sequences), np.int64, len(sequences))
    before = np.cumsum(flat) - flat
    offset = before - np.repeat(before[np.cumsum(size) - size], size)
    # Equal lengths are interchangeable: the n-th place of a length gets its n-th piece.
    place = np.argsort(flat, kind="stable")
    piece = np.argsort(lengths, kind="stable")
    number, at = np.empty(len(flat), np.int64), np.empty(len(flat), np.int64)
    number[piece], at[piece] = np.repeat(np.arange(len(sequences)), size)[place], offset[place]
    number += np.int64(TaskContext.get().partitionId()) << 32
    yield from share.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(at)).to_batches()


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, separator: int = 0,
                   share_pieces: int = 250_000) -> DataFrame:
    """One row per piece: its place in its document, a checksum of its ids, its sequence and offset there.

    A share holds about ``share_pieces`` pieces of a few bytes each, so it fits a task at any input size.
    """
    ship_package(docs.sparkSession)
    pieces, special = read_vocabulary(vocabulary)
    known, extra = tuple(pieces.items()), tuple(special.items())
    cut = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: cut_documents(b, known, extra, capacity, separator), PIECES))
    full = cut.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = cut.filter(F.col("length") < capacity)
    shares = -(-rest.count() // share_pieces) or 1
    packed = rest.repartition(shares, F.xxhash64("doc_id", "start", "ids_crc32")).mapInArrow(
        lambda b: _pack_share(b, capacity), PIECES + ", sequence_id bigint, offset bigint")
    return full.union(packed)
