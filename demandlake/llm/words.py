"""Word arrays: every word of an Arrow batch of texts as NumPy columns.

A word is a maximal run of characters other than space and the controls
U+0009 to U+000D. All of these are single bytes in UTF-8, so words are found on
the raw bytes of the batch, with no Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_ODD = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """Words in reading order: their document in the batch and their byte range."""

    n_docs: int
    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def __len__(self) -> int:
        return len(self.doc)

    def letters(self) -> np.ndarray:
        """Code points per word."""
        counted = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=counted[1:])
        return counted[self.end] - counted[self.start]

    def ids(self) -> np.ndarray:
        """A number per word, equal for equal words of this batch and for no others."""
        return word_ids(self.data[~IS_SPACE[self.data]], self.end - self.start)

    def first_of_doc(self) -> np.ndarray:
        """For each document, the position of its first word; one more entry ends the last."""
        return np.searchsorted(self.doc, np.arange(self.n_docs + 1))


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each text's offsets in them; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_ids(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number the distinct strings that lie end to end in ``data``."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    strings = pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                    [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return strings.dictionary_encode().indices.to_numpy(zero_copy_only=False)


def symbol_counts(texts: pa.Array, symbols: str) -> np.ndarray:
    """Per text, how many of its characters are among the given ASCII symbols."""
    data, offsets = utf8_parts(texts)
    wanted = np.zeros(256, dtype=bool)
    wanted[list(symbols.encode("ascii"))] = True
    return np.diff(np.searchsorted(np.flatnonzero(wanted[data]), offsets))


def _cuts(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    _, offsets = utf8_parts(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield at, end - at
        at = end


def slices_of(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[pa.Array]:
    """Cut a column into runs of whole texts of about ``max_bytes``, to bound memory.

    A single longer text stays whole, in a slice of its own.
    """
    for at, n in _cuts(texts, max_bytes):
        yield texts.slice(at, n)


def release_memory() -> None:
    """Give freed memory back to the system: Spark keeps Python workers for later tasks, so it would stay taken."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def small_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                 max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same for whole batches, cut by the size of one text column; freed memory is given back after each batch."""
    for batch in batches:
        for at, n in _cuts(batch.column(column), max_bytes):
            yield batch.slice(at, n)
        release_memory()


def find_words(texts: pa.Array, separators: np.ndarray = IS_SPACE) -> Words:
    """The words of each text: runs of bytes that aren't separators, white space by default."""
    data, offsets = utf8_parts(texts)
    inside = ~separators[data]
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts_text = np.zeros(len(data), dtype=bool)
    starts_text[first] = True
    start = np.flatnonzero(inside & (~before | starts_text))
    last = np.ones(len(data), dtype=bool)
    last[:-1] = ~inside[1:] | starts_text[1:]
    end = np.flatnonzero(inside & last) + 1
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(len(texts), data, doc, start, end)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    v = values.astype(np.uint64)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every batch and task."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    n = len(words.data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * _powers(_ODD, n), out=sums[1:])
    undo = _powers(pow(_ODD, -1, 1 << 64), n)
    return mix((sums[words.end] - sums[words.start]) * undo[words.start])


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` hashes; entry i covers i to i + width - 1."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(_ODD) + hashes[k:k + n]
    return mix(out)
