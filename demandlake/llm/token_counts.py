"""Token counts by a linear longest-match automaton.

A word, together with the space before it, is cut greedily: the longest piece
of the vocabulary that fits, then the longest that fits the rest. The automaton
is a trie of all pieces with failure links. Where no piece goes on, the link
leads to the node of what remains once the longest pieces are taken off, and
the number of those pieces is known beforehand. One pass over the bytes thus
counts the pieces without building any of them.

Defined cases: every single byte is a piece, so any text can be cut; a null or
empty text has no tokens; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlake.llm.vocabulary import read_vocabulary
from demandlake.llm.words import find_words, slices_of

COUNTS_TYPE = "struct<n_words: bigint, n_tokens: bigint>"


class PieceCounter:
    """The automaton: for each node and byte the next node and the pieces taken off on the way."""

    def __init__(self, pieces: list[bytes]) -> None:
        children: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_piece.append(False)
                node = children[node][byte]
            is_piece[node] = True
        if len(children[0]) < 256 or not all(is_piece[n] for n in children[0].values()):
            raise ValueError("the vocabulary must hold every single byte")
        n = len(children)
        self.next = np.zeros((n, 256), dtype=np.int32)
        self.taken = np.zeros((n, 256), dtype=np.uint16)
        # Pieces in what a node has read, when the word ends there.
        self.at_end = np.zeros(n, dtype=np.int64)
        for byte, child in children[0].items():
            self.next[0, byte] = child
        level = [(0, byte, child) for byte, child in children[0].items()]
        while level:
            deeper = []
            for parent, byte, node in level:
                if is_piece[node]:
                    rest, off = 0, 1
                else:
                    # The parent's longest pieces come off first; then the byte is read from there.
                    start, before = self._links[parent] if parent else (0, 0)
                    rest, off = int(self.next[start, byte]), before + int(self.taken[start, byte])
                self._links[node] = (rest, off)
                self.next[node] = self.next[rest]
                self.taken[node] = self.taken[rest] + off
                self.at_end[node] = off + self.at_end[rest]
                for b, child in children[node].items():
                    self.next[node, b], self.taken[node, b] = child, 0
                    deeper.append((node, b, child))
            level = deeper

    @property
    def _links(self) -> dict[int, tuple[int, int]]:
        return self.__dict__.setdefault("links", {})

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word, preceded by a space; all words advance together, byte by byte."""
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        node = np.full(len(starts), self.next[0, 0x20], dtype=np.int64)
        found = np.zeros(len(starts), dtype=np.int64)
        active = len(starts)
        for at in range(int(lengths[0]) if len(lengths) else 0):
            while lengths[active - 1] <= at:
                active = int(np.searchsorted(-lengths, -at))
            byte = data[starts[:active] + at]
            found[:active] += self.taken[node[:active], byte]
            node[:active] = self.next[node[:active], byte]
        out = np.empty(len(starts), dtype=np.int64)
        out[order] = found + self.at_end[node]
        return out


@lru_cache(maxsize=1)
def _counter(pieces: tuple[bytes, ...]) -> PieceCounter:
    return PieceCounter(list(pieces))


def count_tokens(texts: pa.Array, counter: PieceCounter) -> pa.Array:
    n_words, n_tokens = [], []
    for part in slices_of(texts, 4_000_000):
        words = find_words(part)
        ids = words.ids()
        _, example = np.unique(ids, return_index=True)
        pieces = counter.count(words.data, words.start[example], words.end[example])
        n_words.append(np.bincount(words.doc, minlength=len(part)))
        n_tokens.append(np.bincount(words.doc, weights=pieces[ids], minlength=len(part)).astype(np.int64))
    columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (n_words, n_tokens)]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n_words", "n_tokens"])


def token_counts(text: Column, vocabulary: str) -> Column:
    """Words and greedy word pieces of a text column, as a struct.

    ``vocabulary`` is the path of a byte-level ``tokenizer.json``. Its pieces
    travel with the function; each Python worker builds the automaton once.
    """
    pieces = tuple(read_vocabulary(vocabulary)[0])

    @F.arrow_udf(COUNTS_TYPE)
    def counted(texts: pa.Array) -> pa.Array:
        return count_tokens(texts, _counter(pieces))

    return counted.asNondeterministic()(text)
