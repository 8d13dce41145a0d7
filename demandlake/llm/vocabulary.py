"""Byte-level BPE vocabularies and fast encoding of whole columns of text."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from demandlake.llm.words import IS_SPACE, utf8_parts

# How byte-level BPE splits text before merging; part of the vocabulary's definition.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The splitting above can't match such long runs of white space, so they are split off first.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as one printable letter: itself, or the next free one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Pieces with their ids, in merge order, and the special tokens of a ``tokenizer.json`` file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = _byte_of_letter()
    pieces = {bytes(letters[c] for c in piece): number
              for piece, number in content["model"]["vocab"].items() if piece not in special}
    return pieces, special


class ColumnEncoder:
    """Encodes many texts at once, each distinct word of the column only once."""

    def __init__(self, pieces: dict[bytes, int], special: dict[str, int]) -> None:
        self.encoding = tiktoken.Encoding("column", pat_str=SPLIT, mergeable_ranks=pieces, special_tokens=special)
        self.special = set(special)
        self.length = np.zeros(max([*pieces.values(), *special.values()]) + 1, dtype=np.int64)
        for piece, number in [*pieces.items(), *((s.encode(), n) for s, n in special.items())]:
            self.length[number] = len(piece)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and each text's offsets in them."""
        data, offsets = utf8_parts(texts)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        # No piece reaches over the start of a run of white space, nor over the
        # last space before a word. Where characters beyond ASCII stand on both
        # sides, the space may lie inside a longer run, so it isn't cut there.
        plain = ~IS_SPACE[data] & (data < 0x80)
        after_plain = np.concatenate(([False], plain[:-1]))
        before_plain = np.concatenate((plain[1:], [False]))
        after_other = np.concatenate(([False], data[:-1] >= 0x80))
        cut = (data == 0x20) & (after_plain | (after_other & before_plain))
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(cut)
        bounds = np.append(starts, len(data)).astype(np.int64)
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(
            np.ascontiguousarray(data))]).dictionary_encode()
        number = chunks.indices.to_numpy(zero_copy_only=False)
        ids, ends = self._encode_distinct(chunks.dictionary)
        count = np.diff(ends)[number]
        upto = np.concatenate(([0], np.cumsum(count)))
        taken = np.repeat(ends[number] - upto[:-1], count) + np.arange(upto[-1])
        return ids[taken], upto[np.searchsorted(starts, offsets)]

    def _encode_distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each chunk, encoded in two long strings as far as chunks start with a space.

        A chunk whose space precedes an ASCII character may follow anything.
        The others are kept apart by a short word, whose ids are skipped. Only
        chunks at the start of a text are encoded one by one.
        """
        bounds = np.frombuffer(chunks.buffers()[1], dtype=np.int64)[:len(chunks) + 1]
        data = np.append(np.frombuffer(chunks.buffers()[2], dtype=np.uint8)[:bounds[-1]], 0)
        second = data[np.minimum(bounds[:-1] + 1, bounds[1:])]
        spaced = data[bounds[:-1]] == 0x20
        free = spaced & (np.diff(bounds) > 1) & (second < 0x80) & ~IS_SPACE[second]
        groups = [np.flatnonzero(free), np.flatnonzero(spaced & ~free), np.flatnonzero(~spaced)]
        parts = [self._joined(chunks.take(pa.array(groups[0])).to_pylist())]
        apart = [x for chunk in chunks.take(pa.array(groups[1])).to_pylist() for x in (b" a", chunk)]
        ids, counts = self._joined(apart)
        wanted = np.arange(len(counts)) % 2 == 1
        parts.append((ids[np.repeat(wanted, counts)], counts[wanted]))
        alone = [self._joined([chunk]) for chunk in chunks.take(pa.array(groups[2])).to_pylist()]
        parts += alone
        order = np.concatenate(groups)
        in_order = np.concatenate([c for _, c in parts])
        counts, at = np.zeros(len(chunks), dtype=np.int64), np.zeros(len(chunks), dtype=np.int64)
        counts[order], at[order] = in_order, np.cumsum(in_order) - in_order
        first = np.concatenate(([0], np.cumsum(counts)))
        everything = np.concatenate([i for i, _ in parts])
        return everything[np.repeat(at - first[:-1], counts) + np.arange(first[-1])], first

    def _joined(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks as one string; the ids and how many belong to each chunk."""
        if not chunks:
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        ids = np.array(self._encode_text(b"".join(chunks).decode("utf-8")), dtype=np.uint32)
        ends = np.searchsorted(np.cumsum(self.length[ids]), np.cumsum(np.fromiter(map(len, chunks), np.int64))) + 1
        return ids, np.diff(ends, prepend=0)

    def _encode_text(self, text: str) -> list[int]:
        ids, at = [], 0
        for blank in LONG_BLANK.finditer(text):
            # The last blank belongs to the word after it.
            end = blank.end() - (blank.end() < len(text))
            ids += self.encoding.encode(text[at:blank.start()], allowed_special=self.special)
            ids += self.encoding._encode_single_piece(text[blank.start():end])
            at = end
        return ids + self.encoding.encode(text[at:], allowed_special=self.special)


@lru_cache(maxsize=2)
def column_encoder(pieces: tuple[tuple[bytes, int], ...], special: tuple[tuple[str, int], ...]) -> ColumnEncoder:
    """One encoder per Python worker, however many batches it gets."""
    return ColumnEncoder(dict(pieces), dict(special))
