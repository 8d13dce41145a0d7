"""Chat formatting by columnar byte assembly.

Turns become one training text per conversation, with the spans that count for
the loss. A batch of turns is assembled at once: segment lengths give cumulative
offsets, offsets give one gather index, and all headers and contents land in a
single preallocated Arrow buffer.

Texts can't forge a turn: wherever a text holds a control string, of this
template or of other common ones, a backslash goes behind its first character;
backslashes that stand there already are kept, so the original comes back by
taking one away.

Defined cases: a null text or role counts as empty; a null conversation id is a
conversation of its own; rows with equal turn numbers are ordered by role and
text, and repeated rows stay; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.words import utf8_parts
from demandlake.shipping import ship_package

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Control strings start with one of these characters and go on like this:
# <|...|> markers, <s> and </s>, [INST] and [/INST].
_FIRST, _REST = r"([<\[])", r"(\||/?s>|/?INST\])"
FORMATTED = "conv_id bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _FIRST + r"(\\*)" + _REST, r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(_FIRST + r"\\(\\*)" + _REST, r"\1\2\3", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Read roles and texts back from a formatted conversation."""
    turns = formatted.split(CLOSE)[:-1]
    parts = (turn[len(OPEN):].split("\n", 1) for turn in turns)
    return [(unescape(role).replace("\\n", "\n").replace("\\\\", "\\"), unescape(text)) for role, text in parts]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no group is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        if held and not held[-1].column(key)[-1].equals(keys[0]):
            yield pa.Table.from_batches(held)
            held = []
        last = int(pc.index(pc.is_null(keys) if keys[-1].as_py() is None else pc.equal(keys, keys[-1]), True).as_py())
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """Format whole conversations whose turns are in order."""
    turns = turns.combine_chunks()
    roles = pc.fill_null(turns.column("role"), "").combine_chunks().dictionary_encode()
    texts = escape(pc.fill_null(turns.column("text"), "").combine_chunks())
    names = [r.replace("\\", "\\\\").replace("\n", "\\n") for r in roles.dictionary.to_pylist()]
    headers = [f"{OPEN}{r}\n".encode() for r in escape(pa.array(names, pa.string())).to_pylist()]
    content, offsets = utf8_parts(texts)
    pool = np.concatenate((content, np.frombuffer(b"".join(headers) + CLOSE.encode(), dtype=np.uint8)))
    header_size = np.array([len(h) for h in headers])
    header_at = len(content) + np.cumsum(header_size) - header_size
    role = roles.indices.to_numpy()
    size = np.stack((header_size[role], np.diff(offsets), np.full(len(role), len(CLOSE))), axis=1)
    source = np.stack((header_at[role], offsets[:-1], np.full(len(role), len(pool) - len(CLOSE))), axis=1)
    place = np.concatenate(([0], np.cumsum(size.ravel())))
    out = np.empty(place[-1], dtype=np.uint8)
    np.take(pool, np.repeat(source.ravel() - place[:-1], size.ravel()) + np.arange(place[-1]), out=out)

    ids = turns.column("conv_id").combine_chunks()
    known = np.stack((pc.fill_null(ids, 0).to_numpy(), pc.is_null(ids).to_numpy(zero_copy_only=False)), axis=1)
    first = np.flatnonzero(np.concatenate(([True], (known[1:] != known[:-1]).any(axis=1))))
    bounds = np.append(place[first * 3], place[-1])
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(out)])

    points = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    learned = np.flatnonzero(np.array([r == "assistant" for r in roles.dictionary.to_pylist()])[role])
    conversation = np.searchsorted(first, learned, side="right") - 1
    base = points[bounds[conversation]]
    spans = pa.StructArray.from_arrays([pa.array(points[place[learned * 3 + k]] - base) for k in (1, 2)],
                                       names=["start", "end"])
    starts = np.searchsorted(conversation, np.arange(len(first) + 1))
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(first)), formatted.cast(pa.string()),
        pa.ListArray.from_arrays(pa.array(starts, pa.int32()), spans)], names=["conv_id", "formatted", "loss_spans"])


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: its formatted text and the code point spans of assistant texts."""
    ship_package(turns.sparkSession)
    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(lambda b: map(assemble, whole_groups(b, "conv_id")), FORMATTED)
