"""Exact duplicates by Grace hash deduplication.

Texts are equal when they are identical after lower-casing A to Z. Each task
first folds the copies it meets, so a text that fills a third of the collection
still leaves each task as a single row. The folded rows are dealt out by digest.
In its share, a task keeps a hash table of complete texts; when the table
outgrows its memory, the task partitions the rows by the next byte of their
digest into spill files and treats every file alone, again and again until each
fits. Spill files are private to the task and vanish with it: a lost executor
costs a rerun of its tasks, nothing else.

Defined cases: a null text counts as empty; of equal texts the row with the
largest id stays; rows without an id join their group and stay only if no copy
has an id; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import string
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.shipping import ship_package

_ROWS = pa.schema([("digest", pa.string()), ("content", pa.string()),
                   ("keep_id", pa.int64()), ("copies", pa.int64())])
_ROWS_DDL = "digest string, content string, keep_id bigint, copies bigint"


def normal_text(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


class _Table:
    """Distinct texts with their largest id and number of copies.

    A dict is an open-addressing table: a slot matches only when the complete
    content is equal, not merely its hash.
    """

    def __init__(self) -> None:
        self.slots: dict[str, list] = {}
        self.size = 0

    def add(self, digest: str, content: str, keep_id: int | None, copies: int) -> None:
        slot = self.slots.get(content)
        if slot is None:
            self.slots[content] = [digest, keep_id, copies]
            self.size += len(content) + 200
            return
        if keep_id is not None and (slot[1] is None or keep_id > slot[1]):
            slot[1] = keep_id
        slot[2] += copies

    def batches(self, rows: int = 1000) -> Iterator[pa.RecordBatch]:
        items = [(s[0], content, s[1], s[2]) for content, s in self.slots.items()]
        for at in range(0, len(items), rows):
            columns = zip(*items[at:at + rows])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ROWS)], schema=_ROWS)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(c.to_pylist() for c in batch.columns))


def fold_copies(batches: Iterator[pa.RecordBatch], memory: int) -> Iterator[pa.RecordBatch]:
    """Fold the copies that one task meets; emit the table whenever it is full."""
    table = _Table()
    for batch in batches:
        for row in _rows(batch):
            table.add(*row)
        if table.size > memory:
            yield from table.batches()
            table = _Table()
    yield from table.batches()


def _spill(batches: Iterator[pa.RecordBatch], level: int, folder: str) -> list[str]:
    """Partition rows into files by one byte of their digest."""
    writers: dict[str, pa.ipc.RecordBatchStreamWriter] = {}
    for batch in batches:
        parts = pa.compute.utf8_slice_codeunits(batch.column("digest"), level, level + 1)
        for part in parts.unique().to_pylist():
            if part not in writers:
                writers[part] = pa.ipc.new_stream(os.path.join(folder, f"{level}-{part}"), _ROWS)
            writers[part].write_batch(batch.filter(pa.compute.equal(parts, part)))
    for writer in writers.values():
        writer.close()
    return [os.path.join(folder, f"{level}-{part}") for part in writers]


def _read(path: str) -> Iterator[pa.RecordBatch]:
    with pa.ipc.open_stream(path) as reader:
        yield from reader


def distinct_texts(batches: Iterator[pa.RecordBatch], memory: int, level: int = 0) -> Iterator[pa.RecordBatch]:
    """One row per distinct text, whatever their total size, within about ``memory`` bytes."""
    table = _Table()
    for batch in batches:
        for row in _rows(batch):
            table.add(*row)
        if table.size > memory and len(table.slots) > 1 and level < 64:
            with tempfile.TemporaryDirectory(prefix="spill-") as folder:

                def rest() -> Iterator[pa.RecordBatch]:
                    yield from table.batches()
                    table.slots.clear()
                    yield from batches

                for path in _spill(rest(), level, folder):
                    yield from distinct_texts(_read(path), memory, level + 1)
                    os.remove(path)
            return
    yield from table.batches()


def text_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                memory: int = 32_000_000) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` and ``group_size``."""
    ship_package(docs.sparkSession)
    content = normal_text(F.col(text))
    rows = docs.select(F.sha2(content, 256).alias("digest"), content.alias("content"),
                       F.col(doc_id).cast("long").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    folded = rows.mapInArrow(lambda batches: fold_copies(batches, memory), _ROWS_DDL)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in distinct_texts(batches, memory):
            yield batch.select(["digest", "keep_id", "copies"])

    return (folded.repartition("digest").mapInArrow(groups, "digest string, keep_id bigint, copies bigint")
            .select(F.col("digest").alias("text_sha256"), "keep_id", F.col("copies").alias("group_size")))


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its group's ``keep_id``, ``group_size``, digest, and whether it stays.

    Only ids and digests are joined; Spark splits the digest of a very frequent
    text over several tasks, as the other side has one row per text. If the row
    that stays is repeated with its id, one of its repeats does.
    """
    digests = docs.select(F.col(doc_id), F.sha2(normal_text(F.col(text)), 256).alias("text_sha256"))
    repeat = F.row_number().over(Window.partitionBy(doc_id, "text_sha256").orderBy(F.lit(0)))
    stays = F.col(doc_id).eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return (digests.withColumn("repeat", repeat).join(text_groups(docs, doc_id, text), "text_sha256")
            .select(doc_id, "keep_id", "group_size", stays.alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    The join key holds the id too, so the copies of one text spread over all
    tasks; a row that repeats with its id is taken once.
    """
    groups = text_groups(docs)
    rows = docs.select(F.struct("*").alias("row"), F.sha2(normal_text(F.col("text")), 256).alias("digest"))
    stays = (F.col("digest") == F.col("text_sha256")) & F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    kept = rows.join(groups, stays, "left_semi").withColumn("id", F.col("row.doc_id"))
    return kept.dropDuplicates(["id", "digest"]).select("row.*")
