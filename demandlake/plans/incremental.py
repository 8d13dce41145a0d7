"""Incremental maintenance of the monthly panel, one load batch at a time.

The panel lives under one root folder as two Parquet tables:

``batches`` (partitioned by ``lote``)
    what each load batch adds: its silver units summed per product and month
    (late lines included) and one row with a null month for each product it
    names.
``commits``
    the load batches that count as applied, in whatever order they came. A
    batch whose log was written but not committed is ignored and redone.

The panel is the sum of the committed batches, on one gap-free calendar. The
log holds product-months, not lines, so reading it stays cheap, and applying a
batch reads that batch's lines only.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.calendar import in_whole_days, month_end, month_starts_between
from demandlake.operators import cleaning
from demandlake.settings import DEFAULT_SETTINGS, PipelineSettings
from demandlake.sources.tables import DECLARATIONS, DICTIONARY, read_table, table_path

PANEL_SCHEMA = "producto string, periodo date, unidades double"
BATCHES_SCHEMA = "producto string, periodo date, unidades double, lote bigint"
COMMITS_SCHEMA = "lote bigint"
SOURCES_SCHEMA = "panel string, path string, length bigint, modified bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, f"{root}/batches", BATCHES_SCHEMA)


def applied_batches(spark: SparkSession, root: str) -> list[int]:
    """The batches that the panel holds: a handful of numbers, one per load."""
    return sorted(r[0] for r in _read(spark, f"{root}/commits", COMMITS_SCHEMA).distinct().collect())


def _commit(spark: SparkSession, root: str, batches: list[int]) -> None:
    if batches:
        rows = spark.createDataFrame([(int(b),) for b in batches], COMMITS_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def batch_delta(lines: DataFrame, dictionary: DataFrame,
                settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per load batch: monthly sums of the usable lines inside the window, and
    one row with a null month for every product the batch names."""
    usable = cleaning.silver_lines(lines.withColumnRenamed("lote", "_lote"), dictionary, settings,
                                   keep=["_lote"]).withColumnRenamed("_lote", "lote")
    inside = in_whole_days("fecha_venta", settings.window_start, settings.window_end)
    sums = (usable.where(inside)
            .groupBy("lote", "producto", month_end("fecha_venta").alias("periodo"))
            .agg(F.coalesce(F.sum("unidades"), F.lit(0.0)).alias("unidades")))
    names = (usable.select("lote", "producto").distinct()
             .select("producto", F.lit(None).cast("date").alias("periodo"),
                     F.lit(0.0).alias("unidades"), "lote"))
    return (sums.select("producto", "periodo", "unidades", F.col("lote").cast("bigint"))
            .unionByName(names.withColumn("lote", F.col("lote").cast("bigint"))))


def merge_batches(delta: DataFrame) -> DataFrame:
    """Batch rows as one panel on the common calendar, zero-filled.

    The zero grid comes from the rows that name products, so products without
    any month in the window are there too; the calendar bounds come from one
    aggregate over the log.
    """
    both = delta.select("producto", "periodo", "unidades")
    lo, hi = both.agg(F.min("periodo"), F.max("periodo")).first()
    if lo is None:
        return both.groupBy("producto", "periodo").agg(F.sum("unidades").alias("unidades"))
    names = both.where(F.col("periodo").isNull())
    grid = (names.select("producto", F.explode(month_starts_between(
                F.lit(lo).cast("date"), F.lit(hi).cast("date"))).alias("_m"))
            .select("producto", F.last_day("_m").alias("periodo"), F.lit(0.0).alias("unidades")))
    return (both.unionByName(grid)
            .groupBy("producto", "periodo").agg(F.sum("unidades").alias("unidades")))


def _log(delta: DataFrame, root: str) -> None:
    # One file per batch: the log is small, and a file per batch and shuffle
    # partition would make every later read open thousands of tiny files.
    (delta.repartition("lote").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("lote").parquet(f"{root}/batches"))


def current_panel(spark: SparkSession, root: str) -> DataFrame:
    """The monthly panel of all applied batches (gap-free, zero-filled)."""
    logged = _batches(spark, root).where(F.col("lote").isin(applied_batches(spark, root)))
    return merge_batches(logged).where(F.col("periodo").isNotNull())


def apply_batches(spark: SparkSession, root: str, declarations: DataFrame, dictionary: DataFrame,
                  settings: PipelineSettings = DEFAULT_SETTINGS) -> list[int]:
    """Apply every load batch of ``declarations`` that isn't applied yet, and name them.

    Older batches count too, whenever they arrive. The batch filter reaches the
    scan; batches that wait together are summed in one pass and logged apart.
    """
    known = applied_batches(spark, root)
    waiting = declarations.where(~F.col("lote").isin(known)) if known else declarations
    batches = sorted(r[0] for r in waiting.select("lote").where("lote is not null").distinct().collect())
    if batches:
        lines = waiting.select(*cleaning.LINE_COLUMNS, "lote", "remitente", "marca_comercial")
        _log(batch_delta(lines, dictionary, settings), root)
        _commit(spark, root, batches)
    return batches


def fingerprint(dictionary: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS) -> str:
    """Changes with the dictionary and with every setting that the kept sums depend on."""
    columns = [F.col(f"`{c}`") for c in sorted(dictionary.columns)]
    row = F.xxhash64(F.array(*[c.isNull() for c in columns]), *columns)
    content = dictionary.agg(F.count("*"), F.sum(row.cast("decimal(38, 0)"))).first()
    rules = (settings.sender_keywords, settings.brand_keywords, settings.delete_flag, settings.window_start, settings.window_end)
    return hashlib.sha256(repr((tuple(content), rules)).encode()).hexdigest()[:16]


def _files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a table; only their names, sizes and times are read."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    return found.select("path", "length", F.unix_micros("modificationTime").alias("modified"))


def upsert_monthly_panel(spark: SparkSession, base: str,
                         settings: PipelineSettings = DEFAULT_SETTINGS,
                         root: str | None = None) -> DataFrame:
    """Merge the load batches that are new into the panel kept for this source folder.

    The panel is kept per fingerprint of dictionary and settings, together with
    the source files it was made from. If one of these files has changed or is
    gone, or the fingerprint is new, the panel starts anew beside the old one.
    Without new files, no line is read.
    """
    root = root or (f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}"
                    f"/monthly_panel-{zlib.crc32(base.rstrip('/').encode()):08x}")
    dictionary = read_table(spark, base, DICTIONARY)
    mark = fingerprint(dictionary, settings)
    files = {tuple(r) for r in _files(spark, table_path(base, DECLARATIONS)).collect()}
    known: dict[str, set] = {}
    for row in _read(spark, f"{root}/sources", SOURCES_SCHEMA).where(F.col("panel").startswith(mark)).collect():
        known.setdefault(row["panel"], set()).add(tuple(row)[1:])
    panel = max((p for p, used in known.items() if used <= files), key=lambda p: len(known[p]), default=f"{mark}-{uuid.uuid4().hex[:8]}")
    new = files - known.get(panel, set())
    if new:
        apply_batches(spark, f"{root}/{panel}", read_table(spark, base, DECLARATIONS), dictionary, settings)
        spark.createDataFrame([(panel, *f) for f in sorted(new)], SOURCES_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{root}/sources")
    return current_panel(spark, f"{root}/{panel}")
