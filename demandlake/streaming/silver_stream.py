"""Structured Streaming maintenance of the silver layer.

Declaration lines arrive as files in load order; the dictionary is a fixed
lookup joined to every micro-batch. Two sinks:

* daily units: each micro-batch's partial sums per (fecha_venta, producto)
  are written to their own partition, keyed by the batch id. Re-running a
  batch after a failure overwrites exactly that partition, so the sink is
  idempotent; reading merges the partials with one aggregate. A late line only
  adds a partial for its own (old) day, so earlier days update without any
  state kept in the stream and without rewriting old output.
  ``compact_daily_units`` folds the partials into a snapshot that records the
  last batch id it holds; readers take the newest snapshot plus the partials
  after it, so reads stay short however long the stream runs, and no file is
  deleted.
* unmapped alerts: each micro-batch's vendor lines without a standard name,
  again one partition per batch id, so a restart neither loses nor repeats
  an alert.

Progress lives in the checkpoint folder; restarting with the same checkpoint
resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandlake.operators import cleaning
from demandlake.settings import DEFAULT_SETTINGS, PipelineSettings

BATCH_COLUMN = "lote_stream"
DAILY_SCHEMA = f"fecha_venta timestamp_ntz, producto string, unidades double, {BATCH_COLUMN} bigint"
ALERT_SCHEMA = ("refrendo string, nume_serie bigint, modelo_mercaderia string, "
                f"fech_ingreso timestamp_ntz, unidades double, lote bigint, {BATCH_COLUMN} bigint")


def _read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every partition written so far; nothing written yet reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def declaration_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1
                       ) -> DataFrame:
    """Parquet files of declaration lines under ``path``, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(path))


def _write_partition(df: DataFrame, path: str, epoch_id: int) -> None:
    (df.withColumn(BATCH_COLUMN, F.lit(epoch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def daily_unit_partials(lines: DataFrame, dictionary: DataFrame,
                        settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Partial sums of one batch of lines per entry time and product."""
    usable = cleaning.silver_lines(lines, dictionary, settings)
    return usable.groupBy("fecha_venta", "producto").agg(F.sum("unidades").alias("unidades"))


def start_daily_units(lines: DataFrame, dictionary: DataFrame, output_path: str,
                      checkpoint_path: str, settings: PipelineSettings = DEFAULT_SETTINGS,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps silver daily units current."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        _write_partition(daily_unit_partials(batch, dictionary, settings), output_path,
                         epoch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


COMPACTED_SCHEMA = "fecha_venta timestamp_ntz, producto string, unidades double, hasta bigint"


def _compacted_path(output_path: str) -> str:
    return f"{output_path.rstrip('/')}_compacted"


def _merged_units(spark: SparkSession, output_path: str, last: int | None = None) -> DataFrame:
    """Newest snapshot plus the partials after it (up to batch ``last``), merged."""
    snapshots = _read_output(spark, _compacted_path(output_path), COMPACTED_SCHEMA)
    upto = snapshots.agg(F.max("hasta")).first()[0]
    partials = _read_output(spark, output_path, DAILY_SCHEMA)
    if last is not None:
        partials = partials.where(F.col(BATCH_COLUMN) <= F.lit(last))
    rows = partials
    if upto is not None:
        rows = (partials.where(F.col(BATCH_COLUMN) > F.lit(upto)).drop(BATCH_COLUMN)
                .unionByName(snapshots.where(F.col("hasta") == F.lit(upto)).drop("hasta")))
    return (rows.select("fecha_venta", "producto", "unidades")
            .groupBy("fecha_venta", "producto")
            .agg(F.coalesce(F.sum("unidades"), F.lit(0.0)).alias("unidades")))


def read_daily_units(spark: SparkSession, output_path: str) -> DataFrame:
    """Silver daily units: the newest compacted snapshot plus the partial sums
    of every batch after it, merged."""
    return _merged_units(spark, output_path)


def compact_daily_units(spark: SparkSession, output_path: str) -> int | None:
    """Fold every partial written so far into a new snapshot; returns the last
    batch id it holds (None when nothing was written yet).

    Exactly the batches up to the last one seen are folded, even if the stream
    writes more meanwhile. The snapshot is a partition of its own (``hasta``),
    written by dynamic overwrite, so repeating a compaction rewrites the same
    partition. Older snapshots and the folded partials stay in place for their
    owner to expire.
    """
    last = _read_output(spark, output_path, DAILY_SCHEMA).agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return None
    current = _read_output(spark, _compacted_path(output_path), COMPACTED_SCHEMA)
    if current.agg(F.max("hasta")).first()[0] == last:
        return last
    (_merged_units(spark, output_path, last).withColumn("hasta", F.lit(last).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hasta").parquet(_compacted_path(output_path)))
    return last


def unmapped_alerts(lines: DataFrame, dictionary: DataFrame,
                    settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Vendor lines of one batch whose model has no standard name."""
    vendor = cleaning.vendor_lines(lines, settings).select(*cleaning.LINE_COLUMNS, "lote")
    kept = cleaning.exclude_flagged(cleaning.join_dictionary(vendor, dictionary, settings), settings)
    return cleaning.audit_unmapped(kept).select(*cleaning.LINE_COLUMNS, "lote")


def start_unmapped_alerts(lines: DataFrame, dictionary: DataFrame, output_path: str,
                          checkpoint_path: str, settings: PipelineSettings = DEFAULT_SETTINGS,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends unmapped-line alerts."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        _write_partition(unmapped_alerts(batch, dictionary, settings), output_path, epoch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Every alert written so far."""
    return _read_output(spark, output_path, ALERT_SCHEMA).select(*cleaning.LINE_COLUMNS, "lote")
