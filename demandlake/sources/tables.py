"""Reading source tables and writing layered catalog tables.

Sources are Parquet tables in one folder (``<base>/<name>.parquet``); the
layers (bronze, silver, gold) are catalog databases in the session warehouse,
always overwritten as a whole, as a batch pipeline expects.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DECLARATIONS = "declarations"
DICTIONARY = "model_dictionary"
SHEET_ROWS = "sheet_rows"
WORKBOOK_SHEETS = "workbook_sheets"

# Catalog tables written by the pipeline, by layer.
BRONZE_SALES = "bronze.sales_lines"
SILVER_SALES = "silver.sales_by_day"
SILVER_UNMAPPED = "silver.unmapped_review"
SILVER_MONTHLY = "silver.monthly_panel"
SILVER_STATIONARY = "silver.stationary_panel"
GOLD_FORECASTS = "gold.forecasts"
GOLD_METRICS = "gold.metrics"
GOLD_PUBLISHED = "gold.published_demand"
GOLD_UPCOMING = "gold.upcoming_demand"
BRONZE_QUARANTINE = "bronze.quarantine_cells"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one source table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table."""
    return spark.table(name)


def query_table(spark: SparkSession, sql: str) -> DataFrame:
    """Read a saved layer back with SQL."""
    return spark.sql(sql)


def _ensure_database(spark: SparkSession, name: str) -> None:
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.', 1)[0]}`")


def _location(spark: SparkSession, name: str) -> str:
    """The table's folder in the warehouse, named outright so that any later application can overwrite it."""
    database, _, table = name.rpartition(".")
    folder = f"{database}.db/{table}" if database else table
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{folder}"


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table's contents and return the table as written.

    The plan that writes must not read the same table; callers keep them apart.
    """
    spark = df.sparkSession
    _ensure_database(spark, name)
    writer = df.write.format(fmt).mode("overwrite").option("path", _location(spark, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(name)


def recreate_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Drop the table first, so that a reload may change its schema."""
    spark = df.sparkSession
    _ensure_database(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return overwrite_table(df, name, fmt)


def switch_table(spark: SparkSession, name: str, path: str, columns: list[str] | None = None) -> None:
    """Let a catalog name stand for a complete Parquet table, or some of its columns.

    The name is a view, which is replaced in one step, so readers see either
    the former table or the new one.
    """
    _ensure_database(spark, name)
    wanted = ", ".join(f"`{c}`" for c in columns or ["*"]).replace("`*`", "*")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {wanted} FROM parquet.`{path.replace('`', '``')}`")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the session; only when the session names none is a folder under
    the warehouse chosen, and set, so that lineage can still be cut.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an expensive result with a reliable checkpoint.

    The data lands in the shared checkpoint folder, so a lost executor does not
    force a recomputation of the model fits or joins above it.
    """
    checkpoint_dir(df.sparkSession)
    # Writing a reliable checkpoint recomputes the plan unless it is cached,
    # so the result is persisted for the duration of the write only.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def write_out(df: DataFrame) -> DataFrame:
    """Cut the lineage with a Parquet table in the shared checkpoint folder.

    Unlike a checkpoint, its size is known to the planner, which then broadcasts
    it in joins if it is small and shuffles it if it isn't.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
