"""Distributed text extracts of published tables.

Each task writes its own comma-separated part file with a header line, so the
extract scales with the cluster; any reader that honours headers and quoting
reads the rows back unchanged, whatever the file split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

EXTRACT_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
                   "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss", "nullValue": "",
                   "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def new_extract_path(root: str, name: str) -> str:
    """A fresh folder under ``root``; extracts never overwrite an existing path."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def export_extract(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV part files into a new folder ``path``."""
    df.write.mode("errorifexists").options(**EXTRACT_OPTIONS).csv(path)
    return path


def read_extract(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an extract back with the header and a fixed schema."""
    return spark.read.options(**EXTRACT_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def default_export_root(spark: SparkSession) -> str:
    """Exports folder under the session warehouse (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/exports"
