"""Make this package importable inside Python workers.

Grouped pandas functions are pickled by reference to their module, so every
executor's Python worker must be able to import ``demandlake``. The package is
zipped once per application and added with ``addPyFile``; Spark then serves it
to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()

BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH, SMALL_BATCH = "67108864b", "8388608b"


def _zip_package() -> str:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="demandlake-")
    path = os.path.join(out_dir, "demandlake.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    return path


def _deployed(spark: SparkSession) -> bool:
    """True when the package came with the application (``--py-files``)."""
    files = spark.sparkContext.getConf().get("spark.submit.pyFiles", "") or ""
    return any(os.path.basename(f.rstrip("/")).startswith("demandlake") for f in files.split(",") if f)


def ship_package(spark: SparkSession) -> None:
    """Add the package to the session's Python path on executors, once.

    On a cluster the package is normally deployed with ``--py-files``; then
    nothing is done. Otherwise the zip is built on the driver only as the
    source that ``addPyFile`` hands to Spark's file server.

    Rows may hold long texts, so batches sent to Python workers are limited to
    8 MB, unless the session has a limit of its own.
    """
    if spark.conf.get(BATCH_SIZE, DEFAULT_BATCH) == DEFAULT_BATCH:
        spark.conf.set(BATCH_SIZE, SMALL_BATCH)
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    if _deployed(spark):
        _SHIPPED.add(app)
        return
    spark.sparkContext.addPyFile(_zip_package())
    _SHIPPED.add(app)
