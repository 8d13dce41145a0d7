"""A monthly panel that follows changes of the model dictionary.

When entries are added, changed or removed, only lines with the affected raw
model names are summed again. The panel is kept as a log of signed sums: each
dictionary adds what its new entries bring and takes away what the lost ones
brought. One root folder holds three Parquet tables:

``sums/<version>``
    units and number of lines per product and month, relative to the version
    before; lines outside the modelling window have a null month.
``dictionaries/<version>``
    the entries as applied.
``commits``
    the versions that count, in order. A run that dies before its commit leaves
    the panel as it was.

A product belongs to the panel as long as at least one line leads to it, so the
numbers of lines decide which products and months there are.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.calendar import in_whole_days, month_end
from demandlake.functions.text import nan_to_null, product_id
from demandlake.operators import cleaning
from demandlake.plans.incremental import merge_batches
from demandlake.settings import DEFAULT_SETTINGS, PipelineSettings

SUMS_SCHEMA = "producto string, periodo date, unidades double, lineas bigint"
ENTRIES_SCHEMA = "clave string, producto string, veces bigint"
COMMITS_SCHEMA = "orden bigint, version string"


def usable_entries(dictionary: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How often each upper-cased raw name leads to each product; flagged and nameless entries lead nowhere."""
    kept = cleaning.exclude_flagged(dictionary, settings)
    return (kept.select(F.upper("modelo_ant").alias("clave"), product_id("modelo_nue").alias("producto"))
            .where("producto is not null").groupBy("clave", "producto").agg(F.count("*").alias("veces")))


def entry_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The entries whose number differs, with ``veces`` as the difference."""
    return (new.unionByName(old.withColumn("veces", -F.col("veces"))).groupBy("clave", "producto")
            .agg(F.sum("veces").alias("veces")).where("veces <> 0"))


def signed_sums(declarations: DataFrame, changes: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """What changed entries add to each product and month; lines with other raw names fall out in the join."""
    lines = (cleaning.vendor_lines(declarations, settings).where("fech_ingreso is not null")
             .select(F.upper("modelo_mercaderia").alias("_clave"), "fech_ingreso", nan_to_null("unidades").alias("unidades")))
    inside = in_whole_days("fech_ingreso", settings.window_start, settings.window_end)
    return (lines.join(changes, F.col("_clave").eqNullSafe(F.col("clave")))
            .groupBy("producto", F.when(inside, month_end("fech_ingreso")).alias("periodo"))
            .agg(F.coalesce(F.sum(F.col("unidades") * F.col("veces")), F.lit(0.0)).alias("unidades"),
                 F.sum("veces").alias("lineas")))


def _versions(spark: SparkSession, root: str) -> list[str]:
    """The committed versions, one per applied dictionary, oldest first."""
    try:
        commits = spark.read.schema(COMMITS_SCHEMA).parquet(f"{root}/commits")
    except AnalysisException:
        return []
    return [r["version"] for r in commits.orderBy("orden").collect()]


def apply_dictionary(root: str, declarations: DataFrame, dictionary: DataFrame,
                     settings: PipelineSettings = DEFAULT_SETTINGS) -> bool:
    """Bring the panel under ``root`` up to this dictionary; False if nothing had to change.

    The first call builds the panel. Later calls need the same declarations and
    settings, and read only the lines whose entries differ.
    """
    spark = declarations.sparkSession
    versions = _versions(spark, root)
    entries = usable_entries(dictionary, settings)
    old = (spark.read.schema(ENTRIES_SCHEMA).parquet(f"{root}/dictionaries/{versions[-1]}") if versions
           else spark.createDataFrame([], ENTRIES_SCHEMA))
    changes = entry_changes(old, entries)
    if versions and changes.isEmpty():
        return False
    version = uuid.uuid4().hex
    entries.write.parquet(f"{root}/dictionaries/{version}")
    signed_sums(declarations, changes, settings).write.parquet(f"{root}/sums/{version}")
    spark.createDataFrame([(len(versions), version)], COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return True


def kept_panel(spark: SparkSession, root: str) -> DataFrame:
    """The gap-free monthly panel under the dictionary applied last."""
    paths = [f"{root}/sums/{version}" for version in _versions(spark, root)]
    log = spark.read.schema(SUMS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SUMS_SCHEMA)
    sums = (log.groupBy("producto", "periodo").agg(F.sum("unidades").alias("unidades"), F.sum("lineas").alias("lineas"))
            .where("lineas > 0").select("producto", "periodo", "unidades"))
    names = sums.select("producto", F.lit(None).cast("date").alias("periodo"), F.lit(0.0).alias("unidades")).distinct()
    return merge_batches(sums.where("periodo is not null").unionByName(names)).where("periodo is not null")


def restated_months(before: DataFrame, after: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Months that only one of two panels has, or whose units differ by ``tolerance`` or more."""
    both = before.select("producto", "periodo", F.col("unidades").alias("antes")).join(
        after.select("producto", "periodo", F.col("unidades").alias("despues")), ["producto", "periodo"], "full")
    return both.where(F.coalesce(F.abs(F.col("antes") - F.col("despues")) >= tolerance, F.lit(True)))


def apply_dictionary_changes(declarations: DataFrame, old: DataFrame, new: DataFrame, root: str,
                             settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Save the panel under the old dictionary, bring it up to the new one and report the months this restates."""
    spark = declarations.sparkSession
    apply_dictionary(root, declarations, old, settings)
    before = kept_panel(spark, root)
    apply_dictionary(root, declarations, new, settings)
    return restated_months(before, kept_panel(spark, root))
