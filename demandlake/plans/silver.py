"""Silver layer: from raw declaration lines to units per entry time and product.

Each job takes a session and the folder of source tables and returns a lazy
DataFrame; jobs that publish a table write it and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.calendar import in_whole_days, month_end
from demandlake.functions.text import nan_to_null
from demandlake.operators import cleaning, profiling
from demandlake.settings import DEFAULT_SETTINGS, PipelineSettings
from demandlake.sources.tables import (DECLARATIONS, DICTIONARY, SILVER_SALES, SILVER_UNMAPPED,
                                       materialize, overwrite_table, read_table)

JOINED_COLUMNS = cleaning.LINE_COLUMNS + cleaning.DICTIONARY_COLUMNS


def _sources(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, DECLARATIONS), read_table(spark, base, DICTIONARY)


def filter_sender(spark: SparkSession, base: str,
                  settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Lines shipped by the vendor, sender keywords matched ignoring case."""
    decl = read_table(spark, base, DECLARATIONS)
    return cleaning.filter_sender(decl, settings).select(*cleaning.FILTERED_COLUMNS)


def filter_brand(spark: SparkSession, base: str,
                 settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Vendor lines whose brand names the vendor, case respected."""
    decl = read_table(spark, base, DECLARATIONS)
    return cleaning.vendor_lines(decl, settings).select(*cleaning.FILTERED_COLUMNS)


def filter_date_range(spark: SparkSession, base: str,
                      settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Lines whose entry date lies in the modelling window, whole end day included.

    The bounds are plain comparisons on the scanned column, so they reach the
    Parquet scan as pushed filters.
    """
    decl = read_table(spark, base, DECLARATIONS)
    return (decl.where(in_whole_days("fech_ingreso", settings.window_start, settings.window_end))
            .select(*cleaning.FILTERED_COLUMNS))


def join_dictionary(spark: SparkSession, base: str,
                    settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Vendor lines with the standard name and delete flag of every matching entry."""
    decl, dic = _sources(spark, base)
    lines = cleaning.vendor_lines(decl, settings).select(*cleaning.LINE_COLUMNS)
    return cleaning.join_dictionary(lines, dic, settings).select(*JOINED_COLUMNS)


def exclude_flagged(spark: SparkSession, base: str,
                    settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Joined vendor lines without those flagged for deletion."""
    return cleaning.exclude_flagged(join_dictionary(spark, base, settings), settings)


def audit_unmapped(spark: SparkSession, base: str,
                   settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Kept vendor lines with no standard name, for dictionary maintenance."""
    return cleaning.audit_unmapped(exclude_flagged(spark, base, settings))


def check_no_flagged(spark: SparkSession, base: str,
                     settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row proving no flagged line survived, with other-case flags counted."""
    return cleaning.flag_check(exclude_flagged(spark, base, settings), settings)


def silver_lines(spark: SparkSession, base: str,
                 settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Usable lines before summing, as a lazy plan."""
    return cleaning.silver_lines(*_sources(spark, base), settings)


def silver_rows(spark: SparkSession, base: str,
                settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Units per entry time and product, as a lazy plan (nothing written)."""
    return cleaning.sum_by_day(silver_lines(spark, base, settings))


def build_silver(spark: SparkSession, base: str,
                 settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Build and publish the silver table from the source tables."""
    return save_silver(*_sources(spark, base), settings)


def save_silver(decl: DataFrame, dic: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS,
                table: str = SILVER_SALES, review: str = SILVER_UNMAPPED) -> DataFrame:
    """Save units per entry time and product, and the lines to review.

    The joined vendor lines are checkpointed once, then: the unmapped lines are
    written for review, the exclusion law and the uniqueness of product
    identifiers are checked, and the daily sums overwrite the silver table.
    """
    std = materialize(cleaning.standardised_lines(decl, dic, settings))
    overwrite_table(cleaning.audit_unmapped(std).select(*JOINED_COLUMNS), review)
    check = cleaning.flag_check(std, settings).first()
    if check["n_flagged"]:
        raise AssertionError(f"{check['n_flagged']} flagged lines survived the exclusion")
    clashes = cleaning.name_collisions(std).limit(10).collect()
    if clashes:
        detail = "; ".join(f"{r['producto']} <- {list(r['nombres'])}" for r in clashes)
        raise ValueError(f"standard names collide after cleaning: {detail}")
    usable = (std.where(F.col("producto").isNotNull() & F.col("fech_ingreso").isNotNull())
              .select(F.col("fech_ingreso").alias("fecha_venta"), "producto",
                      nan_to_null("unidades").alias("unidades")))
    return overwrite_table(cleaning.sum_by_day(usable), table)


def silver_funnel_counts(spark: SparkSession, base: str,
                         settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows surviving each cleaning step, to explain where volume is lost.

    Two passes: one aggregate over the raw table counts the filter steps, one
    over the joined vendor lines counts the steps after the join.
    """
    decl, dic = _sources(spark, base)
    sender = cleaning.sender_matches(settings)
    brand = cleaning.brand_matches(settings)
    raw = decl.agg(F.count(F.lit(1)).alias("raw"),
                   F.count_if(sender).alias("sender"),
                   F.count_if(sender & brand).alias("brand"))
    lines = cleaning.vendor_lines(decl, settings).select(*cleaning.LINE_COLUMNS)
    joined = cleaning.join_dictionary(lines, dic, settings)
    unflagged = ~F.col("borrar").eqNullSafe(F.lit(settings.delete_flag))
    after = joined.agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(unflagged).alias("unflagged"),
        F.count_if(unflagged & F.col("modelo_nue").isNull()).alias("unmapped"),
        F.count_if(unflagged & F.col("modelo_nue").isNotNull()
                   & F.col("fech_ingreso").isNotNull()).alias("usable"))
    order = {s: i + 1 for i, s in enumerate(
        ["raw", "sender", "brand", "joined", "unflagged", "unmapped", "usable"])}

    def as_rows(one_row: DataFrame) -> DataFrame:
        return one_row.select(F.inline(F.array(*[
            F.struct(F.lit(order[s]).cast("int").alias("paso_orden"), F.lit(s).alias("paso"),
                     F.col(s).cast("bigint").alias("filas")) for s in one_row.columns])))

    return as_rows(raw).unionByName(as_rows(after))


def distinct_brands(spark: SparkSession, base: str,
                    settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Brand spellings among the vendor's lines, and whether each is accepted."""
    decl = read_table(spark, base, DECLARATIONS)
    return (profiling.value_counts(cleaning.filter_sender(decl, settings), "marca_comercial")
            .withColumn("acepta", F.coalesce(cleaning.brand_matches(settings), F.lit(False))))


def monthly_units_by_sender_group(spark: SparkSession, base: str,
                                  settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly lines and units per raw sender spelling of the vendor."""
    decl = read_table(spark, base, DECLARATIONS)
    kept = cleaning.vendor_lines(decl, settings).where(
        in_whole_days("fech_ingreso", settings.window_start, settings.window_end))
    return (kept.groupBy("remitente", month_end("fech_ingreso").alias("periodo"))
            .agg(F.count(F.lit(1)).alias("n_lineas"),
                 F.coalesce(F.sum(nan_to_null("unidades")), F.lit(0.0)).alias("unidades")))


def head_rows(spark: SparkSession, base: str, n: int = 5,
              settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """First silver rows in time order, then by product."""
    rows = profiling.head_rows(silver_rows(spark, base, settings), ["fecha_venta", "producto"], n)
    return rows.select("orden", "fecha_venta", "producto", "unidades")


def tail_rows(spark: SparkSession, base: str, n: int = 5,
              settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Last silver rows in time order, then by product."""
    rows = profiling.tail_rows(silver_rows(spark, base, settings), ["fecha_venta", "producto"], n)
    return rows.select("orden", "fecha_venta", "producto", "unidades")
