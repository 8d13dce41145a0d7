"""Reports over the raw tables: profiles, batch quality, dictionary upkeep and
cheap approximate summaries. Each job takes a session and the folder of source
tables and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.functions.calendar import in_whole_days, month_end
from demandlake.functions.text import nan_to_null
from demandlake.operators import cleaning, dictionary, profiling, quality
from demandlake.settings import DEFAULT_SETTINGS, PipelineSettings
from demandlake.sources.tables import DECLARATIONS, DICTIONARY, read_table


def _decl(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, DECLARATIONS)


def table_shape(spark: SparkSession, base: str) -> DataFrame:
    """Rows and columns of the raw declarations table."""
    return profiling.table_shape(_decl(spark, base))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Name, type and completeness of every raw column."""
    return profiling.column_profile(_decl(spark, base))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of every numeric raw column."""
    return profiling.describe_numeric(_decl(spark, base))


def count_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Whole-row repeats in the raw table."""
    return profiling.count_duplicates(_decl(spark, base))


def drop_all_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines that occur exactly once."""
    return profiling.drop_all_duplicates(_decl(spark, base))


def distinct_senders(spark: SparkSession, base: str) -> DataFrame:
    """Every exact sender spelling with its line count."""
    return profiling.value_counts(_decl(spark, base), "remitente")


def sorted_senders(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sender names numbered in code-point order; null stays null."""
    names = _decl(spark, base).select("remitente").distinct()
    return profiling.dense_order(names, "remitente").select("remitente", "orden")


def data_quality_by_batch(spark: SparkSession, base: str) -> DataFrame:
    """Repeated, incomplete and suspicious lines per load batch."""
    return quality.quality_by_batch(_decl(spark, base))


def late_arrivals_by_batch(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Late lines per load batch and the months they reopen."""
    return quality.late_by_batch(_decl(spark, base), days)


def dictionary_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary keys that multiply sales lines in the join."""
    return dictionary.key_conflicts(read_table(spark, base, DICTIONARY))


def sanitize_product_names(spark: SparkSession, base: str) -> DataFrame:
    """Product identifier of each standard name, with collisions flagged."""
    return dictionary.product_names(read_table(spark, base, DICTIONARY))


def suggest_dictionary_entries(spark: SparkSession, base: str,
                               settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Proposed standard names for unmapped raw models."""
    decl = _decl(spark, base)
    dic = read_table(spark, base, DICTIONARY)
    lines = cleaning.vendor_lines(decl, settings).select(*cleaning.LINE_COLUMNS)
    unmapped = cleaning.audit_unmapped(
        cleaning.exclude_flagged(cleaning.join_dictionary(lines, dic, settings), settings))
    return dictionary.suggest_entries(unmapped, dic)


def approx_distinct_models_by_month(spark: SparkSession, base: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Distinct raw model names per month, estimated with HyperLogLog++
    (fixed-size sketches, merged after one small shuffle)."""
    decl = _decl(spark, base).where(F.col("fech_ingreso").isNotNull())
    return (decl.groupBy(month_end("fech_ingreso").alias("periodo"))
            .agg(F.count(F.lit(1)).alias("n_lineas"),
                 F.approx_count_distinct(F.upper("modelo_mercaderia"), rsd)
                 .cast("bigint").alias("n_modelos")))


def approx_top_senders(spark: SparkSession, base: str, min_share: float = 0.02) -> DataFrame:
    """Senders holding at least ``min_share`` of all lines.

    Counting is a partial aggregate per task, so even one sender with a third
    of all lines costs one counter per task; the counts are therefore exact,
    which is within any error allowance.
    """
    decl = _decl(spark, base)
    total = decl.select(F.count(F.lit(1))).scalar()
    counts = (decl.where(F.col("remitente").isNotNull())
              .groupBy("remitente").agg(F.count(F.lit(1)).alias("n_aprox")))
    return (counts.withColumn("cuota", F.col("n_aprox") / total)
            .where(F.col("cuota") >= min_share))


def approx_units_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000,
                           settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Median, 90th and 99th percentile of units per line of each product,
    from bounded-size quantile sketches (rank error at most n / accuracy)."""
    decl = _decl(spark, base)
    dic = read_table(spark, base, DICTIONARY)
    lines = cleaning.silver_lines(decl, dic, settings).where(F.col("unidades").isNotNull())
    q = F.percentile_approx(nan_to_null("unidades"), [0.5, 0.9, 0.99], accuracy)
    return (lines.groupBy("producto")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("producto", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def _window_months(lines: DataFrame, settings: PipelineSettings) -> DataFrame:
    in_window = in_whole_days("fecha_venta", settings.window_start, settings.window_end)
    return lines.where(in_window).withColumn("periodo", month_end("fecha_venta"))


def demand_vintages(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each product's monthly units as they were known after every load batch.

    Lines are summed per batch before the running total, so its window holds a
    month's batches, not its lines.
    """
    # The join's dictionary has no batch column; the alias keeps clashes out if it gains one.
    decl = _decl(spark, base).withColumn("_lote", F.col("lote").cast("bigint"))
    lines = _window_months(
        cleaning.silver_lines(decl, read_table(spark, base, DICTIONARY), settings, keep=["_lote"]), settings)
    batches = lines.groupBy("producto", "periodo", F.col("_lote").alias("lote")).agg(
        F.coalesce(F.sum("unidades"), F.lit(0.0)).alias("aporte"))
    so_far = Window.partitionBy("producto", "periodo").orderBy("lote")
    return batches.select(
        "producto", "periodo", "lote", F.row_number().over(so_far).alias("revision"), "aporte",
        F.sum("aporte").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("conocido"))


def dictionary_change_impact(spark: SparkSession, base: str,
                             settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Products and months that gain lines if the suggested dictionary entries are accepted.

    A new entry adds rows and takes none away, so the gain is what the vendor's
    lines yield with the new entries alone.
    """
    decl, dic = _decl(spark, base), read_table(spark, base, DICTIONARY)
    flagged = dic.where(F.col("borrar") == settings.delete_flag).select(
        F.upper("modelo_nue").alias("propuesta"), "borrar").distinct()
    entries = (suggest_dictionary_entries(spark, base, settings).where("propuesta is not null")
               .join(flagged, "propuesta", "left")
               .select(F.col("modelo").alias("modelo_ant"), F.col("propuesta").alias("modelo_nue"), "borrar"))

    def monthly(entries: DataFrame, units: str) -> DataFrame:
        lines = _window_months(cleaning.silver_lines(decl, entries, settings), settings)
        return lines.groupBy("producto", "periodo").agg(
            F.count("*").alias("n_lineas"), F.coalesce(F.sum("unidades"), F.lit(0.0)).alias(units))

    gained = monthly(entries, "ganado")
    antes = F.coalesce("antes", F.lit(0.0))
    return (gained.join(monthly(dic, "antes").drop("n_lineas"), ["producto", "periodo"], "left")
            .select("producto", "periodo", "n_lineas", antes.alias("antes"), (antes + F.col("ganado")).alias("despues")))
