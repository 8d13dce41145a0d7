"""Silver cleaning: vendor filters, dictionary standardisation, flag exclusion.

The chain keeps the semantics a pandas analyst would expect from the raw
notebook work: repeated lines are summed rather than dropped, null keys join
null keys, only the exact delete flag removes a line, and unmatched lines are
kept for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.functions.text import contains_any, nan_to_null, product_id
from demandlake.settings import DEFAULT_SETTINGS, PipelineSettings

LINE_COLUMNS = ["refrendo", "nume_serie", "modelo_mercaderia", "fech_ingreso", "unidades"]
DICTIONARY_COLUMNS = ["modelo_ant", "modelo_nue", "borrar"]
FILTERED_COLUMNS = ["refrendo", "nume_serie", "remitente", "marca_comercial",
                    "modelo_mercaderia", "fech_ingreso", "unidades"]


def sender_matches(settings: PipelineSettings = DEFAULT_SETTINGS, col: str = "remitente"):
    return contains_any(col, settings.sender_keywords, ignore_case=True)


def brand_matches(settings: PipelineSettings = DEFAULT_SETTINGS, col: str = "marca_comercial"):
    return contains_any(col, settings.brand_keywords, ignore_case=False)


def filter_sender(df: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS,
                  col: str = "remitente") -> DataFrame:
    """Keep lines whose sender contains a vendor keyword, ignoring case; null fails."""
    return df.where(sender_matches(settings, col))


def filter_brand(df: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS,
                 col: str = "marca_comercial") -> DataFrame:
    """Keep lines whose brand contains a vendor keyword, case respected; null fails."""
    return df.where(brand_matches(settings, col))


def vendor_lines(declarations: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Both vendor filters; the predicates run right above the Parquet scan."""
    return declarations.where(sender_matches(settings) & brand_matches(settings))


def join_dictionary(lines: DataFrame, dictionary: DataFrame,
                    settings: PipelineSettings = DEFAULT_SETTINGS,
                    left_on: str = "modelo_mercaderia", right_on: str = "modelo_ant") -> DataFrame:
    """Left join on upper-cased model names, null equal to null, no trimming.

    Every dictionary row whose key matches is attached, so keys that collide
    after upper-casing multiply a line (the fan-out is intended: it is what the
    dictionary says). Spark broadcasts the dictionary if it is small in bytes.
    """
    d = dictionary.select(*DICTIONARY_COLUMNS).withColumn("_dict_key", F.upper(F.col(right_on)))
    left = lines.withColumn("_line_key", F.upper(F.col(left_on)))
    joined = left.join(d, left["_line_key"].eqNullSafe(d["_dict_key"]), "left")
    return joined.drop("_line_key", "_dict_key")


def exclude_flagged(df: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS,
                    col: str = "borrar") -> DataFrame:
    """Drop rows whose flag is exactly the delete flag; nulls and other spellings stay."""
    return df.where(~F.col(col).eqNullSafe(F.lit(settings.delete_flag)))


def audit_unmapped(df: DataFrame, col: str = "modelo_nue") -> DataFrame:
    """Rows with no standard name: unmatched lines and entries with a null target."""
    return df.where(F.col(col).isNull())


def flag_check(df: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS,
               col: str = "borrar") -> DataFrame:
    """One row proving the exclusion law: no exact flag left, and how many
    flags spelled in another case were kept."""
    flag = settings.delete_flag
    c = F.col(col)
    exact = c.eqNullSafe(F.lit(flag))
    other = F.coalesce((F.upper(F.trim(c)) == F.lit(flag.upper())) & (c != F.lit(flag)), F.lit(False))
    return df.agg(
        F.count_if(exact).cast("bigint").alias("n_flagged"),
        F.count_if(other).cast("bigint").alias("n_other_case"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def standardised_lines(declarations: DataFrame, dictionary: DataFrame,
                       settings: PipelineSettings = DEFAULT_SETTINGS,
                       keep: list[str] | None = None) -> DataFrame:
    """Vendor lines joined to the dictionary with flagged rows removed.

    Columns: the line columns, the dictionary columns as stored, and
    ``producto`` (the cleaned, upper-cased standard name).
    """
    lines = vendor_lines(declarations, settings).select(*LINE_COLUMNS, *(keep or []))
    joined = join_dictionary(lines, dictionary, settings)
    kept = exclude_flagged(joined, settings)
    return kept.withColumn("producto", product_id("modelo_nue"))


def silver_lines(declarations: DataFrame, dictionary: DataFrame,
                 settings: PipelineSettings = DEFAULT_SETTINGS,
                 keep: list[str] | None = None) -> DataFrame:
    """Usable lines before summing: standard product and entry date both present.

    ``keep`` names extra line columns to carry along (such as the load batch).
    """
    std = standardised_lines(declarations, dictionary, settings, keep)
    return (std.where(F.col("producto").isNotNull() & F.col("fech_ingreso").isNotNull())
            .select(F.col("fech_ingreso").alias("fecha_venta"), "producto",
                    nan_to_null("unidades").alias("unidades"), *(keep or [])))


def sum_by_day(lines: DataFrame) -> DataFrame:
    """Units per entry timestamp and product; repeats summed, 0 when all null.

    The aggregate is partial per task before the shuffle, so a product holding
    a large share of lines does not overload one reducer.
    """
    return (lines.groupBy("fecha_venta", "producto")
            .agg(F.coalesce(F.sum("unidades"), F.lit(0.0)).alias("unidades")))


def name_collisions(std: DataFrame) -> DataFrame:
    """Product identifiers reached from more than one distinct upper-cased
    standard name. Names are made distinct before grouping, so the group size is
    bounded by the dictionary, not by the number of lines."""
    names = (std.where(F.col("modelo_nue").isNotNull())
             .select("producto", F.upper("modelo_nue").alias("nombre")).distinct())
    return (names.groupBy("producto")
            .agg(F.count(F.lit(1)).alias("n_nombres"),
                 F.sort_array(F.collect_list("nombre")).alias("nombres"))
            .where(F.col("n_nombres") > 1))
