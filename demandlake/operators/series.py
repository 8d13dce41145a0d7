"""Monthly series: resampling, gap filling, calendars, splits and reshaping.

Series are kept long, ``(producto, periodo, unidades)``, with ``periodo`` the
month's last day. Wide layouts exist only as reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.calendar import (add_month_ends, date_literal, in_whole_days,
                                           month_end, month_starts_between)
from demandlake.sources.tables import materialize


def monthly_panel(silver: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                  time_col: str = "fecha_venta", key_col: str = "producto",
                  value_col: str = "unidades") -> DataFrame:
    """Gap-free monthly sums of every product on one shared calendar.

    Products are all keys of ``silver`` whatever their dates. Rows are kept
    from ``start`` to the whole of ``end`` (no bound when ``None``). The
    calendar runs from the month of the earliest kept row to that of the
    latest; a product without kept rows gets zeros.

    ``silver`` is read once: one aggregation (partial per task) sums every
    product's kept rows per month and gives rows outside the window a null
    month, so products are remembered without a second pass. That small
    products-by-months result is checkpointed; the calendar bounds and the
    zero grid come from it, and one more aggregation merges grid and sums.
    """
    month = month_end(time_col)
    if start is not None and end is not None:
        month = F.when(in_whole_days(time_col, start, end), month)
    monthly = materialize(silver.groupBy(key_col, month.alias("periodo"))
                          .agg(F.sum(value_col).alias(value_col)))
    first, last = monthly.agg(F.min("periodo"), F.max("periodo")).first()
    kept = monthly.where(F.col("periodo").isNotNull())
    if first is None:
        return kept
    products = monthly.select(key_col).distinct()
    grid = (products.select(key_col, F.explode(month_starts_between(
                date_literal(first), date_literal(last))).alias("_m"))
            .select(key_col, F.last_day("_m").alias("periodo"), F.lit(0.0).alias(value_col)))
    return (grid.unionByName(kept)
            .groupBy(key_col, "periodo")
            .agg(F.coalesce(F.sum(value_col), F.lit(0.0)).alias(value_col)))


def flag_constant_series(panel: DataFrame) -> DataFrame:
    """Series whose maximum equals their minimum (all-zero series included)."""
    return (panel.groupBy("producto")
            .agg(F.count(F.lit(1)).alias("n_meses"),
                 F.min("unidades").alias("minimo"),
                 F.max("unidades").alias("maximo"))
            .withColumn("constante", F.col("maximo") == F.col("minimo")))


def series_summary(panel: DataFrame) -> DataFrame:
    """Volume, active months and selling span of each series."""
    selling = F.col("unidades") != 0
    return (panel.groupBy("producto")
            .agg(F.count(F.lit(1)).alias("n_meses"),
                 F.count_if(selling).cast("bigint").alias("meses_con_venta"),
                 F.sum("unidades").alias("total"),
                 F.min(F.when(selling, F.col("periodo"))).alias("primer_mes"),
                 F.max(F.when(selling, F.col("periodo"))).alias("ultimo_mes"))
            .withColumn("cuota_ceros",
                        (F.col("n_meses") - F.col("meses_con_venta")) / F.col("n_meses")))


def split_train_test(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Tag each row ``train`` (periodo <= cutoff) or ``test``."""
    return panel.withColumn(
        "conjunto", F.when(F.col("periodo") <= date_literal(cutoff), "train").otherwise("test"))


def training_rows(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    return panel.where(F.col("periodo") <= date_literal(cutoff))


def holdout_rows(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    return panel.where(F.col("periodo") > date_literal(cutoff))


def slice_series(panel: DataFrame, n: int, from_end: bool = True) -> DataFrame:
    """First or last ``n`` rows of each series in time order.

    The window partitions by product; a partition holds one series, whose
    length is bounded by the calendar, not by the data volume.
    """
    order = F.col("periodo").desc() if from_end else F.col("periodo").asc()
    w = Window.partitionBy("producto").orderBy(order)
    return (panel.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def future_calendar(panel: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """Month ends ``1..horizon`` months after each product's last training month."""
    last = (training_rows(panel, cutoff).groupBy("producto")
            .agg(F.max("periodo").alias("_last")))
    return (last.select("producto", "_last",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("paso"))
            .select("producto", F.col("paso").cast("int").alias("paso"),
                    add_month_ends("_last", F.col("paso")).alias("periodo")))


def _quoted(name: str) -> str:
    """A column's name as it must be written where dots and backticks have a meaning."""
    return "`" + name.replace("`", "``") + "`"


def pivot_wide(df: DataFrame, index: list[str], key: str, value: str,
               fill: float | None = None) -> DataFrame:
    """One row per index value and one column per key value.

    The key values are discovered by a distinct job first and sorted, so the
    column order is stable. Every key becomes a column, so this is for a
    catalogue of products, not for keys that grow with the data.
    """
    keys = [r[0] for r in df.select(key).where(F.col(key).isNotNull()).distinct()
            .orderBy(key).collect()]
    wide = df.where(F.col(key).isNotNull()).groupBy(*index).pivot(key, keys).agg(F.sum(value))
    if fill is not None and keys:
        wide = wide.fillna(fill, subset=[_quoted(k) for k in keys])
    return wide


def unpivot_wide(wide: DataFrame, ids: list[str], key: str, value: str) -> DataFrame:
    """Turn every non-id column into ``(key, value)`` rows, keeping null cells."""
    value_cols = [c for c in wide.columns if c not in ids]
    if not value_cols:
        return wide.select(*ids, F.lit(None).cast("string").alias(key),
                           F.lit(None).cast("double").alias(value)).limit(0)
    return wide.unpivot(ids, [_quoted(c) for c in value_cols], key, value)
