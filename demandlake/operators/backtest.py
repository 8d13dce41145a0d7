"""Backtests of simple forecasts from every past starting month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_backtest(panel: DataFrame, horizon: int = 20, min_months: int = 24, season: int = 12) -> DataFrame:
    """Errors of three benchmark forecasts per product, method (``metodo``) and month ahead (``paso``).

    ``ULTIMO`` repeats the last value, ``MEDIA`` the mean of all values so far,
    ``ESTACIONAL`` the latest value of the same calendar month. Each month of at
    least ``min_months`` that has ``horizon`` months after it is a starting
    month. ``panel`` is gap-free and all its series share one calendar.

    A forecast for a month is a value that many months before it, or the running
    mean there, so one pass over each series gives the forecasts from all
    starting months. The means are taken of differences from the first value,
    which keeps those of a constant series exact.
    """
    months = Window.partitionBy("producto").orderBy("periodo")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (panel.select("producto", "periodo", F.col("unidades").alias("y"))
            .withColumn("first", F.first("y").over(so_far))
            .withColumn("n", F.row_number().over(months))
            .withColumn("total", F.count("*").over(Window.partitionBy("producto")))
            .withColumn("mean", F.col("first") + F.avg(F.col("y") - F.col("first")).over(so_far)))
    steps = []
    for step in range(1, horizon + 1):
        forecasts = {"ULTIMO": F.lag("y", step), "MEDIA": F.lag("mean", step),
                     "ESTACIONAL": F.lag("y", season * -(-step // season))}
        steps += [F.struct(F.lit(method).alias("metodo"), F.lit(step).alias("paso"), (F.col("y") - f.over(months)).alias("e"))
                  for method, f in forecasts.items()]
    origin = F.col("n") - F.col("paso")
    return (rows.select("producto", "n", "total", F.array(*steps).alias("steps"))
            .select("producto", "n", "total", F.inline("steps"))
            .where((origin >= min_months) & (origin + horizon <= F.col("total")))
            .groupBy("producto", "metodo", "paso")
            .agg(F.count("*").alias("n_origenes"), F.avg(F.abs("e")).alias("mae"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse")))
