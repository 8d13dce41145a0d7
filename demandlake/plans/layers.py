"""Refresh of the saved layers, each made from the one saved before it.

Every refresh writes all tables into a new version folder and, once the last is
complete, points the catalog at it. Readers see the old version until then, and
a run that dies half-way leaves it untouched. Daily units are saved by month, so
a query for a date range skips the folders of all other months.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.calendar import date_literal, in_whole_days, month_end
from demandlake.operators import cleaning, forecasting, series
from demandlake.plans import gold
from demandlake.settings import DEFAULT_SETTINGS, PipelineSettings
from demandlake.sources.tables import DECLARATIONS, DICTIONARY, query_table, read_table, scan_table, switch_table

SILVER, MONTHLY, STATIONARY, PUBLISHED = LAYERS = ("silver", "mensual", "estacionaria", "publicada")
# The same daily units with the month they are stored by.
SILVER_BY_MONTH, MONTH = "silver_por_mes", "mes_venta"

Forecasts = Callable[[DataFrame], DataFrame]


def fitted_forecasts(panel: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Holdout forecasts of the published model, fitted on the training months."""
    return forecasting.as_forecast_table(gold.model_forecasts(panel, settings, models=(settings.published_model,)))


def refresh_layers(declarations: DataFrame, dictionary: DataFrame, database: str, forecasts: Forecasts = fitted_forecasts,
                   settings: PipelineSettings = DEFAULT_SETTINGS) -> None:
    """Save daily units, monthly panel, stationary panel and published demand as tables of ``database``."""
    spark = declarations.sparkSession
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}-versions/{uuid.uuid4()}"

    def save(rows: DataFrame, layer: str, partition_by: list[str] | None = None) -> DataFrame:
        path = f"{folder}/{layer}"
        rows.write.partitionBy(*partition_by or []).parquet(path)
        saved = spark.read.schema(rows.schema).parquet(path)
        if partition_by and saved.isEmpty():
            # Without a partition there is no file yet that holds the schema.
            saved.limit(0).write.mode("append").parquet(path)
        return saved

    daily = cleaning.sum_by_day(cleaning.silver_lines(declarations, dictionary, settings))
    silver = save(daily.withColumn(MONTH, month_end("fecha_venta")).repartition(MONTH), SILVER, [MONTH])
    monthly = save(series.monthly_panel(silver, settings.window_start, settings.window_end), MONTHLY)
    _, kept = gold.stationarity_screen(monthly, settings)
    stationary = save(kept.select("producto", "periodo", "unidades"), STATIONARY)
    save(gold.publish_actuals_and_forecasts(stationary, forecasts(stationary), settings), PUBLISHED)
    switch_table(spark, f"{database}.{SILVER_BY_MONTH}", f"{folder}/{SILVER}")
    for layer in LAYERS:
        switch_table(spark, f"{database}.{layer}", f"{folder}/{layer}", daily.columns if layer == SILVER else None)


def silver_between(spark: SparkSession, database: str, start: dt.date, end: dt.date) -> DataFrame:
    """Saved daily units from ``start`` to the whole of ``end``; only the folders of these months are read."""
    months = F.col(MONTH).between(date_literal(start), F.last_day(date_literal(end)))
    saved = scan_table(spark, f"{database}.{SILVER_BY_MONTH}")
    return saved.where(months & in_whole_days("fecha_venta", start, end)).drop(MONTH)


def layer_totals(spark: SparkSession, database: str) -> DataFrame:
    """Rows, products and units of each saved layer, in the order they are made; forecasts aren't counted as units."""
    units = {PUBLISHED: "CASE WHEN origen = 'ORIGINAL' THEN cantidad END"}
    return query_table(spark, " UNION ALL ".join(
        f"SELECT {place} AS orden, '{layer}' AS capa, count(*) AS filas, count(DISTINCT producto) AS productos, "
        f"coalesce(sum({units.get(layer, 'unidades')}), 0D) AS unidades FROM {database}.{layer}"
        for place, layer in enumerate(LAYERS, 1)))


def reconcile_layers(spark: SparkSession, base: str, forecasts: Forecasts = fitted_forecasts, database: str = "capas",
                     settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Refresh all layers from the source tables and report their totals side by side."""
    refresh_layers(read_table(spark, base, DECLARATIONS), read_table(spark, base, DICTIONARY), database, forecasts, settings)
    return layer_totals(spark, database)
