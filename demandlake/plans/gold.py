"""Gold layer: monthly panels, stationarity screen, forecasts, scores and the
published demand table.

Jobs take a session and the folder of source tables. Intermediate results that
several later steps read (the monthly panel, the model fits) are checkpointed
in the cluster's shared checkpoint folder, so a lost executor never forces a
refit from the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.calendar import in_whole_days
from demandlake.operators import backtest, forecasting, scoring, series, stationarity
from demandlake.plans.silver import silver_lines, silver_rows
from demandlake.settings import DEFAULT_SETTINGS, PipelineSettings
from demandlake.sources.tables import (GOLD_FORECASTS, GOLD_METRICS, GOLD_PUBLISHED,
                                       GOLD_UPCOMING, SILVER_MONTHLY, SILVER_STATIONARY, materialize,
                                       overwrite_table)


def monthly_panel(spark: SparkSession, base: str,
                  settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Gap-free monthly units of every standard product over the modelling window.

    Lines are summed straight to months, in one shuffle of partial sums.
    """
    return series.monthly_panel(silver_lines(spark, base, settings),
                                settings.window_start, settings.window_end)


def build_monthly_panel(spark: SparkSession, base: str,
                        settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the monthly panel table and return it."""
    return overwrite_table(monthly_panel(spark, base, settings), SILVER_MONTHLY)


def resample_monthly(spark: SparkSession, base: str,
                     settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly sums over the whole history, empty months as zero."""
    return series.monthly_panel(silver_lines(spark, base, settings))


def flag_constant_series(spark: SparkSession, base: str,
                         settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Series that never change, which the unit-root test cannot handle."""
    return series.flag_constant_series(monthly_panel(spark, base, settings))


def series_summary(spark: SparkSession, base: str,
                   settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Volume, active months and selling span of each series."""
    return series.series_summary(monthly_panel(spark, base, settings))


def rolling_backtest(spark: SparkSession, base: str,
                     settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Errors of benchmark forecasts from every past starting month, the bar for fitted models."""
    return backtest.rolling_backtest(monthly_panel(spark, base, settings), settings.horizon)


def adf_by_series(spark: SparkSession, base: str,
                  settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Augmented Dickey-Fuller test of every monthly series."""
    return stationarity.adf_by_series(monthly_panel(spark, base, settings))


def label_stationarity(spark: SparkSession, base: str,
                       settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Verdict Si, No or Error per product."""
    adf = adf_by_series(spark, base, settings)
    return (stationarity.label_stationarity(adf, settings.alpha)
            .select("producto", "p_value", "estacionaria"))


def stationarity_screen(panel: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS
                        ) -> tuple[DataFrame, DataFrame]:
    """Verdicts and the panel without series labelled 'No'.

    The verdicts are checkpointed so that the test runs once however many
    times they are read.
    """
    verdicts = materialize(stationarity.label_stationarity(
        stationarity.adf_by_series(panel), settings.alpha))
    return verdicts, stationarity.drop_nonstationary(panel, verdicts)


def stationary_panel(spark: SparkSession, base: str,
                     settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly panel rows of the products not labelled 'No' (nothing written)."""
    panel = materialize(monthly_panel(spark, base, settings))
    return stationarity_screen(panel, settings)[1]


def screen_stationarity(spark: SparkSession, base: str,
                        settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Label every series and publish the stationary panel, date kept as a column."""
    panel = materialize(monthly_panel(spark, base, settings))
    verdicts, kept = stationarity_screen(panel, settings)
    overwrite_table(kept.select("producto", "periodo", "unidades"), SILVER_STATIONARY)
    return verdicts.select("producto", "estacionaria", "adf_stat", "p_value",
                           "crit_1", "crit_5", "crit_10")


def drop_nonstationary(spark: SparkSession, base: str,
                       settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The monthly panel without the series labelled exactly 'No'."""
    return stationary_panel(spark, base, settings).select("producto", "periodo", "unidades")


def split_train_test(spark: SparkSession, base: str,
                     settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stationary panel rows tagged train or test at the cutoff."""
    return series.split_train_test(stationary_panel(spark, base, settings), settings.cutoff)


def slice_series(spark: SparkSession, base: str, n: int | None = None,
                 settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The last ``n`` months of each stationary series (the holdout length by default)."""
    return series.slice_series(stationary_panel(spark, base, settings),
                               n or settings.horizon, from_end=True)


def future_calendar(spark: SparkSession, base: str,
                    settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Month ends to forecast after each product's last training month."""
    return series.future_calendar(stationary_panel(spark, base, settings),
                                  settings.cutoff, settings.horizon)


def sales_panel_wide(spark: SparkSession, base: str,
                     settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Silver units as one row per entry time and one column per product, empty as 0."""
    silver = materialize(silver_rows(spark, base, settings))
    return series.pivot_wide(silver, ["fecha_venta"], "producto", "unidades", fill=0.0)


def publish_actuals_and_forecasts(panel: DataFrame, forecasts: DataFrame,
                                  settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Long reporting rows: every actual month as ORIGINAL and the chosen
    model's holdout forecasts under the model's name.

    Holdout months appear under both origins and are never summed.
    """
    actual = (panel.where(in_whole_days("periodo", settings.window_start, settings.window_end))
              .select(F.col("periodo").cast("timestamp_ntz").alias("fecha"),
                      F.lit("ORIGINAL").alias("origen"), "producto",
                      F.col("unidades").alias("cantidad")))
    chosen = (forecasts.where(F.col("modelo") == settings.published_model)
              .select(F.col("periodo").cast("timestamp_ntz").alias("fecha"),
                      F.col("modelo").alias("origen"), "producto",
                      F.col("yhat").alias("cantidad")))
    return actual.unionByName(chosen)


def score_forecasts(panel: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Both models' holdout scores side by side, one row per product."""
    pairs = scoring.align_actuals(forecasts, panel)
    return scoring.compare_models(scoring.score_pairs(pairs))


def publish_metrics(compared: DataFrame, table: str = GOLD_METRICS) -> DataFrame:
    return overwrite_table(compared, table)


def publish_demand_table(published: DataFrame, table: str = GOLD_PUBLISHED) -> DataFrame:
    return overwrite_table(published, table)


def save_forecasts(forecasts: DataFrame) -> DataFrame:
    return overwrite_table(forecasts, GOLD_FORECASTS)


def training_panel(spark: SparkSession, base: str,
                   settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Training months of the stationary panel."""
    return series.training_rows(stationary_panel(spark, base, settings), settings.cutoff)


def model_forecasts(panel: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS,
                    models: tuple[str, ...] = (forecasting.ARIMA_LABEL, forecasting.ADDITIVE_LABEL),
                    intercept: bool = False) -> DataFrame:
    """Both models fitted on the training months of ``panel``, checkpointed
    so that the fits run once however often the forecasts are read."""
    train = series.training_rows(panel, settings.cutoff)
    return materialize(forecasting.forecast_models(
        train, settings.horizon, models, settings.extra_seasonalities, intercept=intercept))


def build_forecasts(spark: SparkSession, base: str,
                    settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit ARIMA and the additive model per product and save both models'
    holdout forecasts, stacked by model."""
    forecasts = model_forecasts(stationary_panel(spark, base, settings), settings)
    return save_forecasts(forecasts)


def select_arima_order(spark: SparkSession, base: str,
                       settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stepwise-selected ARIMA order of every stationary series."""
    return forecasting.arima_orders(training_panel(spark, base, settings))


def forecast_arima(spark: SparkSession, base: str,
                   settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """ARIMA holdout forecasts, refitted without a trend term."""
    return forecasting.forecast_models(training_panel(spark, base, settings), settings.horizon,
                                       (forecasting.ARIMA_LABEL,))


def forecast_additive(spark: SparkSession, base: str,
                      settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Additive trend-and-seasonality holdout forecasts, clipped at zero."""
    return forecasting.forecast_models(training_panel(spark, base, settings), settings.horizon,
                                       (forecasting.ADDITIVE_LABEL,),
                                       settings.extra_seasonalities)


def widen_forecasts(spark: SparkSession, base: str,
                    settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Model forecasts as one row per month and model, one column per product."""
    forecasts = model_forecasts(stationary_panel(spark, base, settings), settings)
    return forecasting.widen_forecasts(forecasts)


def holdout_model_scores(spark: SparkSession, base: str,
                         settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Holdout MAE, RMSE, MAPE and R2 of both fitted models, side by side,
    published as the metrics table."""
    panel = stationary_panel(spark, base, settings)
    forecasts = forecasting.as_forecast_table(model_forecasts(panel, settings))
    return publish_metrics(score_forecasts(panel, forecasts))


def publish_model_demand(spark: SparkSession, base: str,
                         settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The reporting table of actuals and the published model's fitted forecasts."""
    panel = stationary_panel(spark, base, settings)
    forecasts = forecasting.as_forecast_table(model_forecasts(
        panel, settings, models=(settings.published_model,)))
    return publish_demand_table(publish_actuals_and_forecasts(panel, forecasts, settings))


def upcoming_demand(panel: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Forecasts of the months after the data end, saved as a table.

    Each series is forecast by the model with the smaller holdout error, fitted
    anew to all its months. Where that fit fails, the last known month stands
    for the months to come; a series of zeros stays at zero.
    """
    scores = score_forecasts(panel, forecasting.as_forecast_table(model_forecasts(panel, settings)))
    default = F.lit(forecasting.ADDITIVE_LABEL)
    chosen = materialize(panel.join(scoring.choose_best_model(scores).select("producto", "modelo"), "producto", "left")
                         .withColumn("modelo", F.coalesce("modelo", default)))
    fitted = [forecasting.forecast_models(chosen.where(F.col("modelo") == model), settings.horizon, (model,),
                                          settings.extra_seasonalities)
              for model in (forecasting.ARIMA_LABEL, forecasting.ADDITIVE_LABEL)]
    known = chosen.groupBy("producto").agg(F.max_by("unidades", "periodo").alias("last"),
                                           F.max(F.abs("unidades")).alias("largest"))
    usable = F.when(F.abs("yhat") < float("inf"), F.col("yhat")).otherwise(F.coalesce("last", F.lit(0.0)))
    amount = F.when(F.col("largest") > 0, usable).otherwise(0.0)
    rows = fitted[0].unionByName(fitted[1]).join(known, "producto").select(
        "producto", "periodo", "modelo",
        F.when((F.col("modelo") == default) & (amount < 0), 0.0).otherwise(amount).alias("cantidad"))
    return overwrite_table(rows, GOLD_UPCOMING)


def forecast_next_months(spark: SparkSession, base: str,
                         settings: PipelineSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Demand still to come of every stationary product."""
    return upcoming_demand(stationary_panel(spark, base, settings), settings)
