"""Per-series model fits as grouped Spark jobs.

The training panel is hash-partitioned by product with an explicit partition
count, so adaptive execution cannot coalesce the tiny input into one task and
fit every series serially; each task then fits its series in pandas/NumPy.
One series is bounded by the calendar length, so no group grows with the
number of declaration lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from demandlake.operators import additive, arima
from demandlake.operators.series import pivot_wide
from demandlake.shipping import ship_package

FORECAST_SCHEMA = ("producto string, modelo string, paso int, periodo date, yhat double, "
                   "yhat_raw double, estado string")
ORDER_SCHEMA = ("producto string, p int, d int, q int, intercept boolean, aic double, "
                "n_obs int, modelos_probados int")

ARIMA_LABEL = "SARIMA"
ADDITIVE_LABEL = "PROPHET"


def _future_month_ends(last: pd.Timestamp, horizon: int) -> np.ndarray:
    start = (last + pd.offsets.MonthEnd(1)).normalize()
    return pd.date_range(start, periods=horizon, freq="ME").values.astype("datetime64[D]")


def _series(pdf: pd.DataFrame) -> tuple[str, np.ndarray, np.ndarray]:
    pdf = pdf.sort_values("periodo")
    dates = pd.to_datetime(pdf["periodo"]).values.astype("datetime64[D]")
    y = pdf["unidades"].astype("float64").fillna(0.0).to_numpy()
    return pdf["producto"].iloc[0], dates, y


def _arima_rows(product: str, dates: np.ndarray, y: np.ndarray, horizon: int,
                intercept: bool) -> list[dict]:
    future = _future_month_ends(pd.Timestamp(dates[-1]), horizon)
    order = arima.stepwise_order(y)
    fc, status = arima.forecast_and_status(y, order["p"], order["d"], order["q"], intercept, horizon)
    vals = fc if fc is not None else [None] * horizon
    return [{"producto": product, "modelo": ARIMA_LABEL, "paso": i + 1, "periodo": future[i],
             "yhat": None if v is None else float(v), "yhat_raw": None if v is None else float(v),
             "estado": status} for i, v in enumerate(vals)]


def _additive_rows(product: str, dates: np.ndarray, y: np.ndarray, horizon: int,
                   seasonalities: tuple[tuple[float, int], ...], clip: bool) -> list[dict]:
    future = _future_month_ends(pd.Timestamp(dates[-1]), horizon)
    try:
        model = additive.AdditiveFit(dates, y, seasonalities)
        raw, status = model.predict(future), "ok" if model.settled else "sin converger"
    except (np.linalg.LinAlgError, ValueError, FloatingPointError):
        raw, status = [None] * horizon, "error"
    rows = []
    for i, v in enumerate(raw):
        val = None if v is None else float(v)
        shown = None if val is None else (max(val, 0.0) if clip else val)
        rows.append({"producto": product, "modelo": ADDITIVE_LABEL, "paso": i + 1,
                     "periodo": future[i], "yhat": shown, "yhat_raw": val, "estado": status})
    return rows


def _frame(rows: list[dict]) -> pd.DataFrame:
    cols = ["producto", "modelo", "paso", "periodo", "yhat", "yhat_raw", "estado"]
    out = pd.DataFrame(rows, columns=cols)
    out["periodo"] = pd.to_datetime(out["periodo"]).dt.date
    return out.astype({"paso": "int32", "yhat": "float64", "yhat_raw": "float64"})


def _by_product(train: DataFrame, n_partitions: int | None) -> DataFrame:
    spark = train.sparkSession
    ship_package(spark)
    n = n_partitions or max(spark.sparkContext.defaultParallelism * 2, 1)
    return train.select("producto", "periodo", "unidades").repartition(n, "producto")


def forecast_models(train: DataFrame, horizon: int, models: tuple[str, ...] = (ARIMA_LABEL, ADDITIVE_LABEL),
                    seasonalities: tuple[tuple[float, int], ...] = ((30.5, 5),),
                    intercept: bool = False, clip_additive: bool = True,
                    n_partitions: int | None = None) -> DataFrame:
    """Forecasts of every series for ``horizon`` month ends after its last
    training month, one row per product, model and step.

    ARIMA follows the stepwise order search and is refitted without a trend
    term unless ``intercept``; the additive model is clipped at zero unless
    ``clip_additive`` is false (``yhat_raw`` keeps the unclipped value).
    A failed fit gives null forecasts and ``estado = 'error'``; a fit that was
    still changing when its search ended is marked ``sin converger``.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        product, dates, y = _series(pdf)
        rows: list[dict] = []
        if ARIMA_LABEL in models:
            rows += _arima_rows(product, dates, y, horizon, intercept)
        if ADDITIVE_LABEL in models:
            rows += _additive_rows(product, dates, y, horizon, seasonalities, clip_additive)
        return _frame(rows)

    return _by_product(train, n_partitions).groupBy("producto").applyInPandas(fit, FORECAST_SCHEMA)


def arima_orders(train: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """The stepwise-selected non-seasonal ARIMA order of every series."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        product, _, y = _series(pdf)
        o = arima.stepwise_order(y)
        return pd.DataFrame([{
            "producto": product, "p": o["p"], "d": o["d"], "q": o["q"],
            "intercept": bool(o["const"]),
            "aic": None if o["aic"] is None or not np.isfinite(o["aic"]) else float(o["aic"]),
            "n_obs": len(y), "modelos_probados": o["fits"]}]).astype(
            {"p": "int32", "d": "int32", "q": "int32", "n_obs": "int32",
             "modelos_probados": "int32", "aic": "float64"})

    return _by_product(train, n_partitions).groupBy("producto").applyInPandas(fit, ORDER_SCHEMA)


def as_forecast_table(forecasts: DataFrame) -> DataFrame:
    """Long forecast rows as scored and published: product, model, month, value."""
    return forecasts.select("producto", "modelo", "periodo", "yhat")


def widen_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per month and model, one column per product."""
    return pivot_wide(forecasts.select("periodo", "modelo", "producto", "yhat"),
                      ["periodo", "modelo"], "producto", "yhat")
