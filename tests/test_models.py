"""ARIMA and additive models: closed forms, parameter recovery, grouped job."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandlake.operators import additive, arima, forecasting
from demandlake.plans import gold


def test_random_walk_order_forecasts_last_value():
    y = np.cumsum(np.random.default_rng(1).normal(size=82))
    assert np.allclose(arima.forecast(y, 0, 1, 0, False, 5), y[-1])


def test_white_noise_order_forecasts_zero_or_mean():
    y = 100 + np.random.default_rng(2).normal(size=82)
    assert np.allclose(arima.forecast(y, 0, 0, 0, False, 3), 0.0)
    assert np.allclose(arima.forecast(y, 0, 0, 0, True, 3), y.mean(), rtol=1e-6)


def test_ar1_recovery_and_decay():
    rng = np.random.default_rng(4)
    phis = []
    for _ in range(40):
        e = rng.normal(size=120)
        y = np.zeros(120)
        for t in range(1, 120):
            y[t] = 0.6 * y[t - 1] + e[t]
        fit = arima.fit_arma(y, 1, 0, False)
        phis.append(fit["phi"][0])
        fc = arima.forecast(y, 1, 0, 0, False, 3)
        assert fc == pytest.approx([y[-1] * fit["phi"][0] ** h for h in (1, 2, 3)], rel=1e-9)
    assert abs(np.mean(phis) - 0.6) < 0.05


def test_constant_series_gets_finite_forecasts():
    order = arima.stepwise_order(np.full(82, 5.0))
    assert (order["p"], order["d"], order["q"]) == (0, 0, 0)
    assert np.all(np.isfinite(arima.forecast(np.full(82, 5.0), 0, 0, 0, False, 4)))
    ds = pd.date_range("2016-01-31", periods=82, freq="ME").values
    assert np.all(np.isfinite(additive.AdditiveFit(ds, np.zeros(82)).predict(ds[-5:])))


def test_order_search_finds_differencing_for_random_walks():
    rng = np.random.default_rng(9)
    ds = [arima.stepwise_order(np.cumsum(rng.normal(size=82)))["d"] for _ in range(20)]
    assert np.mean([d >= 1 for d in ds]) >= 0.8


def test_additive_tracks_line_with_yearly_cycle():
    rng = np.random.default_rng(0)
    ds = pd.date_range("2016-01-31", periods=102, freq="ME").values
    t = np.arange(102)
    y = 50 + 0.5 * t + 10 * np.sin(2 * np.pi * t / 12) + rng.normal(scale=0.5, size=102)
    fc = additive.AdditiveFit(ds[:82], y[:82]).predict(ds[82:])
    assert np.mean(np.abs(fc - y[82:])) < 0.15 * np.mean(np.abs(y[82:] - y[82:].mean())) + 3


def _panel(spark, data):
    rows = [(p, dt.date(2016 + i // 12, i % 12 + 1, 1), float(v)) for p, ys in data.items()
            for i, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "producto string, d date, unidades double")
    return df.select("producto", F.last_day("d").alias("periodo"), "unidades")


def test_grouped_forecasts_clip_only_the_additive_model(spark):
    falling = [100 - 2.0 * i for i in range(62)]
    panel = _panel(spark, {"fall": falling, "flat": [3.0] * 62})
    out = forecasting.forecast_models(panel, 20).collect()
    fall = [r for r in out if r["producto"] == "fall"]
    assert len(fall) == 40 and {r["periodo"] for r in fall} == {
        (pd.Timestamp("2021-02-28") + pd.offsets.MonthEnd(i)).date() for i in range(1, 21)}
    assert all(r["yhat"] >= 0 for r in fall if r["modelo"] == "PROPHET")
    assert any(r["yhat"] < 0 for r in fall if r["modelo"] == "SARIMA")
    assert all(r["estado"] == "ok" for r in out)


def test_grouped_forecasts_independent_of_partitioning(spark):
    rng = np.random.default_rng(8)
    panel = _panel(spark, {f"s{i}": 20 + np.cumsum(rng.normal(size=62)) for i in range(6)})
    a = sorted(forecasting.forecast_models(panel, 20, n_partitions=2).collect())
    b = sorted(forecasting.forecast_models(panel.orderBy(F.rand(3)), 20, n_partitions=5).collect())
    assert a == b


def test_upcoming_months_come_from_the_better_model(spark):
    months = pd.date_range("2016-01-31", "2024-06-30", freq="ME")
    place = np.arange(len(months))
    made = {"waves": 500 + 3 * place + 100 * np.sin(place * np.pi / 6), "zeros": np.zeros(len(months)),
            "walk": 1000 + np.cumsum(np.random.default_rng(3).normal(size=len(months)))}
    panel = pd.DataFrame([(name, m.date(), float(v)) for name, y in made.items() for m, v in zip(months, y)],
                         columns=["producto", "periodo", "unidades"])
    rows = gold.upcoming_demand(spark.createDataFrame(panel, "producto string, periodo date, unidades double")).toPandas()
    assert rows.groupby("producto").size().to_dict() == dict.fromkeys(made, 20)
    assert (rows.periodo.min(), rows.periodo.max()) == (dt.date(2024, 7, 31), dt.date(2026, 2, 28))
    assert np.isfinite(rows.cantidad).all() and (rows[rows.producto == "zeros"].cantidad == 0).all()
    waves = rows[rows.producto == "waves"].sort_values("periodo")
    later = np.arange(len(months), len(months) + 20)
    assert set(waves.modelo) == {"PROPHET"}
    assert np.allclose(waves.cantidad, 500 + 3 * later + 100 * np.sin(later * np.pi / 6), rtol=0.1)
