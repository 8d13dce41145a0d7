"""Unit-root screen: closed forms, brute force, error rows and rates."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlake.operators import stationarity


def brute_force_adf(y):
    """Independent ADF: normal equations, AIC lag choice on the common sample."""
    n = len(y)
    kmax = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    dy = [y[t] - y[t - 1] for t in range(1, n)]

    def design(k, start):
        rows, target = [], []
        for t in range(start, n):
            rows.append([y[t - 1]] + [dy[t - 1 - j] for j in range(1, k + 1)] + [1.0])
            target.append(dy[t - 1])
        return np.array(rows), np.array(target)

    best = None
    for k in range(kmax + 1):
        x, z = design(k, kmax + 1)
        beta = np.linalg.inv(x.T @ x) @ (x.T @ z)
        ssr = float(np.sum((z - x @ beta) ** 2))
        m = len(z)
        aic = m * math.log(ssr / m) + 2 * (k + 2)
        if best is None or aic < best[0]:
            best = (aic, k)
    k = best[1]
    x, z = design(k, k + 1)
    inv = np.linalg.inv(x.T @ x)
    beta = inv @ (x.T @ z)
    s2 = float(np.sum((z - x @ beta) ** 2)) / (len(z) - x.shape[1])
    return k, len(z), beta[0] / math.sqrt(s2 * inv[0, 0])


def _panel(spark, series_map):
    rows = []
    for name, ys in series_map.items():
        for i, v in enumerate(ys):
            rows.append((name, dt.date(2016 + i // 12, i % 12 + 1, 1), float(v)))
    df = spark.createDataFrame(rows, "producto string, d date, unidades double")
    return df.select("producto", F.last_day("d").alias("periodo"), "unidades")


def test_matches_brute_force():
    rng = np.random.default_rng(3)
    for i in range(15):
        y = np.cumsum(rng.normal(size=102)) if i % 2 else rng.normal(size=102) * 5 + 20
        got = stationarity.adf_test(y)
        k, nobs, tau = brute_force_adf(list(y))
        assert (got["lag"], got["n_obs"]) == (k, nobs)
        assert got["adf_stat"] == pytest.approx(tau, rel=1e-8)


def test_p_value_and_critical_values():
    assert stationarity.mackinnon_p(-20) == 0.0 and stationarity.mackinnon_p(3) == 1.0
    left = stationarity.mackinnon_p(-1.61 - 1e-9)
    right = stationarity.mackinnon_p(-1.61 + 1e-9)
    assert abs(left - right) < 0.01
    assert stationarity.mackinnon_crit(stationarity.CRIT_5, 100) == pytest.approx(
        -2.86154 - 2.8903 / 100 - 4.234 / 1e4 - 40.040 / 1e6)


def test_constant_short_and_normal_series_in_one_job(spark):
    rng = np.random.default_rng(5)
    panel = _panel(spark, {"const": [4.0] * 102, "zeros": [0.0] * 102, "short": [1.0, 5.0, 2.0],
                           "noise": list(rng.normal(size=102))})
    out = {r["producto"]: r for r in stationarity.label_stationarity(
        stationarity.adf_by_series(panel)).collect()}
    assert out["const"]["estado"] == "constante" and out["zeros"]["estado"] == "constante"
    assert out["const"]["estacionaria"] == "Error: La serie temporal es constante"
    assert out["short"]["estado"] == "error" and out["short"]["estacionaria"].startswith("Error: ")
    assert out["short"]["adf_stat"] is None
    assert out["noise"]["estacionaria"] == "Si"


def test_rates_on_seeded_series(spark):
    rng = np.random.default_rng(11)
    data = {f"rw{i}": np.cumsum(rng.normal(size=102)) for i in range(60)}
    data.update({f"wn{i}": 100 + rng.normal(size=102) for i in range(60)})
    out = stationarity.label_stationarity(stationarity.adf_by_series(_panel(spark, data))).collect()
    rw_no = np.mean([r["estacionaria"] == "No" for r in out if r["producto"].startswith("rw")])
    wn_si = np.mean([r["estacionaria"] == "Si" for r in out if r["producto"].startswith("wn")])
    assert rw_no >= 0.85 and wn_si >= 0.95


def test_invariant_to_row_order_and_partitions(spark):
    rng = np.random.default_rng(2)
    panel = _panel(spark, {f"s{i}": np.cumsum(rng.normal(size=60)) for i in range(10)})
    a = sorted(stationarity.adf_by_series(panel).collect())
    b = sorted(stationarity.adf_by_series(panel.orderBy(F.rand(1)).repartition(7)).collect())
    assert a == b


def test_drop_nonstationary_keeps_errors_and_unlabelled(spark):
    panel = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("C", 3.0), ("D", 4.0)],
                                  "producto string, unidades double")
    verdicts = spark.createDataFrame([("A", "No"), ("B", "Si"), ("C", "Error: x")],
                                     "producto string, estacionaria string")
    kept = sorted(r[0] for r in stationarity.drop_nonstationary(panel, verdicts).collect())
    assert kept == ["B", "C", "D"]
