"""Saved layers, and backtests against plain Python."""

import datetime as dt
import math
import random

import pytest

from demandlake.operators import backtest
from demandlake.plans import gold, layers, silver
from tests.conftest import data_dir
from tests.fixtures import golden_declarations, golden_dictionary


def last_known(panel):
    """A simple forecast for the published rows: the first value of each series in every month."""
    return panel.selectExpr("producto", "'PROPHET' AS modelo", "periodo", "first(unidades) OVER (PARTITION BY producto ORDER BY periodo) AS yhat")


def test_layers_equal_their_jobs_and_are_replaced(spark):
    base = data_dir("sf0.001")
    first = layers.reconcile_layers(spark, base, last_known, "capas_prueba").collect()
    assert [r.capa for r in first] == list(layers.LAYERS)
    assert first == layers.reconcile_layers(spark, base, last_known, "capas_prueba").collect()
    for layer, rows in (("silver", silver.silver_rows(spark, base)), ("mensual", gold.monthly_panel(spark, base)),
                        ("estacionaria", gold.drop_nonstationary(spark, base))):
        assert sorted(spark.table(f"capas_prueba.{layer}").select(rows.columns).collect()) == sorted(rows.collect())
    assert first[2].unidades == first[3].unidades


def test_a_failed_refresh_leaves_the_old_tables(spark):
    lines, entries = golden_declarations(spark), golden_dictionary(spark)
    layers.refresh_layers(lines, entries, "capas_rotas", last_known)
    before = layers.layer_totals(spark, "capas_rotas").collect()

    def fails(panel):
        raise RuntimeError("no forecast")

    with pytest.raises(RuntimeError):
        layers.refresh_layers(lines.limit(3), entries, "capas_rotas", fails)
    assert layers.layer_totals(spark, "capas_rotas").collect() == before
    layers.refresh_layers(lines.limit(0), entries, "capas_rotas", last_known)
    assert [r.filas for r in layers.layer_totals(spark, "capas_rotas").collect()] == [0] * 4


def test_a_date_range_reads_only_its_months(spark):
    layers.refresh_layers(golden_declarations(spark), golden_dictionary(spark), "capas_mes", last_known)
    rows = layers.silver_between(spark, "capas_mes", dt.date(2016, 1, 6), dt.date(2016, 3, 31))
    assert sorted(r.fecha_venta.date() for r in rows.collect()) == [dt.date(2016, 1, 20), dt.date(2016, 3, 31)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(mes_venta" in plan


def test_backtest_matches_plain_python(spark):
    rng = random.Random(2)
    series = {f"p{k}": [float(rng.randrange(-5, 90)) / 7 for _ in range(50)] for k in range(3)} | {"flat": [0.1] * 50}
    months = [dt.date(2016 + m // 12, m % 12 + 1, 28) for m in range(50)]
    panel = spark.createDataFrame([(p, m, y) for p, ys in series.items() for m, y in zip(months, ys)],
                                  "producto string, periodo date, unidades double").repartition(4)
    got = {(r.producto, r.metodo, r.paso): (r.n_origenes, r.mae, r.rmse) for r in backtest.rolling_backtest(panel).collect()}
    assert len(got) == 4 * 3 * 20
    for (product, method, step), (n, mae, rmse) in got.items():
        y, errors = series[product], []
        for origin in range(24, 31):
            known = y[:origin]
            guess = {"ULTIMO": known[-1], "MEDIA": sum(known) / origin, "ESTACIONAL": known[-12:][(step - 1) % 12]}[method]
            errors.append(y[origin + step - 1] - guess)
        assert n == len(errors)
        assert mae == pytest.approx(sum(map(abs, errors)) / n, abs=1e-12)
        assert rmse == pytest.approx(math.sqrt(sum(e * e for e in errors) / n), abs=1e-12)
        assert product != "flat" or mae == rmse == 0
    assert backtest.rolling_backtest(panel.where("periodo < '2019-06-01'")).count() == 0
