"""End-to-end jobs whose output has no SQL statement, checked for shape and
against brute force over their own inputs."""

import datetime as dt
import math

import pytest

from demandlake.plans import gold, gold_sql, silver_sql
from tests.conftest import data_dir
from tests.helpers import duckdb_rows

HOLDOUT = [dt.date(2022 + (9 + h) // 12, (9 + h) % 12 + 1, 1) for h in range(1, 21)]


def _month_end(d: dt.date) -> dt.date:
    nxt = dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def forecasts(spark, base):
    return [r.asDict() for r in gold.build_forecasts(spark, base).collect()]


def test_sales_panel_wide_matches_silver_cells(spark, base):
    wide = gold.sales_panel_wide(spark, base)
    cells = {}
    for t, p, u in duckdb_rows(base, silver_sql.BUILD_SILVER_SQL):
        cells[(t, p)] = u
    products = sorted({p for _, p in cells})
    assert wide.columns == ["fecha_venta"] + products
    rows = wide.collect()
    assert len(rows) == len({t for t, _ in cells})
    for r in rows:
        for p in products:
            assert r[p] == pytest.approx(cells.get((r["fecha_venta"], p), 0.0), abs=1e-9)


def test_forecasts_cover_every_screened_product_and_holdout_month(spark, base, forecasts):
    kept = {r["producto"] for r in gold.stationary_panel(spark, base).select("producto").distinct()
            .collect()}
    assert {(f["producto"], f["modelo"]) for f in forecasts} == {
        (p, m) for p in kept for m in ("SARIMA", "PROPHET")}
    months = sorted(_month_end(d) for d in HOLDOUT)
    by_key = {}
    for f in forecasts:
        by_key.setdefault((f["producto"], f["modelo"]), []).append(f)
    for rows in by_key.values():
        rows.sort(key=lambda f: f["paso"])
        assert [f["paso"] for f in rows] == list(range(1, 21))
        assert [f["periodo"] for f in rows] == months
    for f in forecasts:
        if f["modelo"] == "PROPHET" and f["yhat"] is not None:
            assert f["yhat"] >= 0.0
            assert f["yhat"] == max(f["yhat_raw"], 0.0)
        if f["modelo"] == "SARIMA":
            assert f["yhat"] == f["yhat_raw"] or (f["yhat"] is None and f["yhat_raw"] is None)


def test_widen_forecasts_holds_the_long_values(spark, base, forecasts):
    wide = gold.widen_forecasts(spark, base).collect()
    long = {(f["periodo"], f["modelo"], f["producto"]): f["yhat"] for f in forecasts}
    assert len(wide) == len({(k[0], k[1]) for k in long})
    for r in wide:
        for p in r.asDict():
            if p in ("periodo", "modelo"):
                continue
            want = long.get((r["periodo"], r["modelo"], p))
            assert (r[p] is None and want is None) or r[p] == pytest.approx(want, abs=1e-9)


def test_holdout_scores_match_brute_force(spark, base, forecasts):
    actual = {(p, m): u for p, m, u in duckdb_rows(base, gold_sql.BUILD_MONTHLY_PANEL_SQL)}
    got = {r["producto"]: r for r in gold.holdout_model_scores(spark, base).collect()}
    assert set(got) == {f["producto"] for f in forecasts}
    for prefix, model in (("sar", "SARIMA"), ("pro", "PROPHET")):
        for product, row in got.items():
            pairs = [(actual[(product, f["periodo"])], f["yhat"]) for f in forecasts
                     if f["producto"] == product and f["modelo"] == model
                     and f["yhat"] is not None and (product, f["periodo"]) in actual]
            if not pairs:
                continue
            mae = sum(abs(y - yh) for y, yh in pairs) / len(pairs)
            rmse = math.sqrt(sum((y - yh) ** 2 for y, yh in pairs) / len(pairs))
            assert row[f"{prefix}_mae"] == pytest.approx(mae, rel=1e-9, abs=1e-9)
            assert row[f"{prefix}_rmse"] == pytest.approx(rmse, rel=1e-9, abs=1e-9)


def test_published_demand_has_actuals_and_the_published_model(spark, base):
    rows = gold.publish_model_demand(spark, base).collect()
    panel = gold.stationary_panel(spark, base).collect()
    actual = [r for r in rows if r["origen"] == "ORIGINAL"]
    model = [r for r in rows if r["origen"] == "PROPHET"]
    assert len(actual) + len(model) == len(rows)
    assert len(actual) == len(panel)
    assert len(model) == 20 * len({r["producto"] for r in panel})
    assert all(r["cantidad"] is None or r["cantidad"] >= 0 for r in model)
