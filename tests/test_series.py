"""Calendars, splits, slices and wide/long reshaping."""

import datetime as dt

from pyspark.sql import functions as F

from demandlake.operators import series


def _panel(spark):
    rows = []
    for p, months in (("A", 26), ("B", 24)):
        for i in range(months):
            d = dt.date(2021 + (i // 12), i % 12 + 1, 1)
            rows.append((p, d, float(i)))
    df = spark.createDataFrame(rows, "producto string, d date, unidades double")
    return df.select("producto", F.last_day("d").alias("periodo"), "unidades")


def test_future_calendar_stays_on_month_ends(spark):
    out = series.future_calendar(_panel(spark), dt.date(2022, 10, 31), 20).where("producto = 'A'")
    got = [r["periodo"] for r in out.orderBy("paso").collect()]
    assert got[0] == dt.date(2022, 11, 30) and got[3] == dt.date(2023, 2, 28)
    assert got[15] == dt.date(2024, 2, 29) and len(got) == 20


def test_split_laws(spark):
    panel = _panel(spark)
    split = series.split_train_test(panel, dt.date(2022, 10, 31))
    assert split.count() == panel.count()
    bad = split.groupBy("producto").agg(
        F.max(F.when(F.col("conjunto") == "train", F.col("periodo"))).alias("t"),
        F.min(F.when(F.col("conjunto") == "test", F.col("periodo"))).alias("h")).where("t >= h")
    assert bad.count() == 0


def test_slice_takes_latest_months(spark):
    got = series.slice_series(_panel(spark), 20).groupBy("producto").agg(
        F.count(F.lit(1)).alias("n"), F.min("periodo").alias("first")).collect()
    got = {r["producto"]: (r["n"], r["first"]) for r in got}
    assert got["A"] == (20, dt.date(2021, 7, 31)) and got["B"] == (20, dt.date(2021, 5, 31))


def test_panel_zero_fills_and_keeps_products_outside_window(spark):
    silver = spark.createDataFrame(
        [(dt.datetime(2016, 1, 31, 23, 59), "A", 2.0), (dt.datetime(2016, 3, 1), "A", 1.0),
         (dt.datetime(2015, 5, 1), "B", 4.0), (dt.datetime(2024, 6, 30, 23, 0), "A", 1.0),
         (dt.datetime(2024, 7, 1), "A", 9.0)],
        "fecha_venta timestamp_ntz, producto string, unidades double")
    panel = series.monthly_panel(silver, dt.date(2016, 1, 1), dt.date(2024, 6, 30))
    got = {(r["producto"], r["periodo"]): r["unidades"] for r in panel.collect()}
    assert len(got) == 2 * 102
    assert got[("A", dt.date(2016, 1, 31))] == 2.0 and got[("A", dt.date(2016, 2, 29))] == 0.0
    assert got[("A", dt.date(2024, 6, 30))] == 1.0 and all(
        v == 0.0 for (p, _), v in got.items() if p == "B")


def test_panel_empty_when_nothing_kept(spark):
    silver = spark.createDataFrame([(dt.datetime(2010, 1, 1), "A", 2.0)],
                                   "fecha_venta timestamp_ntz, producto string, unidades double")
    assert series.monthly_panel(silver, dt.date(2016, 1, 1), dt.date(2024, 6, 30)).count() == 0


def test_pivot_unpivot_keeps_null_cells(spark):
    long = spark.createDataFrame([(1, "x", 1.0), (1, "y", None), (2, "x", 3.0)],
                                 "k int, producto string, v double")
    wide = series.pivot_wide(long, ["k"], "producto", "v")
    back = series.unpivot_wide(wide, ["k"], "producto", "v")
    got = sorted((r["k"], r["producto"], r["v"]) for r in back.collect())
    assert got == [(1, "x", 1.0), (1, "y", None), (2, "x", 3.0), (2, "y", None)]


def test_wide_columns_with_dots_come_back(spark):
    long = spark.createDataFrame([(1, "X_V1.0", 2.0), (2, "Y`z", 3.0)], "mes int, producto string, unidades double")
    wide = series.pivot_wide(long, ["mes"], "producto", "unidades", fill=0.0)
    back = series.unpivot_wide(wide, ["mes"], "producto", "unidades").where("unidades > 0")
    assert sorted(back.collect()) == sorted(long.collect())
