"""Cleaning rules on the golden table: filters, join, flags, panel."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandlake.operators import cleaning, profiling, series
from tests.fixtures import golden_declarations, golden_dictionary


@pytest.fixture()
def decl(spark):
    return golden_declarations(spark)


def test_duplicates_counted_and_dropped(decl):
    assert profiling.count_duplicates(decl).first()["duplicados"] == 1
    kept = profiling.drop_all_duplicates(decl)
    assert kept.count() == 9
    assert profiling.count_duplicates(kept).first()["duplicados"] == 0


def test_filter_counts_along_the_chain(spark, decl):
    sender = cleaning.filter_sender(decl)
    assert sender.count() == 10
    vendor = cleaning.vendor_lines(decl)
    assert vendor.count() == 8
    joined = cleaning.join_dictionary(vendor.select(*cleaning.LINE_COLUMNS), golden_dictionary(spark))
    assert joined.count() == 8
    kept = cleaning.exclude_flagged(joined)
    assert kept.count() == 7
    unmapped = cleaning.audit_unmapped(kept).collect()
    assert [r["modelo_mercaderia"] for r in unmapped] == ["unknown"]
    check = cleaning.flag_check(kept).first()
    assert check["n_flagged"] == 0 and check["n_rows"] == 7


def test_sender_ignores_case_brand_respects_it(spark):
    df = spark.createDataFrame([("a tp-link b", "TP-LINK "), ("ATPLINKS", "tp-link"), (None, "TPLINK")],
                               "remitente string, marca_comercial string")
    assert cleaning.filter_sender(df).count() == 2
    assert cleaning.vendor_lines(df).count() == 1


def test_keywords_are_literal_text(spark):
    df = spark.createDataFrame([("TP.LINK",), ("TP LINK",)], "remitente string")
    rules = cleaning.DEFAULT_SETTINGS.__class__(sender_keywords=("TP.LINK",))
    assert [r[0] for r in cleaning.filter_sender(df, rules).collect()] == ["TP.LINK"]


def test_null_key_joins_null_key_and_fan_out(spark):
    lines = spark.createDataFrame([("a", 1, None, None, 1.0), ("b", 2, "x", None, 2.0)],
                                  "refrendo string, nume_serie bigint, modelo_mercaderia string, "
                                  "fech_ingreso timestamp_ntz, unidades double")
    d = spark.createDataFrame([(None, "NULO", None), ("X", "EQUIS", None), ("x", "EQUIS2", None)],
                              "modelo_ant string, modelo_nue string, borrar string")
    out = cleaning.join_dictionary(lines, d).select("refrendo", "modelo_nue").collect()
    assert sorted((r[0], r[1]) for r in out) == [("a", "NULO"), ("b", "EQUIS"), ("b", "EQUIS2")]


def test_flags_only_exact_si_removed(spark):
    df = spark.createDataFrame([("SI",), ("si",), ("NO",), (None,), ("",), (" SI",)], "borrar string")
    kept = [r[0] for r in cleaning.exclude_flagged(df).collect()]
    assert "SI" not in kept and len(kept) == 5
    check = cleaning.flag_check(cleaning.exclude_flagged(df)).first()
    assert check["n_other_case"] == 2


def _panel(spark, extra=()):
    decl = golden_declarations(spark)
    silver = cleaning.sum_by_day(cleaning.silver_lines(decl, golden_dictionary(spark, extra)))
    panel = series.monthly_panel(silver, dt.date(2016, 1, 1), dt.date(2024, 6, 30))
    return {(r["producto"], r["periodo"]): r["unidades"] for r in panel.collect()}


def test_monthly_panel_golden(spark):
    got = _panel(spark)
    jan, feb, mar = dt.date(2016, 1, 31), dt.date(2016, 2, 29), dt.date(2016, 3, 31)
    want = {("ARCHER_C50", jan): 25.0, ("ARCHER_C50", feb): 0.0, ("ARCHER_C50", mar): 0.0,
            ("ARCHER_C64", jan): 0.0, ("ARCHER_C64", feb): 0.0, ("ARCHER_C64", mar): 0.0,
            ("TL-WR840N", jan): 0.0, ("TL-WR840N", feb): 0.0, ("TL-WR840N", mar): 7.0}
    assert got == want


def test_dictionary_fan_out_multiplies_units(spark):
    got = _panel(spark, extra=[("wr840n", "TL-WR840N", "NO")])
    assert got[("TL-WR840N", dt.date(2016, 3, 31))] == 14.0


def test_collisions_detected(spark):
    std = spark.createDataFrame([("A B", "A_B"), ("A_B", "A_B"), ("a b", "A_B"), ("C", "C")],
                                "modelo_nue string, producto string")
    rows = cleaning.name_collisions(std).collect()
    assert [(r["producto"], r["n_nombres"]) for r in rows] == [("A_B", 2)]


def test_product_id_idempotent_and_case_free(spark):
    from demandlake.functions.text import product_id
    df = spark.createDataFrame([("Deco {X} (EU);a=b\tc\nd,e",)], "n string")
    once = df.select(product_id("n").alias("p"))
    twice = once.select(product_id("p").alias("p"))
    assert once.first()["p"] == twice.first()["p"] == "DECO_X_EU_A_BCD_E"
    lower = df.select(product_id(F.lower("n")).alias("p")).first()["p"]
    assert lower == once.first()["p"]
