"""Extracts read back to exactly the rows written."""

import datetime as dt
import tempfile

from demandlake.sources import extract

SCHEMA = "fecha timestamp_ntz, origen string, producto string, cantidad double"


def test_extract_round_trip_with_commas_and_quotes(spark):
    rows = [(dt.datetime(2023, 1, 31), "ORIGINAL", 'A, "B"', 1.5),
            (dt.datetime(2023, 2, 28), "PROPHET", "C\nD", None),
            (dt.datetime(2024, 2, 29), "ORIGINAL", "E", 0.0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    path = extract.new_extract_path(tempfile.mkdtemp(prefix="extract-"), "demand")
    extract.export_extract(df, path)
    back = extract.read_extract(spark, path, SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(spark.createDataFrame(rows, SCHEMA).collect(), key=repr)
    with_header = spark.read.text(path).where("value LIKE 'fecha,%'").count()
    assert with_header >= 1


def test_outer_blanks_survive(spark):
    path = extract.export_extract(spark.createDataFrame([(" a ",)], "x string"),
                                  extract.new_extract_path(tempfile.mkdtemp(prefix="extract-"), "blanks"))
    assert extract.read_extract(spark, path, "x string").first()[0] == " a "
