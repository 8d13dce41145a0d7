"""Saved tables can be overwritten by an application that doesn't know them yet."""

from demandlake.sources.tables import overwrite_table, recreate_table


def test_overwrite_without_catalog_entry(spark):
    overwrite_table(spark.range(5), "gold.kept")
    spark.sql("DROP TABLE gold.kept")  # the files stay, as they do for a new application
    assert overwrite_table(spark.range(3), "gold.kept").count() == 3
    assert recreate_table(spark.range(2).selectExpr("cast(id as string) name"), "gold.kept").columns == ["name"]
