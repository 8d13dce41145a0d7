"""Batch-by-batch panel maintenance equals a full rebuild; reruns are no-ops."""

import datetime as dt
import os
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from demandlake.operators import cleaning, series
from demandlake.plans import gold, incremental
from demandlake.settings import DEFAULT_SETTINGS
from tests.fixtures import DECL_SCHEMA, golden_dictionary, ts


def _lines(spark):
    rows = [
        ("R1", 1, "TP-LINK CO", "TP-LINK", "archer c50", ts("2016-03-05"), 10.0, 201603),
        ("R2", 1, "TP-LINK CO", "TP-LINK", "wr840n", ts("2016-05-05"), 4.0, 201605),
        # Late line: entered in January, loaded in June.
        ("R3", 1, "TP-LINK CO", "TP-LINK", "archer c50", ts("2016-01-20"), 2.0, 201606),
        ("R4", 1, "TP-LINK CO", "TP-LINK", "c64", ts("2015-01-01"), 1.0, 201606),
        ("R5", 1, "TP-LINK CO", "TP-LINK", "wr840n", ts("2016-05-06"), float("nan"), 201607),
    ]
    return spark.createDataFrame(rows, DECL_SCHEMA)


def _full(spark, decl):
    silver = cleaning.sum_by_day(cleaning.silver_lines(decl, golden_dictionary(spark)))
    return series.monthly_panel(silver, dt.date(2016, 1, 1), dt.date(2024, 6, 30))


def _root():
    return os.path.join(tempfile.mkdtemp(prefix="panel-"), "panel")


def _same(spark, root, decl):
    assert sorted(incremental.current_panel(spark, root).collect()) == sorted(_full(spark, decl).collect())


def test_batches_equal_rebuild_and_rerun_is_noop(spark):
    decl, d, root = _lines(spark), golden_dictionary(spark), _root()
    assert incremental.apply_batches(spark, root, decl, d) == [201603, 201605, 201606, 201607]
    _same(spark, root, decl)
    assert incremental.apply_batches(spark, root, decl, d) == []
    _same(spark, root, decl)


def test_batches_count_in_any_order(spark):
    decl, d, root = _lines(spark), golden_dictionary(spark), _root()
    come = []
    for lote in (201603, 201607, 201605, 201606):
        come.append(lote)
        assert incremental.apply_batches(spark, root, decl.where(F.col("lote") == lote), d) == [lote]
        _same(spark, root, decl.where(F.col("lote").isin(come)))


def test_uncommitted_log_is_ignored_and_redone(spark):
    """A run that died while logging: its batch doesn't count, and the next run does it again."""
    decl, d, root = _lines(spark), golden_dictionary(spark), _root()
    first = decl.where(F.col("lote") == 201603)
    incremental.apply_batches(spark, root, first, d)
    incremental._log(incremental.batch_delta(decl.where(F.col("lote") == 201606), d), root)
    _same(spark, root, first)
    assert 201606 in incremental.apply_batches(spark, root, decl, d)
    _same(spark, root, decl)


def test_panel_follows_settings_dictionary_and_source(spark, tmp_path):
    base, root = str(tmp_path / "base"), _root()
    lines, entries = _lines(spark), golden_dictionary(spark)
    lines.write.parquet(f"{base}/declarations.parquet")
    entries.write.parquet(f"{base}/model_dictionary.parquet")

    def check(settings=DEFAULT_SETTINGS):
        kept = sorted(incremental.upsert_monthly_panel(spark, base, settings, root).collect())
        assert kept == sorted(gold.monthly_panel(spark, base, settings).collect())
        return kept

    first = check()
    assert check() == first
    assert check(replace(DEFAULT_SETTINGS, window_start=dt.date(2016, 4, 1))) != first
    assert check() == first
    entries.where("modelo_ant <> 'WR840N'").write.mode("overwrite").parquet(f"{base}/model_dictionary.parquet")
    assert check() != first
    lines.where("lote < 201607").withColumn("unidades", F.col("unidades") + 1).write.mode("overwrite").parquet(
        f"{base}/declarations.parquet")
    before = check()
    lines.where("lote = 201607").withColumn("modelo_mercaderia", F.lit("c64")).write.mode("append").parquet(
        f"{base}/declarations.parquet")
    assert check() != before
