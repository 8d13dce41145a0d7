"""The kept panel equals a rebuild after any change of the dictionary."""

import datetime as dt
import os
import tempfile

import pytest

from demandlake.operators import cleaning, series
from demandlake.plans import restatement
from tests.fixtures import DICT_SCHEMA, GOLDEN_DICTIONARY, golden_declarations, ts

BASE = list(GOLDEN_DICTIONARY)
CHANGES = {
    "same rows in another order": BASE[::-1],
    "entry added": [*BASE, ("unknown", "Deco M5", None)],
    "entry removed, product gone": BASE[1:],
    "entry removed, first month gone": [r for r in BASE if r[0] != "Archer c50"],
    "target changed": [("Archer c50", "TL-WR840N", None), *BASE[1:]],
    "flag set": [("Archer c50", "Archer C50", "SI"), *BASE[1:]],
    "flag removed": [r if r[0] != "SG108" else ("SG108", "TL-SG108", "si") for r in BASE],
    "entry twice": [*BASE, BASE[0]],
    "two products for one key": [*BASE, ("ARCHER C50", "Otros", None)],
    "null key": [*BASE, (None, "Sin modelo", None), ("wr840n", None, None)],
    "empty": [],
}


def _declarations(spark):
    lines = golden_declarations(spark)
    without_model = spark.createDataFrame(
        [("R-2", 1, "TP LINK", "TP-LINK", None, ts("2016-07-01"), 9.0, 201607)], lines.schema)
    return lines.union(without_model)


def _rebuilt(declarations, dictionary):
    silver = cleaning.sum_by_day(cleaning.silver_lines(declarations, dictionary))
    panel = series.monthly_panel(silver, dt.date(2016, 1, 1), dt.date(2024, 6, 30))
    return sorted(panel.select("producto", "periodo", "unidades").collect())


def _root():
    return os.path.join(tempfile.mkdtemp(prefix="restated-"), "panel")


@pytest.mark.parametrize("change", CHANGES)
def test_panel_equals_a_rebuild(spark, change):
    lines, root = _declarations(spark), _root()
    old, new = (spark.createDataFrame(rows, DICT_SCHEMA) for rows in (BASE, CHANGES[change]))
    report = restatement.apply_dictionary_changes(lines, old, new, root).collect()
    before, after = _rebuilt(lines, old), _rebuilt(lines, new)
    assert sorted(restatement.kept_panel(spark, root).collect()) == after
    was, now = ({r[:2]: r[2] for r in map(tuple, rows)} for rows in (before, after))
    assert {tuple(r) for r in report} == {(*k, was.get(k), now.get(k)) for k in was.keys() | now.keys() if was.get(k) != now.get(k)}


def test_same_dictionary_changes_nothing(spark):
    lines, root = _declarations(spark), _root()
    dictionary = spark.createDataFrame(BASE, DICT_SCHEMA)
    assert restatement.apply_dictionary(root, lines, dictionary)
    assert not restatement.apply_dictionary(root, lines, dictionary)
    assert len(os.listdir(os.path.join(root, "sums"))) == 1


def test_uncommitted_change_is_ignored(spark):
    """A run that died before its commit leaves files that no reader sees."""
    lines, root = _declarations(spark), _root()
    dictionary = spark.createDataFrame(BASE, DICT_SCHEMA)
    restatement.apply_dictionary(root, lines, dictionary)
    spark.createDataFrame([("LOST", dt.date(2016, 1, 31), 5.0, 1)], restatement.SUMS_SCHEMA).write.parquet(f"{root}/sums/unfinished")
    assert sorted(restatement.kept_panel(spark, root).collect()) == _rebuilt(lines, dictionary)


def test_only_lines_with_changed_entries_are_summed(spark):
    lines = _declarations(spark)
    old, new = (restatement.usable_entries(spark.createDataFrame(rows, DICT_SCHEMA)) for rows in (BASE, BASE[1:]))
    sums = restatement.signed_sums(lines, restatement.entry_changes(old, new)).collect()
    assert [tuple(r) for r in sums] == [("ARCHER_C50", dt.date(2016, 1, 31), -25.0, -3)]
