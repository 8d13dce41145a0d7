"""Sketch-based reports hold their rank guarantees against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlake.operators import cleaning
from demandlake.plans import reports
from demandlake.sources.tables import DECLARATIONS, DICTIONARY, read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_units_quantiles_lie_within_one_percent_of_rank(spark, scale):
    base = data_dir(scale)
    lines = cleaning.silver_lines(read_table(spark, base, DECLARATIONS),
                                  read_table(spark, base, DICTIONARY))
    values: dict[str, list[float]] = {}
    for r in lines.where(F.col("unidades").isNotNull()).select("producto", "unidades").collect():
        values.setdefault(r["producto"], []).append(r["unidades"])
    got = {r["producto"]: r for r in reports.approx_units_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for product, xs in values.items():
        x = np.sort(np.asarray(xs))
        n = len(x)
        row = got[product]
        assert row["n"] == n
        slack = max(1.0, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert v in set(xs)
            first = int(np.searchsorted(x, v, side="left")) + 1
            last = int(np.searchsorted(x, v, side="right"))
            target = math.ceil(q * n)
            nearest = min(max(target, first), last)
            assert abs(nearest - target) <= slack, (product, col, v, first, last, target)
