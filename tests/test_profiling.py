"""Profiles and ordered numbering against brute force."""

import random

import numpy as np

from demandlake.operators import profiling


def test_dense_order_matches_sorted_ranks(spark):
    random.seed(7)
    # Made-up sender names, with case and accent variants and a null.
    names = list({f"{random.choice(['A', 'a', 'Á', 'b', 'Z'])}{random.randint(0, 300)}"
                  for _ in range(400)})
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "remitente string").repartition(5)
    got = {r["remitente"]: r["orden"] for r in profiling.dense_order(df, "remitente").collect()}
    want = {n: i + 1 for i, n in enumerate(sorted(names))}
    want[None] = None
    assert got == want


def test_describe_interpolates_and_ignores_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (float("nan"),), (None,)], "x double")
    r = profiling.describe_numeric(df).first()
    assert (r["n"], r["minimo"], r["maximo"]) == (4, 1.0, 4.0)
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 3.25)


def test_column_profile_counts_nan_as_value(spark):
    df = spark.createDataFrame([(float("nan"), None), (None, "a")], "x double, s string")
    got = {r["columna"]: (r["posicion"], r["tipo"], r["no_nulos"], r["nulos"])
           for r in profiling.column_profile(df).collect()}
    assert got == {"x": (1, "double", 1, 1), "s": (2, "string", 1, 1)}


def test_head_and_tail(spark):
    df = spark.createDataFrame([(i, str(i % 3)) for i in range(20)], "t int, p string")
    head = [(r["orden"], r["t"]) for r in profiling.head_rows(df, ["t", "p"], 3).collect()]
    tail = [(r["orden"], r["t"]) for r in profiling.tail_rows(df, ["t", "p"], 3).collect()]
    assert sorted(head) == [(1, 0), (2, 1), (3, 2)]
    assert sorted(tail) == [(1, 17), (2, 18), (3, 19)]


def test_exact_quantiles_match_numpy_over_many_partitions(spark):
    rng = np.random.default_rng(7)
    heavy = rng.integers(0, 40, 3000).astype(float)  # many ties
    spread = rng.normal(0.0, 100.0, 3000)
    rows = [(float(a), float(b), None if i % 7 else 5.0, None) for i, (a, b) in enumerate(zip(heavy, spread))]
    rows += [(float("nan"), None, None, None), (None, float("nan"), None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(8)
    got = {r["_c"]: (r["q0"], r["q1"], r["q2"])
           for r in profiling.exact_quantiles(df, ["a", "b", "c", "d"]).collect()}
    for i, col in enumerate((heavy, spread, np.full(len(range(0, 3000, 7)), 5.0))):
        want = np.quantile(col, [0.25, 0.5, 0.75])
        assert np.allclose(got[i], want, rtol=1e-12, atol=1e-9)
    assert 3 not in got


def test_duplicates_compare_whole_rows(spark):
    nan = float("nan")
    rows = [("a", None, 1.0), (None, "a", 1.0), ("b", "b", nan), ("b", "b", nan), ("b", "b", None), ("c", "", 0.0), ("c", "", -0.0),
            ("c ", "", 0.0), (None, None, None), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "`x.y` string, s string, v double").repartition(4)
    assert tuple(profiling.count_duplicates(df).first()) == (4, 3)
    once = profiling.drop_all_duplicates(df)
    assert once.columns == df.columns
    assert sorted(map(repr, map(tuple, once.collect()))) == sorted(map(repr, [rows[0], rows[1], rows[4], rows[7]]))
    assert profiling.drop_all_duplicates(df.limit(0)).count() == 0
