"""Quality rules, exact duplicates and source mixing, against plain Python on rows made up here."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from demandlake.llm import exact_dedup, mixing, quality

DOCS = "doc_id bigint, text string, source string, n_chars bigint, host string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 977}" for i in range(30_000))
TEXTS = [None, "", " \n\t ", "one", "ä ß é", "a b c d e f g h " * 3, "x\ny\nx\n\n\nx ", "# $ % word & | <b>",
         "line one two\nline one two\r\nline one two", "Same Text", "sAME tEXT", LONG, LONG.upper(),
         " no break", "1 2 3 4 5 6 7 8 9 2 3 4 5 6 7 8 9", "\n", "É", "é"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b"][i % 3], 0, "clash") for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, marked = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            marked |= set(range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines),
            len(lines) - len(set(lines)), len(marked))


def test_statistics_match_plain_python(docs):
    for row in quality.judge_pages(docs).collect():
        got = tuple(row.quality[s] for s in quality.STATISTICS)
        assert got == plain_statistics(row.text), row.doc_id
        n, repeated = got[0], got[5]
        assert row.quality.base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert not (row.quality.base_failed and row.quality.kept)


def test_small_hosts_are_judged_by_the_collection(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good if i % 10 else "bad", f"h{i % 20}", 0, "") for i in range(400) if i % 20 != 10]
    rows += [(1000 + i, "bad" if i else good, "spam", 0, "") for i in range(200)]
    rows += [(2000, "bad", "tiny", 0, ""), (2001, good, "tiny", 0, "")]
    verdicts = {r.source: r.quality.host_kept
                for r in quality.judge_pages(spark.createDataFrame(rows, DOCS)).collect()}
    assert not verdicts.pop("spam")
    verdicts.pop("h0")  # every one of its pages is bad
    assert all(verdicts.values())


def test_good_pages_keep_their_columns(docs):
    kept = quality.keep_good_pages(docs)
    assert kept.columns == docs.columns
    assert quality.keep_good_pages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("memory", [64_000_000, 2_000])
def test_exact_groups(docs, memory):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[exact_lower(row.text)].append(row.doc_id)
    want = {(hashlib.sha256(t.encode()).hexdigest(), max(ids), len(ids)) for t, ids in groups.items()}
    assert {tuple(r) for r in exact_dedup.text_groups(docs, memory=memory).collect()} == want
    rows = exact_dedup.exact_copies(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id for r in rows if r.kept} == {max(ids) for ids in groups.values()}


def exact_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_one_row_of_each_exact_group_stays(docs, spark):
    again = docs.union(docs)
    assert exact_dedup.drop_exact_copies(again).count() == len({exact_lower(t) for t in TEXTS})
    no_id = spark.createDataFrame([(None, "a", "s", 0, ""), (None, "A", "s", 0, ""), (None, "b", "s", 0, "")], DOCS)
    assert sorted(exact_lower(r.text) for r in exact_dedup.drop_exact_copies(no_id).collect()) == ["a", "b"]


@pytest.fixture(scope="module")
def sized(spark):
    rows = [(i, s, 1 + i * 7919 % 500) for i, s in enumerate([None] * 300 + ["a"] * 3000 + ["b"] * 90 + ["c"] * 900)]
    return spark.createDataFrame([*rows, (-1, "empty", 0), (-2, "a", 0)], "doc_id bigint, source string, size bigint")


def test_mix_meets_its_targets(sized):
    mix = mixing.mix_sources(sized, mixing.repeating_weights(sized), shard_words=50_000).toPandas()
    total = sized.agg(F.sum("size")).first()[0]
    assert not mix.duplicated(["doc_id", "copy"]).any() and (mix["copy"] < 2).all()
    taken = mix.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "source_size": "first"})
    assert abs(taken["size"] - taken["target"]).max() <= 250
    assert (taken["target"] <= 2 * taken["source_size"] + 1e-6).all()
    assert taken["target"].sum() == pytest.approx(1.5 * total)
    shards = mix.groupby("shard").agg({"size": "sum", "position": ["count", "max"]})
    assert len(shards) > 10
    assert (shards["position"]["count"] == shards["position"]["max"]).all()
    again = mixing.mix_sources(sized.repartition(5), mixing.repeating_weights(sized), shard_words=50_000).toPandas()
    keys = ["doc_id", "copy", "shard", "position"]
    assert again[keys].sort_values(keys).values.tolist() == mix[keys].sort_values(keys).values.tolist()


def test_quota_tree_adds_up_and_follows_the_hypergeometric_mean(spark):
    quotas = spark.createDataFrame([("a", 700), (None, 90), ("b", 11), ("none", 0)], "source string, quota int")
    runs = mixing.split_quotas(quotas, 8).toPandas()
    for source, quota in (("a", 700), ("b", 11)):
        own = runs[runs.source == source].sort_values("first")
        assert own.blocks.sum() == quota
        assert (own["first"].to_numpy()[1:] == (own["first"] + own.blocks).to_numpy()[:-1]).all()
    assert runs.groupby("shard").blocks.sum().between(99, 102).all()
    assert runs[runs.source == "a"].blocks.between(70, 101).all()


def test_hypergeometric_quantiles(spark):
    draw = mixing.hypergeometric("50D", "20D", "10D", "u")
    got = [r[0] for r in spark.range(1, 1000).select((F.col("id") / 1000).alias("u")).select(F.expr(draw)).collect()]
    assert sum(got) / len(got) == pytest.approx(4, abs=0.02) and got == sorted(got)
    assert spark.range(1).select(F.expr(mixing.hypergeometric("5D", "5D", "3D", "0.5D"))).first()[0] == 3


def test_mixed_documents_keep_columns(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_rows_with_missing_or_shared_ids_are_mixed_one_by_one(spark):
    rows = [(None if i % 2 else 7, f"text {i}", "a", 0, "") for i in range(60)] + [(8, "same", "a", 0, "")] * 3
    mixed = Counter(r.text for r in mixing.mixed_documents(spark.createDataFrame(rows, DOCS).repartition(3)).collect())
    assert set(mixed) == {r[1] for r in rows}
    assert mixed.pop("same") in range(3, 7) and set(mixed.values()) <= {1, 2}
