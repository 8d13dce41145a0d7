"""Host-level quality rules.

Every text is measured and tested against a few rules. Rule failures are then
counted per host, and each host's failure rates are shrunk towards the rate of
the whole collection by a beta prior that is fitted to the hosts themselves, so
a host with a handful of pages is not condemned by two bad ones. A host whose
shrunk rate of failed pages is above the limit is rejected with all its pages.

Defined cases: a null text counts as empty and fails the base rules; a null
host is a host of its own; an empty table gives an empty result; repeated rows
are measured and counted each on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.words import find_words, slices_of, symbol_counts, utf8_parts, word_ids
from demandlake.shipping import ship_package

WINDOW = 8
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
STATISTICS_TYPE = "struct<" + ", ".join(f"{name}: bigint" for name in STATISTICS) + ">"


def _per_doc(doc: np.ndarray, n: int, values: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(doc, weights=values, minlength=n).astype(np.int64)


def _pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number the distinct pairs, so that equal pairs get equal numbers."""
    return pd.factorize((left.astype(np.int64) << 32) | right.astype(np.int64))[0]


def repeated_words(doc: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Per document, the words that lie in a window of eight words found twice or more in it."""
    if len(ids) < WINDOW:
        return np.zeros(n, dtype=np.int64)
    windows, width = ids, 1
    while width < WINDOW:
        windows = _pair_ids(windows[:-width], windows[width:])
        width *= 2
    whole = doc[:len(windows)] == doc[WINDOW - 1:]
    at = np.flatnonzero(whole)
    keys = (doc[at].astype(np.int64) << 32) | windows[at]
    at = at[pd.Series(keys).duplicated(keep=False).to_numpy()]
    change = np.zeros(len(ids) + 1, dtype=np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, at + WINDOW, -1)
    return _per_doc(doc[np.cumsum(change[:-1]) > 0], n)


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines that hold a word, and those of them equal to an earlier one."""
    data, offsets = utf8_parts(texts)
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((offsets[1:], breaks)))
    doc = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(breaks, offsets)) + 1)
    has_word = np.diff(np.searchsorted(find_words(texts).start, np.stack((starts, ends), axis=1)), axis=1)[:, 0] > 0
    lines = word_ids(data[data != 0x0A], ends - starts)
    keys = ((doc.astype(np.int64) << 32) | lines)[has_word]
    again = pd.Series(keys).duplicated().to_numpy()
    return _per_doc(doc[has_word], len(texts)), _per_doc(doc[has_word][again], len(texts))


def measure(texts: pa.Array) -> pa.Array:
    """The statistics of each text, as one struct per row."""
    parts = []
    for part in slices_of(texts):
        words, n = find_words(part), len(part)
        letters, ids = words.letters(), words.ids()
        n_lines, n_dup_lines = line_counts(part)
        parts.append((_per_doc(words.doc, n), _per_doc(words.doc, n, letters), symbol_counts(part, SYMBOLS),
                      n_lines, n_dup_lines, repeated_words(words.doc, ids, n)))
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(STATISTICS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(STATISTICS))


def text_statistics(text: Column) -> Column:
    """Measure a text column; the result is a struct with the fields of ``STATISTICS``."""

    @F.arrow_udf(STATISTICS_TYPE)
    def measured(texts: pa.Array) -> pa.Array:
        return measure(texts)

    # Evaluated once per row, not again for every later filter on a field.
    return measured.asNondeterministic()(text)


def rule_failures(s: Column, min_words: int, max_repeated_pct: int) -> dict[str, Column]:
    """Each rule's name and whether a page with statistics ``s`` fails it."""
    return {
        "base": (s.n_words < min_words) | (100 * s.n_repeat_words > max_repeated_pct * s.n_words),
        "symbols": 10 * s.n_symbols > s.n_words,
        "lines": 100 * s.n_dup_lines > 30 * s.n_lines,
        "word_length": (s.word_chars < 2 * s.n_words) | (s.word_chars > 15 * s.n_words),
    }


def host_verdicts(pages: DataFrame, host: str, rules: list[str], max_rate: float = 0.5) -> DataFrame:
    """One row per host: each rule's shrunk failure rate and whether the host passes.

    The beta prior of a rule has the collection's failure rate as its mean; its
    strength follows from how much hosts differ beyond chance (method of
    moments). Only one row, the fitted priors, comes to the driver.
    """
    hosts = pages.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_pages"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules])
    hosts = hosts.cache()
    rate = {r: F.col(r) / F.col("n_pages") for r in rules}
    fitted = hosts.agg(*[x for r in rules for x in (
        (F.sum(r) / F.sum("n_pages")).alias(f"{r}_mean"), F.var_samp(rate[r]).alias(f"{r}_var"),
        F.avg(1 / F.col("n_pages")).alias(f"{r}_noise"))]).first()
    for r in rules:
        mean = fitted[f"{r}_mean"] or 0.0
        spread = mean * (1 - mean)
        beyond_chance = (fitted[f"{r}_var"] or 0.0) - spread * (fitted[f"{r}_noise"] or 0.0)
        strength = min(max(spread / beyond_chance - 1, 1.0), 1000.0) if beyond_chance > 0 else 1000.0
        hosts = hosts.withColumn(f"{r}_rate", (F.col(r) + strength * mean) / (F.col("n_pages") + strength))
    worst = F.greatest(*[F.col(f"{r}_rate") for r in rules])
    return hosts.select("host", "n_pages", *[f"{r}_rate" for r in rules], (worst <= max_rate).alias("host_kept"))


def judge_pages(docs: DataFrame, text: str = "text", host: str = "source", min_words: int = 20,
                max_repeated_pct: int = 30, max_rate: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs`` plus one struct column ``quality``.

    It holds the text's statistics, ``base_failed``, ``host_kept`` and ``kept``.
    Texts are measured once to judge the hosts and once to judge the pages, so
    no text is shuffled and nothing but host totals moves.
    """
    ship_package(docs.sparkSession)

    def failures(rows: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        rows = rows.withColumn("quality", text_statistics(F.col(text)))
        return rows, rule_failures(F.col("quality"), min_words, max_repeated_pct)

    measured, rules = failures(docs.select(F.col(host), F.col(text)))
    verdicts = host_verdicts(measured.select(F.col(host), *[c.alias(r) for r, c in rules.items()]),
                             host, list(rules), max_rate)
    verdicts = verdicts.select(F.struct("*").alias("host_verdict"))
    measured, rules = failures(docs)
    joined = measured.join(verdicts, F.col(host).eqNullSafe(F.col("host_verdict.host")), "left")
    base = rules["base"]
    passes = F.coalesce(F.col("host_verdict.host_kept"), F.lit(True))
    return joined.withColumn("quality", F.struct(
        "quality.*", base.alias("base_failed"), passes.alias("host_kept"), (~base & passes).alias("kept"),
    )).drop("host_verdict")


def keep_good_pages(docs: DataFrame) -> DataFrame:
    """The rows that pass, with the columns they came with."""
    pages = docs.select(F.struct("*").alias("page"), "text", "source")
    return judge_pages(pages).filter("quality.kept").select("page.*")
