"""Phrases whose words stand together more often than their parts would suggest.

The collection is mined in shards (SON partitioning): each task counts all
phrases of its own texts, and the union of what the shards found is summed to
exact counts. The support a shard may ask for is its share of the collection's.
As that is a fixed number of occurrences, it comes to less than one for a shard,
so a shard leaves no phrase out for being rare in it. What keeps the union small
is the length: a phrase is no more frequent than its parts, so longer phrases
are mined only where both parts, one word shorter, are frequent in the whole
collection. Shards know these parts by a filter of fixed size; the few phrases
it lets through by chance fall out by their exact counts.

Defined cases: a null text is empty; a null language is ``und``; phrases don't
reach over punctuation or line ends; copies of a text count as often as they
occur; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.llm.bit_filter import bit_filter, may_hold
from demandlake.llm.words import Words, find_words, mix, shingle_hashes, small_slices, word_hashes
from demandlake.shipping import ship_package
from demandlake.sources.tables import materialize

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x20, 0x09]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

COUNTS = "lang string, phrase string, count bigint"


def _keys(hashes: np.ndarray, length: int, lang: str) -> np.ndarray:
    """The filter's key of every run of ``length`` words in one language."""
    seed = word_hashes(find_words(pa.array([lang.replace(" ", "_") or "_"])))[:1]
    return mix(shingle_hashes(hashes, length) + seed).view(np.int64)


def _phrase_keys(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            phrases = batch.column("phrase").filter(pc.equal(batch.column("lang"), lang))
            words = find_words(phrases)
            keys = _keys(word_hashes(words), length, lang)[words.first_of_doc()[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(keys)], names=["key"])


def _count_texts(texts: pa.Array, lang: str, length: int, parts: np.ndarray | None) -> pa.RecordBatch:
    """Count one shard's phrases of ``length`` words, and its words under the empty phrase."""
    found = find_words(texts, SEPARATORS)
    words = Words(found.n_docs, LOWER[found.data], found.doc, found.start, found.end)
    data = words.data[~SEPARATORS[words.data]]
    ends = np.concatenate(([0], np.cumsum(words.end - words.start))).astype(np.int64)
    coded = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(
        np.ascontiguousarray(data))]).dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    at = np.arange(len(words) - length + 1) if len(words) >= length else np.zeros(0, dtype=np.int64)
    if length > 1 and len(at):
        broken = np.concatenate(([0], np.cumsum(BREAKS[words.data])))
        together = (words.doc[1:] == words.doc[:-1]) & (broken[words.start[1:]] == broken[words.end[:-1]])
        for k in range(length - 1):
            at = at[together[at + k]]
        known = may_hold(parts, _keys(word_hashes(words), length - 1, lang))
        at = at[known[at] & known[at + 1]]
    codes = ids[at]
    for k in range(1, length):
        codes = np.unique(codes, return_inverse=True)[1] * len(coded.dictionary) + ids[at + k]
    _, first, counts = np.unique(codes, return_index=True, return_counts=True)
    columns = [coded.dictionary.take(pa.array(ids[at[first] + k])) for k in range(length)]
    phrases = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())
    if length == 1:
        phrases, counts = pa.concat_arrays([phrases, pa.array([""])]), np.append(counts, len(words))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(counts, pa.int64())],
                                      names=["lang", "phrase", "count"])


def _mine(batches: Iterator[pa.RecordBatch], length: int, parts: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        for lang in batch.column("lang").unique().to_pylist():
            yield _count_texts(batch.column("text").filter(pc.equal(batch.column("lang"), lang)), lang, length, parts)


def frequent_phrases(docs: DataFrame, min_count: int = 10, max_words: int = 3) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and exact ``count`` of all phrases with ``min_count`` occurrences.

    The empty phrase, with no words, holds the number of all words of its language.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    levels: list[DataFrame] = []
    parts = None
    for length in range(1, max_words + 1):
        mined = docs.mapInArrow(lambda b, n=length, known=parts: _mine(b, n, known), COUNTS)
        counted = materialize(mined.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
                              .filter((F.col("count") >= min_count) | (F.col("phrase") == "")))
        levels.append(counted.withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(length)))
        if length < max_words:
            parts = bit_filter(counted.filter("phrase <> ''").mapInArrow(
                lambda b, n=length: _phrase_keys(b, n), "key bigint"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return phrases


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Score each phrase of two words and more by its weakest cut: a² over the counts of both parts, in millionths.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``score``; of equal scores the earliest cut counts.
    """
    longer = phrases.filter("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    counts = phrases.filter("words > 0")
    left = counts.select(F.col("lang").alias("l_lang"), F.col("phrase").alias("l_phrase"), F.col("count").alias("l"))
    right = counts.select(F.col("lang").alias("r_lang"), F.col("phrase").alias("r_phrase"), F.col("count").alias("r"))
    cuts = (cuts.withColumn("head", _part(F.lit(1), F.col("k")))
            .withColumn("tail", _part(F.col("k") + 1, F.col("words") - F.col("k")))
            .join(left, (F.col("lang") == F.col("l_lang")) & (F.col("head") == F.col("l_phrase")))
            .join(right, (F.col("lang") == F.col("r_lang")) & (F.col("tail") == F.col("r_phrase"))))
    # Decimals, as the products may pass 64 bits.
    score = F.expr("(cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))"
                   " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    return cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered_phrases(phrases: DataFrame, min_words: int = 2) -> DataFrame:
    """For each phrase inside a longer frequent one, ``longest_count``: how often the most frequent of those occurs."""
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(min_words), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: _part(i, n)))))
    return (phrases.filter(F.col("words") > min_words).select(F.col("lang").alias("c_lang"), inner.alias("c_phrase"), "count")
            .groupBy("c_lang", "c_phrase").agg(F.max("count").alias("longest_count")))


def collocations(docs: DataFrame, min_count: int = 10, max_words: int = 3, cover: float = 0.5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score, leaving out those that mostly occur inside a longer phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (its parts' counts), ``n`` (all words), ``score``.
    """
    phrases = frequent_phrases(docs, min_count, max_words)
    covered = covered_phrases(phrases)
    kept = (score_phrases(phrases)
            .join(covered, (F.col("lang") == F.col("c_lang")) & (F.col("phrase") == F.col("c_phrase")), "left")
            .filter(F.col("longest_count").isNull() | (100 * F.col("longest_count") < round(100 * cover) * F.col("a"))))
    # First within shares of a language, as one language may hold most phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shared = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(shared)).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    sizes = phrases.filter("words = 0").select(F.col("lang").alias("n_lang"), F.col("count").alias("n"))
    return ranked.join(sizes, F.col("lang") == F.col("n_lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
