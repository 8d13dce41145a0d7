"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

A text's terms are its words and the first four and five bytes of each word, in
lower case, so inflected forms share a term. Term frequency counts by doubling:
a text that holds a term at least once, twice and four times has three terms,
each with its own document frequency. Terms that are typical of toxic examples
(a chi-square test over the examples) make up the vocabulary.
The examples lie in an inverted index in blocks; each term keeps its largest
weight per block. A query adds these up to an upper bound per block and scores
whole blocks, best bound first, until no block can reach the k-th best cosine.
The result is thus exact. The neighbours vote with their cosine as weight,
shrunk towards the rate among examples that share no term with the text.

Defined cases: a null, empty or unmatched text gets that rate as its score; no
labelled examples give a score of 0 throughout; unlabelled rows of ``labels``
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.words import Words, find_words, mix, small_slices, word_hashes
from demandlake.shipping import ship_package
from demandlake.sources.tables import materialize

PREFIXES = (4, 5)
OFTEN = (1, 2, 4)
BLOCK = 64
SCORED = ("doc_id bigint, score double, predicted int, "
          "evidence array<struct<doc_id: bigint, toxic: int, similarity: double>>")

_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", *range(0x80, 0x100)]] = False


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and stems of lower-cased texts, and each one's text; the last two bits are free."""
    words = find_words(texts, _SEPARATORS)
    kinds = [word_hashes(words)]
    for k, length in enumerate(PREFIXES, 1):
        stems = Words(words.n_docs, words.data, words.doc, words.start, np.minimum(words.end, words.start + length))
        kinds.append(mix(word_hashes(stems) + np.uint64(k)))
    return (np.concatenate(kinds) & ~np.uint64(3)).view(np.int64), np.tile(words.doc, len(kinds))


def _with_frequency(terms: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms, once more for every frequency in ``OFTEN`` that it reaches."""
    found, at = np.unique(terms, return_inverse=True)
    keys, n = np.unique(doc * max(len(found), 1) + at, return_counts=True)
    own_doc, own_term = keys // max(len(found), 1), found[keys % max(len(found), 1)] if len(found) else keys
    levels = [n >= often for often in OFTEN]
    return (np.concatenate([own_term[hit] | level for level, hit in enumerate(levels)]),
            np.concatenate([own_doc[hit] for hit in levels]))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other examples of a slice hold each term."""
    for batch in small_slices(batches):
        terms, doc = _with_frequency(*text_terms(batch.column("text")))
        found, at = np.unique(terms, return_inverse=True)
        label = batch.column("toxic").to_numpy(zero_copy_only=False)[doc]
        yield pa.RecordBatch.from_arrays([
            pa.array(found), *[pa.array(np.bincount(at[label == k], minlength=len(found))) for k in (1, 0)]],
            names=["term", "in_toxic", "in_other"])


def _in(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands, and whether it is there at all."""
    if not len(sorted_values):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


def vocabulary_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and vocabulary position of each vocabulary term of each text, in order."""
    terms, doc = text_terms(texts)
    _, known = _in(np.unique(vocabulary & ~3), terms)
    terms, doc = _with_frequency(terms[known], doc[known])
    at, hit = _in(vocabulary, terms)
    order = np.lexsort((at[hit], doc[hit]))
    return doc[hit][order], at[hit][order]


def unit_weights(doc: np.ndarray, term: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Inverse document frequencies, scaled so that each text's vector has length one."""
    if not len(doc):
        return np.zeros(0)
    return idf[term] / np.sqrt(np.bincount(doc, weights=idf[term] ** 2))[doc]


@dataclass(frozen=True)
class ExampleIndex:
    """Postings by term, in order of examples, with the largest weight per block of examples."""

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    first: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    block_max: np.ndarray
    base_rate: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the largest cosine, ties by position, and the cosines."""
        bounds = weights @ self.block_max[terms]
        found, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(found) == k and bounds[block] < cosines[-1] - 1e-12):
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                own = self.example[self.first[term]:self.first[term + 1]]
                low, high = np.searchsorted(own, (block * BLOCK, (block + 1) * BLOCK)) + self.first[term]
                scores[self.example[low:high] - block * BLOCK] += weight * self.weight[low:high]
            hit = np.flatnonzero(scores > 0)
            found = np.concatenate((found, hit + block * BLOCK))
            cosines = np.concatenate((cosines, scores[hit]))
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines


def build_index(vocabulary: np.ndarray, rows: list[tuple[int, int, list[int]]]) -> ExampleIndex:
    """Index examples given as id, label and vocabulary positions."""
    matched = sorted((r for r in rows if r[2]), key=lambda r: (r[1], min(r[2]), r[0]))
    missed = [r[1] for r in rows if not r[2]]
    doc = np.repeat(np.arange(len(matched)), [len(r[2]) for r in matched]).astype(np.int64)
    term = np.array([t for r in matched for t in r[2]], dtype=np.int64)
    idf = np.log((1 + len(rows)) / (1 + np.bincount(term, minlength=len(vocabulary)))) + 1
    weight = unit_weights(doc, term, idf)
    order = np.lexsort((doc, term))
    block_max = np.zeros((len(vocabulary), -(-len(matched) // BLOCK)))
    np.maximum.at(block_max, (term, doc // BLOCK), weight)
    return ExampleIndex(
        vocabulary, idf, np.array([r[0] for r in matched]), np.array([r[1] for r in matched]),
        np.searchsorted(term[order], np.arange(len(vocabulary) + 1)), doc[order], weight[order], block_max,
        sum(missed) / len(missed) if missed else 0.0)


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000,
                 chi_square: float = 25.0, phi_square: float = 0.01) -> ExampleIndex:
    """Learn the vocabulary and index from at most ``max_examples`` labelled rows, drawn at random.

    The index is small and goes to every task. Only counts of the vocabulary's
    terms come to the driver, never texts.
    """
    ship_package(docs.sparkSession)
    drawn = (labels.filter("toxic in (0, 1) and doc_id is not null")
             .select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int"))
             .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_examples))
    examples = materialize(docs.select("doc_id", F.lower("text").alias("text")).join(
        F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "toxic", "text"))
    totals = examples.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    n_toxic, n_other = max(totals[0], 1), max(totals[1], 1)
    counts = examples.mapInArrow(_count_terms, "term bigint, in_toxic bigint, in_other bigint").groupBy("term").agg(
        F.sum("in_toxic").alias("a"), F.sum("in_other").alias("b"))
    rate_a, rate_b = F.col("a") / n_toxic, F.col("b") / n_other
    share = (F.col("a") + F.col("b")) / (n_toxic + n_other)
    balanced = (rate_a + rate_b) / 2
    chi = (rate_a - rate_b) ** 2 / (share * (1 - share) * (1 / n_toxic + 1 / n_other))
    phi = (rate_a - rate_b) ** 2 / (4 * balanced * (1 - balanced))
    chosen = counts.filter((share < 1) & (rate_a > rate_b) & (chi >= chi_square) & (phi >= phi_square)).select("term")
    vocabulary = np.sort(np.array([r[0] for r in chosen.collect()], dtype=np.int64))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            doc, term = vocabulary_terms(batch.column("text"), vocabulary)
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("toxic"),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(term, pa.int64()))],
                names=["doc_id", "toxic", "terms"])

    rows = examples.mapInArrow(vectors, "doc_id bigint, toxic int, terms array<bigint>")
    return build_index(vocabulary, [tuple(r) for r in rows.collect()])


def score_texts(docs: DataFrame, index: ExampleIndex, k: int = 15, prior_votes: float = 0.5) -> DataFrame:
    """``score`` from 0 to 1, ``predicted`` and the nearest three examples as ``evidence``, per document."""
    ship_package(docs.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            doc, term = vocabulary_terms(batch.column("text"), index.vocabulary)
            weights = unit_weights(doc, term, index.idf)
            scores = np.full(batch.num_rows, index.base_rate)
            evidence: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            bounds = np.flatnonzero(np.diff(doc, prepend=-1, append=batch.num_rows))
            for low, high in zip(bounds, bounds[1:]):
                found, cosines = index.nearest(term[low:high], weights[low:high], k)
                votes = cosines @ index.toxic[found] if len(found) else 0.0
                row = doc[low]
                scores[row] = (votes + prior_votes * index.base_rate) / (cosines.sum() + prior_votes)
                evidence[row] = [{"doc_id": int(index.ids[f]), "toxic": int(index.toxic[f]), "similarity": float(c)}
                                 for f, c in zip(found[:3], cosines)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                pa.array(evidence, pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()),
                                                       ("similarity", pa.float64())])))],
                names=["doc_id", "score", "predicted", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(scored, SCORED)
