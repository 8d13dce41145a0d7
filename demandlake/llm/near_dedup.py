"""Near duplicates: a Jaccard join on word n-grams by MinHash banding.

Texts are sets of runs of five words. Two texts are linked when their sets have
a Jaccard similarity of at least 0.8. Signatures are cut into bands; texts that
agree in a band share a bucket and are candidates. The numbers of bands and rows
follow from the target recall at the threshold. Every candidate is verified on
full sets, within its bucket.

Texts with the same words are one text with a number of copies. Only texts that
share a bucket are shuffled; the others are held back by a filter of fixed size.
Buckets with the same texts are verified once, small buckets many at a time, and
large ones in blocks that meet pairwise. Pairs are never written out: each task
returns one row per text, its number of links and a text it is linked to.

Defined cases: a text of one to four words is a single run of all its words; a
text without words, null included, has no links and is a class of its own; rows
that share an id, or have none, are compared by their texts like all others; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.bit_filter import bit_filter, may_hold
from demandlake.llm.components import components
from demandlake.llm.words import WORD_PATTERN, Words, find_words, mix, release_memory, shingle_hashes, slices_of, small_slices, word_hashes
from demandlake.shipping import ship_package
from demandlake.sources.tables import materialize

WIDTH = 5
THRESHOLD = 0.8
CONTENT = ["n_words", "key_1", "key_2"]
SLICE = 1_000_000  # bytes of text that a task works on at once


def choose_bands(threshold: float = THRESHOLD, recall: float = 0.995, max_hashes: int = 96) -> tuple[int, int]:
    """Bands and rows: the most selective bands that find a pair at the threshold with the target recall."""
    for rows in range(12, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold ** rows)))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("no choice of bands reaches this recall with so few hashes")


def text_shingles(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of five words, and each run's document."""
    first = words.first_of_doc()
    runs = shingle_hashes(hashes, WIDTH)
    inside = words.doc[:len(runs)] == words.doc[WIDTH - 1:] if len(runs) else np.zeros(0, dtype=bool)
    lengths = np.diff(first)
    short = np.flatnonzero((lengths > 0) & (lengths < WIDTH))
    whole = np.array([shingle_hashes(hashes[first[d]:first[d + 1]], lengths[d])[0] for d in short], dtype=np.uint64)
    doc = np.concatenate((words.doc[:len(runs)][inside], short))
    order = np.argsort(doc, kind="stable")
    return np.concatenate((runs[inside], whole))[order], doc[order]


def content_keys(words: Words, hashes: np.ndarray) -> np.ndarray:
    """One row per text: its number of words and two hashes of them in their order."""
    first = words.first_of_doc()
    keys = np.zeros((words.n_docs, 3), dtype=np.int64)
    keys[:, 0] = np.diff(first)
    full = np.flatnonzero(keys[:, 0])
    if len(full):
        place = (np.arange(len(words)) - first[words.doc]).astype(np.uint64)
        for k, factor in enumerate(np.random.default_rng(5).integers(0, 1 << 63, 2, dtype=np.uint64) | np.uint64(1)):
            keys[full, k + 1] = np.add.reduceat(mix(hashes + factor * place), first[full]).view(np.int64)
    return keys


def _signatures(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(11).integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in small_slices(batches, max_bytes=SLICE):
        words = find_words(batch.column("text"))
        hashes = word_hashes(words)
        runs, doc = text_shingles(words, hashes)
        content = content_keys(words, hashes)
        full = np.flatnonzero(content[:, 0])
        starts = np.searchsorted(doc, full)
        keys = np.zeros((batch.num_rows, bands), dtype=np.uint64)
        if len(full):
            for band in range(bands):
                for factor in factors[band * rows:(band + 1) * rows]:
                    keys[full, band] = mix(keys[full, band] + np.minimum.reduceat(runs * factor, starts))
                keys[full, band] += np.uint64(band)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), *[pa.array(c) for c in content.T],
            pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64()))],
            names=["doc_id", *CONTENT, "bands"])


def _wanted_texts(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The texts that pass the filter, each once per task."""
    seen: set[int] = set()
    for batch in small_slices(batches, max_bytes=SLICE):
        words = find_words(batch.column("text"))
        keys = content_keys(words, word_hashes(words))
        chosen = []
        for i in np.flatnonzero((keys[:, 0] > 0) & may_hold(wanted, keys[:, 1])).tolist():
            if keys[i, 1] not in seen:
                seen.add(int(keys[i, 1]))
                chosen.append(i)
        yield pa.RecordBatch.from_arrays([*[pa.array(c) for c in keys[chosen].T], batch.column("text").take(
            pa.array(chosen, pa.int64()))], names=[*CONTENT, "text"])


def _linked(cell: pa.Table, threshold: float) -> pa.Table:
    """Verify the pairs that share a bucket, or those between two blocks of a bucket.

    A pair that shares several buckets counts in the one with the smallest number.
    """
    nodes, copies, block, bucket = (cell.column(c).to_numpy() for c in ("node", "copies", "block", "bucket"))
    shared = np.stack(cell.column("shared").to_numpy())
    shared[shared >= bucket[:, None]] = 0
    words = find_words(cell.column("text").combine_chunks())
    runs, doc = text_shingles(words, word_hashes(words))
    pairs = np.unique(np.unique(runs, return_inverse=True)[1] * len(nodes) + doc)
    number, doc = pairs // len(nodes), pairs % len(nodes)
    often = np.bincount(number)
    sizes = np.bincount(doc, minlength=len(nodes))
    first = np.concatenate(([0], np.cumsum(often)))
    by_doc = np.argsort(doc, kind="stable")
    ends = np.concatenate(([0], np.cumsum(sizes)))
    across = cell.column("cell_a")[0] != cell.column("cell_b")[0]
    links, label = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
    for i in range(len(nodes)):
        own = number[by_doc[ends[i]:ends[i + 1]]]
        own = own[often[own] > 1]
        if not len(own):
            continue
        n = often[own]
        at = np.repeat(first[own] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        common = np.bincount(doc[at], minlength=len(nodes))
        near = common * (1 + threshold) >= threshold * (sizes + sizes[i]) - 1e-9
        near[i] = False
        near &= bucket == bucket[i]
        if across:
            near &= block != block[i]
        found = np.flatnonzero(near)
        found = found[~((shared[found] == shared[i]) & (shared[i] != 0)).any(axis=1)]
        links[i] = copies[found].sum()
        if len(found):
            joined = np.unique(np.append(label[found], label[i]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    del pairs, number, doc, by_doc, runs, words
    release_memory()
    return pa.table({"node": nodes, "links": links, "linked_to": nodes[label]})


def _shared_buckets(texts: DataFrame, cell_words: int, cell_texts: int) -> DataFrame:
    """For each text that shares a bucket: ``shared``, one bucket number per band (0: alone), and ``buckets`` with their blocks.

    Buckets that hold the same texts have the same number.
    """
    places = texts.select("node", "n_words", F.posexplode("bands").alias("band", "key"))
    sizes = materialize(places.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words"), F.expr("bit_xor(xxhash64(node))").alias("members"))
        .filter("n > 1").select("key", F.xxhash64("members", "n").alias("bucket"), F.ceil(F.greatest(
            F.col("words") / cell_words, F.col("n") / cell_texts)).cast("int").alias("n_blocks")))
    by_band = F.map_from_entries(F.collect_list(F.struct("band", "bucket")))
    every_band = F.sequence(F.lit(0), F.size(F.first("bands")) - 1)
    return (places.join(sizes, "key").join(texts.select("node", "bands"), "node").groupBy("node").agg(
        F.collect_set(F.struct("bucket", "n_blocks")).alias("buckets"),
        F.transform(every_band, lambda k: F.coalesce(F.try_element_at(by_band, k), F.lit(0).cast("long"))).alias("shared")))


def _text_classes(docs: DataFrame, threshold: float, recall: float, cell_words: int,
                  cell_texts: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their texts' keys, and one row per text: its class, links, copies and smallest id."""
    ship_package(docs.sparkSession)
    bands, rows = choose_bands(threshold, recall)
    signed = materialize(docs.mapInArrow(
        lambda b: _signatures(b, bands, rows),
        "doc_id bigint, n_words bigint, key_1 bigint, key_2 bigint, bands array<bigint>"))
    texts = materialize(signed.filter("n_words > 0").groupBy(*CONTENT).agg(
        F.first("bands").alias("bands"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()))
    members = materialize(_shared_buckets(texts, cell_words, cell_texts).join(
        texts.select("node", "copies", *CONTENT), "node"))
    wanted = bit_filter(members.select("key_1"))
    found = docs.select("text").mapInArrow(
        lambda b: _wanted_texts(b, wanted), "n_words bigint, key_1 bigint, key_2 bigint, text string")
    words = members.select(F.sum(F.size("buckets") * F.col("n_words"))).first()[0] or 0
    bins = -(-words // (cell_words // 2)) or 1
    large = F.col("n_blocks") > 1
    cells = (found.groupBy(*CONTENT).agg(F.first("text").alias("text")).join(members, CONTENT)
             .select("node", "copies", "shared", "text", F.inline("buckets"))
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .withColumn("large", F.when(large, F.col("bucket")).otherwise(0))
             .withColumn("bin", F.pmod("bucket", F.lit(bins)).cast("int"))
             .withColumn("cell_a", F.when(large, F.least("block", "other")).otherwise(F.col("bin")))
             .withColumn("cell_b", F.when(large, F.greatest("block", "other")).otherwise(F.col("bin"))))
    verified = materialize(cells.groupBy("large", "cell_a", "cell_b").applyInArrow(
        lambda cell: _linked(cell, threshold), "node bigint, links bigint, linked_to bigint"))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(verified.select("node", "linked_to")).withColumnRenamed("node", "member")
    classes = (texts.select("node", *CONTENT, "first_id", "copies").join(links, "node", "left")
               .join(roots, F.col("node") == F.col("member"), "left")
               .select(*CONTENT, "first_id", F.coalesce("root", "node").alias("class"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.select("doc_id", *CONTENT), classes


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                recall: float = 0.995, cell_words: int = 200_000, cell_texts: int = 1000) -> DataFrame:
    """One row per document: ``class_id``, the smallest id of its class, and ``n_links``.

    Links lead to documents with a similarity of at least ``threshold``, copies
    included. A class is everything that links connect. Where no document of a
    class has an id, ``class_id`` is null.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed, classes = _text_classes(docs, threshold, recall, cell_words, cell_texts)
    smallest = classes.groupBy("class").agg(F.min("first_id").alias("class_id"))
    # Written out, so that Spark can split the rows of a very frequent text.
    texts = materialize(classes.join(smallest, "class").select(*CONTENT, "class_id", "n_links"))
    return signed.join(texts, CONTENT, "left").select(
        F.col("doc_id").alias(doc_id), F.when(F.col("n_words") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _content(texts: pa.Array) -> pa.Array:
    found = map(find_words, slices_of(texts, SLICE))
    keys = np.concatenate([np.zeros((0, 3), dtype=np.int64), *(content_keys(words, word_hashes(words)) for words in found)])
    return pa.StructArray.from_arrays([pa.array(c) for c in keys.T], names=CONTENT)


def drop_near_copies(docs: DataFrame, threshold: float = THRESHOLD, recall: float = 0.995, cell_words: int = 200_000,
                     cell_texts: int = 1000) -> DataFrame:
    """One row of each class, one with the smallest id, with all its columns; rows without words all stay."""
    own = docs.select(F.col("doc_id").cast("long"), "text")
    _, classes = _text_classes(own, threshold, recall, cell_words, cell_texts)
    # The row is found by its id and its text, as other rows may have the same id.
    stays = classes.groupBy("class").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", *CONTENT)).alias("kept")).select(
        F.col("kept.first_id").alias("kept_id"), *[F.col(f"kept.{c}") for c in CONTENT])
    has_words = F.coalesce("text", F.lit("")).rlike(WORD_PATTERN)
    content = F.arrow_udf(_content, "n_words bigint, key_1 bigint, key_2 bigint")
    rows = docs.filter(has_words).select(F.struct("*").alias("row"), content("text").alias("content"))
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("kept_id"))
    for column in CONTENT:
        same &= F.col(f"content.{column}") == F.col(column)
    kept = rows.join(stays, same, "left_semi").dropDuplicates(["content"])
    return kept.select("row.*").union(docs.filter(~has_words))
