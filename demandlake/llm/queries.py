"""Jobs over a folder of source tables: each reads whole tables and returns one result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.llm import (
    chat, collocations, exact_dedup, mixing, near_dedup, packing, page_text, passages, personal_data, quality, token_counts,
    toxicity, whitening)
from demandlake.llm.vocabulary import default_vocabulary
from demandlake.shipping import ship_package
from demandlake.sources.tables import materialize, read_table


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality statistics, whether it fails the base rules, and the verdict."""
    judged = quality.judge_pages(read_table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_kept")])


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of equal texts and the copy that stays."""
    return exact_dedup.exact_copies(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes, repeats counted."""
    docs = read_table(spark, base_dir, "documents")
    sizes = materialize(mixing.numbered_rows(docs, "doc_id"))
    weights = materialize(mixing.repeating_weights(sizes))
    mix = mixing.mix_sources(sizes.select(F.col("key").alias("doc_id"), "source", "size"), weights).groupBy(
        F.col("doc_id").alias("drawn")).agg(F.sum("size").alias("taken"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).join(
        weights.withColumnRenamed("source", "w_source"), F.col("source").eqNullSafe(F.col("w_source")))
    targets = mixing.source_targets(totals, 1.5, 2).select(
        F.col("source").alias("t_source"), "source_size", "target")
    return (sizes.join(mix, F.col("key") == F.col("drawn"), "left")
            .join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("t_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_dedup.near_copies(read_table(spark, base_dir, "documents"))


def token_counts_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's number of words and of greedy word pieces."""
    ship_package(spark)
    docs = read_table(spark, base_dir, "documents")
    counted = docs.select("doc_id", token_counts.token_counts(F.col("text"), default_vocabulary()).alias("counts"))
    return counted.select("doc_id", "counts.*")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's pieces with their place in the packed training sequences."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), default_vocabulary())


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = chat.parse_turns(row["formatted"])
            learned = "".join(chat.unescape(row["formatted"][s["start"]:s["end"]]) for s in row["loss_spans"])
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append({
                "conv_id": row["conv_id"], "n_turns": len(turns),
                "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(), "loss_chars": len(learned),
                "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(), "formatted_chars": len(row["formatted"])})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of the text that counts for the loss."""
    return chat.format_chats(turns).mapInArrow(
        _read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                    "formatted_chars bigint")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents, by checksum of the id, is held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    index = toxicity.fit_examples(docs, labels.filter(~held_out))
    return toxicity.score_texts(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the patterns' finds, and all spans."""
    docs = read_table(spark, base_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = found.withColumn("base", F.expr("filter(spans, s -> not s.added)"))
    return base.select(
        "doc_id", *[F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}")
                    for k in personal_data.KINDS],
        F.sha2(F.expr(written.format("base")), 256).alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of fifty words and more that documents share, small changes included."""
    return passages.repeated_passages(read_table(spark, base_dir, "documents"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding, quantised to whole numbers first."""
    rows = whitening.finite_vectors(read_table(spark, base_dir, "embeddings"), "embedding").select(
        "vec_id", F.expr("transform(embedding, c -> floor(1024 * double(c)) + 100000)").alias("vector"))
    fit = whitening.fit_whitening(rows)
    sums = ", ".join(f"{s}L" for s in fit.sums)
    # Exact, as the products may pass 64 bits.
    deviation = F.expr(f"aggregate(zip_with(vector, array({sums}), (x, s) -> cast({fit.count}L * x - s as decimal(19, 0))), "
                       "cast(0 as decimal(38, 0)), (a, d) -> cast(a + d * d as decimal(38, 0)))")
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    parts = whitening.whiten(rows, fit).select("vec_id", deviation.cast("long").alias("deviation"),
                                               F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(whitening.identity_error(rows, fit)).alias("identity_error"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = page_text.extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two or three words with ten occurrences or more."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))
