"""From raw documents to packed training sequences, in five stages.

Every stage takes the rows its predecessor kept and returns documents with the
same columns; the last returns the packed pieces. ``run`` writes each stage's
result as Parquet under the shared checkpoint folder and reads it back, so a
lost executor never reaches further back than the current stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandlake.llm.exact_dedup import drop_exact_copies
from demandlake.llm.mixing import mixed_documents
from demandlake.llm.near_dedup import drop_near_copies
from demandlake.llm.packing import pack_documents
from demandlake.llm.quality import keep_good_pages
from demandlake.llm.vocabulary import default_vocabulary
from demandlake.sources.tables import checkpoint_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or stand on a rejected host."""
    return keep_good_pages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the training mix: a document comes as often as its source's weight asks, up to twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the mix into token sequences and say where each piece lies."""
    return pack_documents(docs, default_vocabulary())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
