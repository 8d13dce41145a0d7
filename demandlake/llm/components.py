"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.sources.tables import materialize


SHARES = 64


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Connect neighbours of each node to the smallest node among them.

    Both ways, only a node's larger neighbours move (large star); else all its
    smaller neighbours and the node itself do (small star). A node's edges are
    dealt over shares, so that no task gets all neighbours of a hub; each share
    is told the smallest of all.
    """
    if both_ways:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = edges.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)))
    shares = edges.groupBy("a", "share").agg(F.min("b").alias("least"))
    smallest = shares.groupBy(F.col("a").alias("node")).agg(F.min("least").alias("least"))
    told = shares.select("a", "share").join(smallest, F.col("a") == F.col("node")).drop("a")
    moving = edges.filter("b > a") if both_ways else edges
    met = moving.join(told, (F.col("a") == F.col("node")) & (moving["share"] == told["share"]))
    if both_ways:
        moved = met.select(F.col("b").alias("a"), F.least("node", "least").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.filter("a <> b").union(smallest)
    return moved.distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of an edge.

    ``edges`` has two integer columns. A hub with very many neighbours is
    aggregated before it is shuffled. Every round is written to the shared
    checkpoint folder; only two numbers per round come to the driver.
    """
    first, second = edges.columns
    edges = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges = materialize(edges.filter("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = materialize(_to_smallest(_to_smallest(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
