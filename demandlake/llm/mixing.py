"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

The documents of each source fall into blocks by a hash of their id, which
also puts the blocks in random order. A source gives the mix whole passes over
its blocks and, for the remainder of its target, the first blocks of one more
pass, cut to a document inside the last one. These exact block quotas are then
split among the output shards: a tree halves the shards again and again and
draws each half's blocks per source without replacement, so every shard gets a
fair random share and the quotas always add up. A shard draws its own disjoint
run of the permuted blocks and shuffles the documents locally.

Everything is DataFrame and SQL functions. The table of sources is small: a mix
names a weight for each, and the tree keeps one array entry per source.

Defined cases: a null text has no words; a null source is a source of its own;
documents without words are never drawn; an empty table gives an empty mix;
each row is drawn by itself, whether its id is missing, shared or its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.llm.words import WORD_PATTERN
from demandlake.sources.tables import materialize

# A source has at least this many blocks, and a shard this many of all blocks on average.
MIN_BLOCKS = 1024
SHARD_BLOCKS = 8


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def source_targets(sizes: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` words to a table of ``source``, ``weight``, ``source_size``.

    Sources share ``share`` of all words by weight. None gives more than
    ``max_repeats`` times its size; what it can't give goes to the others by
    weight. Ordered by size per weight, the sources at their limit come first,
    so one running sum finds the common level of the rest.
    """
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = max_repeats * F.col("source_size").cast("double")
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = sizes.withColumn("limit", limit).withColumn("level", left / F.sum("weight").over(after))
    # The level rises up to the first source that stays below its limit, then falls.
    common = F.max("level").over(everything)
    return (levels.withColumn("common", common)
            .withColumn("target", F.least("limit", F.col("common") * F.col("weight")))
            .drop("limit", "level", "common"))


def _block_plan(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """For each block, the source's whole passes and how much ``room`` its last pass has from here on."""
    blocks = docs.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    in_order = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("whole", passes.cast("int"))
            .select(F.col("source").alias("t_source"), "whole", "source_size", "target"))
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    return (blocks.withColumn("before", F.coalesce(F.sum("block_size").over(in_order), F.lit(0)))
            .join(plan, F.col("source").eqNullSafe(F.col("t_source")))
            .select(F.col("source").alias("b_source"), F.col("block").alias("b_block"), "block_size",
                    (rest - F.col("before")).alias("room"), "whole", "source_size", "target"))


def _draw(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``whole``, the passes that hold each document, and ``last_pass``, whether the cut pass has it too."""
    joined = docs.join(blocks, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("block") == F.col("b_block")))
    whole_block = F.col("room") >= F.col("block_size")
    cut_block = (F.col("room") > 0) & ~whole_block
    # Inside the block that is cut: documents in random order while they fit,
    # then the one document that comes closest to what is still missing.
    in_block = Window.partitionBy("source")
    random_order = in_block.orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = joined.filter(cut_block).withColumn("fits", F.sum("size").over(random_order) <= F.col("room"))
    missing = F.col("room") - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(in_block)
    cut = cut.withColumn("missing", missing)
    off = F.abs(F.col("missing") - F.col("size"))
    closest = F.row_number().over(in_block.orderBy("fits", off, "order", "doc_id")) == 1
    cut = cut.withColumn("last_pass", F.col("fits") | (closest & (off < F.col("missing"))))
    columns = [*docs.columns, "whole", "source_size", "target", "last_pass"]
    others = joined.filter(~cut_block).withColumn("last_pass", whole_block & (F.col("room") > 0))
    return others.select(columns).union(cut.select(columns))


def _log_factorial(n: str) -> str:
    """ln(n!) by Stirling's series, shifted by eight to be exact to about 12 digits."""
    x = f"({n} + 9D)"
    steps = " * ".join(f"({n} + {k}D)" for k in range(1, 9))
    return (f"(({x} - 0.5D) * ln({x}) - {x} + {0.5 * math.log(2 * math.pi)!r}D + 1D / (12D * {x})"
            f" - 1D / (360D * {x} * {x} * {x}) - ln({steps}))")


def _log_choose(n: str, k: str) -> str:
    return f"({_log_factorial(n)} - {_log_factorial(k)} - {_log_factorial(f'({n} - {k})')})"


def hypergeometric(total: str, marked: str, drawn: str, chance: str) -> str:
    """SQL for the number of marked items among ``drawn`` of ``total``, where ``chance`` falls in its distribution.

    Sums probabilities over twelve standard deviations around the mean, which
    leaves out less than 1e-30 of the distribution.
    """
    mean = f"({drawn} * {marked} / greatest({total}, 1D))"
    reach = f"(12D * sqrt({mean} * (1D - {marked} / greatest({total}, 1D))) + 12D)"
    low = f"cast(greatest(0D, {drawn} + {marked} - {total}, floor({mean} - {reach})) as int)"
    high = f"cast(least({marked}, {drawn}, ceil({mean} + {reach})) as int)"
    chance_of = (f"exp({_log_choose(marked, 'k')} + {_log_choose(f'({total} - {marked})', f'({drawn} - k)')}"
                 f" - {_log_choose(total, drawn)})")
    return (f"aggregate(sequence({low}, {high}), named_struct('sum', 0D, 'pick', {low}), (a, k) -> "
            f"named_struct('sum', a.sum + {chance_of}, 'pick', if(a.sum < {chance}, k, a.pick)), a -> a.pick)")


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split exact block quotas (``source``, ``quota``) among shards.

    Returns ``source``, ``shard``, ``first`` and ``blocks``: the shard's own run
    in the source's permuted sequence of blocks.
    """
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct(
        F.coalesce(F.col("source"), F.lit("")).alias("name"), "source", F.col("quota").cast("int").alias("blocks"),
        F.lit(0).alias("first")))).alias("parts")).select(F.lit(0).alias("shard"), F.lit(shards).alias("width"), "parts")
    draw = hypergeometric("s.total", "cast(p.blocks as double)", "s.room",
                          f"((xxhash64({seed}, shard, width, p.source, p.first) & 1048575) + 0.5D) / 1048576D")
    # One source after the other: how many of the left half's blocks are its own.
    left = (f"aggregate(parts, named_struct('total', blocks, 'room', room, 'out', cast(array() as array<int>)), "
            f"(s, p) -> transform(array({draw}), n -> named_struct('total', s.total - p.blocks, "
            f"'room', s.room - n, 'out', concat(s.out, array(n))))[0], s -> s.out)")
    half = ("named_struct('shard', cast({shard} as int), 'width', cast({width} as int), 'parts', zip_with(parts, taken, "
            "(p, n) -> named_struct('name', p.name, 'source', p.source, 'blocks', {blocks}, 'first', {first})))")
    halves = [half.format(shard="shard", width="width div 2", blocks="n", first="p.first"),
              half.format(shard="shard + width div 2", width="width - width div 2", blocks="p.blocks - n",
                          first="p.first + n")]
    for _ in range(math.ceil(math.log2(shards))):
        nodes = (nodes.withColumn("blocks", F.expr("aggregate(parts, 0D, (a, p) -> a + p.blocks)"))
                 .withColumn("room", F.expr("round(blocks * (width div 2) / width)"))
                 .withColumn("taken", F.expr(left))
                 .select(F.explode(F.array(*map(F.expr, halves))).alias("half")).select("half.*")
                 .filter("width > 0").repartition("shard"))
    return nodes.select("shard", F.explode("parts").alias("p")).filter("p.blocks > 0").select(
        "p.source", "shard", "p.first", "p.blocks")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: int = 2,
                shard_words: int = 20_000_000, seed: int = 0) -> DataFrame:
    """Draw the mix: one row per drawn copy of a document.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (words), and ids that
    differ (see ``numbered_rows``); ``weights`` one row per source. Returns ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, ``copy``, ``shard`` and ``position``, the place in the shard.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("w_source"), F.col("weight").cast("double"))
    sizes = sizes.join(weights, F.col("source").eqNullSafe(F.col("w_source"))).drop("w_source")
    targets = materialize(source_targets(sizes, share, max_repeats))
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    shards = max(1, math.ceil(words / shard_words))
    n_blocks = max(MIN_BLOCKS, SHARD_BLOCKS * shards)
    order = F.xxhash64(F.lit(seed), "doc_id")
    docs = docs.select("doc_id", "source", "size", order.alias("order"),
                       F.pmod(order, F.lit(n_blocks)).cast("int").alias("block"))
    blocks = materialize(_block_plan(docs, targets))
    drawn = _draw(docs, blocks).filter("size > 0 and (whole > 0 or last_pass)")
    copies = F.sequence(F.lit(0), F.col("whole") + F.col("last_pass").cast("int") - 1)
    drawn = (drawn.withColumn("copy", F.explode(copies))
             .withColumn("rank", F.col("copy") * n_blocks + F.col("block")))
    used = F.when(F.col("room") > 0, F.col("b_block") + 1).otherwise(0)
    quotas = blocks.groupBy(F.col("b_source").alias("source")).agg(
        F.max(F.col("whole") * n_blocks + used).alias("quota"))
    runs = split_quotas(quotas, shards, seed)
    places = runs.select(F.col("source").alias("p_source"), "shard", F.explode(
        F.expr("sequence(first, first + blocks - 1)")).alias("p_rank"))
    mixed = drawn.join(places, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("rank") == F.col("p_rank")))
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "copy"), "doc_id", "copy")
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copy", "shard",
                        F.row_number().over(shuffled).alias("position"))


def repeating_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """A weight for each source: the given ones in turn, sources by code point, null last."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"))


def numbered_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """``source`` and ``size`` of every row, and ``key``, which differs for all rows: a hash of its content and a number.

    The draw goes by the key, so it doesn't depend on how rows are partitioned.
    """
    content = F.xxhash64("doc_id", "source", "text").alias("content")
    sizes = docs.select(*columns, "source", word_count(F.col("text")).alias("size"), content)
    number = F.row_number().over(Window.partitionBy("content").orderBy(*columns, "size"))
    return sizes.select(*columns, F.struct("content", number.alias("number")).alias("key"), "source", "size")


def mixed_documents(docs: DataFrame, **options: float) -> DataFrame:
    """Mix whole rows: each as often as it is drawn, shuffled within its shard."""
    # Written out, as the ids of rows would change if they were computed again.
    rows = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")))
    sizes = materialize(numbered_rows(rows.select("row_id", "row.doc_id", "row.source", "row.text"), "row_id"))
    mix = mix_sources(sizes.withColumnRenamed("key", "doc_id"), repeating_weights(sizes), **options)
    drawn = mix.select(F.col("doc_id").alias("drawn"), "shard", "position")
    places = sizes.select("key", F.col("row_id").alias("drawn_id")).join(drawn, F.col("key") == F.col("drawn"))
    mixed = rows.join(places.select("drawn_id", "shard", "position"), F.col("row_id") == F.col("drawn_id"))
    return mixed.repartition("shard").sortWithinPartitions("shard", "position").select("row.*")
