"""Profiling of raw tables: shape, column completeness, numeric summaries,
whole-row repeats, distinct values and ordered peeks.

Every profile is one aggregate over the table (partial per task, merged after
one shuffle); nothing is collected to the driver except the one-row results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlake.functions.text import nan_to_null
from demandlake.sources.tables import materialize, write_out

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType,
                 T.FloatType, T.DecimalType)


def table_shape(df: DataFrame) -> DataFrame:
    """Rows (repeats included) and columns of a table."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("filas"),
                  F.lit(len(df.columns)).cast("int").alias("columnas"))


def column_profile(df: DataFrame) -> DataFrame:
    """Name, type and non-null count of every column, in table order.

    One aggregate computes every count; the single result row is then laid
    out as one row per column. NaN counts as a value.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).cast("int").alias("posicion"),
                        F.lit(f.name).alias("columna"),
                        F.lit(f.dataType.simpleString()).alias("tipo"),
                        F.col(f"_c{i}").cast("bigint").alias("no_nulos"),
                        (F.col("_n") - F.col(f"_c{i}")).cast("bigint").alias("nulos"))
               for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*structs)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def ranged_value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Copies of every distinct value of each column, range-partitioned by
    ``(_c, _v)`` and checkpointed.

    Columns: ``_c`` (position in ``columns``), ``_v`` (the value as double),
    ``_k`` (its copies) and ``_pid`` (its range partition). NaN and null are
    skipped. The counting is partial per task, so ties cost one row and a
    value held by a third of all rows is no hotter than any other.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_c"), nan_to_null(F.col(f"`{c}`").cast("double")).alias("_v"))
        for i, c in enumerate(columns)]))
    values = df.select(pairs.alias("_p")).select("_p._c", "_p._v").where(F.col("_v").isNotNull())
    counts = values.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_k"))
    return materialize(counts.repartitionByRange("_c", "_v")
                       .withColumn("_pid", F.spark_partition_id()))


def exact_quantiles(df: DataFrame, columns: list[str],
                    probs: tuple[float, ...] = (0.25, 0.5, 0.75),
                    counts: DataFrame | None = None) -> DataFrame:
    """Exact quantiles of several numeric columns, computed without gathering a
    column into one task.

    Columns: ``_c`` (position in ``columns``) and ``q0, q1, ...`` (one per
    probability). A quantile at probability q interpolates linearly between
    the order statistics at ranks floor(q (n - 1)) and ceil(q (n - 1)),
    counting from 0, as ``percentile`` does; NaN and null are skipped.

    The values are counted per column and distinct value
    (``ranged_value_counts``, or ``counts`` when the caller has them). Each
    range partition's total, one small row per partition and column, gives
    the partition its offset, and a running count within the partition gives
    every distinct value the span of ranks it covers. Only the values whose
    span holds a needed rank survive, at most two per quantile.
    """
    ranged = counts if counts is not None else ranged_value_counts(df, columns)
    # One row per range partition and column: bounded by the partition count.
    totals = ranged.groupBy("_c", "_pid").agg(F.sum("_k").alias("_t"))
    before = Window.partitionBy("_c").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_c", "_pid",
                            F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
                            F.sum("_t").over(Window.partitionBy("_c")).alias("_n"))
    running = Window.partitionBy("_pid", "_c").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    spans = (ranged.join(F.broadcast(offsets), ["_c", "_pid"])
             .withColumn("_last", F.col("_off") + F.sum("_k").over(running) - 1)
             .withColumn("_first", F.col("_last") - F.col("_k") + 1))
    covers = []
    for j, q in enumerate(probs):
        pos = F.lit(q) * (F.col("_n") - 1)
        spans = (spans.withColumn(f"_lo{j}", F.floor(pos)).withColumn(f"_hi{j}", F.ceil(pos))
                 .withColumn(f"_pos{j}", pos))
        covers += [F.col(f"_lo{j}").between(F.col("_first"), F.col("_last")),
                   F.col(f"_hi{j}").between(F.col("_first"), F.col("_last"))]
    needed = spans.where(reduce(lambda a, b: a | b, covers))
    aggs = []
    for j in range(len(probs)):
        for end in ("lo", "hi"):
            at = F.col(f"_{end}{j}").between(F.col("_first"), F.col("_last"))
            aggs.append(F.max(F.when(at, F.col("_v"))).alias(f"_{end}v{j}"))
        aggs += [F.first(f"_pos{j}").alias(f"_pos{j}"), F.first(f"_lo{j}").alias(f"_lo{j}"),
                 F.first(f"_hi{j}").alias(f"_hi{j}")]
    picked = needed.groupBy("_c").agg(*aggs)
    outs = []
    for j in range(len(probs)):
        lo, hi, pos = F.col(f"_lo{j}"), F.col(f"_hi{j}"), F.col(f"_pos{j}")
        lov, hiv = F.col(f"_lov{j}"), F.col(f"_hiv{j}")
        outs.append(F.when(lo == hi, lov)
                    .otherwise((hi - pos) * lov + (pos - lo) * hiv).alias(f"q{j}"))
    return picked.select("_c", *outs)


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of
    each numeric column; NaN is treated as null.

    The table is read once: every statistic comes from the checkpointed
    per-value counts of ``ranged_value_counts``. Count, mean and extremes are
    one aggregate over them; the deviation is a second pass over the counts
    around the mean (two-pass, so no cancellation); the quartiles are exact
    (``exact_quantiles``). No column is gathered in one task.
    """
    cols = columns or numeric_columns(df)
    counts = ranged_value_counts(df, cols)
    k, v = F.col("_k"), F.col("_v")
    first = counts.groupBy("_c").agg(
        F.sum(k).alias("n"), (F.sum(k * v) / F.sum(k)).alias("media"),
        F.min(v).alias("minimo"), F.max(v).alias("maximo"))
    # One row per column: the broadcast is bounded by the column count.
    spread = (counts.join(F.broadcast(first.select("_c", "media")), "_c")
              .groupBy("_c").agg(F.sum(k * F.pow(v - F.col("media"), 2)).alias("_ss")))
    names = df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_c"), F.lit(c).alias("columna")) for i, c in enumerate(cols)])))
    quartiles = exact_quantiles(df, cols, counts=counts)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (names.join(first, "_c", "left").join(spread, "_c", "left")
            .join(quartiles, "_c", "left").orderBy("_c")
            .select("columna", n.alias("n"), "media",
                    F.when(n >= 2, F.sqrt(F.col("_ss") / (n - 1))).alias("desv"), "minimo",
                    F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"),
                    "maximo"))


DIGEST = ["_digest_1", "_digest_2"]


def row_digest(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of whole rows: equal for copies (null equal to null, NaN to NaN).

    Among 10^12 different rows, the chance that any two agree in both is below 10^-14.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    # Hashing skips nulls, so their places are hashed as well.
    nulls = F.array(*[c.isNull() for c in columns])
    return [F.xxhash64(nulls, *columns).alias(DIGEST[0]), F.xxhash64(F.lit(1), *columns, nulls).alias(DIGEST[1])]


def row_counts(df: DataFrame, keep: list[Column] | None = None) -> DataFrame:
    """The number of copies (``_copies``) of each distinct row, by digest; only digests are shuffled.

    ``keep`` names columns or conditions of the row to carry along.
    """
    kept = df.select(*row_digest(df), *(keep or []))
    return kept.groupBy(*kept.columns).agg(F.count(F.lit(1)).alias("_copies"))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Rows beyond the first copy, and distinct rows that occur more than once."""
    return row_counts(df).agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicados"),
        F.count_if(F.col("_copies") > 1).cast("bigint").alias("filas_repetidas"))


def drop_all_duplicates(df: DataFrame) -> DataFrame:
    """Keep only rows that occur exactly once; repeated rows vanish entirely.

    The digests of repeated rows are written out first. If they are few, they
    are sent to the rows, which then aren't shuffled at all.
    """
    repeated = write_out(row_counts(df).where(F.col("_copies") > 1).select(*DIGEST))
    return df.select("*", *row_digest(df)).join(repeated, DIGEST, "left_anti").select(*[F.col(f"`{c}`") for c in df.columns])


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column, null as one value, with their line counts."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n_lineas"))


def dense_order(df: DataFrame, col: str, out: str = "orden") -> DataFrame:
    """Number the rows 1, 2, ... in ascending order of ``col`` without moving
    all rows into one task.

    A range-partitioned sort orders the rows across partitions; per-partition
    counts (one small row per partition) give each partition its offset, and
    the position inside a partition comes from the monotonically increasing id.
    Null keys get a null number.
    """
    keyed = df.where(F.col(col).isNotNull())
    nulls = df.where(F.col(col).isNull()).withColumn(out, F.lit(None).cast("bigint"))
    ordered = (keyed.orderBy(col)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = (ordered.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
                .withColumn(out, (F.col("_off") + F.col("_mid")
                                  - F.shiftleft(F.col("_pid").cast("bigint"), 33) + 1)
                            .cast("bigint"))
                .drop("_pid", "_mid", "_off"))
    return numbered.unionByName(nulls)


def head_rows(df: DataFrame, order_by: list[str], n: int = 5, out: str = "orden") -> DataFrame:
    """First ``n`` rows in the given order, numbered 1..n (a per-task top-n
    followed by a merge, never a full sort on one task)."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn(out, F.row_number().over(w).cast("int"))


def tail_rows(df: DataFrame, order_by: list[str], n: int = 5, out: str = "orden") -> DataFrame:
    """Last ``n`` rows of the given ascending order, numbered 1..n ascending."""
    bottom = df.orderBy(*[F.col(c).desc_nulls_first() for c in order_by]).limit(n)
    w = Window.orderBy(*order_by)
    return bottom.withColumn(out, F.row_number().over(w).cast("int"))
