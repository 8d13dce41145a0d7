"""Data-quality reports per load batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.functions.calendar import month_end
from demandlake.operators.profiling import row_counts


def quality_by_batch(declarations: DataFrame) -> DataFrame:
    """Per load batch: lines, whole-row repeats, and incomplete or suspicious lines.

    Rows are grouped by digest, with what makes them suspicious, so copies are
    counted without shuffling whole rows.
    """
    copies, units, model = F.col("_copies"), F.col("unidades"), F.col("modelo_mercaderia")
    faults = {
        "n_sin_fecha": F.col("fech_ingreso").isNull(),
        "n_sin_unidades": units.isNull() | F.isnan(units),
        "n_negativas": F.coalesce(units < 0, F.lit(False)),
        "n_sin_remitente": F.col("remitente").isNull(),
        "n_sin_modelo": model.isNull() | (F.trim(model) == ""),
    }
    rows = row_counts(declarations, [F.col("lote"), *[fault.alias(name) for name, fault in faults.items()]])
    return rows.groupBy("lote").agg(
        F.sum(copies).cast("bigint").alias("n_lineas"),
        F.sum(copies - 1).cast("bigint").alias("n_repetidas"),
        *[F.sum(F.when(F.col(name), copies).otherwise(0)).cast("bigint").alias(name) for name in faults])


def late_by_batch(declarations: DataFrame, days: int = 30) -> DataFrame:
    """Per load batch: lines entered more than ``days`` days before loading,
    the months they reopen and the longest delay in whole days."""
    delay_us = F.expr("timestampdiff(MICROSECOND, fech_ingreso, fecha_carga)")
    late = F.col("fech_ingreso").isNotNull() & (delay_us > F.lit(days * 86_400_000_000))
    whole_days = F.floor(delay_us / F.lit(86_400_000_000)).cast("bigint")
    return declarations.groupBy("lote").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lineas"),
        F.count_if(late).cast("bigint").alias("n_tardias"),
        F.countDistinct(F.when(late, month_end("fech_ingreso"))).cast("bigint")
        .alias("meses_reabiertos"),
        F.max(F.when(late, whole_days)).alias("max_retraso_dias"),
    )
