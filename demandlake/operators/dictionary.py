"""Maintenance of the model-name dictionary: key conflicts, product
identifiers and suggestions for unmapped raw names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.text import normal_form, product_id


def key_conflicts(dictionary: DataFrame) -> DataFrame:
    """Keys that match more than one entry after upper-casing (null keys form
    one group), with their distinct upper-cased targets."""
    target = F.upper("modelo_nue")
    return (dictionary.groupBy(F.upper("modelo_ant").alias("clave"))
            .agg(F.count(F.lit(1)).alias("n_filas"),
                 (F.countDistinct(target)
                  + F.max(F.when(F.col("modelo_nue").isNull(), 1).otherwise(0))).alias("n_destinos"),
                 F.sort_array(F.collect_set(target)).alias("destinos"))
            .where(F.col("n_filas") > 1)
            .select("clave", F.col("n_filas").cast("bigint"), F.col("n_destinos").cast("bigint"),
                    "destinos"))


def product_names(dictionary: DataFrame) -> DataFrame:
    """Product identifier of every distinct standard name, and whether another
    distinct name yields the same identifier."""
    names = (dictionary.where(F.col("modelo_nue").isNotNull()).select("modelo_nue").distinct()
             .withColumn("producto", product_id("modelo_nue")))
    w = Window.partitionBy("producto")
    return names.withColumn("colision", F.count(F.lit(1)).over(w) > 1)


def suggest_entries(unmapped: DataFrame, dictionary: DataFrame) -> DataFrame:
    """A standard name for each unmapped raw model whose normal form (upper
    case, letters and digits only) matches exactly one dictionary name."""
    d = dictionary.where(F.col("modelo_nue").isNotNull())
    target = F.upper("modelo_nue").alias("destino")
    forms = (d.select(normal_form("modelo_ant").alias("forma"), target)
             .unionByName(d.select(normal_form("modelo_nue").alias("forma"), target))
             .where(F.col("forma").isNotNull()).distinct())
    candidates = (forms.groupBy("forma")
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("destino").alias("_d"))
                  .select("forma", F.when(F.col("_n") == 1, F.col("_d")).alias("propuesta")))
    models = (unmapped.where(F.col("modelo_mercaderia").isNotNull())
              .groupBy(F.upper("modelo_mercaderia").alias("modelo"))
              .agg(F.count(F.lit(1)).alias("n_lineas")))
    return (models.join(candidates, normal_form("modelo") == candidates["forma"], "left")
            .select("modelo", "n_lineas", "propuesta"))
