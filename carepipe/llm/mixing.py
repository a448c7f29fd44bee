"""Mix sources to target weights by Poisson replication.

Each source has a mean repetition rate that brings its characters to the target
weight.  A document is written as often as the inverse of the Poisson
distribution with that mean says at a uniform number drawn from its hash, so the
mixture needs no coordination between tasks and repeats on every run.  The copies
are then dealt over the cluster and ordered by another hash.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from carepipe.sources.tables import read_table

BROADCAST_SOURCES = 10_000  # with more sources, rates are joined by a shuffle
SPREAD = 64                 # copies of a document that one task makes


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """(source, weight) with weights that follow the characters of a source to a power.

    Power 1 keeps the corpus as it is and 0 weighs all sources alike.
    """
    size = F.sum(F.length("text")).cast("double")
    return docs.groupBy("source").agg(F.pow(F.coalesce(size, F.lit(0.0)), F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, most: float | None = None) -> DataFrame:
    """(source, rate, unmet): mean copies of a document, and the share of the mixture that is missing.

    ``most`` limits the rate.  Only a source that needs more has an unmet share; the others
    do not take it over.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).cast("double").alias("size"))
    joined = sizes.withColumnRenamed("source", "own").join(
        weights.select("source", "weight"), F.col("own").eqNullSafe(F.col("source")))
    totals = joined.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    wanted = F.coalesce(F.expr("try_divide(weight * all_size, all_weight * size)"), F.lit(0.0))
    rate = wanted if most is None else F.least(wanted, F.lit(float(most)))
    return joined.crossJoin(F.broadcast(totals)).select(  # totals is one row
        F.col("own").alias("source"), rate.alias("rate"),
        F.coalesce(F.try_divide((wanted - rate) * F.col("size"), "all_size"), F.lit(0.0)).alias("unmet"))


@lru_cache(1024)
def chances(rate: float) -> tuple[int, np.ndarray]:
    """A number of copies, and the chances of at most as many, one more, and so on.

    Numbers outside have chances that no draw of 53 bits can tell from 0 and 1.
    """
    reach = 12 * math.sqrt(rate) + 20
    first = max(0, int(rate - reach))
    copies = np.arange(first, int(rate + reach) + 1)
    logs = np.array([math.lgamma(k + 1) for k in copies.tolist()])
    return first, np.cumsum(np.exp(copies * math.log(rate) - rate - logs))


@F.pandas_udf(LongType())
def count_copies(rate: pd.Series, draw: pd.Series) -> pd.Series:
    """The inverse of the Poisson distribution with a mean of ``rate``."""
    out, rates, draws = np.zeros(len(rate), np.int64), rate.to_numpy(), draw.to_numpy()
    for mean in np.unique(rates[rates > 0]):
        same = rates == mean
        first, sums = chances(float(mean))
        out[same] = first + np.searchsorted(sums, draws[same], "right")
    return pd.Series(out)


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0, most: float | None = None) -> DataFrame:
    """Replicate the rows of ``docs`` (doc_id, text, source, ...) to the weights of (source, weight).

    Returns the columns of ``docs`` for every copy, in random order; the expected
    number of characters is that of the sources with a weight.  ``most`` limits the mean
    copies of a document, for sources that are too small for their weight; what they
    leave open is told by ``repetition_rates``.  A null source is a source of its own.
    Sources without a row in ``weights``, with weight 0 or without any text get no
    copies; null and empty texts are copied as often as others of their source.  Equal
    rows get equal counts.
    """
    spark = docs.sparkSession
    rates = repetition_rates(docs, weights, most).select("source", "rate").where("rate > 0")
    few = rates.limit(BROADCAST_SOURCES + 1).collect()
    if len(few) <= BROADCAST_SOURCES:
        rates = F.broadcast(spark.createDataFrame(few, rates.schema))
    rates = rates.select(F.col("source").alias("_mix_source"), F.col("rate").alias("_mix_rate"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))

    def counted(rates: DataFrame) -> DataFrame:
        joined = docs.join(rates, F.col("source").eqNullSafe(F.col("_mix_source"))).withColumn("_mix_draw", draw)
        return joined.withColumn("_mix_count", count_copies("_mix_rate", "_mix_draw")).where("_mix_count > 0")

    copies = counted(rates.where(F.col("_mix_rate") <= SPREAD)).withColumn("_mix_copy", F.explode(F.expr("sequence(1, _mix_count)")))
    if len(few) > BROADCAST_SOURCES or any(row.rate > SPREAD for row in few):
        # many copies of one document are made by several tasks
        parts = (counted(rates.where(F.col("_mix_rate") > SPREAD))
                 .withColumn("_mix_part", F.explode(F.expr(f"sequence(0, (_mix_count - 1) div {SPREAD})")))
                 .repartition("_mix_draw", "_mix_part"))
        copies = copies.union(parts.withColumn("_mix_copy", F.explode(F.expr(
            f"sequence(_mix_part * {SPREAD} + 1, least((_mix_part + 1) * {SPREAD}, _mix_count))"))).drop("_mix_part"))
    copies = copies.withColumn("_mix_order", F.xxhash64(F.lit(seed + 1), "doc_id", "_mix_draw", "_mix_copy"))
    return copies.repartition("_mix_order").sortWithinPartitions("_mix_order").select(*docs.columns)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, with the weights of large sources tempered by a square root."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, tempered_weights(docs))
