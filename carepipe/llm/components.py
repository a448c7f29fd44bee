"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepipe.llm.blocks import settle


def large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    sides = links.union(links.select("low", "node")).toDF("node", "other")
    lowest = sides.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return sides.join(lowest, "node").where("other > node").select(F.col("other").alias("node"), "low")


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = links.join(lowest, "node").where("low > lowest").select(F.col("low").alias("node"), "lowest")
    return moved.union(lowest).toDF("node", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, low): the smallest node that can be reached, for every linked node but those themselves.

    Takes links as two columns of comparable ids.  Stars are merged until they no
    longer change, which takes a logarithmic number of rounds; each round is written
    to the shared checkpoint folder.
    """
    first, second = links.columns
    links = settle(links.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("low")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links
        state, links = now, settle(small_star(large_star(links)))
