"""Connected components of a graph held in a DataFrame.

Each round links every node to the smallest node it knows of, first from the side of the
larger neighbours and then from that of the smaller ones, until each component is a star
around its smallest node. A round is two groupings and two joins; nothing is collected,
and the links only get fewer. Rounds grow with the logarithm of a component's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.sources.sinks import materialize


def _link_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node next to it."""
    both = links.union(links.select("b", "a").toDF("a", "b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.toDF("a", "b")).where("a != b").distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``: orderable, not null), where
    ``root`` is the smallest node of the component. No links give an empty result."""
    spark = links.sparkSession
    links = materialize(spark, links.where("a != b").distinct(), "links")
    before, now = None, _signature(links)
    while now != before:
        links = materialize(spark, _link_smaller(_link_larger(links)), "links")
        before, now = now, _signature(links)
    # Every node but the smallest of a component is now linked to that one.
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
