"""Items that the same users buy.

Two items are partners if somebody bought both. Most users buy few items, and all pairs of those
are counted. A buyer of thousands of items would make millions of pairs, nearly all of them between
items that have nothing else in common, so those are never listed. Items bought by the same set of
such heavy buyers form a class: all of them share these buyers with any other class alike. For
each class, the few items that share most heavy buyers with it stand for all the rest, as an item
needs no more than ``n`` partners; where light buyers add to a pair, it is counted in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.behavior import is_behavior
from trendlens.operators.ranking import top_n
from trendlens.sources.sinks import materialize
from trendlens.sources.tables import read_table

HEAVY_BUYER = 200


def _light_pairs(bought: DataFrame) -> DataFrame:
    """``item_id, other_item_id, light``: pairs in both directions with their light buyers."""
    baskets = bought.groupBy("user_id").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    firsts = baskets.select("items", F.posexplode("items").alias("at", "low"))
    pairs = firsts.select("low", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("high"))
    counted = pairs.groupBy("low", "high").agg(F.count("*").alias("light"))
    both = F.array(
        F.struct(F.col("low").alias("item_id"), F.col("high").alias("other_item_id")),
        F.struct(F.col("high").alias("item_id"), F.col("low").alias("other_item_id")),
    )
    return counted.select(F.explode(both).alias("pair"), "light").select("pair.*", "light")


def _closest_items(classes: DataFrame, n: int) -> DataFrame:
    """``users, other_item_id, shared``: for each class the ``n + 1`` items that share most heavy
    buyers with it, smallest id first among equals. One of them may be the item that asks."""
    firsts = top_n(classes, "users", F.col("item_id"), n + 1).groupBy("users").agg(F.collect_list("item_id").alias("items"))
    members = firsts.withColumn("user_id", F.explode("users"))
    others = members.select("user_id", F.col("users").alias("other_users"), F.col("items").alias("other_items"))
    shared = members.join(others, "user_id").groupBy("users", "other_users").agg(
        F.count("*").alias("shared"), F.first("other_items").alias("items")
    )
    near = shared.select("users", "shared", F.explode("items").alias("other_item_id"))
    return top_n(near, "users", [F.col("shared").desc(), F.col("other_item_id")], n + 1).drop("rank")


def bought_together(behavior: DataFrame, n: int = 10, heavy_buyer: int = HEAVY_BUYER) -> DataFrame:
    """``item_id, rank, other_item_id, buyers``: the ``n`` items most often bought by an item's buyers.

    ``buyers`` counts users who bought both items, however often; partners are ranked by it, then
    by id. Users with more than ``heavy_buyer`` items are heavy; the result doesn't depend on it.
    """
    spark = behavior.sparkSession
    bought = behavior.where(is_behavior("buy") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    bought = materialize(spark, bought.select("user_id", "item_id").distinct(), "bought")
    heavy = bought.groupBy("user_id").agg(F.count("*").alias("items")).where(F.col("items") > heavy_buyer).select("user_id")
    pairs = _light_pairs(bought.join(heavy, "user_id", "left_anti"))
    classes = bought.join(heavy, "user_id").groupBy("item_id").agg(F.array_sort(F.collect_list("user_id")).alias("users"))
    classes = materialize(spark, classes, "heavy-buyers")
    if not classes.isEmpty():
        others = classes.select(F.col("item_id").alias("other_item_id"), F.col("users").alias("other_users"))
        in_both = F.coalesce(F.size(F.array_intersect("users", "other_users")), F.lit(0))
        pairs = pairs.join(classes, "item_id", "left").join(others, "other_item_id", "left")
        pairs = pairs.select("item_id", "other_item_id", (F.col("light") + in_both).alias("light"))
        near = classes.join(_closest_items(classes, n), "users").where("item_id != other_item_id")
        # A pair that light buyers share as well is in both tables; its full count is the larger one.
        pairs = pairs.union(near.select("item_id", "other_item_id", "shared"))
        pairs = pairs.groupBy("item_id", "other_item_id").agg(F.max("light").alias("light"))
    ranked = top_n(pairs.withColumnRenamed("light", "buyers"), "item_id", [F.col("buyers").desc(), F.col("other_item_id")], n)
    return ranked.select("item_id", "rank", "other_item_id", "buyers")


def bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bought_together(read_table(spark, tables_dir, "user_behavior"))
