"""Each user's last viewed items, kept current while files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.behavior import page_views
from trendlens.operators.ranking import top_n
from trendlens.streaming.keyed_table import KeyedTable
from trendlens.streaming.landed import FILES_PER_BATCH, not_future, read_landed_behavior
from trendlens.streaming.runner import run_available


def latest_items(views: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` items with the largest ``last_view_ts``, smallest id first among equals."""
    return top_n(views, "user_id", [F.col("last_view_ts").desc(), F.col("item_id")], n, rank_col="position")


def recently_viewed_stream(
    spark: SparkSession, landed_dir: str, run_dir: str, n: int = 10, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """``user_id, position, item_id, last_view_ts``: the ``n`` items each user viewed last.

    A keyed table holds only these items. An item that fell off a user's list can't return by an
    older view, since those that displaced it stay ahead of it; a later view brings it back. So
    late and repeated deliveries need no history of views.
    """
    table = KeyedTable(
        f"{run_dir}/table",
        keys={"user_id": "bigint", "item_id": "bigint"},
        highs={"last_view_ts": "bigint"},
        day=F.lit("all"),
        placed_by=("user_id",),
        keep=lambda rows: latest_items(rows, n).drop("position"),
    )
    views = page_views(not_future(read_landed_behavior(spark, landed_dir, files_per_batch)), keys=("user_id", "item_id"))
    views = views.select("user_id", "item_id", F.col("ts").alias("last_view_ts"))
    run_available(spark, views, f"{run_dir}/checkpoint", table.merge)
    return latest_items(table.read(spark), n).select("user_id", "position", "item_id", "last_view_ts")
