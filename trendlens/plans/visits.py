"""What users do over time: activity sessions, the way to a purchase, visitors of the day.

Rows are first counted per user and short stretch of time, with partial counts before the
shuffle, so a user with a large share of all rows sends only a few rows a day to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.event_time import epoch_floor
from trendlens.operators.behavior import PAGE_VIEW, is_behavior
from trendlens.sources.tables import read_table

DAY_S = 86_400


def session_activity(behavior: DataFrame, gap: int = 1800) -> DataFrame:
    """``user_id, session_start, session_end, events, views``: a user's rows, split wherever
    ``gap`` seconds or more pass without one.

    Rows in the same ``gap``-long stretch of the clock always share a session, so sessions are
    put together from one row per user and stretch.
    """
    stretches = behavior.groupBy("user_id", epoch_floor("ts", gap).alias("_stretch")).agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(is_behavior(PAGE_VIEW), 1)).alias("_views"),
    )
    along = Window.partitionBy("user_id").orderBy("_stretch")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(along) >= gap, F.lit(True))
    numbered = stretches.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(along))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum("_views").alias("views"),
    ).drop("_session")


def purchase_paths(behavior: DataFrame) -> DataFrame:
    """``user_id, item_id, buy_ts, views, first_view_ts, last_view_ts``: for every purchase, the
    user's views of the item up to that second. Redelivered rows count once."""
    events = behavior.where(F.col("behavior").isin(PAGE_VIEW, "buy")).select("user_id", "item_id", "ts", "behavior")
    moments = events.groupBy("user_id", "item_id", "ts").agg(
        F.max(F.when(is_behavior(PAGE_VIEW), F.col("ts"))).alias("_view"),
        F.max(is_behavior("buy")).alias("_bought"),
    )
    so_far = Window.partitionBy("user_id", "item_id").orderBy("ts")
    paths = moments.select(
        "user_id",
        "item_id",
        F.col("ts").alias("buy_ts"),
        F.count("_view").over(so_far).alias("views"),
        F.min("_view").over(so_far).alias("first_view_ts"),
        F.max("_view").over(so_far).alias("last_view_ts"),
        "_bought",
    )
    return paths.where("_bought").drop("_bought")


def visitors_so_far_today(behavior: DataFrame, step: int = 300) -> DataFrame:
    """``window_end_ms, views, visitors``: every ``step`` seconds, the page views and distinct
    visitors since midnight (UTC), from the day's first view to its end."""
    pane = epoch_floor("ts", step).alias("_pane")
    per_user = behavior.where(is_behavior(PAGE_VIEW)).groupBy("user_id", pane).agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_user.withColumn("_day", epoch_floor("_pane", DAY_S))
    first = F.min("_pane").over(Window.partitionBy("user_id", "_day"))
    panes = per_user.withColumn("_new", (F.col("_pane") == first) & F.col("user_id").isNotNull()).groupBy("_day", "_pane").agg(
        F.sum("_n").alias("_n"), F.count(F.when(F.col("_new"), 1)).alias("_new")
    )
    along = Window.partitionBy("_day").orderBy("_pane")
    # The totals after a step hold until the next step with views, or the end of the day.
    until = F.coalesce(F.lead("_pane").over(along), F.col("_day") + F.lit(DAY_S))
    totals = panes.select(
        "_pane", until.alias("_until"), F.sum("_n").over(along).alias("views"), F.sum("_new").over(along).alias("visitors")
    )
    marks = F.sequence(F.col("_pane") + F.lit(step), F.col("_until"), F.lit(step).cast("long"))
    return totals.select(F.explode(marks).alias("_mark"), "views", "visitors").select(
        (F.col("_mark") * F.lit(1000)).alias("window_end_ms"), "views", "visitors"
    )


def session_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_activity(read_table(spark, tables_dir, "user_behavior"))


def purchase_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_paths(read_table(spark, tables_dir, "user_behavior"))


def visitors_so_far_today_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors_so_far_today(read_table(spark, tables_dir, "user_behavior"))
