"""Activity profiles and data-quality audits of the behaviour table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.event_time import epoch_floor, hour_end_ms
from trendlens.operators.behavior import BEHAVIOR_CODES, EVENT_KEY, PAGE_VIEW, is_valid_behavior
from trendlens.operators.lateness import counts_in_window, is_future, with_frontier
from trendlens.operators.ranking import top_n
from trendlens.operators.windows import assign_tumbling_window, behavior_counts, pane_window_ends
from trendlens.sources.tables import read_table


def _behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_behavior")


def behavior_mix_per_window(behavior: DataFrame, size: int = 300) -> DataFrame:
    """Rows per tumbling event-time window by behaviour code; ``other`` holds the rest."""
    rows = assign_tumbling_window(behavior.select("behavior", "ts"), size)
    codes = behavior_counts("behavior", BEHAVIOR_CODES)
    agg = rows.groupBy("window_end_ms").agg(*codes, F.count(F.lit(1)).alias("total"))
    other = F.col("total") - sum((F.col(c) for c in BEHAVIOR_CODES), F.lit(0))
    return agg.select("window_end_ms", *BEHAVIOR_CODES, other.alias("other"), "total")


def item_behavior_totals(behavior: DataFrame) -> DataFrame:
    """Per item: rows of each behaviour code and of anything else (null included)."""
    agg = behavior.groupBy("item_id").agg(
        *behavior_counts("behavior", BEHAVIOR_CODES), F.count(F.lit(1)).alias("_all")
    )
    other = F.col("_all") - sum((F.col(c) for c in BEHAVIOR_CODES), F.lit(0))
    return agg.select("item_id", *BEHAVIOR_CODES, other.alias("other"))


def category_hourly_activity(behavior: DataFrame) -> DataFrame:
    """Per category (null is a group) and UTC hour: rows of each valid behaviour code."""
    rows = behavior.where(F.col("behavior").isin(*BEHAVIOR_CODES)).select(
        "category_id", hour_end_ms("ts").alias("window_end_ms"), "behavior"
    )
    return rows.groupBy("category_id", "window_end_ms").agg(*behavior_counts("behavior", BEHAVIOR_CODES))


def top_users_per_window(behavior: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most active users of each UTC hour, counting every row; with their views."""
    rows = behavior.select("user_id", hour_end_ms("ts").alias("window_end_ms"), "behavior")
    counts = rows.groupBy("window_end_ms", "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("behavior") == PAGE_VIEW, 1)).alias("views")
    )
    ranked = top_n(counts, "window_end_ms", [F.col("events").desc(), F.col("user_id").asc()], n)
    return ranked.select("window_end_ms", "rank", "user_id", "events", "views")


def item_funnel_daily(behavior: DataFrame) -> DataFrame:
    """Per item and UTC day: behaviour counts, distinct viewers and buyers, buyer share.

    Distinct users are counted in two aggregations: per (item, day, user) first, so a
    hot item's rows spread over many tasks, then per (item, day) over those few rows.
    """
    day = F.date_from_unix_date((epoch_floor(F.col("ts"), 86400) / F.lit(86400)).cast("int"))
    rows = behavior.where(F.col("behavior").isin(*BEHAVIOR_CODES)).select(
        "item_id", day.alias("day"), "user_id", "behavior"
    )
    per_user = rows.groupBy("item_id", "day", "user_id").agg(*behavior_counts("behavior", BEHAVIOR_CODES))
    agg = per_user.groupBy("item_id", "day").agg(
        *[F.sum(c).alias(c) for c in BEHAVIOR_CODES],
        F.count(F.when(F.col("user_id").isNotNull() & (F.col("pv") > 0), 1)).alias("viewers"),
        F.count(F.when(F.col("user_id").isNotNull() & (F.col("buy") > 0), 1)).alias("buyers"),
    )
    share = F.when(F.col("viewers") > 0, F.col("buyers").cast("double") / F.col("viewers"))
    return agg.select("item_id", "day", *BEHAVIOR_CODES, "viewers", "buyers", share.alias("buyer_share"))


def behavior_value_audit(behavior: DataFrame) -> DataFrame:
    """Each distinct raw behaviour value (null is one group), its rows and validity."""
    return behavior.groupBy("behavior").agg(F.count(F.lit(1)).alias("rows")).select(
        "behavior", "rows", is_valid_behavior("behavior").alias("valid")
    )


def behavior_duplicate_audit(behavior: DataFrame) -> DataFrame:
    """Events (five-value tuples, nulls equal) held by more than one row.

    ``files`` counts the distinct landing times among the copies; it is computed as a
    second aggregation over (event, landed_at) groups rather than a distinct aggregate.
    """
    per_file = behavior.groupBy(*EVENT_KEY, "landed_at").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_file.groupBy(*EVENT_KEY).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"))
    return agg.where(F.col("copies") > 1)


def category_fill(behavior: DataFrame) -> DataFrame:
    """For items with rows lacking a category: the category the other rows agree on."""
    per_cat = behavior.groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_cat.groupBy("item_id").agg(
        F.sum(F.when(F.col("category_id").isNull(), F.col("_n")).otherwise(0)).alias("null_rows"),
        F.count("category_id").alias("categories"),
        F.min("category_id").alias("_cat"),
    )
    return agg.where(F.col("null_rows") > 0).select(
        "item_id",
        "null_rows",
        "categories",
        F.when(F.col("categories") == 1, F.col("_cat")).cast("int").alias("category_id"),
    )


def event_time_lateness_profile(behavior: DataFrame) -> DataFrame:
    """Per landed batch: rows, future rows, rows behind the event-time frontier and how far."""
    seconds = behavior.groupBy("landed_at", "ts").agg(F.count(F.lit(1)).alias("_n"))
    rows = with_frontier(seconds, behavior).withColumn("_future", is_future())
    behind = ~F.col("_future") & (F.col("ts") < F.col("frontier"))
    return rows.groupBy("landed_at").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_future"), F.col("_n")).otherwise(0)).alias("future_rows"),
        F.sum(F.when(behind, F.col("_n")).otherwise(0)).alias("behind_rows"),
        F.max(F.when(behind, F.col("frontier") - F.col("ts"))).alias("max_behind_s"),
        F.max(F.when(~F.col("_future"), F.col("ts"))).alias("max_ts"),
    )


def late_impact_per_window(behavior: DataFrame, size: int = 3600, slide: int = 300, delay_s: int = 0) -> DataFrame:
    """Per sliding window: all views, views the landed-file stream counts, and the loss.

    Views are counted per landed file and ``slide`` first, so that only these few rows are
    spread over their windows. ``size`` is a multiple of ``slide``.
    """
    pane = epoch_floor("ts", slide).alias("_pane")
    views = behavior.where(F.col("behavior") == PAGE_VIEW)
    counted = views.groupBy("landed_at", pane, is_future().alias("future")).agg(F.count(F.lit(1)).alias("_n"))
    windows = with_frontier(counted, behavior).withColumn("window_end_ms", F.explode(pane_window_ends("_pane", size, slide)))
    agg = windows.groupBy("window_end_ms").agg(
        F.sum("_n").alias("batch_views"),
        F.sum(F.when(counts_in_window(delay_s), F.col("_n")).otherwise(0)).alias("stream_views"),
    )
    return agg.select("*", (F.col("batch_views") - F.col("stream_views")).alias("lost"))


# ------------------------------------------------------------------ table-level jobs


def behavior_mix_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior_mix_per_window(_behavior(spark, tables_dir))


def item_behavior_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_behavior_totals(_behavior(spark, tables_dir))


def category_hourly_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_hourly_activity(_behavior(spark, tables_dir))


def top_users_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users_per_window(_behavior(spark, tables_dir))


def item_funnel_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_funnel_daily(_behavior(spark, tables_dir))


def behavior_value_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior_value_audit(_behavior(spark, tables_dir))


def behavior_duplicate_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior_duplicate_audit(_behavior(spark, tables_dir))


def category_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_fill(_behavior(spark, tables_dir))


def event_time_lateness_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_time_lateness_profile(_behavior(spark, tables_dir))


def late_impact_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_impact_per_window(_behavior(spark, tables_dir))
