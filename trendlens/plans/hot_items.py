"""The hot-items family of batch jobs over the behaviour table.

The core job: every ``slide`` seconds of event time, the ``n`` most viewed items of the
past ``size`` seconds. Views are rows with behaviour exactly ``pv``; every delivered row
counts, repeats included; there is no lateness rule in batch.

Plan: Parquet scan with the behaviour filter pushed down -> window assignment and
map-side partial count -> one shuffle on (item, window) -> final count -> per-window
top-N as a WindowGroupLimit (N rows per window per task) -> a shuffle of those few rows
on the window -> final rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.event_time import epoch_floor
from trendlens.functions.report import render_leaderboard
from trendlens.operators.behavior import (
    BEHAVIOR_CODES,
    PAGE_VIEW,
    filter_behavior,
    page_views,
)
from trendlens.operators.leaders import top_window_counts
from trendlens.operators.ranking import by_count_then_key, rank_all_sorted, top_n
from trendlens.operators.windows import (
    pane_counts,
    sliding_window_counts,
    sliding_window_distinct,
)
from trendlens.sources.sinks import materialize, write_text_blocks
from trendlens.sources.tables import read_table
from trendlens.session import new_run_dir

# Window parameters of the hot-items job: an hour-long window every five minutes, top 3.
SIZE_S = 3600
SLIDE_S = 300
TOP_N = 3


def _behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_behavior")


# ---------------------------------------------------------------- DataFrame-level jobs


def item_view_counts(
    behavior: DataFrame, size: int = SIZE_S, slide: int = SLIDE_S, code: str = PAGE_VIEW
) -> DataFrame:
    """``item_id, window_end_ms, view_count`` for every item and window with a view."""
    return sliding_window_counts(page_views(behavior, code), "item_id", size, slide).select(
        "item_id", "window_end_ms", "view_count"
    )


def rank_window_counts(
    counts: DataFrame, n: int = TOP_N, key: str = "item_id", count_col: str = "view_count"
) -> DataFrame:
    """Top ``n`` keys per window by count descending, then key ascending."""
    ranked = top_n(counts, "window_end_ms", by_count_then_key(count_col, key), n)
    return ranked.select("window_end_ms", "rank", key, count_col)


def hot_items(
    behavior: DataFrame,
    size: int = SIZE_S,
    slide: int = SLIDE_S,
    n: int = TOP_N,
    code: str = PAGE_VIEW,
) -> DataFrame:
    """``window_end_ms, rank, item_id, view_count``: the top ``n`` items of each window."""
    return rank_window_counts(item_view_counts(behavior, size, slide, code), n)


def leaderboard_reports(ranked: DataFrame, rank_base: int = 0) -> DataFrame:
    """``window_end_ms, report``: one text block per window of a hot-items result.

    A window holds at most N ranked rows, so gathering them into one array is bounded.
    """
    entries = F.sort_array(F.collect_list(F.struct("rank", "item_id", "view_count")))
    return ranked.groupBy("window_end_ms").agg(entries.alias("_ranked")).select(
        "window_end_ms", render_leaderboard("window_end_ms", "_ranked", rank_base).alias("report")
    )


def hot_items_with_ties(
    behavior: DataFrame, size: int = SIZE_S, slide: int = SLIDE_S, n: int = TOP_N
) -> DataFrame:
    """Items whose rank (1 + items with strictly more views) is at most ``n``."""
    counts = item_view_counts(behavior, size, slide)
    ranked = top_n(counts, "window_end_ms", [F.col("view_count").desc()], n, ties=True)
    return ranked.select("window_end_ms", "item_id", "rank", "view_count")


def item_window_ranks(behavior: DataFrame, size: int = SIZE_S, slide: int = SLIDE_S) -> DataFrame:
    """Every item's gap-free rank in every window, with the window's item count.

    Ranked by a global sort (``rank_all_sorted``), so a window with very many items is
    spread over many tasks instead of being sorted in one.
    """
    counts = item_view_counts(behavior, size, slide)
    ranked = rank_all_sorted(
        counts, "window_end_ms", by_count_then_key("view_count", "item_id"), size_col="items_in_window"
    )
    return ranked.select("window_end_ms", "item_id", "rank", "view_count", "items_in_window")


def hot_items_by_behavior(
    behavior: DataFrame, size: int = SIZE_S, slide: int = SLIDE_S, n: int = TOP_N
) -> DataFrame:
    """The hot-items ranking computed separately for each of the four behaviour codes."""
    rows = behavior.where(
        F.col("behavior").isin(*BEHAVIOR_CODES) & F.col("item_id").isNotNull() & F.col("ts").isNotNull()
    )
    counts = sliding_window_counts(rows, ["behavior", "item_id"], size, slide, count_col="event_count")
    ranked = top_n(counts, ["behavior", "window_end_ms"], by_count_then_key("event_count", "item_id"), n)
    return ranked.select("behavior", "window_end_ms", "rank", "item_id", "event_count")


def hot_categories(
    behavior: DataFrame, size: int = SIZE_S, slide: int = SLIDE_S, n: int = TOP_N
) -> DataFrame:
    """Top ``n`` categories by views per window; views without a category are left out."""
    views = page_views(behavior, keys=("category_id",))
    counts = sliding_window_counts(views, "category_id", size, slide)
    return rank_window_counts(counts, n, key="category_id")


def hot_items_per_category(
    behavior: DataFrame, size: int = SIZE_S, slide: int = SLIDE_S, n: int = TOP_N
) -> DataFrame:
    """Top ``n`` items per category and window, each view under its own row's category."""
    views = page_views(behavior, keys=("item_id", "category_id"))
    counts = sliding_window_counts(views, ["category_id", "item_id"], size, slide)
    ranked = top_n(counts, ["category_id", "window_end_ms"], by_count_then_key("view_count", "item_id"), n)
    return ranked.select("category_id", "window_end_ms", "rank", "item_id", "view_count")


def deduplicate_events(behavior: DataFrame) -> DataFrame:
    """One row per distinct (user, item, category, behaviour, ts), nulls equal."""
    return behavior.dropDuplicates(["user_id", "item_id", "category_id", "behavior", "ts"])


def hot_items_deduplicated(
    behavior: DataFrame, size: int = SIZE_S, slide: int = SLIDE_S, n: int = TOP_N
) -> DataFrame:
    """Hot items counting each redelivered event once, whatever its landing time.

    The view filter runs before the de-duplication (the behaviour is part of the event
    key, so this changes nothing) and is pushed into the scan.
    """
    views = deduplicate_events(filter_behavior(behavior, PAGE_VIEW))
    return hot_items(views, size, slide, n)


def distinct_viewers_per_item_window(
    behavior: DataFrame, size: int = SIZE_S, slide: int = SLIDE_S
) -> DataFrame:
    """``item_id, window_end_ms, view_count, viewers`` with exact distinct viewers."""
    views = page_views(behavior)
    return sliding_window_distinct(views, "item_id", "user_id", size, slide).select(
        "item_id", "window_end_ms", "view_count", "viewers"
    )


def hot_items_by_viewers(
    behavior: DataFrame, size: int = SIZE_S, slide: int = SLIDE_S, n: int = TOP_N
) -> DataFrame:
    """Top ``n`` items by distinct viewers, then views, then item id."""
    counts = distinct_viewers_per_item_window(behavior, size, slide)
    order = [F.col("viewers").desc(), F.col("view_count").desc(), F.col("item_id").asc()]
    ranked = top_n(counts, "window_end_ms", order, n)
    return ranked.select("window_end_ms", "rank", "item_id", "viewers", "view_count")


def item_pane_counts(behavior: DataFrame, slide: int = SLIDE_S) -> DataFrame:
    """Views per item and slide-sized pane, which windows of any length are made of."""
    return pane_counts(page_views(behavior), ["item_id"], slide)


# Horizons of the multi-horizon leaderboard: name and window length in seconds.
HORIZONS = (("5m", 300), ("1h", 3600), ("1d", 86400))


def hot_items_multi_horizon(
    behavior: DataFrame, slide: int = SLIDE_S, n: int = TOP_N, horizons=HORIZONS
) -> DataFrame:
    """Top ``n`` items at several window lengths, all refreshed every ``slide`` seconds.

    All horizons are built from one written table of per-item, per-slide view counts. Items
    that can't lead in any window of a long horizon are never spread over its windows.
    """
    panes = materialize(behavior.sparkSession, item_pane_counts(behavior, slide), "pane-counts")
    out = None
    for name, size in horizons:
        ranked = top_window_counts(panes, "item_id", size, slide, n)
        ranked = ranked.select(F.lit(name).alias("horizon"), "window_end_ms", "rank", "item_id", "view_count")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def rank_changes(ranked: DataFrame, slide_ms: int = SLIDE_S * 1000) -> DataFrame:
    """Items entering or leaving the top between consecutive window ends.

    The previous top of each end is the result shifted forward by one slide; a full
    outer join on (end, item) then yields 'enter' rows (only in the current top) and
    'leave' rows (only in the previous top, including the step after a last window).
    The joined result holds at most N rows per window on each side.
    """
    cur = ranked.select("window_end_ms", "item_id", F.col("rank").alias("_cur"))
    prev = ranked.select(
        (F.col("window_end_ms") + F.lit(slide_ms)).alias("window_end_ms"),
        "item_id",
        F.col("rank").alias("_prev"),
    )
    joined = cur.join(prev, ["window_end_ms", "item_id"], "full_outer")
    return joined.where(F.col("_cur").isNull() | F.col("_prev").isNull()).select(
        "window_end_ms",
        "item_id",
        F.when(F.col("_prev").isNull(), F.lit("enter")).otherwise(F.lit("leave")).alias("change"),
        F.coalesce(F.col("_cur"), F.col("_prev")).cast("int").alias("rank"),
    )


def top_n_membership(ranked: DataFrame) -> DataFrame:
    """Per item: windows in the top, best rank, first and last such window, best count."""
    return ranked.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("rank").cast("int").alias("best_rank"),
        F.min("window_end_ms").alias("first_window_end_ms"),
        F.max("window_end_ms").alias("last_window_end_ms"),
        F.max("view_count").alias("max_view_count"),
    )


def with_window_day(ranked: DataFrame) -> DataFrame:
    """Adds ``window_day``, the UTC date of the window end minus one millisecond."""
    day = F.date_from_unix_date(
        (epoch_floor(F.col("window_end_ms") - F.lit(1), 86_400_000) / F.lit(86_400_000)).cast("int")
    )
    return ranked.select(day.alias("window_day"), "window_end_ms", "rank", "item_id", "view_count")


def write_partitioned_by_day(ranked_by_day: DataFrame, path: str) -> None:
    """Writes a result partitioned by ``window_day``, replacing only the days it holds.

    Dynamic partition overwrite makes a rerun over the same input idempotent: each
    produced day's folder is replaced, other days are left alone.
    """
    spark = ranked_by_day.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ranked_by_day.write.mode("overwrite").partitionBy("window_day").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


# ------------------------------------------------------------------ table-level jobs


def filter_page_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view rows of the behaviour table, all columns, repeats kept."""
    return filter_behavior(_behavior(spark, tables_dir), PAGE_VIEW)


def event_time_assign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every behaviour row with ``event_time``, the instant of its epoch-second ``ts``."""
    df = _behavior(spark, tables_dir)
    return df.withColumn("event_time", F.timestamp_seconds("ts"))


def item_view_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_view_counts(_behavior(spark, tables_dir))


def hot_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot-items job: writes the ranked table and returns it read back."""
    return materialize(spark, hot_items(_behavior(spark, tables_dir)), "hot_items")


def hot_items_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each window's leaderboard block as text and returns ``window_end_ms, report``."""
    reports = materialize(spark, leaderboard_reports(hot_items(_behavior(spark, tables_dir))), "hot_items_report")
    write_text_blocks(reports.orderBy("window_end_ms"), "report", new_run_dir(spark, "hot_items_report_text"))
    return reports


def hot_items_with_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_with_ties(_behavior(spark, tables_dir))


def item_window_ranks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_window_ranks(_behavior(spark, tables_dir))


def hot_items_by_behavior_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_by_behavior(_behavior(spark, tables_dir))


def hot_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_categories(_behavior(spark, tables_dir))


def hot_items_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_per_category(_behavior(spark, tables_dir))


def hot_items_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 items of the past day, every 6 hours."""
    return hot_items(_behavior(spark, tables_dir), size=86400, slide=21600, n=10)


def hot_items_deduplicated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_deduplicated(_behavior(spark, tables_dir))


def distinct_viewers_per_item_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_viewers_per_item_window(_behavior(spark, tables_dir))


def hot_items_by_viewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_by_viewers(_behavior(spark, tables_dir))


def hot_items_multi_horizon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_multi_horizon(_behavior(spark, tables_dir))


def hot_items_rank_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_changes(hot_items(_behavior(spark, tables_dir)))


def top_n_membership_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_n_membership(hot_items(_behavior(spark, tables_dir)))


def hot_items_table_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes hot items partitioned by day twice into one table and reads it back."""
    path = new_run_dir(spark, "hot_items_by_day")
    for _ in range(2):
        write_partitioned_by_day(with_window_day(hot_items(_behavior(spark, tables_dir))), path)
    schema = "window_end_ms BIGINT, rank INT, item_id BIGINT, view_count BIGINT, window_day DATE"
    back = spark.read.schema(schema).parquet(path)
    return back.select("window_day", "window_end_ms", "rank", "item_id", "view_count")
