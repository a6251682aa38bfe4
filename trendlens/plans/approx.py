"""Approximate, bounded-memory variants of the windowed jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.event_time import epoch_floor
from trendlens.operators.behavior import page_views
from trendlens.operators.ranking import by_count_then_key, top_n
from trendlens.operators.sketches import count_min_estimates, heavy_hitter_window_counts
from trendlens.operators.windows import expand_stretches, spread
from trendlens.plans.hot_items import SIZE_S, SLIDE_S, TOP_N, item_view_counts
from trendlens.plans.word_count import window_tokens
from trendlens.sources.tables import read_table


def approx_hot_items(
    behavior: DataFrame, epsilon: float = 0.001, n: int = TOP_N, size: int = SIZE_S, slide: int = SLIDE_S
) -> DataFrame:
    """Top ``n`` items per window from ``ceil(1/epsilon)`` counters per pane.

    Every estimate lies within ``epsilon * W`` below the true count, ``W`` being the
    window's views, so every item above the third count by more than ``2 epsilon W`` is
    returned.
    """
    k = max(n, math.ceil(round(1 / epsilon, 6)))
    estimates = heavy_hitter_window_counts(page_views(behavior), k, size, slide)
    ranked = top_n(estimates, "window_end_ms", by_count_then_key("est_count", "item_id"), n)
    return ranked.select("window_end_ms", "rank", "item_id", "est_count")


def approx_distinct_viewers(behavior: DataFrame, size: int = SIZE_S, slide: int = SLIDE_S, lg_k: int = 12) -> DataFrame:
    """Estimated distinct viewers per item and window from HyperLogLog sketches.

    One sketch per (item, pane) is merged over the panes of each window, so the distinct
    users of a window are never gathered; a sketch holds at most ``2^lg_k`` registers.
    As a window slides, its panes with views change only where one enters or leaves. The
    sketches are merged once per such change, and the estimate holds for all windows up to
    the next one.
    """
    views = page_views(behavior, keys=("item_id", "user_id"))
    views = views.select("item_id", "user_id", epoch_floor(F.col("ts"), slide).alias("_pane"))
    panes = spread(views, "item_id", "_pane").groupBy("item_id", "_pane").agg(F.hll_sketch_agg("user_id", lg_k).alias("_sk"))
    enters = F.struct((F.col("_pane") + F.lit(slide)).alias("e"), F.col("_sk").alias("sk"))
    leaves = F.struct((F.col("_pane") + F.lit(size + slide)).alias("e"), F.lit(None).cast("binary").alias("sk"))
    points = spread(panes, "item_id").select("item_id", F.explode(F.array(enters, leaves)).alias("_c"))
    points = points.select("item_id", F.col("_c.e").alias("_e"), F.col("_c.sk").alias("_sk"))
    along = Window.partitionBy("item_id").orderBy("_e")
    inside = along.rangeBetween(slide - size, 0)
    merged = points.select(
        "item_id",
        "_e",
        F.lead("_e").over(along).alias("_next"),
        F.count("_sk").over(inside).alias("_panes"),
        F.hll_union_agg("_sk").over(inside).alias("_sk"),
    ).where((F.col("_panes") > 0) & (F.col("_next") > F.col("_e")))
    stretches = merged.select("item_id", "_e", "_next", F.hll_sketch_estimate("_sk").alias("_count"))
    return expand_stretches(stretches, "item_id", slide, "approx_viewers")


def approx_window_count_quantiles(behavior: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per window: number of items and approximate p50, p90, p99 of their view counts."""
    counts = item_view_counts(behavior)
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy)
    agg = counts.groupBy("window_end_ms").agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
    return agg.select(
        "window_end_ms", "items", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def approx_word_counts(lines: DataFrame, epsilon: float = 0.001, depth: int = 5) -> DataFrame:
    """Count-min estimates of word counts per 5-second window, never below the truth."""
    tokens = window_tokens(lines)
    return count_min_estimates(tokens, "window_end_ms", "word", epsilon, depth).select(
        "window_end_ms", "word", "est_count"
    )


def approx_hot_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_hot_items(read_table(spark, tables_dir, "user_behavior"))


def approx_distinct_viewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_viewers(read_table(spark, tables_dir, "user_behavior"))


def approx_window_count_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_window_count_quantiles(read_table(spark, tables_dir, "user_behavior"))


def approx_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_word_counts(read_table(spark, tables_dir, "text_lines"))
