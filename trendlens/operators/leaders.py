"""Top keys of long sliding windows without a row for every key and window.

In a day-long window sliding by five minutes, an item seen once counts in 288 windows and
leads in none. What it takes to lead is known beforehand: the ``n``-th count among a few frequent
keys is a lower bound in every window. Only stretches of windows in which a key reaches the lowest
bound of the stretch are spread over their windows. Nothing that belongs to the top is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.ranking import by_count_then_key, top_n
from trendlens.operators.windows import expand_stretches, segment_window_counts, window_count_stretches

FREQUENT_KEYS = 100


def _lowest_bounds(bounds: DataFrame, slide: int, longest: int) -> DataFrame:
    """``_from, _level, _bound``: the lowest bound over 1, 2, 4, ... windows from each one on.

    A span with a window that has no bound is left out.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(longest.bit_length() - 1))).alias("_level")
    length = F.pow(F.lit(2), "_level").cast("long")
    starts = F.sequence(F.col("_end") - (length - 1) * slide, F.col("_end"), F.lit(slide).cast("long"))
    spans = bounds.select("_end", "_bound", levels).select("_level", "_bound", F.explode(starts).alias("_from"))
    lowest = spans.groupBy("_from", "_level").agg(F.min("_bound").alias("_bound"), F.count("*").alias("_windows"))
    return lowest.where(F.col("_windows") == length).drop("_windows")


def top_window_counts(panes: DataFrame, key: str, size: int, slide: int, n: int, count_col: str = "view_count") -> DataFrame:
    """``rank, key, window_end_ms, count``: the top ``n`` keys of each window, by count, then key.

    ``panes`` holds ``key, _pane, _n`` (``pane_counts``) and is read several times, so it should be
    a written table.
    """
    order = by_count_then_key(count_col, key)
    if size == slide:  # a count has one window, so there is nothing to save
        return top_n(segment_window_counts(panes, [key], size, slide, count_col), "window_end_ms", order, n)
    frequent = panes.groupBy(key).agg(F.sum("_n").alias("_all")).orderBy(F.col("_all").desc(), key).limit(FREQUENT_KEYS)
    sample = panes.join(F.broadcast(frequent.select(key)), key, "left_semi")
    places = top_n(segment_window_counts(sample, [key], size, slide, count_col), "window_end_ms", order, n)
    bounds = places.where(F.col("rank") == n).select((F.col("window_end_ms") / 1000).cast("long").alias("_end"), F.col(count_col).alias("_bound"))
    bounds = _lowest_bounds(bounds, slide, size // slide)
    stretches = window_count_stretches(panes, [key], size, slide)
    # Two spans of a power of two cover a stretch of any length.
    windows = (F.col("_next") - F.col("_e")) / slide
    stretches = stretches.withColumn("_level", F.floor(F.log2(windows + 0.5)).cast("int"))
    second = F.col("_next") - (F.pow(F.lit(2), "_level") * slide).cast("long")
    for name, start in (("_low", F.col("_e")), ("_low2", second)):
        lowest = bounds.withColumnRenamed("_bound", name)
        stretches = stretches.withColumn("_from", start).join(lowest, ["_from", "_level"], "left").drop("_from")
    # Without a bound for some of its windows, a key may lead there with any count.
    reached = stretches.where((F.col("_count") >= F.least("_low", "_low2")) | F.col("_low").isNull() | F.col("_low2").isNull())
    return top_n(expand_stretches(reached, [key], slide, count_col), "window_end_ms", order, n)
