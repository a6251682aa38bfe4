"""Bounded summaries per window: heavy hitters and frequencies.

- ``heavy_hitter_window_counts`` keeps at most ``k`` counters per pane (the slide-sized
  piece that windows share) and adds the panes of each window. What a pane leaves out has
  at most ``P / (k + 1)`` of its ``P`` rows, so an estimate is never above the true count
  and at most ``W / (k + 1)`` below it, ``W`` being the window's rows.
- ``count_min_estimates``: a count-min sketch per window (Cormode and Muthukrishnan
  2005) held as ``depth x width`` counters, written as grouped counts; estimates never
  under-count and over-count by at most ``e / width`` of the window's total with
  probability ``1 - exp(-depth)``.
- Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), merged across
  the panes of a sliding window with ``hll_union_agg``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.ranking import by_count_then_key, top_n
from trendlens.operators.windows import pane_counts, pane_window_ends


def heavy_hitter_window_counts(views: DataFrame, k: int, size: int, slide: int) -> DataFrame:
    """Estimated views of the most viewed items per window: ``window_end_ms, item_id, est_count``.

    ``size`` is a multiple of ``slide``. A pane with fewer than ``k`` items keeps them all,
    so a window has at least ``min(k, items)`` rows, and at most ``k`` per pane.
    """
    panes = pane_counts(views, ["item_id"], slide)
    kept = top_n(panes, "_pane", by_count_then_key("_n", "item_id"), k)
    spread = kept.select("item_id", "_n", F.explode(pane_window_ends("_pane", size, slide)).alias("window_end_ms"))
    return spread.groupBy("window_end_ms", "item_id").agg(F.sum("_n").alias("est_count"))


def count_min_width(epsilon: float) -> int:
    return int(math.ceil(math.e / epsilon))


def count_min_estimates(
    tokens: DataFrame, group: str, item: str, epsilon: float = 0.001, depth: int = 5
) -> DataFrame:
    """Count-min estimates of each (group, item) pair of ``tokens``, one row per pair.

    The sketch of a group is the count of each (row ``d``, bucket ``h_d(item)``) cell; an
    estimate is the smallest of an item's ``depth`` cells. Tokens are counted per pair
    first, so only distinct pairs are spread over the sketch rows.
    """
    width = count_min_width(epsilon)
    rows = F.sequence(F.lit(0), F.lit(depth - 1))
    pairs = tokens.groupBy(group, item).agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.pmod(F.xxhash64(F.col(item), F.col("_d")), F.lit(width))
    cells = pairs.select(group, item, "_n", F.explode(rows).alias("_d")).withColumn("_b", bucket)
    cell_count = F.sum("_n").over(Window.partitionBy(group, "_d", "_b"))
    return cells.withColumn("_c", cell_count).groupBy(group, item).agg(F.min("_c").alias("est_count"))
