"""Items whose share of views rises from one window to the next.

Evergreen items lead every leaderboard of counts. A surge compares an item's share of the views
of a window with its share of the window before, by the log-likelihood ratio of the two: it is
high only if the rise is both large and unlikely to be chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.operators.behavior import page_views
from trendlens.operators.ranking import top_n
from trendlens.operators.windows import pane_counts, pane_window_ends
from trendlens.sources.sinks import materialize
from trendlens.sources.tables import read_table


def counts_beside_previous(panes: DataFrame, key: str, size: int, slide: int) -> DataFrame:
    """``key, window_end_ms, view_count, previous_count`` for every window in which a key occurs.

    ``previous_count`` is that of the ``size`` seconds before the window. A pane (``pane_counts``)
    enters a window, moves on to the previous count ``size`` later, and leaves that after ``size``
    more. Running sums over these changes give both counts with one shuffle of the panes.
    """
    n, none = F.col("_n"), F.lit(0).cast("long")
    changes = [(slide, n, none), (slide + size, -n, n), (slide + 2 * size, none, -n)]
    changes = F.array(
        *[F.struct((F.col("_pane") + at).alias("e"), now.alias("now"), before.alias("before")) for at, now, before in changes]
    )
    points = (
        panes.repartition(key)
        .select(key, F.explode(changes).alias("_c"))
        .groupBy(key, F.col("_c.e").alias("_e"))
        .agg(F.sum("_c.now").alias("_now"), F.sum("_c.before").alias("_before"))
    )
    along = Window.partitionBy(key).orderBy("_e")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = points.select(
        key,
        "_e",
        F.lead("_e").over(along).alias("_next"),
        F.sum("_now").over(so_far).alias("view_count"),
        F.sum("_before").over(so_far).alias("previous_count"),
    ).where(F.col("view_count") > 0)
    ends = F.sequence(F.col("_e") * 1000, (F.col("_next") - slide) * 1000, F.lit(slide * 1000).cast("long"))
    return stretches.select(key, F.explode(ends).alias("window_end_ms"), "view_count", "previous_count")


def _all_views(panes: DataFrame, size: int, slide: int) -> DataFrame:
    """``window_end_ms, _all, _all_before``: all views of each window and of the one before it."""
    views = panes.groupBy("_pane").agg(F.sum("_n").alias("_n"))
    now = views.select(F.explode(pane_window_ends("_pane", size, slide)).alias("window_end_ms"), "_n")
    totals = now.groupBy("window_end_ms").agg(F.sum("_n").alias("_all"))
    before = totals.select((F.col("window_end_ms") + size * 1000).alias("window_end_ms"), F.col("_all").alias("_all_before"))
    return totals.join(before, "window_end_ms")


def surging_items(behavior: DataFrame, size: int = 3600, slide: int = 300, n: int = 3) -> DataFrame:
    """``window_end_ms, rank, item_id, view_count, previous_count, surge``: the ``n`` items of each
    window whose share of views rose most significantly over the window before.

    Only items whose share rose take part, so none surges when all views grow alike. A window
    without views in it or before it has no rows.
    """
    panes = materialize(behavior.sparkSession, pane_counts(page_views(behavior), ["item_id"], slide), "view-panes")
    counts = counts_beside_previous(panes, "item_id", size, slide).join(_all_views(panes, size, slide), "window_end_ms")
    a, b, all_a, all_b = (F.col(c) for c in ("view_count", "previous_count", "_all", "_all_before"))
    whole = "decimal(19,0)"  # products of two counts can exceed a long
    rose = a.cast(whole) * all_b.cast(whole) > b.cast(whole) * all_a.cast(whole)
    share = (a + b) / (all_a + all_b)
    before = F.when(b > 0, b * F.ln(b / (all_b * share))).otherwise(0.0)
    surges = counts.where(rose).withColumn("surge", F.round(2 * (a * F.ln(a / (all_a * share)) + before), 3))
    ranked = top_n(surges, "window_end_ms", [F.col("surge").desc(), F.col("item_id")], n)
    return ranked.select("window_end_ms", "rank", "item_id", "view_count", "previous_count", "surge")


def surging_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surging_items(read_table(spark, tables_dir, "user_behavior"))
