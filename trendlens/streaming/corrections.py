"""Correcting leaderboards that a stream published before late views arrived.

A stream publishes each window once, when it closes, without the views that come later. Once a
day's files are complete, the batch job knows the right ranking. The published table is kept by
event day; only days with a wrong place are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.plans.hot_items import hot_items, with_window_day, write_partitioned_by_day
from trendlens.schemas import USER_BEHAVIOR
from trendlens.sources.sinks import materialize
from trendlens.streaming.jobs import hot_items_stream

PLACE = ["window_end_ms", "rank"]
_TABLE = "window_end_ms bigint, rank int, item_id bigint, view_count bigint, window_day date"


def leaderboard_corrections(published: DataFrame, correct: DataFrame) -> DataFrame:
    """The places of ``correct`` that were published otherwise or not at all.

    Both have one row per ``window_end_ms`` and ``rank``. Returns the correct ``item_id`` and
    ``view_count`` beside ``published_item_id`` and ``published_view_count``, which are null for
    a place that was never published.
    """
    values = ["item_id", "view_count"]
    before = published.select(*PLACE, *[F.col(c).alias(f"published_{c}") for c in values])
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"published_{c}"))
    return correct.select(*PLACE, *values).join(before, PLACE, "left").where(~same)


def read_leaderboards(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``write_partitioned_by_day``."""
    return spark.read.schema(_TABLE).parquet(path)


def apply_corrections(spark: SparkSession, path: str, corrections: DataFrame) -> None:
    """Merges corrections into the published table at ``path``.

    The new rows of a day are complete before any is replaced, and applying the same corrections
    again changes nothing, so a run that fails halfway can be repeated.
    """
    changes = with_window_day(corrections)
    days = changes.select("window_day").distinct()
    kept = read_leaderboards(spark, path).join(days, "window_day", "left_semi").join(changes, PLACE, "left_anti")
    write_partitioned_by_day(materialize(spark, kept.unionByName(changes), "corrected-days"), path)


def hot_items_corrections(spark: SparkSession, landed_dir: str, run_dir: str) -> DataFrame:
    """Publishes hot items by the stream, then corrects them from all files that landed.

    The table is ``<run_dir>/leaderboards``; afterwards it equals the batch job's result. Returns
    the corrections.
    """
    table = f"{run_dir}/leaderboards"
    write_partitioned_by_day(with_window_day(hot_items_stream(spark, landed_dir, run_dir)), table)
    correct = hot_items(spark.read.schema(USER_BEHAVIOR).parquet(landed_dir))
    # Written before the table changes, as they are read from it.
    corrections = materialize(spark, leaderboard_corrections(read_leaderboards(spark, table), correct), "corrections")
    apply_corrections(spark, table, corrections)
    return corrections
