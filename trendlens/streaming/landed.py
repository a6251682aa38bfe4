"""Streaming reads of landed behaviour files, with the feed's lateness rule.

The feed judges rows by the files that landed before theirs: a row counts in a window only
if the window ends after the largest event time of those files, less a delay. Rows whose
``ts`` is after their ``landed_at`` are future-dated and dropped before they count anywhere.

A trigger takes many files, so the rule is applied inside it. A first, stateless pass over
the new files records the largest event time per ``landed_at``; the stream proper joins its
rows with the resulting limits, one row per landing time. Spark's own watermark only moves
between triggers, so it trails these limits and drops nothing that counts. Results don't
depend on how many files a trigger takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.operators.behavior import PAGE_VIEW
from trendlens.schemas import USER_BEHAVIOR
from trendlens.sources.sinks import materialize
from trendlens.streaming.runner import run_available
from trendlens.streaming.sinks import batch_writer, path_exists, read_sink

FILES_PER_BATCH = 100
# A pass that keeps one number per landing time can take more files at once.
FILES_PER_PASS = 1000
# Files are read however long before the newest one they were stamped.
MAX_FILE_AGE = "36500d"


def read_landed_behavior(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming DataFrame of the behaviour files landing in ``path``."""
    return (
        spark.readStream.schema(USER_BEHAVIOR)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(path)
    )


def landing_limits(
    spark: SparkSession, path: str, run_dir: str, files_per_batch: int = FILES_PER_PASS
) -> tuple[DataFrame, int | None]:
    """``of_landing, frontier`` per landing time seen so far, and the newest frontier.

    ``frontier`` is the largest event time of the files that landed earlier, null for the
    first. The pass keeps its own checkpoint in ``run_dir``, so only new files are read.
    """
    sink = f"{run_dir}/frontiers"
    newest = F.max("ts").alias("newest")
    run_available(
        spark,
        not_future(read_landed_behavior(spark, path, files_per_batch)).select("landed_at", "ts"),
        f"{run_dir}/frontiers-checkpoint",
        batch_writer(sink, lambda batch: batch.groupBy("landed_at").agg(newest).coalesce(1)),
    )
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "of_landing timestamp, frontier long"), None
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    per_landing = read_sink(spark, sink).groupBy("landed_at").agg(F.max("newest").alias("newest"))
    limits = materialize(
        spark,
        per_landing.select(F.col("landed_at").alias("of_landing"), "newest", F.max("newest").over(earlier).alias("frontier")),
        "landing-limits",
    )
    return limits.select("of_landing", "frontier"), limits.agg(F.max("newest")).first()[0]


def with_landing_limit(rows: DataFrame, limits: tuple[DataFrame, int | None], delay_s: int = 0) -> DataFrame:
    """Adds ``closed_until``: windows that end at or before it (epoch seconds) are closed to
    the row; null if none is. A file that landed after the limits were recorded is judged by
    all files recorded then."""
    table, newest = limits
    frontier = F.when(F.col("of_landing").isNotNull(), F.col("frontier")).otherwise(F.lit(newest).cast("long"))
    joined = rows.join(table, F.col("landed_at") == F.col("of_landing"), "left")
    return joined.withColumn("closed_until", frontier - delay_s).drop("of_landing", "frontier")


def still_open(window_end_s: Column) -> Column:
    """Whether a window is open to a row that has ``closed_until``."""
    return F.coalesce(window_end_s > F.col("closed_until"), F.lit(True))


def not_future(df: DataFrame) -> DataFrame:
    return df.where(F.col("ts") <= F.unix_seconds("landed_at"))


def with_event_time_watermark(df: DataFrame, delay_s: int = 0, ts: str = "ts") -> DataFrame:
    """Adds ``event_time`` from epoch-second ``ts`` and a watermark trailing it by ``delay_s``."""
    return df.withColumn("event_time", F.timestamp_seconds(ts)).withWatermark(
        "event_time", f"{delay_s} seconds"
    )


def after_watermark(predicate: Column) -> Column:
    """A filter condition that Spark keeps above the watermark.

    Catalyst pushes filters that do not mention the event-time column below the
    watermark, which would let only the filtered rows advance it. Tying the predicate to
    ``event_time`` keeps every row in the watermark, as the feed's rule requires.
    """
    return F.when(predicate, F.col("event_time")).isNotNull()


def view_of(keys=("item_id",), code: str = PAGE_VIEW) -> Column:
    """Whether a row is a view (or another ``code``) that has all ``keys``."""
    cond = F.col("behavior") == F.lit(code)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def views_after_watermark(df: DataFrame, code: str = PAGE_VIEW, keys=("item_id",)) -> DataFrame:
    return df.where(after_watermark(view_of(keys, code)))
