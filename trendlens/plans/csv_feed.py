"""Jobs over the raw behaviour CSV feed: strict load, quarantine, audit, hot items.

The raw lines are tagged once (``classify_csv_lines``); the typed table and the
quarantine are complementary filters of the tagged lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.plans.hot_items import hot_items, leaderboard_reports
from trendlens.session import new_run_dir
from trendlens.sources.behavior_csv import classify_csv_lines, load_csv_lines, quarantine_csv_lines
from trendlens.sources.sinks import materialize, write_text_blocks
from trendlens.sources.tables import read_table


def _csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "behavior_csv")


def csv_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, loaded, rejected, lines ending in CR, event-time span of loaded rows."""
    tagged = classify_csv_lines(lines)
    ok = F.col("reason").isNull()
    return tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, 1)).alias("loaded"),
        F.count(F.when(~ok, 1)).alias("rejected"),
        F.count(F.when(F.col("line").endswith("\r"), 1)).alias("crlf_lines"),
        F.min(F.when(ok, F.col("ts"))).alias("min_ts"),
        F.max(F.when(ok, F.col("ts"))).alias("max_ts"),
    )


def load_and_quarantine(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes the typed table and the quarantine of ``lines`` below ``out_dir``.

    The lines are tagged once and the tagged frame is written once, partitioned by
    outcome, so the parse runs a single time; both outputs are returned read back.
    """
    tagged = classify_csv_lines(lines).withColumn("_loaded", F.col("reason").isNull())
    path = f"{out_dir}/tagged"
    tagged.write.mode("overwrite").partitionBy("_loaded").parquet(path)
    back = spark.read.schema(tagged.schema).parquet(path)
    loaded = back.where(F.col("_loaded")).select(
        "file_name", "line_no", "user_id", "item_id", "category_id", "behavior", "ts"
    )
    rejected = back.where(~F.col("_loaded")).select("file_name", "line_no", "line", "reason")
    return loaded, rejected


def csv_behavior_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict typed load of the feed; the quarantine is written beside the typed table."""
    loaded, _ = load_and_quarantine(spark, _csv_lines(spark, tables_dir), new_run_dir(spark, "csv_behavior_load"))
    return loaded


def csv_behavior_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected lines of the strict load, exactly as stored, with their reason."""
    _, rejected = load_and_quarantine(spark, _csv_lines(spark, tables_dir), new_run_dir(spark, "csv_behavior_load"))
    return rejected


def csv_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_file_audit(_csv_lines(spark, tables_dir))


def hot_items_from_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from raw CSV lines: strict load with quarantine, then hot items.

    Writes the typed table, the quarantine, the ranked result and one text report block
    per window below a fresh run folder, and returns the ranked result read back.
    """
    out = new_run_dir(spark, "hot_items_from_csv")
    loaded, _ = load_and_quarantine(spark, _csv_lines(spark, tables_dir), out)
    ranked = materialize(spark, hot_items(loaded), "hot_items_from_csv_ranked")
    write_text_blocks(leaderboard_reports(ranked).orderBy("window_end_ms"), "report", f"{out}/report")
    return ranked


__all__ = [
    "csv_behavior_load_job",
    "csv_behavior_quarantine_job",
    "csv_file_audit",
    "csv_file_audit_job",
    "hot_items_from_csv_job",
    "load_and_quarantine",
    "load_csv_lines",
    "quarantine_csv_lines",
]
