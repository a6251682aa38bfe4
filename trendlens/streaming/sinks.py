"""Idempotent per-batch sinks and their read-back.

A micro-batch's output goes to ``<sink>/batch_id=<id>`` with overwrite, so a replayed
batch replaces exactly what it wrote before; the sink's content is the union of the
batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def _on_filesystem(spark: SparkSession, path: str):
    """``path`` and the Hadoop filesystem it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, hpath = _on_filesystem(spark, path)
    return filesystem.exists(hpath)


def remove_path(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller wrote in this run."""
    filesystem, hpath = _on_filesystem(spark, path)
    filesystem.delete(hpath, True)


def batch_path(sink: str, batch_id) -> str:
    return f"{sink}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, sink: str, batch_id, fmt: str = "parquet") -> None:
    writer = df.write.mode("overwrite")
    if fmt == "text":
        writer.text(batch_path(sink, batch_id))
    else:
        writer.parquet(batch_path(sink, batch_id))


def batch_writer(sink: str, finalize: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``finalize(batch)`` to the batch's folder."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(finalize(batch), sink, batch_id)

    return on_batch


def read_sink(spark: SparkSession, sink: str, columns: list[str] | None = None) -> DataFrame:
    """The union of a sink's batch folders, without the batch column."""
    df = spark.read.option("basePath", sink).parquet(f"{sink}/{BATCH_COL}=*")
    df = df.drop(BATCH_COL)
    return df.select(*columns) if columns else df
