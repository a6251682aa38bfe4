"""Result sinks.

``write_results`` writes a batch result in one of the supported formats; ``materialize``
writes a result below the shared work folder and returns it read back, which both
persists the job output and cuts the lineage of long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import new_run_dir

FORMATS = ("parquet", "text", "console")


def write_results(
    df: DataFrame,
    path: str | None,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Writes ``df`` as ``fmt``: ``parquet`` (default), ``text`` (one string column, one
    row per line) or ``console`` (printed, for interactive use)."""
    if fmt == "console":
        df.show(truncate=False)
        return
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "text":
        writer.text(path)
    else:
        writer.parquet(path)


def write_text_blocks(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Writes multi-line text blocks that each end with a newline, back to back.

    The text writer ends every row with a newline, so each block's own final newline
    is dropped first; the files then hold exactly the blocks concatenated.
    """
    body = F.regexp_replace(F.col(column), r"\n\z", "")
    df.select(body.alias("value")).write.mode(mode).text(path)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder under the work folder; returns it read back."""
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
