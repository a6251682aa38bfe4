"""Strict typed load of the headerless behaviour CSV feed.

Each line is ``user_id,item_id,category_id,behavior,timestamp``: no header, no quoting.
Parsing a line drops one trailing carriage return and splits at every comma. A line
passes when it has exactly five fields, the numeric fields are an optional ``-`` and
ASCII digits that fit their type (BIGINT, INT for the category), and it fails with the
reason of the first failing check in column order:

``field_count``, ``bad_user_id``, ``bad_item_id``, ``bad_category_id``, ``bad_ts``.

The behaviour field is kept verbatim (quotes, case, blanks); an empty one becomes null.
Spark's own CSV reader is not strict enough for this (an empty number becomes null, and
bad values in pruned columns go unnoticed), so the parse is written as column
expressions over the raw lines. One pass tags every line; the loaded table and the
quarantine are two filters of that tagged frame, so together they hold each line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.schemas import BEHAVIOR_CSV_FIELDS
from trendlens.sources.sinks import materialize
from trendlens.sources.text import read_text_files

# A decimal integer literal: optional minus sign and ASCII digits, nothing else.
_INTEGER = r"\A-?[0-9]+\z"

REASON_FIELD_COUNT = "field_count"


def _typed(field: Column, spark_type: str) -> Column:
    """The field as ``spark_type`` when it is a strict integer literal that fits, else null."""
    return F.when(field.rlike(_INTEGER), field.try_cast(spark_type))


def classify_csv_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds the five typed fields and ``reason`` (null when the line loads) to ``lines``."""
    body = F.regexp_replace(F.col(line), r"\r\z", "")
    fields = F.split(body, ",", -1)
    names = [f.name for f in BEHAVIOR_CSV_FIELDS.fields]
    tagged = lines.withColumn("_fields", fields)
    f = [F.get(F.col("_fields"), i) for i in range(5)]
    typed = {
        "user_id": _typed(f[0], "bigint"),
        "item_id": _typed(f[1], "bigint"),
        "category_id": _typed(f[2], "int"),
        "behavior": F.when(f[3] != F.lit(""), f[3]),
        "ts": _typed(f[4], "bigint"),
    }
    good_shape = F.size(F.col("_fields")) == F.lit(5)
    tagged = tagged.select(
        "*", *[F.when(good_shape, typed[n]).alias(n) for n in names]
    )
    reason = F.when(~good_shape, F.lit(REASON_FIELD_COUNT))
    for name in ("user_id", "item_id", "category_id", "ts"):
        reason = reason.when(F.col(name).isNull(), F.lit(f"bad_{name}"))
    return tagged.withColumn("reason", reason).drop("_fields")


def load_csv_lines(lines: DataFrame, line: str = "line", keep: tuple = ("file_name", "line_no")) -> DataFrame:
    """The lines that parse, as ``keep..., user_id, item_id, category_id, behavior, ts``."""
    names = [f.name for f in BEHAVIOR_CSV_FIELDS.fields]
    return classify_csv_lines(lines, line).where(F.col("reason").isNull()).select(*keep, *names)


def quarantine_csv_lines(lines: DataFrame, line: str = "line", keep: tuple = ("file_name", "line_no")) -> DataFrame:
    """The lines that fail, exactly as stored, with the reason: ``keep..., line, reason``."""
    return classify_csv_lines(lines, line).where(F.col("reason").isNotNull()).select(*keep, line, "reason")


def name_below(base: str | None) -> Column:
    """The path of a row's file relative to ``base``, or its full path."""
    full = F.col("_metadata.file_path")
    if not base:
        return full
    prefix = base.rstrip("/") + "/"
    return F.when(F.instr(full, prefix) > 0, F.substring_index(full, prefix, -1)).otherwise(full)


def lines_in_splits(files: DataFrame, base: str | None = None) -> DataFrame:
    """The lines of a text scan with the file and the split (its first byte) they come from.

    ``landed_at`` is the file's modification time.
    """
    return files.select(
        name_below(base).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame, keep: tuple = ()) -> DataFrame:
    """``file_name, line_no, line, keep...`` from the rows of ``lines_in_splits``, numbered from 1.

    Spark cuts a large file into splits that different tasks read. A line's number is its
    position in its split plus the lines of the file's earlier splits, so no task holds a
    whole file. The positions are written once: counts and lines must come from one read.
    """
    numbered = materialize(lines.sparkSession, lines.withColumn("_id", F.monotonically_increasing_id()), "file-lines")
    splits = numbered.groupBy("file_name", "split_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    line_no = F.col("_before") + F.col("_id") - F.col("_first") + F.lit(1)
    return numbered.join(offsets, ["file_name", "split_start"]).select("file_name", line_no.alias("line_no"), "line", *keep)


def read_csv_files_as_lines(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Reads raw behaviour CSV files as ``file_name, line_no, line`` rows.

    Only newlines end a line; a carriage return before one stays part of the line.
    ``file_name`` is the path relative to ``base`` when given, else the full path.
    """
    return number_lines(lines_in_splits(read_text_files(spark, path), base))
