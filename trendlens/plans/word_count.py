"""Word-count jobs over text lines.

A line's tokens follow the whitespace rule of ``trendlens.functions.tokens``; its window
is the 5-second tumbling window of its arrival time. Counting is one generate (explode)
and one hash aggregation with map-side partial counts, so the frequent words collapse
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.event_time import epoch_floor, window_end_ms_of_arrival
from trendlens.functions.tokens import normalize_word, split_words
from trendlens.operators.ranking import top_n
from trendlens.operators.windows import segment_window_counts
from trendlens.sources.sinks import materialize
from trendlens.sources.tables import read_table

WINDOW_MS = 5000
TOP_WORDS = 10


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def tokenize(lines: DataFrame, value: str = "value", keep=("arrival_time", "channel")) -> DataFrame:
    """One row per token: ``keep..., pos`` (0-based INT) ``, word``."""
    return lines.select(
        *keep, F.posexplode(split_words(value)).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def window_tokens(lines: DataFrame, window_ms: int = WINDOW_MS, drop_empty: bool = False, keep=()) -> DataFrame:
    """``keep..., window_end_ms, word`` for every token of every line."""
    out = lines.select(
        *keep,
        window_end_ms_of_arrival("arrival_time", window_ms).alias("window_end_ms"),
        F.explode(split_words("value")).alias("word"),
    )
    return out.where(F.col("word") != F.lit("")) if drop_empty else out


def windowed_word_count(
    lines: DataFrame, window_ms: int = WINDOW_MS, drop_empty: bool = False, by_channel: bool = False
) -> DataFrame:
    """``[channel,] window_end_ms, word, word_count`` per window and word occurring there."""
    keep = ("channel",) if by_channel else ()
    tokens = window_tokens(lines, window_ms, drop_empty, keep)
    return tokens.groupBy(*keep, "window_end_ms", "word").agg(F.count(F.lit(1)).alias("word_count"))


def normalized_word_count(lines: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Windowed counts of lower-cased, punctuation-stripped words; empty results dropped."""
    tokens = window_tokens(lines, window_ms).withColumn("word", normalize_word("word"))
    return (
        tokens.where(F.col("word") != F.lit(""))
        .groupBy("window_end_ms", "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def rank_words(counts: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """Top ``n`` words per window by count descending, then word by code points."""
    ranked = top_n(counts, "window_end_ms", [F.col("word_count").desc(), F.col("word").asc()], n)
    return ranked.select("window_end_ms", "rank", "word", "word_count")


def top_words_per_window(lines: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    return rank_words(windowed_word_count(lines, drop_empty=True), n)


def trending_words_sliding(
    lines: DataFrame, size_ms: int = 60_000, slide_ms: int = 5000, n: int = TOP_WORDS, block_ms: int = 1_800_000
) -> DataFrame:
    """Top ``n`` non-empty words of each ``size_ms`` arrival window sliding by ``slide_ms``.

    Words are first counted per slide-sized pane; a word's pane counts then become
    stretches of windows with a constant count (``segment_window_counts``), so one row
    is generated per (word, window) rather than per token and window. Common words occur all
    the time, so each ``block_ms`` of windows is worked out on its own.
    """
    panes = windowed_word_count(lines, slide_ms, drop_empty=True).select(
        "word", (F.col("window_end_ms") - F.lit(slide_ms)).alias("_pane"), F.col("word_count").alias("_n")
    )
    counts = segment_window_counts(panes, ["word"], size_ms, slide_ms, "word_count", scale=1, block=block_ms)
    return rank_words(counts, n)


def word_totals(lines: DataFrame) -> DataFrame:
    """``word, word_count, lines`` over all lines, without windows.

    Each line contributes one (word, 1, 0) entry per token and one (word, 0, 1) entry per
    distinct token, generated together, so a single aggregation with map-side partial
    sums computes both the occurrences and the number of lines holding the word, and
    repeated lines count each time.
    """
    tokens = split_words("value")
    entries = F.concat(
        F.transform(tokens, lambda w: F.struct(w.alias("w"), F.lit(1).alias("n"), F.lit(0).alias("l"))),
        F.transform(F.array_distinct(tokens), lambda w: F.struct(w.alias("w"), F.lit(0).alias("n"), F.lit(1).alias("l"))),
    )
    return (
        lines.select(F.explode(entries).alias("e"))
        .groupBy(F.col("e.w").alias("word"))
        .agg(F.sum("e.n").cast("long").alias("word_count"), F.sum("e.l").cast("long").alias("lines"))
    )


def new_words_per_window(lines: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Each non-empty word's first window and its count there."""
    counts = windowed_word_count(lines, window_ms, drop_empty=True)
    first = F.min(F.struct("window_end_ms", "word_count"))
    return counts.groupBy("word").agg(first.alias("_f")).select(
        "word",
        F.col("_f.window_end_ms").alias("first_window_end_ms"),
        F.col("_f.word_count").alias("first_count"),
    )


# Characters of a blank line: space, tab, vertical tab, form feed, carriage return.
_BLANK_LINE = r"\A[ \t\x0B\f\r]+\z"
LONG_LINE_TOKENS = 400


def text_line_audit(lines: DataFrame) -> DataFrame:
    """Per channel and UTC arrival hour: counts of line shapes that change tokenising."""
    hour_us = 3_600_000_000
    hour_start = F.timestamp_micros(epoch_floor(F.unix_micros("arrival_time"), hour_us))
    v = F.col("value")
    return (
        lines.select("channel", hour_start.alias("hour_start"), "value")
        .groupBy("channel", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(v == F.lit(""), 1)).alias("empty_lines"),
            F.count(F.when(v.rlike(_BLANK_LINE), 1)).alias("blank_lines"),
            F.count(F.when(v.endswith("\r"), 1)).alias("cr_lines"),
            F.count(F.when(F.size(split_words(v)) > LONG_LINE_TOKENS, 1)).alias("long_lines"),
            F.max(F.length(v)).cast("int").alias("max_chars"),
        )
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``channel, value, arrival_time`` of the lines whose hash occurs more than once on a channel.

    Only hashes are counted and shuffled for this; lines that are sent once, nearly all of them
    in a clean feed, stay where they are. Different lines can share a hash, so this
    nominates repeated lines and doesn't confirm them.
    """
    spark = lines.sparkSession
    digest = F.xxhash64("channel", "value")
    counts = lines.select(digest.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize(spark, counts.where(F.col("_n") > 1).select("_hash"), "repeated-hashes")
    # Spark knows a written table's size: it sends a small one to the lines, and filters the lines
    # by a summary of a large one before it shuffles them.
    return lines.select("channel", "value", "arrival_time", digest.alias("_hash")).join(repeated, "_hash", "left_semi").drop("_hash")


def repeated_line_audit(lines: DataFrame, bucket_us: int = 60_000_000) -> DataFrame:
    """Lines sent more than once on one channel, with copies, smallest gap and time span.

    The smallest gap between copies is found without sorting a whole group in one task:
    rows are cut into arrival buckets (a minute by default), gaps are taken inside each
    bucket, and the gaps between buckets come from each bucket's first and last arrival,
    ordered over the few buckets of a line.
    """
    us = F.unix_micros("arrival_time")
    rows = repeated_lines(lines).select("channel", "value", us.alias("_us"), epoch_floor(us, bucket_us).alias("_b"))
    inner = Window.partitionBy("channel", "value", "_b").orderBy("_us")
    gaps = rows.withColumn("_gap", F.col("_us") - F.lag("_us").over(inner))
    buckets = gaps.groupBy("channel", "value", "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        F.min("_gap").alias("_gap"),
    )
    across = Window.partitionBy("channel", "value").orderBy("_b")
    buckets = buckets.withColumn("_cross", F.col("_first") - F.lag("_last").over(across))
    out = buckets.groupBy("channel", "value").agg(
        F.sum("_n").alias("copies"),
        F.least(F.min("_gap"), F.min("_cross")).alias("min_gap_us"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return out.where(F.col("copies") > 1).select(
        "channel",
        "value",
        "copies",
        "min_gap_us",
        F.timestamp_micros("_first").alias("first_arrival"),
        F.timestamp_micros("_last").alias("last_arrival"),
    )


# ------------------------------------------------------------------ table-level jobs


def tokenize_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize(_lines(spark, tables_dir))


def windowed_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count job: writes the result table and returns it read back."""
    return materialize(spark, windowed_word_count(_lines(spark, tables_dir)), "windowed_word_count")


def windowed_word_count_nonempty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windowed_word_count(_lines(spark, tables_dir), drop_empty=True)


def word_count_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windowed_word_count(_lines(spark, tables_dir), by_channel=True).select(
        "channel", "window_end_ms", "word", "word_count"
    )


def normalized_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_word_count(_lines(spark, tables_dir))


def top_words_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words_per_window(_lines(spark, tables_dir))


def trending_words_sliding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trending_words_sliding(_lines(spark, tables_dir))


def word_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_totals(_lines(spark, tables_dir))


def new_words_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_words_per_window(_lines(spark, tables_dir))


def text_line_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_line_audit(_lines(spark, tables_dir))


def repeated_line_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_line_audit(_lines(spark, tables_dir))
