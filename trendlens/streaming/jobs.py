"""The streaming jobs.

Each micro-batch finishes the windows that it closes in ``foreachBatch`` with batch operators
(per-window top-N, report rendering). A window is emitted by exactly one micro-batch, so
per-batch top-N is the per-window top-N. At the end of a finite stream the windows still open
are finished the same way.

Tumbling windows are counted by a single stateful aggregation in append mode, whose state holds
the open ones. For sliding windows that state would hold every key once per window, so their
counts per pane are kept in files instead (``OpenWindows``).

Every job takes the folder the files land in and a run folder holding its checkpoint
and sinks; rerunning with the same run folder resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.tokens import split_words
from trendlens.operators.behavior import BEHAVIOR_CODES, EVENT_KEY, PAGE_VIEW
from trendlens.operators.windows import behavior_counts, sliding_window_counts
from trendlens.plans.hot_items import leaderboard_reports, rank_window_counts
from trendlens.plans.word_count import rank_words
from trendlens.schemas import TEXT_LINES, USER_BEHAVIOR
from trendlens.sources.behavior_csv import classify_csv_lines, lines_in_splits, number_lines
from trendlens.streaming.keyed_table import KeyedTable
from trendlens.streaming.landed import (
    FILES_PER_BATCH,
    MAX_FILE_AGE,
    after_watermark,
    landing_limits,
    not_future,
    read_landed_behavior,
    still_open,
    view_of,
    with_event_time_watermark,
    with_landing_limit,
)
from trendlens.streaming.panes import OpenWindows
from trendlens.streaming.runner import run_available
from trendlens.streaming.sinks import (
    batch_path,
    path_exists,
    read_sink,
    write_batch,
)
from trendlens.streaming.state import open_aggregates

SIZE_S, SLIDE_S = 3600, 300
# Files of the CSV feed are small: about 2,000 lines each.
CSV_FILES_PER_BATCH = 1000
CSV_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "category_id", "behavior", "ts"]


def _paths(run_dir: str) -> tuple[str, str]:
    return os.path.join(run_dir, "checkpoint"), os.path.join(run_dir, "sink")


def _end_ms(window: str = "window") -> F.Column:
    return F.unix_millis(F.col(f"{window}.end"))


def result_writer(run_dir: str, finalize, text_column: str | None = None):
    """Writes ``finalize`` of a batch to the sink, and ``text_column`` of it as text as well."""
    sink = _paths(run_dir)[1]

    def write(batch: DataFrame, batch_id, suffix: str = "") -> None:
        write_batch(finalize(batch), f"{sink}{suffix}", batch_id)
        if text_column:
            rows = batch.sparkSession.read.parquet(batch_path(f"{sink}{suffix}", batch_id))
            blocks = rows.select(F.regexp_replace(text_column, r"\n\z", "").alias("value"))
            write_batch(blocks, f"{run_dir}/text{suffix}", batch_id, fmt="text")

    return write


def run_closed_windows(
    spark: SparkSession,
    aggregated: DataFrame,
    finalize,
    run_dir: str,
    flush: bool = True,
) -> DataFrame:
    """Runs a windowed streaming aggregation; returns the finished rows.

    ``finalize`` turns the aggregated rows of closed windows into result rows; it is
    applied to each micro-batch's emitted windows, which go to the append-only ``sink``.
    When ``flush`` is set, the windows still open at the end of the stream are finished the
    same way. They go to a folder of their own that each run replaces, so a run that goes on
    later writes them to the sink once they close.
    """
    checkpoint, sink = _paths(run_dir)
    write = result_writer(run_dir, finalize)
    run_available(spark, aggregated, checkpoint, write)
    if not path_exists(spark, sink):
        # No file has landed yet: no batch ran, so there is no state and no output.
        return finalize(spark.createDataFrame([], aggregated.schema))
    done = read_sink(spark, sink)
    if flush:
        write(open_aggregates(spark, checkpoint, aggregated), "flush", "-open")
        done = done.unionByName(read_sink(spark, f"{sink}-open"))
    return done


# ---------------------------------------------------------------- behaviour streams


def windowed_rows(
    spark: SparkSession, landed_dir: str, run_dir: str, delay_s: int, size: str, slide: str, files_per_batch: int
) -> DataFrame:
    """The landed rows once for each ``window`` they count in, under the feed's lateness rule."""
    limits = landing_limits(spark, landed_dir, run_dir)
    rows = not_future(read_landed_behavior(spark, landed_dir, files_per_batch))
    rows = with_landing_limit(with_event_time_watermark(rows, delay_s), limits, delay_s)
    windows = rows.select("*", F.window("event_time", size, slide).alias("window"))
    return windows.where(still_open(F.unix_seconds("window.end")))


def run_view_windows(
    spark: SparkSession,
    landed_dir: str,
    run_dir: str,
    finalize,
    delay_s: int = 0,
    keys=("item_id",),
    flush: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
    text_column: str | None = None,
    distinct: str | None = None,
) -> DataFrame:
    """Counts views per ``keys`` and sliding window under the feed's lateness rule.

    ``finalize`` turns ``keys..., window_end_ms, view_count`` of closed windows into result rows;
    for the sinks, ``flush`` and ``text_column`` see ``run_closed_windows``, for ``distinct`` see
    ``OpenWindows``.
    """
    limits = landing_limits(spark, landed_dir, run_dir)
    rows = with_landing_limit(not_future(read_landed_behavior(spark, landed_dir, files_per_batch)), limits, delay_s)
    windows = OpenWindows(f"{run_dir}/windows", keys, SIZE_S, SLIDE_S, delay_s, distinct)
    write = result_writer(run_dir, finalize, text_column)
    counted = view_of(windows.counted_by)
    run_available(spark, rows, _paths(run_dir)[0], lambda batch, n: write(windows.add(batch, counted, n), n))
    return finished_windows(spark, windows, run_dir, finalize, write, flush)


def finished_windows(spark: SparkSession, windows: OpenWindows, run_dir: str, finalize, write, flush: bool) -> DataFrame:
    """The sink's rows and, with ``flush``, those of the windows still open."""
    sink = _paths(run_dir)[1]
    if not path_exists(spark, sink):  # no file has landed yet
        key_types = ", ".join(f"{k} {'int' if k == 'category_id' else 'long'}" for k in windows.keys)
        more = f", {windows.distinct_out} long" if windows.distinct else ""
        return finalize(spark.createDataFrame([], f"{key_types}, window_end_ms long, view_count long{more}"))
    done = read_sink(spark, sink)
    if flush:
        write(windows.rest(spark), "flush", "-open")
        done = done.unionByName(read_sink(spark, f"{sink}-open"))
    return done


def item_view_counts_stream(
    spark: SparkSession,
    landed_dir: str,
    run_dir: str,
    delay_s: int = 0,
    flush: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Per-item sliding-window view counts, each window emitted once when closed."""

    def finalize(df: DataFrame) -> DataFrame:
        return df.select("item_id", "window_end_ms", "view_count")

    return run_view_windows(spark, landed_dir, run_dir, finalize, delay_s, flush=flush, files_per_batch=files_per_batch)


def hot_items_stream(
    spark: SparkSession, landed_dir: str, run_dir: str, delay_s: int = 0, n: int = 3, flush: bool = True
) -> DataFrame:
    """Top ``n`` items of each closed window; append-only, each window written once."""
    return run_view_windows(spark, landed_dir, run_dir, lambda counts: rank_window_counts(counts, n), delay_s, flush=flush)


def hot_items_report_stream(
    spark: SparkSession, landed_dir: str, run_dir: str, delay_s: int = 0, n: int = 3, flush: bool = True
) -> DataFrame:
    """One leaderboard text block per closed window, written to a text sink as well."""

    def finalize(counts: DataFrame) -> DataFrame:
        return leaderboard_reports(rank_window_counts(counts, n))

    reports = run_view_windows(spark, landed_dir, run_dir, finalize, delay_s, flush=flush, text_column="report")
    return reports.select("window_end_ms", "report")


def hot_categories_stream(spark: SparkSession, landed_dir: str, run_dir: str, n: int = 3, flush: bool = True) -> DataFrame:
    """Top ``n`` categories by views per closed sliding window."""

    def finalize(counts: DataFrame) -> DataFrame:
        return rank_window_counts(counts, n, key="category_id")

    return run_view_windows(spark, landed_dir, run_dir, finalize, keys=("category_id",), flush=flush)


def distinct_viewers_stream(spark: SparkSession, landed_dir: str, run_dir: str, flush: bool = True) -> DataFrame:
    """Exact views and distinct viewers per item and closed sliding window.

    Views are counted per item and user, which spreads a hot item over many tasks. A user counts in
    stretches of windows, and only the totals per item are spread over the windows.
    """

    def finalize(counts: DataFrame) -> DataFrame:
        return counts.select("item_id", "window_end_ms", "view_count", "viewers")

    return run_view_windows(spark, landed_dir, run_dir, finalize, flush=flush, distinct="user_id")


def behavior_mix_stream(spark: SparkSession, landed_dir: str, run_dir: str, delay_s: int = 600, flush: bool = True) -> DataFrame:
    """Rows by behaviour per 5-minute event-time window, final once the watermark passes."""
    rows = windowed_rows(spark, landed_dir, run_dir, delay_s, f"{SLIDE_S} seconds", f"{SLIDE_S} seconds", FILES_PER_BATCH)
    mix = rows.groupBy("window").agg(
        *behavior_counts("behavior", BEHAVIOR_CODES), F.count(F.lit(1)).alias("total")
    )

    def finalize(df: DataFrame) -> DataFrame:
        other = F.col("total") - sum((F.col(c) for c in BEHAVIOR_CODES), F.lit(0))
        return df.select(_end_ms().alias("window_end_ms"), *BEHAVIOR_CODES, other.alias("other"), "total")

    return run_closed_windows(spark, mix, finalize, run_dir, flush)


def late_rows_stream(
    spark: SparkSession,
    landed_dir: str,
    run_dir: str,
    delay_s: int = 0,
    size_s: int = 3600,
    slide_s: int = 300,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """The rows the hot-items stream throws away, with ``reason`` 'future' or 'late'.

    A stateless stream that judges each row by the files that landed before its own. The
    dropped rows go to the side table ``sink``, and their number per batch to ``dropped``.
    """
    checkpoint, sink = _paths(run_dir)
    limits = landing_limits(spark, landed_dir, run_dir)
    rows = with_landing_limit(read_landed_behavior(spark, landed_dir, files_per_batch), limits, delay_s)
    last_end = F.col("ts") - F.pmod(F.col("ts"), F.lit(slide_s)) + F.lit(size_s)
    reason = F.when(F.col("ts") > F.unix_seconds("landed_at"), "future").when(~still_open(last_end), "late")
    dropped = rows.withColumn("reason", reason).where("reason is not null").drop("closed_until")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)
        written = spark.read.schema(batch.schema).parquet(batch_path(sink, batch_id))
        write_batch(written.agg(F.count("*").alias("dropped")), os.path.join(run_dir, "dropped"), batch_id)

    run_available(spark, dropped, checkpoint, on_batch)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], dropped.schema)
    return read_sink(spark, sink, ["user_id", "item_id", "category_id", "behavior", "ts", "landed_at", "reason"])


def item_view_counts_upsert(
    spark: SparkSession, landed_dir: str, run_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """A keyed table of per-item window view counts that each micro-batch merges into."""
    rows = read_landed_behavior(spark, landed_dir, files_per_batch)
    views = rows.where((F.col("behavior") == PAGE_VIEW) & F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    # A micro-batch holds a few hours of views. In parts of an hour, it leaves the rest of the day as it is.
    table = KeyedTable(
        f"{run_dir}/table",
        keys={"item_id": "bigint", "window_end_ms": "bigint"},
        sums={"view_count": "bigint"},
        day=F.floor(F.col("window_end_ms") / 3_600_000),
    )

    def changes(batch: DataFrame) -> DataFrame:
        return sliding_window_counts(batch, ["item_id"], size=3600, slide=300, count_col="view_count")

    run_available(spark, views, _paths(run_dir)[0], lambda batch, n: table.merge(changes(batch), n))
    return table.read(spark)


def behavior_dedup_merge(
    spark: SparkSession, landed_dir: str, run_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """An event table storing each redelivered event once, with its copies counted."""
    rows = read_landed_behavior(spark, landed_dir, files_per_batch)
    types = {f.name: f.dataType.simpleString() for f in USER_BEHAVIOR.fields}
    table = KeyedTable(
        f"{run_dir}/table",
        keys={k: types[k] for k in EVENT_KEY},
        lows={"first_landed_at": "timestamp"},
        sums={"copies": "bigint"},
        day=F.floor(F.col("ts") / 86_400),
    )

    def changes(batch: DataFrame) -> DataFrame:
        return batch.select(*EVENT_KEY, F.col("landed_at").alias("first_landed_at"), F.lit(1).cast("long").alias("copies"))

    run_available(spark, rows, _paths(run_dir)[0], lambda batch, n: table.merge(changes(batch), n))
    return table.read(spark)


# ------------------------------------------------------------------- CSV file streams


def read_csv_file_stream(spark: SparkSession, csv_dir: str, files_per_batch: int = CSV_FILES_PER_BATCH) -> DataFrame:
    """Streaming lines of the CSV files landing below ``csv_dir``, as ``lines_in_splits``.

    A file is read whole by one micro-batch; ``file_name`` is the path below ``csv_dir``.
    """
    return lines_in_splits(read_text_file_stream(spark, csv_dir, files_per_batch), csv_dir)


def load_csv_batch(batch: DataFrame, batch_id: int, run_dir: str) -> None:
    """Writes a batch of lines to the typed table ``sink`` and the ``quarantine`` in ``run_dir``."""
    tagged = classify_csv_lines(number_lines(batch, keep=("landed_at",))).persist()
    loaded, rejected = tagged.where(F.col("reason").isNull()), tagged.where(F.col("reason").isNotNull())
    write_batch(loaded.select(*CSV_COLUMNS, "landed_at"), os.path.join(run_dir, "sink"), batch_id)
    write_batch(rejected.select("file_name", "line_no", "line", "reason"), os.path.join(run_dir, "quarantine"), batch_id)
    tagged.unpersist()


def csv_behavior_stream_load(
    spark: SparkSession, csv_dir: str, run_dir: str, files_per_batch: int = CSV_FILES_PER_BATCH
) -> DataFrame:
    """Continuous strict load of CSV files into the typed table and the quarantine."""
    checkpoint, sink = _paths(run_dir)
    lines = read_csv_file_stream(spark, csv_dir, files_per_batch)
    run_available(spark, lines, checkpoint, lambda batch, n: load_csv_batch(batch, n, run_dir))
    return read_sink(spark, sink, CSV_COLUMNS)


def with_file_limit(rows: DataFrame) -> DataFrame:
    """Adds ``closed_until``, the largest event time of the files that landed before a row's own.

    Files that landed at the same time follow each other by name.
    """
    earlier = Window.orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("landed_at", "file_name").agg(F.max("ts").alias("newest"))
    limits = files.select("file_name", F.max("newest").over(earlier).alias("closed_until"))
    return rows.join(limits, "file_name")


def hot_items_from_csv_stream(
    spark: SparkSession,
    csv_dir: str,
    run_dir: str,
    n: int = 3,
    flush: bool = True,
    files_per_batch: int = CSV_FILES_PER_BATCH,
) -> DataFrame:
    """The hot-items job streaming from arriving CSV files.

    Each micro-batch is loaded into the typed table and the quarantine below ``load``; the loaded
    views are then counted, and the windows that the batch closes are ranked. A row counts in the
    windows that end after the largest event time of the files before its own, so the result
    doesn't depend on how many files a micro-batch takes.
    """
    load_dir, rank_dir = os.path.join(run_dir, "load"), os.path.join(run_dir, "rank")
    windows = OpenWindows(f"{rank_dir}/windows", ("item_id",), SIZE_S, SLIDE_S)

    def finalize(counts: DataFrame) -> DataFrame:
        return rank_window_counts(counts, n)

    write = result_writer(rank_dir, finalize)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        load_csv_batch(batch, batch_id, load_dir)
        loaded = spark.read.parquet(batch_path(os.path.join(load_dir, "sink"), batch_id))
        write(windows.add(with_file_limit(loaded), view_of(), batch_id), batch_id)

    run_available(spark, read_csv_file_stream(spark, csv_dir, files_per_batch), _paths(rank_dir)[0], on_batch)
    return finished_windows(spark, windows, rank_dir, finalize, write, flush)


# ------------------------------------------------------------------ text-line streams


def read_text_file_stream(spark: SparkSession, text_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming ``value`` rows of the plain text files landing below ``text_dir``.

    Only newlines end a line.
    """
    stream = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE)
    return stream.text(text_dir, lineSep="\n", recursiveFileLookup=True)


def read_text_line_stream(spark: SparkSession, lines_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming text lines with their arrival time, from Parquet files landing in order."""
    stream = spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", files_per_batch)
    return stream.option("maxFileAge", MAX_FILE_AGE).parquet(lines_dir)


def windowed_word_counts_stream_df(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Streaming token counts per 5-second arrival window; arrival time is the clock."""
    lines = lines.withWatermark("arrival_time", "0 seconds")
    tokens = lines.select("arrival_time", F.explode(split_words("value")).alias("word"))
    if drop_empty:
        tokens = tokens.where(F.col("word") != F.lit(""))
    return tokens.groupBy(F.window("arrival_time", "5 seconds"), "word").agg(F.count(F.lit(1)).alias("word_count"))


def _word_rows(counts: DataFrame) -> DataFrame:
    return counts.select(_end_ms().alias("window_end_ms"), "word", "word_count")


def windowed_word_count_stream(spark: SparkSession, lines_dir: str, run_dir: str, flush: bool = True) -> DataFrame:
    counts = windowed_word_counts_stream_df(read_text_line_stream(spark, lines_dir))
    return run_closed_windows(spark, counts, _word_rows, run_dir, flush)


def text_folder_word_count_stream(
    spark: SparkSession, text_dir: str, run_dir: str, flush: bool = True, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Words of live text files per 5-second window of the processing clock.

    A line counts in the window in which its micro-batch starts. The checkpoint keeps that
    moment, so a batch that runs again after a failure counts in the same window.
    """
    lines = read_text_file_stream(spark, text_dir, files_per_batch).withColumn("arrival_time", F.current_timestamp())
    return run_closed_windows(spark, windowed_word_counts_stream_df(lines), _word_rows, run_dir, flush)


def top_words_per_window_stream(spark: SparkSession, lines_dir: str, run_dir: str, n: int = 10, flush: bool = True) -> DataFrame:
    counts = windowed_word_counts_stream_df(read_text_line_stream(spark, lines_dir), drop_empty=True)
    return run_closed_windows(spark, counts, lambda df: rank_words(_word_rows(df), n), run_dir, flush)


def word_count_upsert(spark: SparkSession, lines_dir: str, run_dir: str) -> DataFrame:
    """A keyed (window, word) count table merged per micro-batch; late parts add to rows."""
    table = KeyedTable(
        f"{run_dir}/table",
        keys={"window_end_ms": "bigint", "word": "string"},
        sums={"word_count": "bigint"},
        day=F.floor(F.col("window_end_ms") / 86_400_000),
    )

    def changes(batch: DataFrame) -> DataFrame:
        tokens = batch.select(F.window("arrival_time", "5 seconds").alias("window"), F.explode(split_words("value")).alias("word"))
        return tokens.groupBy(_end_ms().alias("window_end_ms"), "word").agg(F.count(F.lit(1)).alias("word_count"))

    lines = read_text_line_stream(spark, lines_dir)
    run_available(spark, lines, _paths(run_dir)[0], lambda batch, n: table.merge(changes(batch), n))
    return table.read(spark)
