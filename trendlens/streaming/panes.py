"""Counts per sliding window of a stream, from counts per pane that are kept between micro-batches.

A pane is the slide-sized piece of time that windows share. A view counts in a stretch of windows:
from the first one still open to it up to the last one that holds its pane. Rows are therefore
counted once per key and stretch instead of once per key and window. A micro-batch adds its counts
to those of the windows still open, emits the windows that it closes, and leaves the rest for the
next one. All of this is batch work that spills to disk, so an open window may hold any number of keys.

Batch ``n`` writes its counts to ``panes/batch_id=n`` and the largest event time seen to
``newest/batch_id=n``. It starts from what the batch before it wrote, so a batch that Spark replays
after a failure counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.event_time import epoch_floor
from trendlens.operators.windows import count_stretches, distinct_stretches, expand_stretches
from trendlens.streaming.sinks import BATCH_COL, batch_path, path_exists, remove_path, write_batch


@dataclass
class OpenWindows:
    """The sliding windows of a stream that later rows can still count in.

    ``delay_s`` is how far the watermark trails the largest event time. With ``distinct``, a column,
    the windows also tell how many of its values they hold per key, as ``distinct_out``; counts are
    then kept per key and value."""

    path: str
    keys: Sequence[str]
    size_s: int
    slide_s: int
    delay_s: int = 0
    distinct: str | None = None
    distinct_out: str = "viewers"
    _written: list[int] = field(default_factory=list)

    @property
    def counted_by(self) -> list[str]:
        return [*self.keys, self.distinct] if self.distinct else list(self.keys)

    def _newest(self, spark: SparkSession, batch_id: int) -> int | None:
        """The largest event time up to and including a batch."""
        path = batch_path(f"{self.path}/newest", batch_id)
        return spark.read.schema("ts long").parquet(path).first()[0] if path_exists(spark, path) else None

    def _closed_until(self, newest: int | None) -> int | None:
        """The end of the last window that the watermark has passed."""
        return None if newest is None else (newest - self.delay_s) // self.slide_s * self.slide_s

    def _kept(self, spark: SparkSession, batch_id: int, closed: int | None) -> DataFrame:
        """A batch's counts of the windows that end after ``closed``."""
        counts = spark.read.parquet(batch_path(f"{self.path}/panes", batch_id))
        if closed is None:
            return counts
        return counts.where(F.col("_to") > closed + self.slide_s).withColumn(
            "_from", F.greatest("_from", F.lit(closed + self.slide_s).cast("long"))
        )

    def _window_counts(self, counts: DataFrame, count_col: str) -> DataFrame:
        stretches = count_stretches(counts.withColumnRenamed("_n", "_count"), self.counted_by, "_from", "_to", "_count")
        if not self.distinct:
            return expand_stretches(stretches, self.keys, self.slide_s, count_col)
        totals = distinct_stretches(stretches, self.keys, self.distinct_out)
        return expand_stretches(totals, self.keys, self.slide_s, count_col, more=[self.distinct_out])

    def add(self, rows: DataFrame, counted: Column, batch_id: int, count_col: str = "view_count") -> DataFrame:
        """Counts a batch; returns ``keys..., window_end_ms, <count_col>`` of the windows it closes.

        ``rows`` have ``ts`` and ``closed_until``, the end of the last window closed to the row or
        null. All of them move the watermark; those that are ``counted`` count in their windows.
        """
        spark, slide = rows.sparkSession, self.slide_s
        before = self._newest(spark, batch_id - 1)
        seen = rows.agg(F.max("ts")).first()[0]
        newest = max((t for t in (before, seen) if t is not None), default=None)
        closed, closing = self._closed_until(before), self._closed_until(newest)
        # Ends of a stretch's first window and of the first window after it.
        first = epoch_floor(F.greatest("ts", "closed_until", F.lit(closed).cast("long")), slide) + F.lit(slide)
        after = epoch_floor(F.col("ts"), slide) + F.lit(self.size_s + slide)
        counts = (
            rows.where(counted)
            .select(*self.counted_by, first.alias("_from"), after.alias("_to"))
            .where("_from < _to")
            .groupBy(*self.counted_by, "_from", "_to")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        if path_exists(spark, batch_path(f"{self.path}/panes", batch_id - 1)):
            counts = counts.unionByName(self._kept(spark, batch_id - 1, closed))
        write_batch(counts, f"{self.path}/panes", batch_id)
        write_batch(spark.createDataFrame([(newest,)], "ts long").coalesce(1), f"{self.path}/newest", batch_id)
        # Should Spark replay this batch, it needs the one before.
        for old in [n for n in self._written if n < batch_id - 1]:
            remove_path(spark, batch_path(f"{self.path}/panes", old))
            self._written.remove(old)
        self._written.append(batch_id)
        written = spark.read.parquet(batch_path(f"{self.path}/panes", batch_id))
        end = F.lit(None if closing is None else closing + slide).cast("long")
        return self._window_counts(written.withColumn("_to", F.least("_to", end)).where(F.col("_from") < end), count_col)

    def rest(self, spark: SparkSession, count_col: str = "view_count") -> DataFrame:
        """The counts of the windows still open after the last batch."""
        batch_id = spark.read.parquet(f"{self.path}/newest").agg(F.max(BATCH_COL)).first()[0]
        closed = self._closed_until(self._newest(spark, batch_id))
        return self._window_counts(self._kept(spark, batch_id, closed), count_col)
