"""Hot items with per-window buffered state and event-time timers.

Each window's item counts are buffered in keyed list state and ranked when an event-time timer set
at the window's end fires, that is once the watermark has passed the end; the buffer is then
cleared. The state key is (window end, item bucket): a window's items are spread over ``buckets``
keys so no single task holds a whole window, each key emits its own top N when its timer fires, and
the micro-batch that fires a window's timers (all of its buckets fire together) merges those
candidates into the window's top N.

Before the shuffle into the stateful operator, views are counted per item and pane (the slide-sized
piece that windows share), a batch of rows at a time, so a hot item crosses the network a few times
per task. A batch of counts is buffered as one entry, two packed arrays: a call to the state store
for each item would take most of the time. The timer adds up the entries of its own key.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from trendlens.functions.event_time import epoch_floor
from trendlens.operators.windows import pane_window_ends
from trendlens.plans.hot_items import rank_window_counts
from trendlens.session import ship_package
from trendlens.streaming.landed import (
    landing_limits,
    not_future,
    read_landed_behavior,
    still_open,
    views_after_watermark,
    with_event_time_watermark,
    with_landing_limit,
)
from trendlens.streaming.runner import run_available
from trendlens.streaming.sinks import batch_writer, path_exists, read_sink, write_batch

CANDIDATE_SCHEMA = "window_end_ms long, item_id long, view_count long"
# Stands for "no window is closed yet": before the end of any window.
NO_LIMIT = -(1 << 60)
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _packed(items: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    return items.astype("<i8").tobytes(), counts.astype("<i8").tobytes()


def _unpacked(entries) -> pd.DataFrame:
    """``item_id, view_count`` of packed entries, one row per item."""
    arrays = [(np.frombuffer(items, "<i8"), np.frombuffer(counts, "<i8")) for items, counts in entries]
    items, counts = (np.concatenate(a) for a in zip(*arrays))
    return pd.DataFrame({"item_id": items, "view_count": counts}).groupby("item_id", as_index=False).sum()


class WindowTopN(StatefulProcessor):
    """Buffers the item counts of one (window end, bucket) key; emits its top N on the timer."""

    def __init__(self, n: int = 3):
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getListState("counts", "items binary, counts binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        window_end = int(key[0])
        watermark = timerValues.getCurrentWatermarkInMs()
        if watermark > 0 and window_end <= watermark:
            # The window closed in an earlier batch: its rows are late and count nowhere.
            return iter([])
        if not self.counts.exists():
            self.handle.registerTimer(window_end)
        for batch in rows:
            counts = batch.groupby("item_id")["n"].sum()
            self.counts.appendValue(_packed(counts.index.to_numpy(), counts.to_numpy()))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        counts = _unpacked(self.counts.get())
        top = counts.sort_values(["view_count", "item_id"], ascending=[False, True]).head(self.n)
        self.counts.clear()
        top.insert(0, "window_end_ms", int(key[0]))
        return iter([top.astype("int64")])

    def close(self) -> None:
        pass


def _open_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Buffered entries as rows per window and item."""
    for batch in batches:
        for end, items, counts in batch.itertuples(index=False):
            rows = _unpacked([(items, counts)])
            rows.insert(0, "window_end_ms", end)
            yield rows


def _count_in_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows counted per item, pane and limit, within each batch."""
    for batch in batches:
        counts = batch.groupby(["item_id", "pane", "closed_until"], as_index=False).size()
        yield counts.rename(columns={"size": "n"}).astype("int64")


def hot_items_keyed_timer_stream(
    spark: SparkSession,
    landed_dir: str,
    run_dir: str,
    n: int = 3,
    buckets: int = 8,
    size_s: int = 3600,
    slide_s: int = 300,
    flush: bool = True,
) -> DataFrame:
    """Streaming hot items ranked by event-time timers over per-window buffered counts."""
    ship_package(spark)
    limits = landing_limits(spark, landed_dir, run_dir)
    rows = with_event_time_watermark(not_future(read_landed_behavior(spark, landed_dir)), 0)
    views = views_after_watermark(with_landing_limit(rows, limits))
    limit = F.coalesce("closed_until", F.lit(NO_LIMIT)).alias("closed_until")
    panes = views.select("item_id", epoch_floor("ts", slide_s).alias("pane"), limit)
    counted = panes.mapInPandas(_count_in_batches, "item_id long, pane long, closed_until long, n long")
    combined = counted.select(
        F.explode(pane_window_ends("pane", size_s, slide_s)).alias("window_end_ms"),
        F.pmod(F.xxhash64("item_id"), F.lit(buckets)).alias("bucket"),
        "item_id",
        "n",
        "closed_until",
    )
    combined = combined.where(still_open(F.col("window_end_ms") / 1000)).drop("closed_until")
    ranked = combined.groupBy("window_end_ms", "bucket").transformWithStateInPandas(
        WindowTopN(n), CANDIDATE_SCHEMA, "Append", "EventTime"
    )
    checkpoint = os.path.join(run_dir, "checkpoint")
    sink = os.path.join(run_dir, "sink")

    def finalize(df: DataFrame) -> DataFrame:
        return rank_window_counts(df, n)

    run_available(
        spark,
        ranked,
        checkpoint,
        batch_writer(sink, finalize),
        extra_conf={"spark.sql.streaming.stateStore.providerClass": _ROCKSDB},
    )
    if not path_exists(spark, sink):  # no file has landed yet
        return finalize(spark.createDataFrame([], CANDIDATE_SCHEMA))
    done = read_sink(spark, sink)
    if flush:
        state = (
            spark.read.format("statestore").option("stateVarName", "counts").load(checkpoint)
        )
        # The state source returns one row per buffered entry.
        entries = state.select("key.window_end_ms", "list_element.items", "list_element.counts")
        open_counts = entries.mapInPandas(_open_counts, CANDIDATE_SCHEMA).groupBy("window_end_ms", "item_id")
        open_counts = open_counts.agg(F.sum("view_count").alias("view_count"))
        write_batch(finalize(open_counts), f"{sink}-open", "flush")
        done = done.unionByName(read_sink(spark, f"{sink}-open"))
    return done.select("window_end_ms", "rank", "item_id", "view_count")
