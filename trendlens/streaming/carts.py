"""Reminders for items that were put in the cart and not bought in time.

Carts wait for a purchase that may never come. The stream joins each cart with the purchases of
the same user and item up to ``patience`` seconds later; once the watermark has passed that time,
a cart without one leaves the join's state as a reminder. State therefore holds the carts and
purchases of about the last ``patience`` plus ``delay`` seconds, whatever the length of the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.streaming.landed import (
    FILES_PER_BATCH,
    after_watermark,
    landing_limits,
    not_future,
    read_landed_behavior,
    with_event_time_watermark,
    with_landing_limit,
)
from trendlens.streaming.runner import run_available
from trendlens.streaming.sinks import path_exists, read_sink, write_batch

REMINDER = "user_id long, item_id long, cart_ts long"


def _events(rows: DataFrame, code: str, name: str) -> DataFrame:
    """User, item and time of the rows with one behaviour, in columns that start with ``name``."""
    found = rows.where(after_watermark(F.col("behavior") == code))
    return found.select(*(F.col(c).alias(f"{name}_{c}") for c in ("user_id", "item_id", "ts", "event_time")))


def _reminders(carts: DataFrame) -> DataFrame:
    """Copies of a cart leave the state together, so they meet in one batch."""
    return carts.select(
        F.col("cart_user_id").alias("user_id"), F.col("cart_item_id").alias("item_id"), F.col("cart_ts").alias("cart_ts")
    ).distinct()


def abandoned_carts_stream(
    spark: SparkSession,
    landed_dir: str,
    run_dir: str,
    delay_s: int = 1800,
    patience_s: int = 3600,
    flush: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """``user_id, item_id, cart_ts``: one row per cart without a purchase within ``patience_s``.

    A purchase counts from the second of the cart to ``patience_s`` later, both included. Rows
    dated after their file landed are dropped, and so are rows older than the newest row of the
    files that landed earlier by more than ``delay_s``. Each reminder is written once, by the
    micro-batch in which its time has run out. With ``flush``, the stream's end counts as the end
    of all waiting; carts still open then go to a folder of their own, which the next run replaces.
    """
    checkpoint, sink = os.path.join(run_dir, "checkpoint"), os.path.join(run_dir, "sink")
    limits = landing_limits(spark, landed_dir, run_dir)
    # Spark drops rows at the watermark too, while the feed keeps them: hence a second more.
    rows = with_event_time_watermark(not_future(read_landed_behavior(spark, landed_dir, files_per_batch)), delay_s + 1)
    rows = with_landing_limit(rows, limits, delay_s)
    in_time = F.coalesce(F.col("ts") >= F.col("closed_until"), F.lit(True))
    rows = rows.where(after_watermark(in_time))
    carts, buys = _events(rows, "cart", "cart"), _events(rows, "buy", "buy")
    bought = F.expr(
        "buy_user_id = cart_user_id AND buy_item_id = cart_item_id AND buy_event_time >= cart_event_time "
        f"AND buy_event_time <= cart_event_time + INTERVAL {patience_s} SECONDS"
    )
    joined = carts.join(buys, bought, "left_outer")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(_reminders(batch.where("buy_user_id IS NULL")), sink, batch_id)

    run_available(spark, joined, checkpoint, on_batch)
    if not path_exists(spark, sink):  # no file has landed yet
        return spark.createDataFrame([], REMINDER)
    done = read_sink(spark, sink)
    if flush:
        write_batch(_reminders(waiting_carts(spark, checkpoint)), f"{sink}-open", "flush")
        done = done.unionByName(read_sink(spark, f"{sink}-open"))
    return done


def waiting_carts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The carts in the join's state that no purchase has met so far."""
    state = spark.read.format("statestore").option("storeName", "left-keyWithIndexToValue").load(checkpoint)
    return state.where("NOT value.matched").select("value.*")
