"""The streaming lateness rule of the landed-file feed, evaluated in batch.

Files land in ``landed_at`` order and each is one micro-batch. Rows whose ``ts`` is after
their ``landed_at`` are future-dated and dropped. A batch's watermark is the largest
``ts`` of kept rows in earlier batches minus the delay (none for the first batch), and a
row counts in a window only if the window's end exceeds its batch's watermark. The end
of the stream closes every window.

Per-batch statistics have one row per landed file, so the running maximum over batches
is computed on that small table and joined back to the rows on ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def is_future() -> F.Column:
    return F.col("ts") > F.unix_seconds("landed_at")


def with_frontier(rows: DataFrame, behavior: DataFrame) -> DataFrame:
    """Adds ``frontier`` to ``rows``: the largest kept ``ts`` of the batches that landed before
    the row's own, null for the first.

    ``behavior`` is the whole feed, as every behaviour advances the frontier; ``rows`` is
    anything with ``landed_at``. The running maximum is a window over one row per landed file.
    """
    batches = behavior.groupBy("landed_at").agg(F.max(F.when(~is_future(), F.col("ts"))).alias("_last"))
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(batches.select("landed_at", F.max("_last").over(earlier).alias("frontier")), "landed_at")


def counts_in_window(delay_s: int = 0, window_end_ms: str = "window_end_ms") -> F.Column:
    """True when a row with ``future`` and ``frontier`` counts in the window ending there."""
    watermark = F.col("frontier") - F.lit(delay_s)
    return ~F.col("future") & (watermark.isNull() | (F.col(window_end_ms) > watermark * F.lit(1000)))
