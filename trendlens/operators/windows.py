"""Windowed aggregation over epoch-second event time.

A row belongs to every window ``[start, start + size)`` with ``start`` a multiple of
``slide`` that holds its ``ts``. Window ends are reported as ``window_end_ms``, the end
in epoch milliseconds; only windows holding a row appear.

Two plans are offered:

- ``assign_sliding_windows`` generates one row per (row, window) and lets a single hash
  aggregation with map-side partial aggregation do the counting: one shuffle.
- ``sliding_window_counts`` with ``panes=True`` first counts per slide-sized pane, then
  turns each key's pane counts into stretches of windows with a constant count
  (``segment_window_counts``) and expands those: one generated row per (key, window)
  instead of (rows x windows), for a second, small shuffle of the pane counts. It is
  the default whenever a window spans several slides: 3-4x faster than the direct plan
  for hour windows sliding by 5 minutes, and it keeps a day sliding by 5 minutes cheap.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.event_time import epoch_floor, sliding_window_ends
from trendlens.sources.tables import input_bytes

# Compressed input per task: about half a million rows of the behaviour table.
BYTES_PER_TASK = 4 << 20


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def assign_sliding_windows(
    df: DataFrame, size: int, slide: int, ts: str = "ts", out: str = "window_end_ms"
) -> DataFrame:
    """One output row per input row and window holding it, with ``window_end_ms``."""
    end = F.explode(sliding_window_ends(F.col(ts), size, slide, scale=1000))
    return df.select("*", end.alias(out))


def assign_tumbling_window(
    df: DataFrame, size: int, ts: str = "ts", out: str = "window_end_ms"
) -> DataFrame:
    """Adds the end in epoch milliseconds of the tumbling window holding ``ts``."""
    return df.withColumn(out, (epoch_floor(F.col(ts), size) + F.lit(size)) * F.lit(1000))


def sliding_window_counts(
    df: DataFrame,
    keys: str | Sequence[str],
    size: int,
    slide: int,
    ts: str = "ts",
    count_col: str = "view_count",
    panes: bool | None = None,
) -> DataFrame:
    """Rows per key and sliding window: ``keys..., window_end_ms, <count_col>``.

    ``panes`` picks the plan described in the module docstring; by default pane
    pre-counting is used whenever a window spans several slides (measured 3-4x faster
    than the direct plan for hour windows sliding by 5 minutes).
    """
    keys = _keys(keys)
    if panes is None:
        panes = size % slide == 0 and size // slide > 1
    if not panes:
        return (
            assign_sliding_windows(df.select(*keys, ts), size, slide, ts)
            .groupBy(*keys, "window_end_ms")
            .agg(F.count(F.lit(1)).alias(count_col))
        )
    if size % slide != 0:
        raise ValueError("pane pre-counting needs size to be a multiple of slide")
    return segment_window_counts(pane_counts(df, keys, slide, ts), keys, size, slide, count_col)


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Partitions ``df`` by columns, into as many tasks as the size of the files it reads asks for.

    Left to itself, Spark merges shuffled partitions until there are about as many as cores, so a
    task's memory grows with the table.
    """
    tasks = math.ceil(input_bytes(df) / BYTES_PER_TASK)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*by)
    return df.repartition(tasks, *by)


def pane_counts(df: DataFrame, keys: Sequence[str], slide: int, ts: str = "ts") -> DataFrame:
    """Rows per key and slide-sized pane: ``keys..., _pane, _n`` (pane start in seconds)."""
    panes = df.select(*keys, epoch_floor(F.col(ts), slide).alias("_pane"))
    return spread(panes, *keys, "_pane").groupBy(*keys, "_pane").agg(F.count(F.lit(1)).alias("_n"))


def window_count_stretches(
    panes: DataFrame, keys: Sequence[str], size: int, slide: int, block: int | None = None
) -> DataFrame:
    """Per key, the stretches of windows with a constant count: ``keys..., _e, _next, _count``.

    As a window slides, a key's count changes only where a pane enters (the window
    ending one slide after the pane starts) or leaves (``size`` later). Each pane adds
    those two change points; a running sum over a key's change points gives the count
    of the windows that end from ``_e`` up to, but not at, ``_next``.

    The pane counts are hash-partitioned on the keys (at most one row per key and pane,
    so small and free of skew); the change-point sum and the running sum then need no
    further shuffle.

    A key that occurs in nearly every pane of a long feed still puts all of them into one
    task. With ``block``, a multiple of ``slide``, window ends are cut into blocks of that length,
    which join the key: each block gets the panes that reach into it, and its stretches end with it.
    """
    keys = _keys(keys)
    enters, leaves = F.col("_pane") + F.lit(slide), F.col("_pane") + F.lit(size + slide)
    if block:
        blocks = F.sequence(epoch_floor(enters, block), epoch_floor(leaves - F.lit(slide), block), F.lit(block).cast("long"))
        panes = panes.select("*", F.explode(blocks).alias("_block"))
        enters, leaves = F.greatest(enters, "_block"), F.least(leaves, F.col("_block") + F.lit(block))
        keys = [*keys, "_block"]
    counts = panes.select(*keys, enters.alias("_enters"), leaves.alias("_leaves"), F.col("_n").alias("_count"))
    return count_stretches(counts, keys, "_enters", "_leaves", "_count")


def count_stretches(counts: DataFrame, keys: Sequence[str], enters: str, leaves: str, *values: str) -> DataFrame:
    """Per key, the stretches of windows with constant totals: ``keys..., _e, _next, values...``.

    A row of ``counts`` adds its ``values`` to the windows ending from ``enters`` up to, but not at,
    ``leaves``. Stretches whose first value is zero are left out."""
    starts = F.struct(F.col(enters).alias("e"), *[F.col(v).alias(v) for v in values])
    ends = F.struct(F.col(leaves).alias("e"), *[(-F.col(v)).alias(v) for v in values])
    points = (
        spread(counts, *keys)
        .select(*keys, F.explode(F.array(starts, ends)).alias("_c"))
        .groupBy(*keys, F.col("_c.e").alias("_e"))
        .agg(*[F.sum(f"_c.{v}").alias(v) for v in values])
    )
    along = Window.partitionBy(*keys).orderBy("_e")
    until_now = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.sum(v).over(until_now).alias(v) for v in values]
    return points.select(*keys, "_e", F.lead("_e").over(along).alias("_next"), *totals).where(F.col(values[0]) > 0)


def distinct_stretches(stretches: DataFrame, keys: Sequence[str], distinct_out: str) -> DataFrame:
    """From stretches per key and value, those per key, with the number of values in ``distinct_out``.

    ``stretches`` are those of ``count_stretches``, whose keys are ``keys`` and the value."""
    present = stretches.withColumn(distinct_out, F.lit(1).cast("long"))
    return count_stretches(present, keys, "_e", "_next", "_count", distinct_out)


def expand_stretches(
    stretches: DataFrame,
    keys: Sequence[str],
    slide: int,
    count_col: str = "view_count",
    scale: int = 1000,
    more: Sequence[str] = (),
) -> DataFrame:
    """One row per key and window of ``window_count_stretches``, with ``more`` of its columns."""
    ends = F.sequence(
        F.col("_e") * F.lit(scale), (F.col("_next") - F.lit(slide)) * F.lit(scale), F.lit(slide * scale).cast("long")
    )
    return stretches.select(*_keys(keys), F.explode(ends).alias("window_end_ms"), F.col("_count").alias(count_col), *more)


def segment_window_counts(
    panes: DataFrame,
    keys: Sequence[str],
    size: int,
    slide: int,
    count_col: str = "view_count",
    scale: int = 1000,
    block: int | None = None,
) -> DataFrame:
    """Per key and window, the count, generated from constant-count stretches.

    Every (key, window) row is generated once, with no aggregation over the (key-panes x
    windows) rows a pane spread would create. ``_pane`` is in the unit of ``size`` and
    ``slide``; ``scale`` turns that unit into the milliseconds of ``window_end_ms``. ``block``
    spreads frequent keys over tasks, see ``window_count_stretches``.
    """
    return expand_stretches(window_count_stretches(panes, keys, size, slide, block), keys, slide, count_col, scale)


def pane_window_ends(pane: str, size: int, slide: int) -> Column:
    """Ends in epoch milliseconds of the windows holding the pane starting at ``pane`` s."""
    p = F.col(pane)
    return F.sequence(
        (p + F.lit(slide)) * F.lit(1000), (p + F.lit(size)) * F.lit(1000), F.lit(slide * 1000).cast("long")
    )


def sliding_window_distinct(
    df: DataFrame,
    keys: str | Sequence[str],
    distinct_col: str,
    size: int,
    slide: int,
    ts: str = "ts",
    count_col: str = "view_count",
    distinct_out: str = "viewers",
) -> DataFrame:
    """Rows and exact distinct ``distinct_col`` values per key and sliding window.

    Planned as two explicit aggregations: first per (key, value), shuffled on both so a hot key
    spreads over many tasks, then by key. A single ``countDistinct`` would instead gather every
    distinct value of a hot key into one task. Where windows consist of whole slides, a value
    counts in stretches of windows, and only the totals per key are spread over the windows.
    """
    keys = _keys(keys)
    if size % slide == 0:
        values = keys + [distinct_col]
        stretches = window_count_stretches(pane_counts(df, values, slide, ts), values, size, slide)
        totals = distinct_stretches(stretches, keys, distinct_out)
        return expand_stretches(totals, keys, slide, count_col, more=[distinct_out])
    per_value = (
        assign_sliding_windows(df.select(*keys, distinct_col, ts), size, slide, ts)
        .groupBy(*keys, "window_end_ms", distinct_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_value.groupBy(*keys, "window_end_ms").agg(
        F.sum("_n").alias(count_col), F.count(F.lit(1)).alias(distinct_out)
    )


def behavior_counts(behavior: Column | str, codes: Sequence[str]) -> list[Column]:
    """Aggregates counting rows whose behaviour equals each code exactly, one per code."""
    b = F.col(behavior) if isinstance(behavior, str) else behavior
    return [F.count(F.when(b == F.lit(code), F.lit(1))).alias(code) for code in codes]
