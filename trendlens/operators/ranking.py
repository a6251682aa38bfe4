"""Per-group ranking and top-N.

Top-N is a ``row_number`` (or ``rank``) window with a filter on the rank, which Spark
plans as a WindowGroupLimit: each map task keeps only its best N rows per group before
the shuffle, so a group with millions of candidates sends N rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.sources.sinks import materialize


def _list(v) -> list:
    return [v] if isinstance(v, (str, Column)) else list(v)


def top_n(
    df: DataFrame,
    group: str | Sequence[str],
    order: Column | Sequence[Column],
    n: int,
    rank_col: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Keeps the first ``n`` rows of each group in ``order``, adding an INT rank from 1.

    With ``ties=False`` ranks are gap-free positions (the order must be total for the
    result to be deterministic). With ``ties=True`` the rank is one plus the number of
    rows that sort strictly before, and every row with rank <= n is kept.
    """
    w = Window.partitionBy(*_list(group)).orderBy(*_list(order))
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w).cast("int")).where(F.col(rank_col) <= n)


def rank_all(
    df: DataFrame,
    group: str | Sequence[str],
    order: Column | Sequence[Column],
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Ranks every row of each group (gap-free positions) and optionally its group size."""
    groups = _list(group)
    w = Window.partitionBy(*groups).orderBy(*_list(order))
    out = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if size_col:
        out = out.withColumn(size_col, F.count(F.lit(1)).over(Window.partitionBy(*groups)))
    return out


def by_count_then_key(count_col: str, *keys: str) -> list[Column]:
    """The usual leaderboard order: count descending, then keys ascending."""
    return [F.col(count_col).desc()] + [F.col(k).asc() for k in keys]


def rank_all_sorted(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Gap-free ranks within each group without putting a whole group in one task.

    The rows are sorted globally by (group, order), which range-partitions them evenly
    however large a group is. Each task numbers its rows; a small table of (task,
    group) row counts gives each task's offset within the group (a running sum over the
    few tasks a group spans), and the rank is offset + position. The order must be
    total within a group.
    """
    pos_bits = 33
    sorted_rows = df.orderBy(F.col(group).asc(), *order).withColumn("_id", F.monotonically_increasing_id())
    numbered = sorted_rows.withColumn("_part", F.shiftright("_id", pos_bits)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit((1 << pos_bits) - 1))
    )
    # Written once: counts and rows must come from one and the same sort.
    numbered = materialize(df.sparkSession, numbered, "numbered-rows")
    spans = numbered.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    along = Window.partitionBy(group).orderBy("_part")
    spans = spans.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if size_col:
        spans = spans.withColumn(size_col, F.sum("_n").over(Window.partitionBy(group)))
    keep = ["_part", group, "_offset", "_first"] + ([size_col] if size_col else [])
    out = numbered.join(spans.select(*keep), ["_part", group])
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return out.withColumn(rank_col, rank).drop("_id", "_part", "_pos", "_offset", "_first")
