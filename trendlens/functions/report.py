"""The fixed multi-line text leaderboard printed for each window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rule line framing each block: 41 '=' characters.
RULE = "=" * 41
# Labels of the leaderboard lines: "time", "item ID" and "views".
TIME_LABEL = "时间: "
ITEM_LABEL = "商品ID="
VIEWS_LABEL = "浏览量="


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render_time(end_ms="window_end_ms") -> Column:
    """Window end as ``yyyy-MM-dd HH:mm:ss.S`` in UTC, whatever the session time zone.

    The value is built as a zone-free TIMESTAMP_NTZ, so formatting does not shift it.
    """
    ntz = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.date_format(F.timestamp_add("MILLISECOND", _col(end_ms), ntz), "yyyy-MM-dd HH:mm:ss.S")


def render_leaderboard(
    end_ms: Column | str, ranked: Column | str, rank_base: int = 0
) -> Column:
    """One text block for a window from its ranked entries.

    ``ranked`` is an array of ``struct(rank, item_id, view_count)`` sorted by rank. Each
    entry line is ``No<rank - 1 + rank_base>:`` followed by the item id and its views,
    separated by three spaces; every line ends with a newline.
    """
    lines = F.transform(
        _col(ranked),
        lambda e: F.format_string(
            "No%d:   " + ITEM_LABEL + "%d   " + VIEWS_LABEL + "%d\n",
            e["rank"] - F.lit(1) + F.lit(rank_base),
            e["item_id"],
            e["view_count"],
        ),
    )
    return F.concat(
        F.lit(RULE + "\n" + TIME_LABEL),
        render_time(end_ms),
        F.lit("\n"),
        F.array_join(lines, ""),
        F.lit(RULE + "\n"),
    )
