"""Corrected leaderboards and lists of recent items on hand-built landed files."""

from trendlens.plans.hot_items import hot_items
from trendlens.schemas import USER_BEHAVIOR
from trendlens.streaming.corrections import hot_items_corrections, read_leaderboards
from trendlens.streaming.recent import recently_viewed_stream
from tests.test_streams import land, rows_of

LEADERBOARD = ["window_end_ms", "rank", "item_id", "view_count"]


def test_late_views_correct_published_leaderboards(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    land(landing, 0, 10_000, [(1, 7, 1, "pv", 100), (1, 7, 1, "pv", 150), (1, 8, 1, "pv", 9_000)])
    # Views of item 9 arrive after most of their windows were published.
    land(landing, 1, 20_000, [(u, 9, 1, "pv", 200) for u in range(3)] + [(1, 5, 1, "pv", 95_000), (1, 8, 1, "pv", 19_000)])
    corrections = hot_items_corrections(spark, landing, run)
    first = {(r.rank, r.item_id, r.published_item_id, r.published_view_count) for r in corrections.where("window_end_ms = 300000").collect()}
    assert first == {(1, 9, 7, 2), (2, 7, None, None)}
    assert {r.item_id for r in corrections.where("window_end_ms > 90000000").collect()} == {5}
    correct = hot_items(spark.read.schema(USER_BEHAVIOR).parquet(landing))
    assert rows_of(read_leaderboards(spark, f"{run}/leaderboards"), LEADERBOARD) == rows_of(correct, LEADERBOARD)


def test_recent_items_with_late_and_repeated_views(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")

    def lists():
        found = recently_viewed_stream(spark, landing, run, n=2, files_per_batch=1)
        return rows_of(found, ["user_id", "position", "item_id", "last_view_ts"])

    land(landing, 0, 1000, [(1, 10, 1, "pv", 100), (1, 11, 1, "pv", 200), (1, 12, 1, "pv", 300), (2, 10, 1, "pv", 2000), (3, 1, 1, "buy", 5)])
    assert lists() == [(1, 1, 12, 300), (1, 2, 11, 200)]
    # An item that fell off the list stays off with an older view; equal times rank by item.
    land(landing, 1, 1100, [(1, 10, 1, "pv", 50), (1, 12, 1, "pv", 300), (1, 9, 1, "pv", 300), (2, 4, 1, "pv", 7)])
    assert lists() == [(1, 1, 9, 300), (1, 2, 12, 300), (2, 1, 4, 7)]
    land(landing, 2, 1200, [(1, 10, 1, "pv", 400)])
    assert lists() == [(1, 1, 10, 400), (1, 2, 9, 300), (2, 1, 4, 7)]
