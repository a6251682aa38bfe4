"""Hot items on a hand-built feed: window edges, repeat views, ties and short windows."""

import datetime as dt

from pyspark.sql import functions as F

from trendlens.plans import hot_items as H
from trendlens.schemas import USER_BEHAVIOR

T = 1511658000  # 2017-11-26 01:00:00 UTC
LANDED = dt.datetime(2017, 11, 26, 3, 0, tzinfo=dt.timezone.utc)

# Made-up events for the test: a repeat view by one user, all four behaviours, both sides
# of a window edge, a tie at the cut-off and a window with fewer than three items.
ROWS = [
    (101, 1, 10, "pv", T),
    (101, 1, 10, "pv", T + 10),
    (102, 2, 10, "pv", T + 20),
    (103, 3, 20, "pv", T + 30),
    (103, 4, 20, "cart", T + 40),
    (103, 4, 20, "fav", T + 50),
    (103, 4, 20, "buy", T + 60),
    (104, 4, 20, "pv", T + 299),
    (105, 2, 10, "pv", T + 300),
]
# Odd rows that must never count as views.
ODD = [
    (106, 5, 10, "PV", T),
    (106, 5, 10, " pv", T),
    (106, 5, 10, "pv ", T),
    (106, 5, 10, "", T),
    (106, 5, None, None, T),
]


def behavior(spark, rows=ROWS + ODD):
    return spark.createDataFrame([r + (LANDED,) for r in rows], USER_BEHAVIOR)


def test_item_view_counts(spark):
    counts = H.item_view_counts(behavior(spark))
    assert counts.count() == 49
    assert counts.agg(F.sum("view_count")).first()[0] == 72
    first = {(r.item_id, r.view_count) for r in counts.where(F.col("window_end_ms") == (T + 300) * 1000).collect()}
    assert first == {(1, 2), (2, 1), (3, 1), (4, 1)}


def test_hot_items_edges_ties_and_short_windows(spark):
    ranked = H.hot_items(behavior(spark))
    rows = {(r.window_end_ms // 1000, r.rank): (r.item_id, r.view_count) for r in ranked.collect()}
    assert len(rows) == 37
    assert [rows[(T + 300, k)] for k in (1, 2, 3)] == [(1, 2), (2, 1), (3, 1)]
    for end in range(T + 600, T + 3601, 300):
        assert [rows[(end, k)] for k in (1, 2, 3)] == [(1, 2), (2, 2), (3, 1)]
    assert rows[(T + 3900, 1)] == (2, 1) and (T + 3900, 2) not in rows


def test_hot_items_with_ties_keeps_cut_off_ties(spark):
    ranked = H.hot_items_with_ties(behavior(spark)).where(F.col("window_end_ms") == (T + 300) * 1000)
    assert sorted((r.item_id, r.rank) for r in ranked.collect()) == [(1, 1), (2, 2), (3, 2), (4, 2)]


def test_report_block(spark):
    reports = H.leaderboard_reports(H.hot_items(behavior(spark)))
    first = reports.where(F.col("window_end_ms") == (T + 300) * 1000).first()["report"]
    rule = "=" * 41
    assert first == (
        f"{rule}\n时间: 2017-11-26 01:05:00.0\n"
        "No0:   商品ID=1   浏览量=2\nNo1:   商品ID=2   浏览量=1\nNo2:   商品ID=3   浏览量=1\n"
        f"{rule}\n"
    )
    short = reports.where(F.col("window_end_ms") == (T + 3900) * 1000).first()["report"]
    assert short.count("\n") == 4


def test_rank_changes_enter_and_leave(spark):
    changes = H.rank_changes(H.hot_items(behavior(spark)))
    got = {(r.window_end_ms // 1000 - T, r.item_id, r.change, r.rank) for r in changes.collect()}
    assert (300, 1, "enter", 1) in got
    assert (3900, 1, "leave", 1) in got and (3900, 3, "leave", 3) in got
    assert (4200, 2, "leave", 1) in got
    assert not any(t == 600 for t, *_ in got)


def test_wide_window_uses_panes_and_agrees(spark):
    df = behavior(spark)
    panes = H.sliding_window_counts(H.page_views(df), "item_id", 86400, 300, panes=True)
    direct = H.sliding_window_counts(H.page_views(df), "item_id", 86400, 300, panes=False)
    assert sorted(panes.collect()) == sorted(direct.collect())


def test_plan_pushes_filter_and_has_no_python(spark, sf001):
    plan = H.hot_items(H._behavior(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)" in plan
    assert "Python" not in plan and "SinglePartition" not in plan
    assert "WindowGroupLimit" in plan
