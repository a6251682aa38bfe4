"""The approximate jobs against their exact counterparts, with the stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from trendlens.plans import approx, hot_items, word_count
from trendlens.sources.tables import read_table


@pytest.fixture(scope="module")
def behavior(spark, sf001):
    return read_table(spark, sf001, "user_behavior")


def test_approx_distinct_viewers_bounds(behavior):
    exact = hot_items.distinct_viewers_per_item_window(behavior)
    est = approx.approx_distinct_viewers(behavior)
    joined = exact.join(est, ["item_id", "window_end_ms"], "full_outer")
    rows = joined.select("viewers", "approx_viewers").collect()
    assert all(r.viewers is not None and r.approx_viewers is not None for r in rows)
    err = [abs(r.approx_viewers - r.viewers) for r in rows]
    within = sum(e <= 0.06 * r.viewers + 1 for e, r in zip(err, rows))
    assert within >= 0.99 * len(rows)
    assert all(e <= 0.25 * r.viewers + 1 for e, r in zip(err, rows))


def test_approx_distinct_viewers_by_hand(spark, tmp_path, monkeypatch):
    """Two users, half an hour apart: each alone for six windows, both together in six. A larger
    table is counted in more tasks."""
    from trendlens.operators import windows

    t = 1_700_000_100
    rows = [(1, 7, "pv", t), (1, 7, "pv", t + 10), (2, 7, "pv", t + 1800), (1, 8, "pv", t), (None, 8, "pv", t + 900)]
    spark.createDataFrame(rows, "user_id long, item_id long, behavior string, ts long").write.parquet(str(tmp_path / "views"))
    views = spark.read.parquet(str(tmp_path / "views"))
    monkeypatch.setattr(windows, "BYTES_PER_TASK", 50)
    estimated = approx.approx_distinct_viewers(views)
    got = {(r.item_id, r.window_end_ms): r.approx_viewers for r in estimated.collect()}
    first = (t // 300 + 1) * 300
    ends = [first + 300 * n for n in range(18)]
    expected = {(7, e * 1000): 2 if 6 <= n < 12 else 1 for n, e in enumerate(ends)}
    assert got == expected | {(8, e * 1000): 1 for e in ends[:12]}
    assert estimated.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism


def test_approx_hot_items_bounds(behavior):
    eps = 0.001
    counts = hot_items.item_view_counts(behavior)
    totals = {r.window_end_ms: r.w for r in counts.groupBy("window_end_ms").agg(F.sum("view_count").alias("w")).collect()}
    exact = {}
    for r in counts.collect():
        exact.setdefault(r.window_end_ms, {})[r.item_id] = r.view_count
    got = {}
    for r in approx.approx_hot_items(behavior).collect():
        got.setdefault(r.window_end_ms, []).append(r)
    assert set(got) == set(exact)
    for end, items in exact.items():
        w = totals[end]
        ranked = sorted(items.values(), reverse=True)
        c3 = ranked[2] if len(ranked) >= 3 else 0
        rows = got[end]
        assert min(3, len(items)) <= len(rows) <= 3
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        ids = {r.item_id for r in rows}
        for r in rows:
            assert abs(r.est_count - items.get(r.item_id, 0)) <= eps * w
            assert items.get(r.item_id, 0) >= c3 - 2 * eps * w
        for item, c in items.items():
            if c > c3 + 2 * eps * w:
                assert item in ids


def test_approx_quantiles_positions(behavior):
    counts = hot_items.item_view_counts(behavior)
    values = {}
    for r in counts.collect():
        values.setdefault(r.window_end_ms, []).append(r.view_count)
    for r in approx.approx_window_count_quantiles(behavior).collect():
        v = sorted(values[r.window_end_ms])
        n = len(v)
        assert r["items"] == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_approx_word_counts_never_under(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    exact = word_count.windowed_word_count(lines)
    est = approx.approx_word_counts(lines)
    tokens = {r.window_end_ms: r.t for r in exact.groupBy("window_end_ms").agg(F.sum("word_count").alias("t")).collect()}
    rows = exact.join(est, ["window_end_ms", "word"], "full_outer").collect()
    assert all(r.word_count is not None and r.est_count is not None for r in rows)
    assert all(r.est_count >= r.word_count for r in rows)
    within = sum(r.est_count <= r.word_count + 0.001 * tokens[r.window_end_ms] for r in rows)
    assert within >= 0.99 * len(rows)


def test_approx_hot_items_with_a_long_tail(spark):
    def hot(views):
        rows = approx.approx_hot_items(spark.createDataFrame(views, "item_id long, behavior string, ts long")).collect()
        return {(r.window_end_ms, r.rank): (r.item_id, r.est_count) for r in rows}

    tail = [(item, "pv", 100) for item in range(1500)]
    windows = range(300_000, 3_600_001, 300_000)
    # More equally viewed items than counters: every window still has three.
    assert hot(tail) == {(end, rank): (rank - 1, 1) for end in windows for rank in (1, 2, 3)}
    # Two popular items and 1,500 single views.
    popular = [(9001, "pv", 100)] * 50 + [(9002, "pv", 100)] * 40
    best = {1: (9001, 50), 2: (9002, 40), 3: (0, 1)}
    assert hot(tail + popular) == {(end, rank): best[rank] for end in windows for rank in (1, 2, 3)}
