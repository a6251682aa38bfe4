"""Top keys of long windows and frequent keys cut into blocks, against counting row by row."""

import random
from collections import Counter, defaultdict

import pytest

from trendlens.operators import leaders
from trendlens.operators.windows import pane_counts, segment_window_counts

SLIDE = 300


def made_up_views(seed):
    rng = random.Random(seed)
    # A busy stretch, a gap, and a few stray views long after it.
    times = [rng.randrange(40 * SLIDE) for _ in range(900)] + [rng.randrange(90 * SLIDE, 95 * SLIDE) for _ in range(6)]
    return [(int(rng.paretovariate(0.7)) % 200, ts) for ts in times]


def slow_counts(views, size):
    counts = defaultdict(Counter)
    for item, ts in views:
        first = ts // SLIDE * SLIDE + SLIDE
        for end in range(first, first + size, SLIDE):
            counts[end * 1000][item] += 1
    return counts


@pytest.mark.parametrize("size", [SLIDE, 7 * SLIDE, 60 * SLIDE])
@pytest.mark.parametrize("frequent", [2, 30])
def test_top_items_of_long_windows(spark, monkeypatch, size, frequent):
    monkeypatch.setattr(leaders, "FREQUENT_KEYS", frequent)
    views = made_up_views(size)
    panes = pane_counts(spark.createDataFrame(views, "item_id long, ts long"), ["item_id"], SLIDE).persist()
    got = {(r.window_end_ms, r["rank"], r.item_id, r.view_count) for r in leaders.top_window_counts(panes, "item_id", size, SLIDE, 3).collect()}
    expected = {
        (end, rank, item, -n)
        for end, counts in slow_counts(views, size).items()
        for rank, (n, item) in enumerate(sorted((-n, item) for item, n in counts.items())[:3], 1)
    }
    assert got == expected


@pytest.mark.parametrize("block", [None, SLIDE, 4 * SLIDE, 100 * SLIDE])
def test_blocks_of_windows_change_no_count(spark, block):
    views = made_up_views(1)
    panes = pane_counts(spark.createDataFrame(views, "item_id long, ts long"), ["item_id"], SLIDE)
    got = segment_window_counts(panes, ["item_id"], 6 * SLIDE, SLIDE, block=block).collect()
    expected = {(item, end, n) for end, counts in slow_counts(views, 6 * SLIDE).items() for item, n in counts.items()}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_large_tables_are_counted_in_more_tasks(spark, tmp_path, monkeypatch):
    from trendlens.operators import windows
    from trendlens.sources.tables import input_bytes

    path = str(tmp_path / "views")
    spark.range(5000).selectExpr("id % 97 AS item_id", "id % 11 AS user_id", "id * 7 AS ts").write.parquet(path)
    views = spark.read.parquet(path)
    size, few = input_bytes(views), spark.sparkContext.defaultParallelism
    found = []
    for tasks in (1, 3 * few):
        monkeypatch.setattr(windows, "BYTES_PER_TASK", size / tasks)
        counts = windows.sliding_window_distinct(views, "item_id", "user_id", 3600, 300)
        found.append(sorted(counts.collect()))
    assert counts.rdd.getNumPartitions() >= 3 * few
    assert found[0] == found[1] and len(found[0]) > 1000
