"""Streaming jobs on small hand-built landed files: closing, flushing, lateness, restart."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trendlens.plans import hot_items as H
from trendlens.schemas import TEXT_LINES, USER_BEHAVIOR
from trendlens.streaming import jobs
from trendlens.streaming.panes import OpenWindows
from tests.test_hot_items import ROWS, T

UTC = dt.timezone.utc
_ARROW = pa.schema(
    [
        ("user_id", pa.int64()),
        ("item_id", pa.int64()),
        ("category_id", pa.int32()),
        ("behavior", pa.string()),
        ("ts", pa.int64()),
        ("landed_at", pa.timestamp("us", tz="UTC")),
    ]
)


def land(folder, seq, landed_s, rows):
    """Writes one landed file whose rows share ``landed_at``; stamps it in landing order."""
    os.makedirs(folder, exist_ok=True)
    landed = dt.datetime.fromtimestamp(landed_s, UTC)
    cols = list(zip(*[r + (landed,) for r in rows]))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, _ARROW)], schema=_ARROW)
    path = os.path.join(folder, f"landed-{seq:05d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_600_000_000 + seq, 1_600_000_000 + seq))


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_closes_windows_and_flush_matches_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(landing, 0, T + 3600 * 3, ROWS)
    got = jobs.hot_items_stream(spark, landing, str(tmp_path / "run"))
    batch = H.hot_items(spark.createDataFrame([r + (dt.datetime.fromtimestamp(T + 10800, UTC),) for r in ROWS], USER_BEHAVIOR))
    cols = ["window_end_ms", "rank", "item_id", "view_count"]
    assert rows_of(got, cols) == rows_of(batch, cols)
    assert len(rows_of(got, cols)) == 37


def test_non_view_row_advances_the_watermark(spark, tmp_path):
    landing = str(tmp_path / "landing")
    run = str(tmp_path / "run")
    land(landing, 0, T + 400, ROWS)
    first = jobs.hot_items_stream(spark, landing, run, flush=False)
    # After the first file the watermark is its largest ts (T + 300): only the window
    # ending at T + 300 has closed.
    assert {r.window_end_ms for r in first.collect()} == {(T + 300) * 1000}
    # A later purchase, not a view, advances the watermark and closes every window.
    land(landing, 1, T + 100000, [(0, 0, 0, "buy", T + 99000)])
    second = jobs.hot_items_stream(spark, landing, run, flush=False)
    assert len(second.collect()) == 37


def test_late_rows_follow_the_previous_batches_frontier(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(landing, 0, T + 2000, [(1, 1, 1, "pv", T + 1800)])
    land(landing, 1, T + 2000, [(1, 1, 1, "pv", T + 1801)])
    land(landing, 2, T + 2100, [(9, 9, 1, "pv", T), (8, 8, 1, "pv", T - 7200), (7, 7, 1, "pv", T + 5000)])
    counts = jobs.item_view_counts_stream(spark, landing, str(tmp_path / "run"))
    per_item = {}
    for r in counts.collect():
        per_item.setdefault(r.item_id, []).append(r.window_end_ms // 1000 - T)
    assert sorted(per_item[9]) == list(range(2100, 3601, 300))
    assert 8 not in per_item and 7 not in per_item
    late = jobs.late_rows_stream(spark, landing, str(tmp_path / "late"))
    assert sorted((r.item_id, r.reason) for r in late.collect()) == [(7, "future"), (8, "late")]


def test_bounded_delay_keeps_moderately_late_rows(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(landing, 0, T + 2000, [(1, 1, 1, "pv", T + 1800)])
    land(landing, 1, T + 2000, [(1, 1, 1, "pv", T + 1801)])
    land(landing, 2, T + 2100, [(9, 9, 1, "pv", T)])
    counts = jobs.item_view_counts_stream(spark, landing, str(tmp_path / "run"), delay_s=1800)
    assert len([r for r in counts.collect() if r.item_id == 9]) == 12


@pytest.mark.parametrize("cut", [1, 2])
def test_restart_gives_one_runs_rows(spark, tmp_path, cut):
    files = [
        (T + 400, ROWS[:5]),
        (T + 700, ROWS[5:]),
        (T + 5000, [(3, 3, 1, "pv", T + 4000)]),
        (T + 9000, [(0, 0, 0, "fav", T + 8800)]),
    ]
    whole = str(tmp_path / "whole")
    for i, (landed, rows) in enumerate(files):
        land(whole, i, landed, rows)
    expected = jobs.hot_items_stream(spark, whole, str(tmp_path / "run_whole"))
    landing = str(tmp_path / "landing")
    run = str(tmp_path / "run")
    for i, (landed, rows) in enumerate(files[:cut]):
        land(landing, i, landed, rows)
    jobs.hot_items_stream(spark, landing, run, flush=False)
    for i, (landed, rows) in enumerate(files[cut:], start=cut):
        land(landing, i, landed, rows)
    resumed = jobs.hot_items_stream(spark, landing, run)
    cols = ["window_end_ms", "rank", "item_id", "view_count"]
    assert rows_of(resumed, cols) == rows_of(expected, cols)


def test_upsert_table_equals_batch_counts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(landing, 0, T + 400, ROWS[:4])
    land(landing, 1, T + 700, ROWS[4:] + [ROWS[0]])
    table = jobs.item_view_counts_upsert(spark, landing, str(tmp_path / "run"))
    batch = H.item_view_counts(spark.createDataFrame([r + (dt.datetime.fromtimestamp(T, UTC),) for r in ROWS + [ROWS[0]]], USER_BEHAVIOR))
    cols = ["item_id", "window_end_ms", "view_count"]
    assert rows_of(table, cols) == rows_of(batch, cols)


def test_keyed_timer_stream_equals_window_stream(spark, tmp_path):
    from trendlens.streaming.timers import hot_items_keyed_timer_stream

    landing = str(tmp_path / "landing")
    land(landing, 0, T + 400, ROWS[:5])
    land(landing, 1, T + 700, ROWS[5:])
    land(landing, 2, T + 2100, [(9, 9, 1, "pv", T), (3, 3, 1, "pv", T + 2000)])
    land(landing, 3, T + 9000, [(0, 0, 0, "fav", T + 5000)])
    want = jobs.hot_items_stream(spark, landing, str(tmp_path / "run_windows"))
    got = hot_items_keyed_timer_stream(spark, landing, str(tmp_path / "run_timers"), buckets=2)
    cols = ["window_end_ms", "rank", "item_id", "view_count"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_stream_with_no_files_yet_is_empty(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    got = jobs.hot_items_stream(spark, str(landing), str(tmp_path / "run"))
    assert got.count() == 0
    assert got.columns == ["window_end_ms", "rank", "item_id", "view_count"]


def test_dedup_merge_counts_copies_across_files(spark, tmp_path):
    landing = str(tmp_path / "landing")
    event = (1, 2, None, "pv", T)
    land(landing, 0, T + 300, [event, (1, 3, 1, "cart", T + 5)])
    land(landing, 1, T + 600, [event, event, (1, 3, 1, "cart", T + 6)])
    table = jobs.behavior_dedup_merge(spark, landing, str(tmp_path / "run"))
    got = {(r.item_id, r.ts): (r.copies, int(r.first_landed_at.timestamp())) for r in table.collect()}
    assert got == {(2, T): (3, T + 300), (3, T + 5): (1, T + 300), (3, T + 6): (1, T + 600)}


def test_report_stream_text_sink_holds_the_blocks(spark, tmp_path):
    import glob

    landing = str(tmp_path / "landing")
    land(landing, 0, T + 3600 * 3, ROWS)
    run = str(tmp_path / "run")
    reports = jobs.hot_items_report_stream(spark, landing, run)
    blocks = sorted(r.report for r in reports.collect())
    assert len(blocks) == 13 and all(b.endswith("=" * 41 + "\n") for b in blocks)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{run}/text*/*/part-*"))
    assert text.count("商品ID=") == sum(b.count("商品ID=") for b in blocks)
    assert text.count("=" * 41 + "\n") == 2 * len(blocks)


def test_results_do_not_depend_on_files_per_trigger(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for seq in range(9):
        landed = T + 900 * (seq + 1)
        rows = [(1, seq % 3, 1, "pv", landed - 60 * k) for k in range(1, 6)]
        late, future = (2, 7, 1, "pv", landed - 3000), (3, 8, 1, "pv", landed + 500)
        land(landing, seq, landed, rows + [late, future, (4, 9, 1, "fav", landed - 7000)])
    cols = ["item_id", "window_end_ms", "view_count"]
    found = {
        n: rows_of(jobs.item_view_counts_stream(spark, landing, str(tmp_path / f"run{n}"), files_per_batch=n), cols)
        for n in (1, 4, 100)
    }
    assert found[1] == found[4] == found[100] and {r[0] for r in found[1]} == {0, 1, 2, 7}
    dropped = {
        n: rows_of(jobs.late_rows_stream(spark, landing, str(tmp_path / f"late{n}"), files_per_batch=n), ["item_id", "ts", "reason"])
        for n in (1, 4, 100)
    }
    assert dropped[1] == dropped[4] == dropped[100]
    assert {r[2] for r in dropped[1]} == {"late", "future"}


def test_going_on_after_a_flush_repeats_no_window(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    land(landing, 0, T + 400, ROWS)
    assert jobs.hot_items_stream(spark, landing, run).count() == 37
    land(landing, 1, T + 100000, [(0, 0, 0, "buy", T + 99000)])
    after = jobs.hot_items_stream(spark, landing, run, flush=False)
    assert after.count() == after.select("window_end_ms", "rank").distinct().count() == 37


def test_report_stream_with_no_files_yet_is_empty(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    got = jobs.hot_items_report_stream(spark, str(tmp_path / "landing"), str(tmp_path / "run"))
    assert got.columns == ["window_end_ms", "report"] and got.count() == 0


def test_keyed_table_ignores_a_replayed_batch(spark, tmp_path):
    from pyspark.sql import functions as F

    from trendlens.streaming.keyed_table import KeyedTable

    table = KeyedTable(str(tmp_path / "table"), {"k": "string", "t": "bigint"}, F.floor(F.col("t") / 10), {"n": "bigint"})
    first = spark.createDataFrame([("a", 1, 2), ("a", 1, 3), (None, None, 1)], "k string, t long, n long")
    second = spark.createDataFrame([("a", 1, 10), ("b", 99, 1)], "k string, t long, n long")
    for number, changes in ((0, first), (1, second), (1, second)):
        table.merge(changes, number)
    assert {(r.k, r.t, r.n) for r in table.read(spark).collect()} == {("a", 1, 15), (None, None, 1), ("b", 99, 1)}


def test_keyed_table_shuffles_rows_once_per_merge(spark, tmp_path):
    """Changes and the rows they meet go straight to the task that merges and writes their part."""
    from pyspark.sql import functions as F

    from trendlens.streaming.keyed_table import KeyedTable

    table = KeyedTable(str(tmp_path / "table"), {"k": "long"}, F.when(F.col("k") < 50, 1).otherwise(2), {"n": "bigint"})
    rows = spark.range(300).select((F.col("id") % 100).alias("k"), F.lit(1).cast("long").alias("n"))
    merged = table._merged(rows, {"1": 4, "2": 1})
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if " Exchange " in line]) == 1
    placed = merged.withColumn("task", F.spark_partition_id())
    assert placed.agg(F.count("*"), F.min("n"), F.max("n")).first() == (100, 3, 3)
    tasks = placed.groupBy("task").agg(F.countDistinct("part").alias("parts")).collect()
    assert len(tasks) == 5 and {r.parts for r in tasks} == {1}


def test_keyed_table_grows_and_frees_its_disk(spark, tmp_path):
    """A busy day spreads over more parts, and only versions that a replay needs stay."""
    from pyspark.sql import functions as F

    from trendlens.streaming.keyed_table import KeyedTable

    path = tmp_path / "table"
    table = KeyedTable(str(path), {"k": "long"}, F.when(F.col("k") < 0, 1).otherwise(2), {"n": "bigint"}, part_rows=100)
    sizes = []
    for number in range(8):
        busy = spark.range(number * 200, number * 200 + 300).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n"))
        quiet = spark.createDataFrame([(-1, 1)], "k long, n long")
        for _ in range(2 if number == 5 else 1):  # Spark replays a batch that was cut short
            table.merge(busy.union(quiet), number)
        sizes.append(sum(f.stat().st_size for f in path.glob("data/*/part=*/*.parquet")))
    got = {r.k: r.n for r in table.read(spark).collect()}
    assert got == {-1: 8} | {k: 2 if 200 <= k < 1600 and k % 200 < 100 else 1 for k in range(1700)}
    assert len({f.parent.name for f in path.glob("data/version=7/part=2_*/*.parquet")}) > 4
    # One batch rewrites at most the whole table, so two versions of it are the most that is left.
    kept = [len(list(path.glob(f"data/version={n}/part=2_*"))) for n in range(8)]
    assert kept[0] == kept[1] == 0 and len(list(path.glob("parts/batch_id=*"))) == 2
    assert sizes[-1] < 5 * sizes[0] * 1700 / 300


def test_live_text_files_are_counted_by_the_clock(spark, tmp_path):
    import time
    from collections import Counter

    texts = ["a b  a\n\nb\r\n", "a\u00a0b a\n", "c a"]
    landing = tmp_path / "texts"
    landing.mkdir()
    began = time.time()
    for i, text in enumerate(texts[:2]):
        (landing / f"{i}.txt").write_bytes(text.encode())
    run = str(tmp_path / "run")
    jobs.text_folder_word_count_stream(spark, str(landing), run, files_per_batch=1)
    (landing / "2.txt").write_bytes(texts[2].encode())
    rows = jobs.text_folder_word_count_stream(spark, str(landing), run).collect()
    totals = Counter()
    for r in rows:
        totals[r.word] += r.word_count
        assert r.window_end_ms % 5000 == 0 and began * 1000 < r.window_end_ms <= time.time() * 1000 + 5000
    assert totals == {"a": 4, "b": 2, "": 2, "a\u00a0b": 1, "c": 1}
    assert len({(r.window_end_ms, r.word) for r in rows}) == len(rows)


def test_aggregates_of_one_landed_file_by_hand(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(landing, 0, T + 10800, ROWS)
    first, last = (T + 300) * 1000, (T + 3900) * 1000
    between = range(first + 300_000, last, 300_000)

    categories = jobs.hot_categories_stream(spark, landing, str(tmp_path / "categories"))
    assert rows_of(categories, ["window_end_ms", "rank", "category_id", "view_count"]) == sorted(
        [(first, 1, 10, 3), (first, 2, 20, 2), (last, 1, 10, 1)]
        + [row for end in between for row in ((end, 1, 10, 4), (end, 2, 20, 2))]
    )

    viewers = jobs.distinct_viewers_stream(spark, landing, str(tmp_path / "viewers"))
    got = rows_of(viewers.where("item_id in (1, 2)"), ["item_id", "window_end_ms", "view_count", "viewers"])
    assert got == sorted(
        [(1, end, 2, 1) for end in (first, *between)] + [(2, end, 2, 2) for end in between] + [(2, first, 1, 1), (2, last, 1, 1)]
    )

    mix = jobs.behavior_mix_stream(spark, landing, str(tmp_path / "mix"))
    assert rows_of(mix, ["window_end_ms", "pv", "cart", "fav", "buy", "other", "total"]) == [
        (first, 5, 1, 1, 1, 0, 8), (first + 300_000, 1, 0, 0, 0, 0, 1)
    ]


def land_lines(folder, seq, lines):
    """Writes one landed file of ``(channel, value, arrival second)`` lines."""
    os.makedirs(folder, exist_ok=True)
    fields = {f.name: [] for f in TEXT_LINES.fields}
    for channel, value, second in lines:
        row = {"channel": channel, "value": value, "arrival_time": dt.datetime.fromtimestamp(second, UTC)}
        for name, column in fields.items():
            column.append(row[name])
    path = os.path.join(folder, f"lines-{seq:05d}.parquet")
    pq.write_table(pa.table(fields), path)
    os.utime(path, (1_600_000_000 + seq, 1_600_000_000 + seq))


def test_word_counts_resume_and_merge(spark, tmp_path):
    landing, run, merged = (str(tmp_path / name) for name in ("lines", "run", "merged"))
    cols = ["window_end_ms", "word", "word_count"]
    land_lines(landing, 0, [("a", "x y x", 1), ("b", "x", 4)])
    jobs.windowed_word_count_stream(spark, landing, run, flush=False)
    jobs.word_count_upsert(spark, landing, merged)
    land_lines(landing, 1, [("a", "y", 4), ("a", "x", 5), ("b", "", 12)])
    want = [(5000, "x", 3), (5000, "y", 2), (10000, "x", 1), (15000, "", 1)]
    assert rows_of(jobs.windowed_word_count_stream(spark, landing, run), cols) == want
    assert rows_of(jobs.word_count_upsert(spark, landing, merged), cols) == want


def test_hot_items_from_landed_csv_files(spark, tmp_path):
    landing = tmp_path / "csv"
    landing.mkdir()
    # Made-up feed lines for the test; the last one isn't valid.
    lines = [f"{user},{item},{category},{code},{ts}" for user, item, category, code, ts in ROWS] + ["1,x,1,pv,5"]
    (landing / "part-0.csv").write_text("\n".join(lines) + "\n")
    got = jobs.hot_items_from_csv_stream(spark, str(landing), str(tmp_path / "run"))
    batch = H.hot_items(spark.createDataFrame([r + (dt.datetime.fromtimestamp(T, UTC),) for r in ROWS], USER_BEHAVIOR))
    cols = ["window_end_ms", "rank", "item_id", "view_count"]
    assert rows_of(got, cols) == rows_of(batch, cols)


def test_open_windows_keep_one_count_per_item_and_pane(spark, tmp_path):
    """A view counts in twelve windows, but is kept once until the last of them closes."""
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    land(landing, 0, T + 1000, [(user, item, 1, "pv", T + 10 * user) for user in range(5) for item in (1, 2)])
    counts = jobs.item_view_counts_stream(spark, landing, run)
    assert counts.count() == 24 and {r.view_count for r in counts.collect()} == {5}
    kept = spark.read.parquet(f"{run}/windows/panes")
    assert rows_of(kept, ["item_id", "_n"]) == [(1, 5), (2, 5)]


def test_files_that_landed_together_may_be_read_apart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(landing, 0, T + 2000, [(1, 1, 1, "pv", T + 1800)])
    land(landing, 1, T + 2000, [(2, 2, 1, "pv", T + 100)])
    counts = jobs.item_view_counts_stream(spark, landing, str(tmp_path / "run"), files_per_batch=1)
    ends = sorted(r.window_end_ms // 1000 - T for r in counts.where("item_id = 2").collect())
    # The windows that the first file closed were written before the second was read.
    assert ends == list(range(2100, 3601, 300))


def test_csv_files_are_loaded_many_at_a_time(spark, tmp_path):
    landing = tmp_path / "csv"
    landing.mkdir()
    # Made-up feed lines for the test. Each file's last view is 900 s after the file before; one is late.
    for i in range(6):
        ts = T + 900 * i
        path = landing / f"part-{i}.csv"
        path.write_text(f"1,{i % 2},1,pv,{ts}\n2,7,1,pv,{ts - 3000}\n2,x,1,pv,{ts}\n")
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    cols = ["window_end_ms", "rank", "item_id", "view_count"]
    one, all_ = (jobs.hot_items_from_csv_stream(spark, str(landing), str(tmp_path / f"run{n}"), files_per_batch=n) for n in (1, 6))
    assert rows_of(one, cols) == rows_of(all_, cols)
    loaded = jobs.csv_behavior_stream_load(spark, str(landing), str(tmp_path / "load"))
    assert loaded.count() == 12 and "landed_at" not in loaded.columns
    assert len(list((tmp_path / "load" / "sink").glob("batch_id=*"))) == 1


def test_open_windows_spread_totals_per_item_not_per_user(spark, tmp_path):
    """Users are merged while they stand in stretches of windows, so each window has one row per item."""
    rows = [(user, item, 1, "pv", T + 10 * user) for user in range(5) for item in (1, 2)] + [(0, 1, 1, "pv", T + 700)]
    behavior = spark.createDataFrame([r + (dt.datetime.fromtimestamp(T, UTC),) for r in rows], USER_BEHAVIOR)
    windows = OpenWindows(str(tmp_path / "windows"), ["item_id"], 3600, 300, distinct="user_id")
    closed = windows.add(behavior.withColumn("closed_until", F.lit(None).cast("long")), F.lit(True), 0)
    counts = closed.unionByName(windows.rest(spark)).collect()
    got = {(r.item_id, r.window_end_ms // 1000 - T, r.view_count, r.viewers) for r in counts}
    assert len(counts) == len(got)
    want = {(2, end, 5, 5) for end in range(300, 3601, 300)} | {(1, end, 5, 5) for end in (300, 600)}
    want |= {(1, end, 6, 5) for end in range(900, 3601, 300)} | {(1, end, 1, 1) for end in (3900, 4200)}
    assert got == want


def test_count_table_leaves_other_hours_as_they_are(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    for i in range(3):
        land(landing, i, T + 7200 * i + 100, [(1, 1, 1, "pv", T + 7200 * i)])
    table = jobs.item_view_counts_upsert(spark, landing, run, files_per_batch=1)
    assert table.count() == 36 and {r.view_count for r in table.collect()} == {1}
    listed = spark.read.parquet(f"{run}/table/parts/batch_id=2")
    # The parts of the first two batches are still those that they wrote.
    assert {r.version for r in listed.collect()} == {0, 1, 2}
