"""Properties of the windowed jobs on generated feeds, compared with plain Python."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendlens.plans import hot_items as H
from trendlens.plans import word_count as W
from trendlens.schemas import TEXT_LINES, USER_BEHAVIOR

LANDED = dt.datetime(2025, 6, 8, tzinfo=dt.timezone.utc)
BASE = 1749254400

event = st.tuples(
    st.integers(1, 5),
    st.integers(1, 6),
    st.one_of(st.none(), st.integers(1, 3)),
    st.sampled_from(["pv", "pv", "pv", "buy", "cart", "fav", "PV", " pv", None]),
    st.integers(BASE - 4000, BASE + 8000),
)


def brute_hot_items(rows, size=3600, slide=300, n=3):
    counts = Counter()
    for _, item, _, behavior, ts in rows:
        if behavior != "pv":
            continue
        pane = ts - ts % slide
        # The windows holding ts end one to size/slide slides after its pane starts.
        for k in range(1, size // slide + 1):
            counts[(pane + k * slide) * 1000, item] += 1
    by_window = {}
    for (end, item), c in counts.items():
        by_window.setdefault(end, []).append((-c, item))
    out = set()
    for end, entries in by_window.items():
        for rank, (neg, item) in enumerate(sorted(entries)[:n], start=1):
            out.add((end, rank, item, -neg))
    return out, counts


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(event, min_size=1, max_size=60))
def test_hot_items_equals_brute_force_and_ignores_partitioning(spark, rows):
    df = spark.createDataFrame([r + (LANDED,) for r in rows], USER_BEHAVIOR)
    want, counts = brute_hot_items(rows)
    views = sum(1 for r in rows if r[3] == "pv")
    got_counts = H.item_view_counts(df).collect()
    assert sum(r.view_count for r in got_counts) == 12 * views
    assert {(r.window_end_ms, r.item_id): r.view_count for r in got_counts} == dict(counts)
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            got = {tuple(r) for r in H.hot_items(df.repartition(int(parts))).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert got == want


def java_split(value):
    """The whitespace rule in plain Python: split at each separator, drop trailing empties."""
    seps = " \t\n\x0b\f\r"
    parts, cur = [], ""
    for ch in value:
        if ch in seps:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    if value == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


line = st.text(alphabet=st.sampled_from(list("ab,A. \t\x0b\f\r\xa0é")), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 30_000_000), line), min_size=1, max_size=30))
def test_word_count_equals_brute_force(spark, values):
    base = dt.datetime(2025, 6, 7, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(microseconds=us), "feed-01", v) for us, v in values]
    got = {(r.window_end_ms, r.word): r.word_count for r in W.windowed_word_count(spark.createDataFrame(rows, TEXT_LINES)).collect()}
    want = Counter()
    base_ms = int(base.timestamp() * 1000)
    for us, v in values:
        end = ((base_ms + us // 1000) // 5000 + 1) * 5000
        for w in java_split(v):
            want[(end, w)] += 1
    assert got == dict(want)
