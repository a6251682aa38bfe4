"""Sessions, purchase paths and visitors of the day on rows worked out by hand."""

from trendlens.plans import visits

SCHEMA = "user_id long, item_id long, behavior string, ts long"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sessions_split_at_exactly_the_gap(spark):
    df = spark.createDataFrame(
        [(1, 5, "pv", 1700), (1, 5, None, 3499), (1, 5, "pv", 5299), (1, 5, "buy", 5299), (2, 5, "PV", -10), (2, 5, "pv", 10)], SCHEMA
    )
    # 3499 is 1799 s after 1700 (same session); 5299 is 1800 s after 3499 (a new one).
    assert _rows(visits.session_activity(df)) == [(1, 1700, 3499, 2, 1), (1, 5299, 5299, 2, 1), (2, -10, 10, 2, 1)]


def test_purchase_paths_count_views_up_to_the_purchase(spark):
    df = spark.createDataFrame(
        [
            (1, 5, "pv", 10), (1, 5, "pv", 10), (1, 5, "pv", 20), (1, 5, "buy", 20), (1, 5, "buy", 20),
            (1, 5, "pv", 21), (1, 5, "buy", 30), (1, 6, "buy", 5), (1, 6, "pv", 6), (2, 5, "pv", 1), (2, 5, "Buy", 9),
        ],
        SCHEMA,
    )
    assert sorted(map(str, _rows(visits.purchase_paths(df)))) == sorted(
        map(str, [(1, 5, 20, 2, 10, 20), (1, 5, 30, 3, 10, 21), (1, 6, 5, 0, None, None)])
    )


def test_visitors_restart_at_midnight_and_fill_quiet_steps(spark):
    df = spark.createDataFrame(
        [(1, 5, "pv", 85500), (1, 5, "pv", 86200), (2, 5, "pv", 86399), (3, 5, "cart", 85500), (1, 5, "pv", 172799)], SCHEMA
    )
    assert _rows(visits.visitors_so_far_today(df)) == [
        (85_800_000, 1, 1), (86_100_000, 1, 1), (86_400_000, 3, 2), (172_800_000, 1, 1)
    ]
