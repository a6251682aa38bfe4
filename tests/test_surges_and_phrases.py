"""Surging items, phrases and the clean event table on hand-worked rows."""

import datetime
import math

from trendlens.plans.clean_events import clean_events, rejected_rows
from trendlens.plans.phrases import top_phrases
from trendlens.plans.surges import surging_items
from trendlens.schemas import USER_BEHAVIOR

HOUR = 3600


def views(spark, counts):
    """Rows of views from ``(item, time, number)``."""
    rows = [(item, "pv", ts) for item, ts, number in counts for _ in range(number)]
    return spark.createDataFrame(rows, "item_id long, behavior string, ts long")


def test_surge_is_a_rising_share(spark):
    rows = views(spark, [(1, 0, 90), (2, 0, 10), (1, HOUR, 90), (2, HOUR, 30), (3, HOUR, 1)])
    got = surging_items(rows, slide=HOUR).collect()
    assert [(r.window_end_ms, r.rank, r.item_id, r.view_count, r.previous_count) for r in got] == [
        (2 * HOUR * 1000, 1, 2, 30, 10),
        (2 * HOUR * 1000, 2, 3, 1, 0),
    ]
    share = 40 / 221
    assert got[0].surge == round(2 * (30 * math.log(30 / (121 * share)) + 10 * math.log(10 / (100 * share))), 3)
    assert got[1].surge == round(2 * math.log(221 / 121), 3)


def test_equal_growth_is_no_surge(spark):
    rows = views(spark, [(1, 0, 3), (2, 0, 7), (1, HOUR, 30), (2, HOUR, 70)])
    assert surging_items(rows, slide=HOUR).isEmpty()
    assert surging_items(rows.limit(0)).isEmpty()


def test_phrases_bind_words_that_meet_only_each_other(spark):
    lines = ["new york"] * 5 + ["the cat", "the dog", "a cat", "a  dog", "the end", "", " ", None]
    got = top_phrases(spark.createDataFrame([(line,) for line in lines], "value string")).collect()
    # "the cat" and its like are as frequent as chance has it.
    assert [(r.rank, r.first_word, r.second_word, r.pair_count) for r in got][0] == (1, "new", "york", 5)
    assert got[0].score == round(2 * (5 * math.log(9 / 5) + 4 * math.log(9 / 4)), 3)
    # Among the other four pairs, each holds 1 of 9 where chance gives 4 of 81.
    assert {(r.first_word, r.second_word) for r in got[1:]} == {(a, b) for a in ("a", "the") for b in ("cat", "dog")}
    assert [r.first_word for r in got[1:]] == ["a", "a", "the", "the"]


def test_clean_events(spark):
    def at(second):
        return datetime.datetime.fromtimestamp(second, datetime.timezone.utc)

    rows = [
        (1, 10, 5, "pv", 100, at(200)),
        (1, 10, None, " PV\n", 100, at(150)),  # the same event once repaired
        (2, 10, None, "Buy", 100, at(200)),
        (3, 10, 5, "view", 100, at(200)),
        (3, 10, 5, None, 100, at(200)),
        (4, 10, 5, "cart", 300, at(200)),
        (5, 11, None, "fav", 1, at(200)),
        (5, 12, 1, "pv", 1, at(200)),
        (5, 12, None, "pv", 1, at(200)),
        (6, 12, 2, "??", 1, at(200)),  # rejected, but it disagrees on the category
    ]
    behavior = spark.createDataFrame(rows, USER_BEHAVIOR)
    cleaned = clean_events(behavior).selectExpr("user_id", "item_id", "category_id", "behavior", "ts", "unix_seconds(first_landed_at)", "copies")
    assert sorted(map(tuple, cleaned.collect()), key=str) == [
        (1, 10, 5, "pv", 100, 150, 2),
        (2, 10, 5, "buy", 100, 200, 1),
        (5, 11, None, "fav", 1, 200, 1),
        (5, 12, 1, "pv", 1, 200, 1),
        (5, 12, None, "pv", 1, 200, 1),
    ]
    rejected = rejected_rows(behavior)
    assert rejected.columns == [*behavior.columns, "reason"]
    assert sorted((r.user_id, r.behavior or "", r.reason) for r in rejected.collect()) == [
        (3, "", "behavior"), (3, "view", "behavior"), (4, "cart", "future"), (6, "??", "behavior"),
    ]
