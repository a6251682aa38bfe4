"""Learned jobs: accuracy on held-out rows, and no use of what happens later."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from trendlens.plans import models
from trendlens.plans.hot_items import item_view_counts
from trendlens.sources.tables import read_table

SCHEMA = "user_id long, item_id long, behavior string, ts long"


@pytest.fixture(scope="module")
def behavior(spark, sf001):
    return read_table(spark, sf001, "user_behavior")


def test_forecast_answers_every_item_and_window(behavior):
    counts = item_view_counts(behavior)
    forecast = models.hot_items_forecast(behavior)
    keys = ["item_id", "window_end_ms"]
    assert forecast.count() == counts.count() == forecast.join(counts, keys).count()
    assert forecast.where("predicted_views is null or isnan(predicted_views) or predicted_views < 0").isEmpty()


def test_forecast_beats_the_past_hour_on_later_views(behavior):
    rows = models.hot_items_forecast_accuracy(behavior).collect()
    items = sum(r["items"] for r in rows)
    assert rows and sum(r.model_mae * r["items"] for r in rows) / items < sum(r.naive_mae * r["items"] for r in rows) / items


def test_forecast_accuracy_of_a_steady_item(spark):
    # One view of item 1 a minute for ten hours: past and next hour both hold 60.
    df = spark.createDataFrame([(1, 1, "pv", 60 * i) for i in range(600)], SCHEMA)
    # 450 views lie before 27,000 s and 594 before 35,640 s, rounded up to 35,700 s.
    assert models.view_quantile_moments(df, [75, 99]) == [27000, 35700]
    rows = sorted(models.hot_items_forecast_accuracy(df).collect())
    assert [(r.window_end_ms, r["items"], r.actual_views, r.naive_mae) for r in rows] == [
        ((t + 3600) * 1000, 1, 60, 0.0) for t in range(27000, 32101, 300)
    ]


def test_forecasts_of_empty_tables_are_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (models.hot_items_forecast, models.hot_items_forecast_accuracy, models.buy_propensity, models.crawler_user_detection):
        assert job(empty).collect() == []


def test_purchases_of_held_out_users_are_ranked_higher(behavior):
    pairs = models.purchase_pairs(behavior).persist()
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(3)) == 0
    scored = models.score_purchases(pairs.where(held_out), models.fit_purchases(pairs.where(~held_out)))
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC").evaluate(scored)
    assert area > 0.55


def test_every_viewed_pair_gets_a_purchase_chance(behavior):
    viewed = behavior.where("behavior = 'pv'").select("user_id", "item_id", F.floor(F.col("ts") / 86400)).distinct().count()
    scored = models.buy_propensity(behavior)
    assert scored.count() == viewed
    assert scored.where("probability between 0 and 1").count() == viewed


def test_purchase_features_ignore_what_follows(spark):
    # Viewed at 10:05; the cart at 10:50 is known by 11:00, the rest is not.
    known = [(1, 7, "pv", 36300), (1, 7, "cart", 39000), (1, 8, "buy", 100)]
    later = [(1, 7, "pv", 39600), (1, 7, "buy", 50000), (2, 7, "pv", 60000), (1, 9, "fav", 70000)]
    features = ["item_id", "first_hour", *models.PROPENSITY_INPUTS]
    before = models.purchase_pairs(spark.createDataFrame(known, SCHEMA))
    after = models.purchase_pairs(spark.createDataFrame(known + later, SCHEMA)).where("user_id = 1")
    assert [tuple(r) for r in before.select(*features).collect()] == [(7, 10, 1, 1, 0, 0, 3, 1, 1)]
    assert before.select(*features).collect() == after.select(*features).collect()
    assert [r.label for r in before.collect()] == [0.0] and [r.label for r in after.collect()] == [1.0]


def test_crawler_detection_flags_round_the_clock_viewer(behavior):
    flagged = models.crawler_user_detection(behavior).persist()
    # The busiest user whose rows are (nearly) all views, all day.
    viewer = flagged.where((F.col("view_share") >= 0.99) & (F.col("active_hours") >= 20)).orderBy(F.col("events").desc()).first()
    assert viewer is not None and viewer.is_crawler
    share = flagged.agg(F.avg(F.col("is_crawler").cast("double"))).first()[0]
    assert share < 0.05


def test_no_crawler_is_flagged_among_shoppers(spark):
    # Made-up shoppers: 10 to 40 rows each between 9 and 20 o'clock, one in five a cart.
    rows = [
        (user, (user * 7 + i) % 50, "cart" if i % 5 == 0 else "pv", 32400 + (i * 977 + user * 131) % 39600)
        for user in range(40)
        for i in range(10 + user % 31)
    ]
    assert models.crawler_user_detection(spark.createDataFrame(rows, SCHEMA)).where("is_crawler").isEmpty()


def test_hot_items_without_crawlers(spark, behavior):
    crawlers = [r.user_id for r in models.crawler_user_detection(behavior).where("is_crawler").collect()]
    kept = behavior.where(~F.col("user_id").isin(crawlers))
    views = {(r.window_end_ms, r.item_id): r.view_count for r in item_view_counts(kept).collect()}
    got = models.hot_items_excluding_crawlers(behavior).collect()
    assert got and all(views[r.window_end_ms, r.item_id] == r.view_count for r in got)
