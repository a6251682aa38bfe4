"""Learned views of the behaviour feed, built with Spark MLlib.

- ``hot_items_forecast``: an item's views in the coming hour, from its views in the hours
  that ended now, five minutes ago and an hour ago. ``hot_items_forecast_accuracy`` tells
  how far off such forecasts are on later views.
- ``buy_propensity``: for each item a user views on a day, the chance that they buy it later
  that day, judged at the end of the clock hour of the first view.
- ``crawler_user_detection``: clusters users by activity profile and flags the busy ones that
  only view, round the clock. ``hot_items_excluding_crawlers`` ranks items without them.

Features are DataFrame aggregations and windows; models are MLlib estimators, so
training runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.event_time import epoch_floor
from trendlens.operators.behavior import BEHAVIOR_CODES, PAGE_VIEW, is_behavior, page_views
from trendlens.operators.windows import pane_counts
from trendlens.plans.hot_items import hot_items, item_view_counts
from trendlens.sources.sinks import materialize
from trendlens.sources.tables import read_table

HOUR_MS = 3_600_000
SLIDE_MS = 300_000


def forecast_frame(counts: DataFrame) -> DataFrame:
    """Per item and window with views: features and the next-hour label (0 if absent).

    The shifted values come from range frames over each item's windows, one shuffle on
    the item; an item has at most a few hundred windows a day.
    """
    by_item = Window.partitionBy("item_id").orderBy("window_end_ms")

    def at(offset_ms: int) -> F.Column:
        return F.coalesce(F.sum("view_count").over(by_item.rangeBetween(offset_ms, offset_ms)), F.lit(0))

    return counts.select(
        "item_id",
        "window_end_ms",
        "view_count",
        at(-SLIDE_MS).alias("views_5m_ago"),
        at(-HOUR_MS).alias("views_1h_ago"),
        at(HOUR_MS).alias("next_hour_views"),
    )


def _forecast_features(behavior: DataFrame) -> DataFrame:
    """``forecast_frame`` of the views, written once because training reads it many times."""
    return materialize(behavior.sparkSession, forecast_frame(item_view_counts(behavior)), "forecast_features")


def _logs(frame: DataFrame, columns: list[str]) -> DataFrame:
    return frame.select("*", *[F.log1p(c).alias(f"log_{c}") for c in columns])


FORECAST_INPUTS = ["view_count", "views_5m_ago", "views_1h_ago"]


def with_forecast(frame: DataFrame, known_until_ms: int) -> DataFrame:
    """Adds ``predicted_views``, learned only from views before ``known_until_ms``.

    The model learns from the moments whose next hour ends by then. Without any such
    moment, an item is expected to keep its views of the past hour.
    """
    data = _logs(frame, FORECAST_INPUTS)
    known = data.where(F.col("window_end_ms") + F.lit(HOUR_MS) <= F.lit(known_until_ms))
    if known.isEmpty():
        return frame.withColumn("predicted_views", F.col("view_count").cast("double"))
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in FORECAST_INPUTS], outputCol="features")
    regression = LinearRegression(maxIter=50, regParam=0.01, labelCol="label")
    model = Pipeline(stages=[assembler, regression]).fit(known.withColumn("label", F.log1p("next_hour_views")))
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(data).select(*frame.columns, predicted.alias("predicted_views"))


def hot_items_forecast(behavior: DataFrame) -> DataFrame:
    """``item_id, window_end_ms, view_count, predicted_views``: for every item and hour window
    with views, the views expected in the hour after it. The newest windows are those whose
    next hour is still to come."""
    frame = _forecast_features(behavior)
    last_end = frame.agg(F.max("window_end_ms")).first()[0] or 0
    # The newest view lies in the last window's first five minutes.
    forecast = with_forecast(frame, last_end - HOUR_MS)
    return forecast.select("item_id", "window_end_ms", "view_count", "predicted_views")


def view_quantile_moments(behavior: DataFrame, percents: list[int], step: int = 300) -> list[int]:
    """Per percentage, the first multiple of ``step`` seconds with that share of all views
    before it. Views are first counted per ``step``, so the running sum is over few rows."""
    steps = pane_counts(page_views(behavior), [], step)
    so_far = F.sum("_n").over(Window.orderBy("_pane"))
    shares = steps.select("_pane", so_far.alias("seen"), F.sum("_n").over(Window.partitionBy()).alias("all"))
    firsts = [F.min(F.when(F.col("seen") * 100 >= F.col("all") * p, F.col("_pane"))) for p in percents]
    return [0 if first is None else first + step for first in shares.agg(*firsts).first()]


def hot_items_forecast_accuracy(behavior: DataFrame, learn_percent: int = 75, last_percent: int = 99) -> DataFrame:
    """Per moment after the learning period, how far the forecasts of the next hour are off.

    The model learns from the first ``learn_percent`` of the views. Each row covers the items
    viewed in the past hour: ``window_end_ms`` (the end of the forecast hour), ``items``,
    ``actual_views``, and the mean absolute errors ``naive_mae`` (the past hour repeated) and
    ``model_mae``. The last views, a thin tail, are left out by ``last_percent``.
    """
    learned_until, last = view_quantile_moments(behavior, [learn_percent, last_percent])
    forecast = with_forecast(_forecast_features(behavior), learned_until * 1000)
    moment = F.col("window_end_ms")
    tested = forecast.where((moment >= learned_until * 1000) & (moment + F.lit(HOUR_MS) <= last * 1000))
    return tested.groupBy((moment + F.lit(HOUR_MS)).alias("window_end_ms")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("next_hour_views").alias("actual_views"),
        F.avg(F.abs(F.col("view_count") - F.col("next_hour_views"))).alias("naive_mae"),
        F.avg(F.abs(F.col("predicted_views") - F.col("next_hour_views"))).alias("model_mae"),
    )


PROPENSITY_INPUTS = ["views", "carts", "favs", "buys", "user_events", "user_buys", "item_views"]


def purchase_pairs(behavior: DataFrame) -> DataFrame:
    """Per user, item and UTC day with a view: what was known when the clock hour of the first
    view ended, and ``label``, 1 if the user bought the item later that day.

    Rows are first counted per hour, so the running sums of a busy user or item cover at most
    24 rows a day.
    """
    hour = (epoch_floor(F.col("ts"), 3600) / F.lit(3600)).cast("long").alias("hour")
    counts = [F.count(F.when(is_behavior(code), 1)).alias(code) for code in BEHAVIOR_CODES]
    rows = behavior.where(F.col("behavior").isin(*BEHAVIOR_CODES)).select("user_id", "item_id", "behavior", hour)
    day = F.floor(F.col("hour") / 24).cast("int")
    hourly = rows.groupBy("user_id", "item_id", "hour").agg(*counts).withColumn("day", day)

    viewed = F.min(F.when(F.col(PAGE_VIEW) > 0, F.col("hour"))).over(Window.partitionBy("user_id", "item_id", "day"))
    known = F.col("hour") <= F.col("first_hour")
    pairs = (
        hourly.withColumn("first_hour", viewed)
        .where(F.col("first_hour").isNotNull())
        .groupBy("user_id", "item_id", "day", "first_hour")
        .agg(
            *[F.sum(F.when(known, F.col(c)).otherwise(0)).alias(n) for c, n in zip(BEHAVIOR_CODES, PROPENSITY_INPUTS)],
            F.max(F.when(~known & (F.col("buy") > 0), 1.0).otherwise(0.0)).alias("label"),
        )
    )

    def so_far(key: str, **sums: F.Column) -> DataFrame:
        per_hour = hourly.groupBy(key, "day", "hour").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
        along = Window.partitionBy(key, "day").orderBy("hour")
        return per_hour.select(key, F.col("hour").alias("first_hour"), *[F.sum(n).over(along).alias(n) for n in sums])

    events = sum((F.col(c) for c in BEHAVIOR_CODES[1:]), F.col(BEHAVIOR_CODES[0]))
    users = so_far("user_id", user_events=events, user_buys=F.col("buy"))
    items = so_far("item_id", item_views=F.col(PAGE_VIEW))
    return pairs.join(users, ["user_id", "first_hour"]).join(items, ["item_id", "first_hour"])


def fit_purchases(pairs: DataFrame) -> PipelineModel:
    """A logistic regression of ``label`` on the features of ``purchase_pairs``."""
    inputs = [f"log_{c}" for c in PROPENSITY_INPUTS]
    assembler = VectorAssembler(inputCols=[*inputs, "hour_of_day"], outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.001)]).fit(_propensity_features(pairs))


def score_purchases(pairs: DataFrame, model: PipelineModel) -> DataFrame:
    """``pairs`` with ``probability``, the chance of a purchase later that day."""
    scored = model.transform(_propensity_features(pairs))
    return scored.select(*pairs.columns, vector_to_array("probability")[1].alias("probability"))


def _propensity_features(pairs: DataFrame) -> DataFrame:
    return _logs(pairs, PROPENSITY_INPUTS).withColumn("hour_of_day", F.pmod(F.col("first_hour"), F.lit(24)))


def buy_propensity(behavior: DataFrame) -> DataFrame:
    """``user_id, item_id, day, probability`` for every item a user viewed on a day."""
    pairs = materialize(behavior.sparkSession, purchase_pairs(behavior), "purchase_pairs")
    columns = ["user_id", "item_id", F.date_from_unix_date("day").alias("day"), "probability"]
    if pairs.isEmpty():
        return pairs.withColumn("probability", F.lit(0.0)).select(*columns)
    return score_purchases(pairs, fit_purchases(pairs)).select(*columns)


def user_activity_profiles(behavior: DataFrame) -> DataFrame:
    """Per user: events, view share, hours active on the busiest day, night share, items per event."""
    hour = (epoch_floor(F.col("ts"), 3600) / F.lit(3600)).cast("long")
    rows = behavior.select("user_id", "item_id", "behavior", hour.alias("hour"))
    per_hour = rows.groupBy("user_id", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("behavior") == PAGE_VIEW, 1)).alias("pv")
    )
    per_day = per_hour.groupBy("user_id", F.floor(F.col("hour") / 24).alias("day")).agg(
        F.sum("n").alias("n"),
        F.sum("pv").alias("pv"),
        F.count(F.lit(1)).alias("hours"),
        F.sum(F.when(F.pmod(F.col("hour"), F.lit(24)) < 6, F.col("n")).otherwise(0)).alias("night"),
    )
    profile = per_day.groupBy("user_id").agg(
        F.sum("n").alias("events"),
        F.sum("pv").alias("views"),
        F.max("hours").alias("active_hours"),
        F.sum("night").alias("night_events"),
    )
    items = rows.groupBy("user_id").agg(F.approx_count_distinct("item_id").alias("items"))
    return profile.join(items, "user_id").select(
        "user_id",
        "events",
        (F.col("views") / F.col("events")).alias("view_share"),
        "active_hours",
        (F.col("night_events") / F.col("events")).alias("night_share"),
        (F.col("items") / F.col("events")).alias("items_per_event"),
    )


# What sets a crawler apart inside the busiest cluster: it does nothing but view, round the clock.
CRAWLER_VIEW_SHARE = 0.97
CRAWLER_HOURS = 20


def crawler_user_detection(behavior: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Users with their profile, cluster and ``is_crawler`` flag.

    Crawlers are looked for in the cluster whose centre has the largest sum of standardised
    log volume, view share and hours active. Its users are flagged if nearly all their rows are
    views and they were active in ``CRAWLER_HOURS`` hours of a day, so a feed without crawlers
    has none flagged.
    """
    profiles = materialize(
        behavior.sparkSession, user_activity_profiles(behavior).withColumn("log_events", F.log1p("events")), "user_profiles"
    )
    columns = ["user_id", "events", "view_share", "active_hours", "night_share", "items_per_event"]
    if profiles.isEmpty():
        return profiles.select(*columns, F.lit(0).alias("cluster"), F.lit(False).alias("is_crawler"))
    feats = ["log_events", "view_share", "active_hours", "night_share", "items_per_event"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feats, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    centers = [float(c[0] + c[1] + c[2]) for c in model.stages[-1].clusterCenters()]
    busiest = max(range(len(centers)), key=centers.__getitem__)
    is_crawler = (
        (F.col("cluster") == busiest)
        & (F.col("view_share") >= CRAWLER_VIEW_SHARE)
        & (F.col("active_hours") >= CRAWLER_HOURS)
    )
    return model.transform(profiles).select(*columns, F.col("cluster").cast("int").alias("cluster"), is_crawler.alias("is_crawler"))


def hot_items_excluding_crawlers(behavior: DataFrame) -> DataFrame:
    """``window_end_ms, rank, item_id, view_count, rank_with_crawlers``: hot items by the views
    of other users. ``rank_with_crawlers`` is null for items that crawlers' views push out."""
    crawlers = crawler_user_detection(behavior).where("is_crawler").select("user_id")
    ranked = hot_items(behavior.join(crawlers, "user_id", "left_anti"))
    before = hot_items(behavior).select("window_end_ms", "item_id", F.col("rank").alias("rank_with_crawlers"))
    joined = ranked.join(before, ["window_end_ms", "item_id"], "left")
    return joined.select("window_end_ms", "rank", "item_id", "view_count", "rank_with_crawlers")


def hot_items_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_forecast(read_table(spark, tables_dir, "user_behavior"))


def buy_propensity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buy_propensity(read_table(spark, tables_dir, "user_behavior"))


def crawler_user_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawler_user_detection(read_table(spark, tables_dir, "user_behavior"))


def hot_items_forecast_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_forecast_accuracy(read_table(spark, tables_dir, "user_behavior"))


def hot_items_excluding_crawlers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_excluding_crawlers(read_table(spark, tables_dir, "user_behavior"))
