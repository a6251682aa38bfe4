"""Physical plans of the batch jobs: pushdown, pruning, no Python, no single partition."""

import pytest

from trendlens.plans import activity, csv_feed, hot_items, word_count
from trendlens.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda b: hot_items.hot_items(b),
        lambda b: hot_items.hot_items_by_viewers(b),
        lambda b: hot_items.item_pane_counts(b),  # what the leaderboards of several horizons read
        lambda b: hot_items.hot_items_per_category(b),
    ],
)
def test_view_jobs_push_the_filter_and_prune_columns(spark, sf001, build):
    plan = plan_of(build(read_table(spark, sf001, "user_behavior")))
    assert "EqualTo(behavior,pv)" in plan
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Python" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: word_count.windowed_word_count(read_table(s, d, "text_lines")),
        lambda s, d: word_count.word_totals(read_table(s, d, "text_lines")),
        lambda s, d: hot_items.hot_items_multi_horizon(read_table(s, d, "user_behavior")),
        lambda s, d: activity.item_funnel_daily(read_table(s, d, "user_behavior")),
        lambda s, d: activity.category_fill(read_table(s, d, "user_behavior")),
        lambda s, d: csv_feed.csv_file_audit(read_table(s, d, "behavior_csv")),
    ],
)
def test_jobs_stay_in_the_jvm(spark, sf001, build):
    plan = plan_of(build(spark, sf001))
    assert "Python" not in plan and "SinglePartition" not in plan


def test_distinct_viewers_shuffle_on_user_first(spark, sf001):
    plan = plan_of(hot_items.distinct_viewers_per_item_window(read_table(spark, sf001, "user_behavior")))
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert any("user_id" in line for line in exchanges)
