"""One clean event table from the delivered behaviour rows, for all reports to share.

Deliveries hold codes in odd spellings, gaps in the categories, events sent more than once and
rows that can't be right. The clean table has one row per event; what can't be used goes to a
quarantine unchanged, so copies and quarantined rows add up to the rows delivered.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.behavior import EVENT_KEY, is_valid_behavior
from trendlens.operators.lateness import is_future
from trendlens.plans.activity import category_fill
from trendlens.sources.sinks import materialize
from trendlens.sources.tables import read_table


def repaired_code(behavior: str = "behavior") -> Column:
    """A behaviour code without blanks at its ends, A-Z as a-z."""
    trimmed = F.btrim(F.col(behavior), F.lit(" \t\n\x0b\f\r"))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def rejected_rows(behavior: DataFrame) -> DataFrame:
    """The rows that belong to no event, unchanged, with ``reason``: 'behavior' for a code that
    isn't valid even when repaired, 'future' for an event after its own delivery."""
    valid = is_valid_behavior("_code")
    reason = F.when(~valid, "behavior").when(is_future(), "future")
    rows = behavior.withColumn("_code", repaired_code()).withColumn("reason", reason).drop("_code")
    return rows.where(F.col("reason").isNotNull())


def clean_events(behavior: DataFrame) -> DataFrame:
    """One row per event: its five values repaired, ``first_landed_at`` and ``copies``.

    A missing category becomes the one that all other rows of the item agree on, rejected rows
    included; where they don't, it stays null. Only rows with a gap are joined with the items.
    """
    usable = behavior.withColumn("behavior", repaired_code())
    usable = usable.where(is_valid_behavior() & ~F.coalesce(is_future(), F.lit(False)))
    columns = [*EVENT_KEY, "landed_at"]
    agreed = category_fill(behavior).where(F.col("category_id").isNotNull()).select("item_id", "category_id")
    gaps = usable.where(F.col("category_id").isNull()).drop("category_id").join(agreed, "item_id", "left")
    whole = usable.where(F.col("category_id").isNotNull()).select(*columns)
    return whole.unionByName(gaps.select(*columns)).groupBy(*EVENT_KEY).agg(
        F.min("landed_at").alias("first_landed_at"), F.count("*").alias("copies")
    )


def behavior_clean_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean table and the quarantine; returns the clean table read back."""
    behavior = read_table(spark, tables_dir, "user_behavior")
    materialize(spark, rejected_rows(behavior), "rejected-events")
    return materialize(spark, clean_events(behavior), "clean-events")
