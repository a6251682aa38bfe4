"""Selecting and classifying behaviour rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four documented behaviour codes: page view, add to cart, favourite, purchase.
BEHAVIOR_CODES = ("pv", "cart", "fav", "buy")
PAGE_VIEW = "pv"

# An event is identified by these five values; nulls compare equal.
EVENT_KEY = ("user_id", "item_id", "category_id", "behavior", "ts")


def is_behavior(code: str, behavior: str = "behavior") -> Column:
    """Exact, case-sensitive and untrimmed test; a null behaviour never matches.

    Kept as a plain equality (null for a null behaviour, which filters and ``when``
    treat as false) so that Spark pushes it into the Parquet scan.
    """
    return F.col(behavior) == F.lit(code)


def is_valid_behavior(behavior: str = "behavior") -> Column:
    return F.coalesce(F.col(behavior).isin(*BEHAVIOR_CODES), F.lit(False))


def filter_behavior(df: DataFrame, code: str = PAGE_VIEW, behavior: str = "behavior") -> DataFrame:
    """Rows whose behaviour equals ``code`` exactly, unchanged and with repeats kept."""
    return df.where(is_behavior(code, behavior))


def page_views(df: DataFrame, code: str = PAGE_VIEW, keys: tuple = ("item_id",)) -> DataFrame:
    """The counted views: rows with behaviour ``code`` and non-null ``ts`` and keys."""
    cond = is_behavior(code) & F.col("ts").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)
