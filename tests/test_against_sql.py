"""Every batch job compared with the DuckDB SQL stating its result, on real tables."""

import pytest

from trendlens.plans import activity, baskets, clean_events, csv_feed, hot_items, phrases, surges, visits, word_count
from trendlens.plans.sql import result_sql
from tests.sql_compare import duckdb_rows, first_difference, same_multiset, spark_rows

JOBS = {}
for module in (hot_items, activity, baskets, clean_events, csv_feed, phrases, surges, visits, word_count):
    for name in dir(module):
        if name.endswith("_job"):
            JOBS[name[: -len("_job")]] = getattr(module, name)

SQL = result_sql()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_sql(spark, tables_root, name, scale):
    tables = f"{tables_root}/{scale}"
    got = spark_rows(JOBS[name](spark, tables))
    want = duckdb_rows(tables, SQL[name])
    assert same_multiset(got, want), first_difference(got, want)
