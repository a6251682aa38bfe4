"""Ranks computed through a global sort, for groups spread over many tasks."""

import pytest
from pyspark.sql import functions as F

from trendlens.operators.ranking import by_count_then_key, rank_all_sorted


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_one_huge_group_spans_tasks_and_ranks_stay_gap_free(spark, reuse):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        # One group holds almost every row, as a hot window would; a few small groups beside it.
        big = spark.range(20_000).select(F.lit(1).alias("g"), F.col("id").alias("item"), (F.col("id") % 7).alias("n"))
        small = spark.range(10).select((F.col("id") % 3 + 2).alias("g"), F.col("id").alias("item"), F.col("id").alias("n"))
        ranked = rank_all_sorted(big.unionByName(small), "g", by_count_then_key("n", "item"), size_col="size")
        rows = ranked.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.exchange.reuse", "true")
    by_group = {}
    for r in rows:
        by_group.setdefault(r.g, []).append(r)
    for g, rs in by_group.items():
        assert sorted(r["rank"] for r in rs) == list(range(1, len(rs) + 1))
        assert {r.size for r in rs} == {len(rs)}
        order = sorted(rs, key=lambda r: (-r.n, r.item))
        assert [r["rank"] for r in order] == list(range(1, len(rs) + 1))
