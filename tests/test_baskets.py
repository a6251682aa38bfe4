"""Items bought together, against plain counting, with a buyer of thousands of items."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from trendlens.plans.baskets import bought_together

SCHEMA = "user_id long, item_id long, behavior string"


def slow_partners(rows, n):
    baskets = defaultdict(set)
    for user, item, behavior in rows:
        if behavior == "buy":
            baskets[user].add(item)
    pairs = Counter(p for items in baskets.values() for p in permutations(items, 2))
    partners = defaultdict(list)
    for (item, other), buyers in pairs.items():
        partners[item].append((-buyers, other))
    return {(i, r, o, -b) for i, found in partners.items() for r, (b, o) in enumerate(sorted(found)[:n], 1)}


@pytest.mark.parametrize("heavy_buyer", [1, 4, 12, 100])
def test_heavy_buyers_change_nothing(spark, heavy_buyer):
    rng = random.Random(heavy_buyer)
    rows = [(u, int(rng.paretovariate(0.6)) % 60, rng.choice(["buy", "buy", "pv", "Buy", None])) for u in range(40) for _ in range(rng.choice([1, 3, 9, 40]))]
    got = bought_together(spark.createDataFrame(rows, SCHEMA), n=4, heavy_buyer=heavy_buyer)
    assert {tuple(r) for r in got.collect()} == slow_partners(rows, 4)


def test_a_buyer_of_ten_thousand_items(spark):
    """Made-up purchases: one reseller buys everything, a second user two of its items."""
    rows = [(1, i, "buy") for i in range(10_000)] + [(2, 500, "buy"), (2, 9_000, "buy"), (3, 20_000, "buy")]
    got = bought_together(spark.createDataFrame(rows, SCHEMA).repartition(4)).persist()
    assert got.count() == 100_000
    first = {r.item_id: (r.other_item_id, r.buyers) for r in got.where("rank = 1").collect()}
    assert first[500] == (9_000, 2) and first[9_000] == (500, 2) and first[0] == (1, 1) and first[7] == (0, 1)
    assert [r.other_item_id for r in got.where("item_id = 3").orderBy("rank").collect()] == [0, 1, 2, *range(4, 11)]
