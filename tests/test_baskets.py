"""Frequent pair counts match a brute-force count of all item pairs in each basket."""

import random
from collections import Counter
from itertools import combinations

import pytest

from smeltery.operators.baskets import frequent_pairs
from smeltery.runtime import scratch
from tests.awkward import make_df
from tests.comparison import sort_rows, collect_sorted


@pytest.mark.parametrize("min_baskets, ordinary_size", [(1, 0), (3, 0), (4, 9)])
def test_large_basket_optimization_preserves_counts(spark, min_baskets, ordinary_size):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 5, 5, 9, 14])))
        for _ in range(45)
    ]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    rows = [
        (basket_id, item, item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    pairs_df = frequent_pairs(
        make_df(spark, "basket int, item int, label int", rows * 2),
        min_baskets,
        ordinary_size,
    )
    expected = sort_rows(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert (
        expected
        and collect_sorted(pairs_df.select("item_a", "item_b", "pair_baskets"))
        == expected
    )


def test_counts_basket_with_all_items_without_pair_explosion(spark):
    full_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(200_000).selectExpr(
        "id div 2 AS basket", "id % 100000 AS item"
    )
    pairs_df = frequent_pairs(
        full_basket_df.union(small_baskets_df).selectExpr("*", "item AS label"),
        min_baskets=3,
    )
    assert collect_sorted(
        pairs_df.groupBy(pairs_df.item_b - pairs_df.item_a, "pair_baskets").count()
    ) == [(1, 3, 50_000)]


def test_counts_many_large_baskets_without_pair_explosion(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "-1 - id div 20000 AS basket", "id % 100000 AS item"
    )
    small_baskets_df = spark.range(100_000).selectExpr(
        "(id + 1) div 2 AS basket", "id AS item"
    )
    pairs_df = frequent_pairs(
        large_baskets_df.union(small_baskets_df).selectExpr("*", "item AS label"),
        min_baskets=3,
    )
    # Four of the 49,999 small-basket pairs cross the boundary between two large baskets.
    assert collect_sorted(
        pairs_df.groupBy(pairs_df.item_b - pairs_df.item_a, "pair_baskets").count()
    ) == [(1, 3, 49_995)]


def test_filters_infrequent_pairs_before_materialization(as_if_large, monkeypatch):
    materialized_dfs = []
    original_store = scratch._store

    def store_spy(*args):
        materialized_dfs.append(original_store(*args))
        return materialized_dfs[-1]

    monkeypatch.setattr(scratch, "_store", store_spy)
    # Each row and column of a grid is a basket: 7,600 pairs co-occur once, and one of them recurs in basket 99.
    rows = [
        (basket_id, item, item)
        for item in range(400)
        for basket_id in (item // 20, 20 + item % 20)
    ]
    baskets_df = make_df(
        as_if_large, "basket int, item int, label int", [*rows, (99, 0, 0), (99, 1, 1)]
    )
    assert collect_sorted(frequent_pairs(baskets_df, min_baskets=2)) == [
        (0, 1, 2, 3, 3, pytest.approx(2 * 41 / 9))
    ]
    assert max(df.count() for df in materialized_dfs) <= baskets_df.count()
