"""Lookup and as-of joins match nested-loop reference implementations."""

import pytest
from pyspark.sql import functions as F

from smeltery.operators.joins import Lookup, asof_join, enrich, semi_join, anti_join
from smeltery.operators.skew import find_hot_keys, find_hot_keys_per_column
from smeltery.runtime.sizing import ROWS_PER_TASK_SETTING
from tests.awkward import make_df, generate_rows
from tests.comparison import sort_rows, max_partition_share, collect_sorted
from tests.sessions import LARGE_INPUT_SETTINGS, create_isolated_session

# Key 1 is hot on the left, 2 on the right, 3 on both; 4 and null are hot and match nothing.
LEFT = [
    (key, n)
    for key, size in {1: 90, 2: 2, 3: 30, 4: 40, 5: 1, None: 50}.items()
    for n in range(size)
]
RIGHT = [
    (key, n % 3)
    for key, size in {1: 2, 2: 70, 3: 25, 6: 1, None: 20}.items()
    for n in range(size)
]


def join_keys():
    return F.col("key"), F.col("key")


def test_lookup_matches_left_join_with_skew_on_either_side(any_size):
    left_df = make_df(any_size, "key int, a int", LEFT)
    right_df = make_df(any_size, "key int, b int", RIGHT)
    expected = [
        (left_key, a, b)
        for left_key, a in LEFT
        for b in [
            b
            for right_key, b in RIGHT
            if left_key is not None and right_key == left_key
        ]
        or [None]
    ]
    assert collect_sorted(
        enrich(left_df, Lookup(right_df, *join_keys(), ["b"]))
    ) == sort_rows(expected)


def test_semi_and_anti_joins_are_complementary(any_size):
    left_df = make_df(any_size, "key int, a int", LEFT)
    right_df = make_df(any_size, "key int, b int", RIGHT)
    matched_rows = [row for row in LEFT if row[0] in (1, 2, 3)]
    assert collect_sorted(semi_join(left_df, right_df, *join_keys())) == sort_rows(
        matched_rows
    )
    assert collect_sorted(anti_join(left_df, right_df, *join_keys())) == sort_rows(
        set(LEFT) - set(matched_rows)
    )


@pytest.mark.parametrize("left_rows, right_rows", [(2_000, 1), (1, 2_000)])
def test_distributes_hot_key_across_partitions(as_if_large, left_rows, right_rows):
    def make_single_key_df(num_rows: int, value_col: str):
        df = as_if_large.range(num_rows, numPartitions=16)
        return df.select((F.col("id") % 1).alias("key"), F.col("id").alias(value_col))

    joined_df = enrich(
        make_single_key_df(left_rows, "a"),
        Lookup(make_single_key_df(right_rows, "b"), *join_keys(), ["b"]),
    )
    assert max_partition_share(joined_df) < 0.6


def test_detects_hot_keys_from_small_sample_and_splits_by_frequency(spark):
    session = create_isolated_session(
        spark, LARGE_INPUT_SETTINGS | {ROWS_PER_TASK_SETTING: "20000"}
    )
    key = F.expr(
        "CASE WHEN id % 10 < 5 THEN NULL WHEN id % 10 = 5 THEN -1 ELSE id % 100 END"
    )
    assert find_hot_keys(session.range(300_000, numPartitions=4), key).parts == {
        None: 16,
        -1: 4,
    }


def test_detects_hot_keys_per_column_from_shared_sample(as_if_large):
    keys = [
        F.expr("IF(id < 50, NULL, id)"),
        F.expr("IF(id < 15, 'common', string(id))"),
        F.col("id"),
    ]
    hot_keys_per_column = find_hot_keys_per_column(as_if_large.range(100), keys)
    assert [hot_keys.parts for hot_keys in hot_keys_per_column] == [
        {None: 16},
        {"common": 4},
        {},
    ]


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join(any_size, forward, strict):
    rows = generate_rows(60, ["a", "b", "c", None], [*range(12), None])
    events = generate_rows(20, ["a", "b", None], [3, 5, 9, None], ["x", "y", None])

    def find_nearest_event(key, time):
        if key is None or time is None:
            return None, None
        sign = 1 if forward else -1
        candidates = [
            e[1:]
            for e in events
            if e[0] == key and e[1] and sign * (e[1] - time) >= strict
        ]
        return max(
            candidates, key=lambda e: (-sign * e[0], e[1] or ""), default=(None, None)
        )

    joined_df = asof_join(
        make_df(any_size, "key string, time int", rows),
        make_df(any_size, "key string, time int, label string", events),
        "key",
        "time",
        "event",
        forward=forward,
        strict=strict,
    )
    expected = sort_rows((*row, *find_nearest_event(*row)) for row in rows)
    assert collect_sorted(joined_df.select("key", "time", "event.*")) == expected
