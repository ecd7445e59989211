"""Compare distributed window functions with plain Python reference results on skewed groups."""

from itertools import groupby

from pyspark.sql import functions as F

from smeltery.operators.dedup import keep_latest, label_duplicates, number_duplicates
from smeltery.operators.windows import (
    carry_forward,
    lag,
    lead,
    number_rows,
    number_rows_by_group,
    with_preceding_sum,
    with_group_totals,
)
from tests.awkward import make_df, generate_rows
from tests.comparison import sort_rows, max_partition_share, collect_sorted

ROWS = generate_rows(
    300, [None, None, "hot", "hot", *map(str, range(6))], [7, *range(40), None]
)
ROWS += [("rare", 1), ("rare", None)]


def group_rows_by_key(rows):
    return [
        list(group) for _, group in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


def test_row_numbers_are_gapless_under_any_partitioning(any_size):
    expected = [(row_number, *row) for row_number, row in enumerate(sort_rows(ROWS), 5)]
    for num_partitions in (1, 7):
        df = make_df(any_size, "key string, value int", ROWS).repartition(
            num_partitions
        )
        assert (
            collect_sorted(number_rows(df, ["key", "value"], "number", start=5))
            == expected
        )


def test_row_numbering_splits_identical_rows_across_partitions(as_if_large):
    duplicates_df = as_if_large.range(800, numPartitions=8).select(
        F.lit("same").alias("key")
    )
    numbered_df = number_rows(duplicates_df, ["key"], "number")
    assert [row.number for row in numbered_df.orderBy("number").collect()] == list(
        range(1, 801)
    )
    assert len(numbered_df.inputFiles()) >= 3


def test_row_numbering_within_groups(any_size):
    df = make_df(any_size, "key string, value int", ROWS)
    expected = [
        (*row, row_number)
        for group in group_rows_by_key(ROWS)
        for row_number, row in enumerate(group, 1)
    ]
    assert (
        collect_sorted(number_rows_by_group(df, ["key"], ["value"], "number"))
        == expected
    )


def test_forward_fill_spans_all_null_partitions(any_size):
    events = [
        (key, i, i if i in (3, 150) else None)
        for key in ("a", None)
        for i in range(200)
    ]
    events += [("rare", 1, 1), ("rare", 2, None)]
    expected = []
    for group in group_rows_by_key(events):
        last_non_null = None
        for row in group:
            expected.append((*row, last_non_null))
            last_non_null = last_non_null if row[2] is None else row[2]
    df = make_df(any_size, "key string, time int, value int", events)
    assert (
        collect_sorted(carry_forward(df, ["key"], ["time"], F.col("value"), "last"))
        == expected
    )


def test_lag_and_lead_preserve_nulls_and_running_sum_spans_partitions(any_size):
    events = [
        (key, i, i if i % 3 else None) for key in ("a", None) for i in range(60)
    ] + [("rare", None, 4)]
    expected = []
    for group in group_rows_by_key(events):
        values = [None, *(row[2] for row in group), None]
        for i, row in enumerate(group):
            expected.append(
                (*row, values[i], values[i + 2], sum(filter(None, values[: i + 1])))
            )
    df = make_df(any_size, "key string, time int, value int", events)
    value_col = F.col("value")
    df = lead(
        lag(df, ["key"], ["time"], value_col, "last"),
        ["key"],
        ["time"],
        value_col,
        "next",
    )
    assert (
        collect_sorted(with_preceding_sum(df, ["key"], ["time"], total=value_col))
        == expected
    )


def test_group_totals(any_size):
    df = make_df(any_size, "key string, value int", ROWS)
    expected = [
        (*row, len(group)) for group in group_rows_by_key(ROWS) for row in group
    ]
    assert collect_sorted(with_group_totals(df, ["key"], size=F.count("*"))) == expected
    assert {
        row.size for row in with_group_totals(df, [], size=F.count("*")).collect()
    } == {len(ROWS)}


def test_duplicate_numbering_is_distributed_across_partitions(as_if_large):
    numbered_df = number_duplicates(
        make_df(as_if_large, "key string", [(None,)] * 205 + [("a",)]), skip=1
    )
    assert collect_sorted(numbered_df) == [
        (None, row_number) for row_number in range(2, 206)
    ]
    assert max_partition_share(numbered_df) < 0.6


def test_keep_latest_returns_whole_row_and_ranks_null_versions_last(spark):
    versions = [("z", 1, 1), ("a", 1, 2), ("b", 1, 2), ("zz", 1, None), (None, 2, None)]
    latest_df = keep_latest(
        make_df(spark, "name string, id int, day int", versions), ["id"], "day"
    )
    assert collect_sorted(latest_df) == [(None, 2, None), ("b", 1, 2)]


def test_serial_numbers_sort_lexicographically(any_size):
    df = make_df(
        any_size,
        "serial string, key int",
        [("9", None), ("10", None), (None, None)] * 5,
    )
    unique_df = label_duplicates(df, ["key"], "serial").filter(
        "duplicate_status = 'Unique'"
    )
    assert collect_sorted(unique_df) == [("10", None, "Unique")]
