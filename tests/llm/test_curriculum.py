"""Tests that the source mix meets its targets and follows its weight schedules over the training run."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from smeltery.llm.curriculum import Curriculum, assign_schedules_round_robin
from smeltery.llm.queries import corpus_curriculum, source_mix
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows


def schedules(spark, rows):
    return spark.createDataFrame(rows, "source string, schedule array<double>")


def test_schedules_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    corpus_df = documents(
        spark,
        [(1, "", source) for source in (None, "\U0001f600", "￿", "a", "B", "", "a")],
    )
    weights = dict(
        assign_schedules_round_robin(corpus_df, [[1.0], [2.0], [3.0], [4.0]]).collect()
    )
    assert weights == {
        "": [1],
        "B": [2],
        "a": [3],
        "￿": [4],
        "\U0001f600": [1],
        None: [2],
    }


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    # Of 1000 words, "c" is allocated 3/7 but capped at 30. "b" is then allocated 2/3 of the rest but capped at 540.
    doc_counts = {"a": 81, "b": 18, "c": 1}
    rows = [
        (doc_id, "w " * 10, source)
        for source, count in doc_counts.items()
        for doc_id in range(count)
    ]
    corpus_df = documents(spark, [*rows, (0, "", None)])
    allocation_df = corpus_curriculum(corpus_df).account(corpus_df)
    assert collect_sorted(
        allocation_df.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        (None, 0, 0, 0),
        ("a", 810, 430, 430),
        ("b", 180, 540, 540),
        ("c", 10, 30, 30),
    ]
    assert "Python" not in allocation_df._jdf.queryExecution().executedPlan().toString()


def test_last_document_of_source_is_chosen_by_best_fit(spark):
    corpus_df = documents(
        spark,
        [*((doc_id, "w " * 198, "a") for doc_id in range(5)), (5, "w " * 10, "a")],
    )
    allocation_df = Curriculum(schedules(spark, [("a", [1.0])]), budget=0.009).account(
        corpus_df
    )
    assert collect_sorted(
        allocation_df.filter("taken > 0").select("doc_id", "taken")
    ) == [(5, 10)]


def test_cumulative_word_counts_match_schedule_integrals(spark):
    source_schedules = {
        "rising": [0.0, 2.0],
        "level": [1.0],
        "pause": [3.0, 0.0, 0.0, 3.0],
        "never": [0.0, 0.0],
    }
    rows = [
        (doc_id, "w " * (1 + doc_id % 3), source)
        for source in [*source_schedules, "unlisted"]
        for doc_id in range(300)
    ]
    allocations = (
        Curriculum(schedules(spark, list(source_schedules.items())))
        .account(documents(spark, rows))
        .collect()
    )
    samples = sorted(
        (*occurrence, row.source, row.size)
        for row in allocations
        for occurrence in zip(row.turns, row.positions)
    )
    ranks, positions, sources, sizes = map(np.array, zip(*samples))
    assert (
        ranks.tolist() == list(range(len(samples))) and (np.diff(positions) >= 0).all()
    )
    assert set(sources) == {"rising", "level", "pause"}
    grid = (np.arange(10_000) + 0.5) / 10_000
    for source in set(sources):
        weights = np.interp(
            grid,
            np.linspace(0, 1, len(source_schedules[source])),
            source_schedules[source],
        )
        for progress in (0.1, 0.3, 0.5, 0.7, 0.9, 1):
            expected = 1000 * weights[grid <= progress].sum() / len(grid)
            assert sizes[
                (sources == source) & (positions <= progress)
            ].sum() == pytest.approx(expected, abs=1.6)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (*row, [None, "a", "b"][i % 3]) for i, row in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    single_partition, repartitioned = (
        collect_sorted(corpus_curriculum(corpus_df).account(corpus_df))
        for corpus_df in (
            documents(spark, rows, partitions=1),
            documents(spark, reversed(rows)).repartition(5),
        )
    )
    assert single_partition == repartitioned
    expected_sizes = sort_rows(
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    )
    assert [row[:3] for row in single_partition] == expected_sizes


def test_arrange_upsamples_and_orders_rows(any_size):
    rows = [
        *[(1, "one two", "early")] * 30,
        *((doc_id, f"word {doc_id}", "late") for doc_id in range(2, 92)),
    ]
    corpus_df = documents(any_size, rows)
    curriculum = Curriculum(
        schedules(any_size, [("early", [1.0, 0.0, 0.0]), ("late", [0.0, 0.0, 1.0])])
    )
    ordered_df = curriculum.arrange(corpus_df)
    assert ordered_df.columns == corpus_df.columns
    actual = [(row.doc_id, row.text, row.source) for row in ordered_df.collect()]
    assert actual[:60] == [rows[0]] * 60
    assert len(actual) == 120 and len(set(actual[60:]) & set(rows[30:])) == 60


def test_rejects_negative_weights(spark):
    with pytest.raises(PySparkException, match="non-negative weights"):
        Curriculum(schedules(spark, [("a", [1.0, -1.0])])).account(
            documents(spark, [(1, "w", "a")])
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert collect_sorted(corpus_curriculum(empty_df).account(empty_df)) == []


def test_sample_mix_is_within_half_a_document_of_each_target(spark, sample_dir):
    source_by_id = {
        row["doc_id"]: row["source"] for row in read_sample_rows(sample_dir)
    }
    mix = source_mix(spark, sample_dir).collect()
    assert Counter(row.doc_id for row in mix) == Counter(source_by_id.keys())
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in mix)
    targets = {source_by_id[row.doc_id]: row.target for row in mix}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in mix))
    for source, target in targets.items():
        source_rows = [row for row in mix if source_by_id[row.doc_id] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
