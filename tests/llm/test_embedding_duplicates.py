"""Tests that collision counting matches no pairs below the similarity threshold and nearly all at or above it."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smeltery.llm import embedding_duplicates
from smeltery.llm.embedding_duplicates import CollisionSearch, cluster_embeddings
from smeltery.llm.linking import split_into_tiles
from smeltery.llm.queries import embedding_duplicate_groups
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import CLASHING_NAMES, read_sample_rows, connected_component_ids


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.select("*", *(F.lit("x").alias(name) for name in CLASHING_NAMES))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(ids, vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    group_ids = connected_component_ids(np.argwhere(adjacency).tolist(), ids)
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return sort_rows(
        (vec_id, degree, group_id, vec_id == group_id)
        for vec_id, degree, group_id in zip(ids, degrees, group_ids)
    )


@pytest.mark.parametrize("vectors_per_cell", [4096, 100])
def test_high_recall_just_above_threshold_and_no_matches_just_below(
    spark, vectors_per_cell
):
    base, orthogonal = np.random.default_rng(1).standard_normal((2, 1200, 64))
    base = l2_normalize(base)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.where(np.arange(1200) < 1000, 0.9 + 1e-9, 0.9 - 1e-9)[:, None]
    vectors = np.vstack(
        [base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    clusters_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())),
        vectors_per_cell=vectors_per_cell,
    )
    rotated_rows = collect_sorted(clusters_df)[1200:]
    assert (
        np.mean(
            [
                row == (1200 + vec_id, 1, vec_id, False)
                for vec_id, row in enumerate(rotated_rows[:1000])
            ]
        )
        >= 0.975
    )
    assert rotated_rows[1000:] == [
        (vec_id, 0, vec_id, True) for vec_id in range(2200, 2400)
    ]


@pytest.mark.parametrize("sample", [0, 2048])
def test_counts_are_exact_when_one_cluster_holds_a_third_of_rows(
    spark, monkeypatch, sample
):
    monkeypatch.setattr(embedding_duplicates, "_CROWD_SAMPLE", sample)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 32))
    vectors[:200] = vectors[0] + 0.05 * rng.standard_normal((200, 32))
    vectors[200:260] = vectors[1]
    ids = rng.permutation(600).tolist()
    clusters_df = cluster_embeddings(
        embeddings(spark, zip(ids, vectors.tolist())), vectors_per_cell=30
    )
    assert collect_sorted(clusters_df) == brute_force(ids, vectors)


def test_results_are_independent_of_layouts_per_wave(spark):
    vectors_df = embeddings(
        spark, enumerate(np.random.default_rng(3).standard_normal((400, 6)).tolist())
    )
    sequential_df, batched_df = (
        cluster_embeddings(vectors_df, vectors_per_cell=100, layouts_per_wave=size)
        for size in (1, 99)
    )
    assert collect_sorted(sequential_df) == collect_sorted(batched_df)
    assert batched_df.filter("n_links > 0").count() > 200


def test_dense_cluster_is_still_compared_with_neighboring_vectors(spark):
    angles = np.radians([*np.linspace(-1, 1, 300), 17, 34, -18, 90])
    vectors = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 6)]
    )
    clusters_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), vectors_per_cell=20
    )
    assert collect_sorted(clusters_df) == brute_force(range(304), vectors)


def test_tiling_scales_linearly_with_clique_size(spark):
    entries_df = spark.range(5010).selectExpr(
        "id AS node", "0L AS cell", "if(id < 5000, 7L, NULL) AS crowd"
    )
    assert split_into_tiles(entries_df, 50, clique="crowd").count() == 5000 + 10 * 101


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1.1e-300]),
        (21, [1e-300, 1.1e-300]),
    ]
    rows += [
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (None, [5.0]),
        (None, None),
    ]
    assert collect_sorted(cluster_embeddings(embeddings(spark, rows))) == [
        *[(None, 0, None, True)] * 2,
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(14)),
        (20, 3, 20, True),
        *[(21, 3, 20, False)] * 2,
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(cluster_embeddings(embeddings(spark, []))) == []


def test_cost_per_vector_grows_sublinearly_with_table_size():
    small, large = (
        CollisionSearch.calibrated(0.9, 0.99, num_cells, 40, 0)
        for num_cells in (1e3, 1e6)
    )
    assert large.layouts < 6 * small.layouts
    assert large.min_collisions == small.min_collisions > 25


def test_sample_duplicate_groups_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings")
    expected = brute_force(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert collect_sorted(embedding_duplicate_groups(spark, sample_dir)) == expected
