"""The quality classifier matches the Gaussian discriminant formula and is accurate on held-out documents."""

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from smeltery.llm.quality import fit_quality_model, text_statistics
from smeltery.llm.queries import corpus_quality_model, quality_scores
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.mark.parametrize("widening", [0, 70])
def test_scores_match_regularized_gaussian_posteriors(any_size, widening):
    spark, rng = any_size, random.Random(0)
    rows = [
        (doc_id, generate_text(doc_id, rng.randrange(20, 200))) for doc_id in range(120)
    ]
    labels = np.array([rng.random() < 0.6 for _ in rows]).astype(int)
    features = np.array([text_statistics(text.encode()) for _, text in rows])
    priors = (np.bincount(labels) + 1) / (len(labels) + 2)
    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    blended_covs = [
        0.7 * cov + 0.3 * (priors[0] * covariances[0] + priors[1] * covariances[1])
        for cov in covariances
    ]
    bad_cov, good_cov = (
        0.8 * cov + 0.2 * np.diag(np.maximum(features.var(axis=0), 1e-4))
        for cov in blended_covs
    )
    densities = []
    for label, covariance in enumerate(
        [bad_cov + widening / sum(labels == 0) * good_cov, good_cov]
    ):
        centered = features - features[labels == label].mean(axis=0)
        distances = (centered * np.linalg.solve(covariance, centered.T).T).sum(axis=1)
        densities.append(
            priors[label] * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )

    ignored_labels = [
        (None, 0),
        (500, 0),
        (501, 1),
        (501, 0),
        (502, None),
        (502, 7),
        (0, int(labels[0])),
    ]
    corpus = documents(spark, [*rows, (None, "!!!"), (501, "???"), (502, "###")])
    labels_df = make_labels_df(spark, [*enumerate(labels.tolist()), *ignored_labels])
    model = fit_quality_model(
        corpus, labels_df, pooling=0.3, shrinkage=0.2, widening=widening
    )
    scores = [
        score
        for _, score in collect_sorted(
            documents(spark, rows).select("doc_id", model.score("text"))
        )
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1003, 1)], 2 / 3), ([(1003, 0), (1009, 0)], 1 / 4)],
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    corpus = documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(corpus, make_labels_df(spark, labels))
    assert [
        row[0] for row in corpus.select(model.score("text")).collect()
    ] == pytest.approx([score] * len(EDGE_CASE_TEXTS))


def test_scores_edge_case_texts_with_one_example_per_class(spark):
    corpus = documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(corpus, make_labels_df(spark, [(1009, 1), (1010, 0)]))
    assert all(0 <= row[0] <= 1 for row in corpus.select(model.score("text")).collect())
    filtered_df = model.keep_good(corpus, 0.5)
    assert filtered_df.columns == corpus.columns
    assert {row.doc_id for row in filtered_df.collect()} & {1009, 1010} == {1009}


def test_empty_corpus_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        collect_sorted(
            fit_quality_model(empty_df, make_labels_df(spark, [(1, 1)])).keep_good(
                empty_df, 0.3
            )
        )
        == []
    )


def test_rejects_low_quality_pattern_unseen_in_training(spark, sample_dir):
    # The smallest sample has no labeled training example that consists of one repeated word.
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir)
        if row["doc_id"] in labels
    ]
    filtered_df = corpus_quality_model(spark, sample_dir).keep_good(
        documents(spark, [*rows, (-1, "again " * 300)]), 0.3
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id, label in labels.items() if label
    }


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copyfile(data_dir / "documents.parquet", tmp_path / "documents.parquet")
    predictions = [
        row
        for row in quality_scores(spark, str(tmp_path)).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert {row.doc_id for row in predictions} == held_out_ids
    assert np.mean([row.predicted == labels[row.doc_id] for row in predictions]) >= 0.97
