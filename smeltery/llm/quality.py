"""Classify document quality with regularised quadratic discriminant analysis (QDA) on text statistics.

Each class is a Gaussian with its own covariance, which suits this task: good documents cluster
tightly, while bad ones vary widely. Spark aggregates the moments of all labelled documents, so
only two small matrices are collected to the driver.
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.batches import (
    Batches,
    map_batches,
    apply_batch_udf,
    apply_text_udf,
    encode_utf8,
)
from smeltery.runtime.scratch import materialize
from smeltery.runtime.sizing import check_broadcast

_SENTENCE_MARKS = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _SENTENCE_MARKS,
    "symbols": "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS))),
    "line_breaks": "\n",
}
_CLASS_MEMBERS = np.array(
    [
        [chr(byte) in members for byte in range(256)]
        for members in _BYTE_CLASSES.values()
    ]
)

STATISTICS = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_lines",
)

# Smooth ratios with a pseudocount of typical words, so very short texts do not produce extreme values.
_PRIOR_WORDS, _BYTES_PER_WORD = 10, 6


@dataclass(frozen=True)
class _Gaussian:
    """A class-conditional Gaussian. ``whitener`` is the inverse of the Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_distances = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.whitener)).sum()
            - squared_distances / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted QDA classifier whose only input is the document text."""

    bad: _Gaussian
    good: _Gaussian

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` is good. Never null, since null text is treated as empty."""

        def score_texts(texts: pa.Array) -> np.ndarray:
            features = np.reshape(
                [text_statistics(value.as_py()) for value in texts],
                (-1, len(STATISTICS)),
            )
            log_odds = self.good.log_density(features) - self.bad.log_density(features)
            return np.exp(-np.logaddexp(0, -log_odds))

        return apply_batch_udf(score_texts, "double", encode_utf8(text))

    def keep_good(
        self, documents: DataFrame, threshold: float, *, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged. Does not shuffle."""
        return documents.filter(self.score(text) >= threshold)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
    widening: float = len(STATISTICS),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the model on the documents labelled 1 (good) or 0 (bad) in ``labels``, joined on ``key``.

    Each class covariance is blended with the pooled within-class covariance by ``pooling``, then shrunk
    towards the diagonal of the overall variances by ``shrinkage``, so it is always invertible.
    A small sample cannot cover every kind of bad text, so the good covariance times ``widening / n_bad`` is
    added to the bad one. If ``n_bad < widening``, a text far from all examples is always classified as bad.

    Null ids, other label values and ids with conflicting labels are ignored. Labels are deduplicated, but
    documents are not. If either class has no examples, every text scores the smoothed fraction of good
    examples, which is 0.5 when there are no examples at all.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1 and widening >= 0):
        raise ValueError(
            "pooling must lie in [0, 1] and shrinkage in (0, 1], and widening must not be negative"
        )
    valid_labels = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .dropna()
    )
    valid_labels, is_broadcast = check_broadcast(materialize(valid_labels))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    features = apply_text_udf(text_statistics, "array<double>", "text").alias("point")
    # Broadcast the labels if they are small enough. Otherwise compute features first to avoid shuffling text.
    if is_broadcast:
        examples = texts.join(valid_labels, "key").select("label", features)
    else:
        examples = texts.select("key", features).join(valid_labels, "key")
    return _fit_from_moments(_class_moments(examples), pooling, shrinkage, widening)


def text_statistics(text: bytes) -> list[float]:
    """Compute the ``STATISTICS`` of a text, taking logs of sizes and square roots of ratios to stabilise variance."""
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    word_counts = Counter(words)
    n_words = len(words) + _PRIOR_WORDS
    n_bytes = len(text) + _PRIOR_WORDS * _BYTES_PER_WORD
    ratios = [
        *(
            _CLASS_MEMBERS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        (
            sum(count for word, count in word_counts.items() if len(word) <= 3)
            + _PRIOR_WORDS / 3
        )
        / n_words,
        (len(word_counts) + _PRIOR_WORDS) / n_words,
        max(word_counts.values(), default=1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
    ]
    return [math.log(n_words), math.log(n_bytes / n_words), *map(math.sqrt, ratios)]


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of ``(1, *point)`` with itself over the examples of each label."""
    dim = len(STATISTICS) + 1

    def compute_partial_sums(batches: Batches) -> Batches:
        moments = np.zeros((2, dim, dim))
        for batch in batches:
            features = np.insert(
                batch["point"].flatten().to_numpy().reshape(-1, dim - 1), 0, 1, axis=1
            )
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                moments[label] += class_features.T @ class_features
        yield pa.record_batch(
            {"entry": np.arange(moments.size), "value": moments.ravel()}
        )

    sums = (
        map_batches(examples, compute_partial_sums, "entry long, value double")
        .groupBy("entry")
        .sum("value")
    )
    moments = np.zeros((2, dim, dim))
    for flat_index, value in sums.collect():
        moments.flat[flat_index] = value
    return moments


def _fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float, widening: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    overall = moments.sum(axis=0)
    priors = (counts + 1) / (counts.sum() + 2)
    means, covariances = zip(
        *map(_mean_and_covariance, moments if counts.all() else [overall, overall])
    )
    pooled_cov = np.average(covariances, axis=0, weights=priors)
    variances = np.diag(np.maximum(np.diag(_mean_and_covariance(overall)[1]), 1e-4))
    blended_covs = (1 - pooling) * np.array(covariances) + pooling * pooled_cov
    bad_cov, good_cov = (1 - shrinkage) * blended_covs + shrinkage * variances
    if counts.all():
        bad_cov = bad_cov + widening / counts[0] * good_cov
    whiteners = np.linalg.inv(np.linalg.cholesky([bad_cov, good_cov]))
    return QualityModel(*map(_Gaussian, means, whiteners, np.log(priors)))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
