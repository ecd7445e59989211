"""Shared utilities for the models that impute missing values."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.runtime.scratch import create_scratch_folder


class ScoringResult(NamedTuple):
    """All rows with their predictions, and test set metrics (``None`` if the test set is empty)."""

    rows: DataFrame
    quality: Mapping[str, float | None]


def data_split(is_labelled: Column, is_test: Column) -> Column:
    """Build the ``data_split`` column: ``train`` or ``test`` for labelled rows, otherwise ``unlabelled``."""
    split = F.when(is_test, "test").otherwise("train")
    return F.when(is_labelled, split).otherwise("unlabelled").alias("data_split")


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows whose ``data_split`` is ``split``."""
    return df.filter(F.col("data_split") == split)


def labels_by_frequency(df: DataFrame, label: Column) -> list:
    """Return distinct non-null labels by descending frequency, breaking ties by value for determinism."""
    counts = df.select(label.alias("label")).dropna().groupBy("label").count().collect()
    return [
        row.label for row in sorted(counts, key=lambda row: (-row["count"], row.label))
    ]


def with_missing_indicator(value: Column) -> list[Column]:
    """Return a numeric feature and its null indicator, so that missing values are distinguishable from zero."""
    return [value, value.isNull()]


def with_features(
    df: DataFrame,
    numeric_cols: Sequence[Column],
    terms: Column,
    min_rows: int = 1,
    buckets: int = 2**18,
) -> DataFrame:
    """Add the ``features`` vector: ``numeric_cols`` (nulls as 0) and a multi-hot encoding of the ``terms`` array.

    Each term is hashed to one of ``buckets``, which bounds the model size without truncating the vocabulary.
    Only buckets that occur in at least ``min_rows`` training rows become features, which keeps small models small.
    """
    numeric = array_to_vector(
        F.array(
            *(F.coalesce(column.cast("double"), F.lit(0.0)) for column in numeric_cols)
        )
    )
    hashed = F.array_distinct(
        F.transform(
            terms, lambda term: F.pmod(F.xxhash64(term), F.lit(buckets)).cast("string")
        )
    )
    bucket_counts = (
        filter_split(df, "train")
        .select(F.explode(hashed).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    vocabulary = sorted(
        row.bucket for row in bucket_counts.filter(F.col("count") >= min_rows).collect()
    )
    if not vocabulary:
        return df.withColumn("features", numeric)
    vectorized = CountVectorizerModel.from_vocabulary(
        vocabulary, "_hashed", "_terms"
    ).transform(df.withColumns({"_numbers": numeric, "_hashed": hashed}))
    return VectorAssembler(
        inputCols=["_numbers", "_terms"], outputCol="features"
    ).transform(vectorized)


def fitted(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit ``estimator`` on ``train_df`` and return the model without its training summary.

    The summary references the session, which is no longer serializable once a data load has counted
    rows with an ``Observation``. Saving and reloading the model drops the summary.
    """
    model = estimator.fit(train_df)
    path = str(create_scratch_folder(train_df.sparkSession, "model") / "fitted")
    model.write().session(train_df.sparkSession).save(path)
    return type(model).read().session(train_df.sparkSession).load(path)


def area_under_roc(df: DataFrame, probability: str, label: str) -> float | None:
    """Return the ROC AUC for 0/1 labels, or ``None`` unless both classes have scored rows.

    Probabilities equal after rounding to four decimals count as ties, which bounds the number of thresholds.
    """
    score_counts = (
        df.dropna(subset=[probability, label])
        .groupBy(F.round(probability, 4))
        .agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0))
        .collect()
    )
    u_statistic = positives = negatives = 0
    for _, tied_positives, tied_negatives in sorted(score_counts):
        u_statistic += tied_positives * (negatives + tied_negatives / 2)
        positives += tied_positives
        negatives += tied_negatives
    return u_statistic / (positives * negatives) if positives and negatives else None
