"""Predict length of stay from the admission record, including for stays with no recorded length."""

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.dates import typed_in_date
from smeltery.functions.text import parse_reading
from smeltery.operators.dedup import label_duplicates
from smeltery.operators.learning import (
    ScoringResult,
    data_split,
    fitted,
    filter_split,
    with_missing_indicator,
    with_features,
)
from smeltery.runtime.scratch import materialize
from smeltery.schemas import (
    ADMISSION_FLAGS,
    ADMISSIONS,
    LAB_COLUMNS,
    VALID_AGE_RANGE,
    STAY_KEY,
)
from smeltery.sources.inputs import read_input

logger = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2024, 1, 1)
CATEGORIES = ("gender", "rural", "type_of_admission")


def predict_length_of_stay(
    admissions: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> ScoringResult:
    """Train on stays admitted before ``holdout_start`` and score the first record of every stay.

    Conditions have a multiplicative effect on length of stay, so the label is log-transformed. This
    also targets the median and keeps very long stays from dominating the fit. Reports the test
    ``mean_absolute_error`` and the ``baseline`` error of always predicting the training median.
    """
    stay_length = F.col("duration_of_stay")
    admitted = typed_in_date("doa")
    split = data_split(
        (stay_length >= 1) & admitted.isNotNull(), admitted >= holdout_start
    )
    age = F.when(F.col("age").between(*VALID_AGE_RANGE), F.col("age")).alias("age")
    labs = [parse_reading(lab).alias(lab) for lab in LAB_COLUMNS]
    flags = [(F.trim(flag) == "1").alias(flag) for flag in ADMISSION_FLAGS]
    stays = materialize(
        label_duplicates(admissions, STAY_KEY, "sno")
        .filter(F.col("duplicate_status") == "Unique")
        .select(*STAY_KEY, stay_length, split, *CATEGORIES, age, *labs, *flags)
    )
    train = filter_split(stays, "train")
    median_stay, max_stay = train.agg(
        F.percentile_approx(stay_length, 0.5), F.max(stay_length)
    ).first()
    if median_stay is None:
        scored = stays.withColumn("predicted_stay", F.lit(None).cast("double"))
    else:
        examples = _with_features(stays).withColumn("label", F.log(stay_length))
        model = fitted(
            LinearRegression(regParam=0.001), filter_split(examples, "train")
        )
        predicted_days = F.greatest(
            F.least(F.exp("prediction"), F.lit(float(max_stay))), F.lit(1.0)
        )
        scored = model.transform(examples).withColumn("predicted_stay", predicted_days)
    predictions = materialize(
        scored.select(*STAY_KEY, stay_length, "data_split", "predicted_stay")
    )
    metrics = filter_split(predictions, "test").agg(
        F.avg(F.abs(stay_length - F.col("predicted_stay"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(stay_length - F.lit(median_stay))).alias("baseline"),
    )
    return ScoringResult(predictions, metrics.first().asDict())


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict length of stay from age, type of admission, history, diagnoses and lab values."""
    result = predict_length_of_stay(read_input(spark, data_dir, ADMISSIONS))
    logger.info("stay model on held-out admissions: %s", result.quality)
    return result.rows


def _with_features(stays: DataFrame) -> DataFrame:
    """Add the feature vector, excluding discharge date, outcome and duration to avoid target leakage."""
    numeric_features = [
        feature
        for value in (F.col("age"), *map(F.log1p, LAB_COLUMNS))
        for feature in with_missing_indicator(value)
    ]
    categorical_features = F.array(
        *(F.concat_ws("=", F.lit(name), name) for name in CATEGORIES)
    )
    return with_features(
        stays, [*numeric_features, *map(F.col, ADMISSION_FLAGS)], categorical_features
    )
