"""Predict the control (ownership) type of facilities that never report it, based on similar facilities."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.expressions import collection_literal
from smeltery.functions.text import is_blank, name_words
from smeltery.operators.learning import (
    ScoringResult,
    data_split,
    fitted,
    filter_split,
    labels_by_frequency,
    with_missing_indicator,
    with_features,
)
from smeltery.runtime.scratch import materialize
from smeltery.schemas import STAFFING
from smeltery.sources.inputs import read_input

logger = logging.getLogger(__name__)

# Minimum document frequency. Rarer terms are proper names that do not generalize to other facilities.
MIN_FACILITIES_PER_TERM = 5


def build_facility_profiles(filings: DataFrame) -> DataFrame:
    """Build one row per facility with its latest non-blank control type, name and county, and mean log hours.

    Facility numbers divisible by five are held out for testing.
    """

    def latest_non_blank(col_name: str) -> Column:
        sort_key = F.struct(
            F.isnull("year"), -F.col("year").cast("long"), F.col(col_name)
        )
        return F.min(F.when(~is_blank(col_name), sort_key))[col_name]

    def mean_log(col_name: str) -> Column:
        return F.avg(F.when(F.col(col_name) < float("inf"), F.log(col_name)))

    attribute_aliases = {
        "type_of_control": "known_control",
        "facility_name": "name",
        "county_name": "county",
    }
    # Selecting the latest string needs a sort aggregate, so first reduce each year's rows with a hash aggregate.
    yearly = filings.groupBy("facility_number", "year", *attribute_aliases).agg(
        mean_log("productive_hours").alias("size"),
        mean_log("productive_hours_per_adjusted_patient_day").alias("intensity"),
    )
    facilities = (
        yearly.dropna(subset=["facility_number"])
        .groupBy("facility_number")
        .agg(
            *(
                latest_non_blank(col_name).alias(alias)
                for col_name, alias in attribute_aliases.items()
            ),
            *(F.avg(col_name).alias(col_name) for col_name in ("size", "intensity")),
        )
    )
    split = data_split(F.isnotnull("known_control"), F.col("facility_number") % 5 == 0)
    return facilities.select("*", split)


def predict_control_types(filings: DataFrame) -> ScoringResult:
    """Fit a multinomial logistic regression on the training split and score all facilities.

    Reports the test ``accuracy`` alongside the majority-class ``baseline``.
    """
    facilities = materialize(build_facility_profiles(filings))
    actual = F.col("known_control")
    classes = labels_by_frequency(filter_split(facilities, "train"), actual)
    majority_class = F.lit(classes[0] if classes else None).cast("string")
    if len(classes) > 1:
        predictions = _classify(facilities, classes)
    else:
        predictions = facilities.withColumn("predicted_control", majority_class)
    metrics = filter_split(predictions, "test").agg(
        F.avg((actual == F.col("predicted_control")).cast("int")).alias("accuracy"),
        F.avg((actual == majority_class).cast("int")).alias("baseline"),
    )
    output_df = predictions.select(
        "facility_number", actual, "data_split", "predicted_control"
    )
    return ScoringResult(output_df, metrics.first().asDict())


def control_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each facility's control type from its name, county and hours."""
    result = predict_control_types(read_input(spark, data_dir, STAFFING))
    logger.info("owner model on held-out facilities: %s", result.quality)
    return result.rows


def _classify(facilities: DataFrame, classes: list[str]) -> DataFrame:
    class_array = collection_literal(classes, "array<string>")
    label = F.array_position(class_array, F.col("known_control")) - 1
    dataset = _with_features(facilities).withColumn("label", label)
    estimator = LogisticRegression(
        family="multinomial", regParam=0.02, maxIter=30, tol=1e-4
    )
    model = fitted(estimator, filter_split(dataset, "train"))
    predicted_class = class_array[F.col("prediction").cast("int")]
    return model.transform(dataset).withColumn("predicted_control", predicted_class)


def _with_features(facilities: DataFrame) -> DataFrame:
    """Add a ``features`` column built from the facility's hours, name tokens and county."""
    numeric_features = [
        *with_missing_indicator(F.col("size")),
        *with_missing_indicator(F.col("intensity")),
    ]
    name_tokens = name_words(F.coalesce(F.upper("name"), F.lit("")))
    terms = F.array_append(name_tokens, F.concat_ws(" ", F.lit("in county"), "county"))
    return with_features(facilities, numeric_features, terms, MIN_FACILITIES_PER_TERM)
