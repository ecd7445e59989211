"""Estimate each patient's risk of readmission."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.learning import (
    ScoringResult,
    area_under_roc,
    data_split,
    fitted,
    filter_split,
    with_missing_indicator,
    with_features,
)
from smeltery.plans.patients.cohorts import YES, parse_yes_no, join_services
from smeltery.runtime.scratch import materialize
from smeltery.schemas import CONDITIONS, PATIENTS, VALID_AGE_RANGE, SERVICES
from smeltery.sources.inputs import read_input

logger = logging.getLogger(__name__)


def predict_readmissions(patients: DataFrame, services: DataFrame) -> ScoringResult:
    """Fit a logistic regression on the training split and score every patient with a services row.

    Patients whose ID ends in 0 or 1 form the test split, on which ``area_under_roc`` is reported.
    """
    label = parse_yes_no("readmis")
    split = data_split(
        label.isNotNull(), F.right("patient_id", F.lit(1)).isin("0", "1")
    )
    examples = materialize(
        join_services(patients.distinct(), services).select(
            "*", split, label.cast("double").alias("label")
        )
    )
    base_rate = filter_split(examples, "train").agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        scored = examples.withColumn("risk", F.lit(base_rate).cast("double"))
    else:
        scored = _score(examples)
    metrics = {
        "area_under_roc": area_under_roc(filter_split(scored, "test"), "risk", "label")
    }
    return ScoringResult(
        scored.select(*patients.columns, "data_split", "risk"), metrics
    )


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patient's risk of readmission from age, main service and conditions."""
    patients, services = (
        read_input(spark, data_dir, name) for name in (PATIENTS, SERVICES)
    )
    result = predict_readmissions(patients, services)
    logger.info("readmission model on held-out patients: %s", result.quality)
    return result.rows


def _score(examples: DataFrame) -> DataFrame:
    examples = _with_features(examples)
    # Many patients share the same features, so train on distinct rows weighted by count to speed up fitting.
    weighted_train = materialize(
        filter_split(examples, "train").groupBy("features", "label").count()
    )
    model = fitted(
        LogisticRegression(weightCol="count", regParam=0.001, maxIter=30, tol=1e-5),
        weighted_train,
    )
    return model.transform(examples).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def _with_features(examples: DataFrame) -> DataFrame:
    def normalize(column_name: str) -> Column:
        return F.upper(F.trim(column_name))

    age = F.when(F.col("age").between(*VALID_AGE_RANGE), F.col("age"))
    condition_flags = [normalize(condition) == YES.upper() for condition in CONDITIONS]
    return with_features(
        examples,
        [*with_missing_indicator(age), *condition_flags],
        F.array(normalize("services")),
    )
