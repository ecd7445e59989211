"""Test that the models beat their baselines on holdout data without data leakage."""

import math

import pytest
from pyspark.sql import functions as F

from smeltery.functions.dates import typed_in_date
from smeltery.plans.admissions.stay_length import (
    HOLDOUT_START_DATE,
    predict_length_of_stay,
)
from smeltery.plans.patients.risk import predict_readmissions
from smeltery.plans.staffing.ownership import predict_control_types
from smeltery.plans.warehouse.silver import raw_input_reader
from smeltery.schemas import (
    ADMISSIONS,
    HEALTHCARE_SCHEMAS,
    PATIENTS,
    SERVICES,
    STAFFING,
    STAY_KEY,
)
from smeltery.sources.tables import create_working_copy
from tests import awkward
from tests.comparison import collect_sorted


@pytest.fixture(scope="module", autouse=True)
def after_a_load(spark):
    """Write a table first: models must also work in a session where a write has collected row counts."""
    create_working_copy(spark.range(1))


@pytest.fixture
def large(spark, data_root):
    return raw_input_reader(spark, str(data_root / "sf0.1"))


@pytest.fixture
def small(spark, sample_dir):
    return raw_input_reader(spark, sample_dir)


@pytest.fixture
def odd(spark, awkward_dir):
    return raw_input_reader(spark, awkward_dir)


def collect_predictions(result, *keys: str) -> dict:
    return {
        row[:-1]: row[-1]
        for row in result.rows.select(*keys, result.rows.columns[-1]).collect()
    }


def test_control_type_model_beats_majority_class_baseline(large):
    metrics = predict_control_types(large(STAFFING)).quality
    assert metrics["accuracy"] >= metrics["baseline"] + 0.2


def test_readmission_model_meets_auc_threshold(large):
    assert (
        predict_readmissions(large(PATIENTS), large(SERVICES)).quality["area_under_roc"]
        >= 0.72
    )


def test_length_of_stay_model_beats_median_baseline(large):
    metrics = predict_length_of_stay(large(ADMISSIONS)).quality
    assert metrics["mean_absolute_error"] <= 0.7 * metrics["baseline"]


def test_control_type_model_ignores_holdout_labels(small):
    altered_label = F.when(F.col("facility_number") % 5 == 0, "Other").otherwise(
        F.col("type_of_control")
    )
    original_predictions, altered_predictions = (
        collect_predictions(predict_control_types(filings_df), "facility_number")
        for filings_df in (
            small(STAFFING),
            small(STAFFING).withColumn("type_of_control", altered_label),
        )
    )
    assert original_predictions == altered_predictions


def test_readmission_model_ignores_holdout_labels(small):
    altered_label = F.when(F.col("patient_id").rlike("[01]$"), "Yes").otherwise(
        F.col("readmis")
    )
    original_predictions, altered_predictions = (
        collect_predictions(
            predict_readmissions(patients_df, small(SERVICES)), "patient_id", "age"
        )
        for patients_df in (
            small(PATIENTS),
            small(PATIENTS).withColumn("readmis", altered_label),
        )
    )
    assert original_predictions == pytest.approx(altered_predictions)


def test_length_of_stay_model_ignores_holdout_labels_and_outcome_columns(small):
    altered_label = F.when(typed_in_date("doa") >= HOLDOUT_START_DATE, 500).otherwise(
        F.col("duration_of_stay")
    )
    altered_df = small(ADMISSIONS).withColumns(
        {
            "duration_of_stay": altered_label,
            "outcome": F.lit("?"),
            "duration_of_intensive_unit_stay": F.lit(9),
        }
    )
    original_predictions, altered_predictions = (
        collect_predictions(predict_length_of_stay(df), *STAY_KEY)
        for df in (small(ADMISSIONS), altered_df)
    )
    assert original_predictions == pytest.approx(altered_predictions)


def test_predicts_training_class_for_every_edge_case_facility(odd):
    rows = predict_control_types(odd(STAFFING)).rows.collect()
    filings = [row for row in awkward.TABLES[STAFFING] if row[1] is not None]
    labelled_filings = [row for row in filings if (row[6] or "").strip(" ")]
    by_ascending_priority = sorted(
        labelled_filings,
        key=lambda row: (row[0] is None, -(row[0] or 0), row[6]),
        reverse=True,
    )
    expected_labels = {row[1]: None for row in filings} | {
        row[1]: row[6] for row in by_ascending_priority
    }
    assert {row.facility_number: row.known_control for row in rows} == expected_labels
    training_labels = {row.known_control for row in rows if row.data_split == "train"}
    assert {row.predicted_control for row in rows} <= training_labels


def test_predicts_probability_for_every_edge_case_patient_with_services(odd):
    rows = collect_sorted(predict_readmissions(odd(PATIENTS), odd(SERVICES)).rows)
    ids_with_services = {row[0] for row in awkward.TABLES[SERVICES]}
    assert {row[:3] for row in rows} == {
        row for row in awkward.TABLES[PATIENTS] if row[0] in ids_with_services
    }
    for patient_id, _, label, split, risk in rows:
        expected_split = "test" if patient_id[-1] in "01" else "train"
        assert split == (expected_split if label in ("Yes", "No") else "unlabelled")
        assert 0 <= risk <= 1


def test_predicts_valid_length_for_every_edge_case_stay(odd):
    predictions = collect_predictions(
        predict_length_of_stay(odd(ADMISSIONS)), *STAY_KEY
    )
    assert set(predictions) == {row[1:4] for row in awkward.TABLES[ADMISSIONS]}
    assert all(math.isfinite(days) and days >= 1 for days in predictions.values())


def test_constant_label_yields_constant_predictions(odd):
    filings_df = odd(STAFFING).withColumn("type_of_control", F.lit("Public"))
    patients_df = odd(PATIENTS).withColumn("readmis", F.lit("No"))
    admissions_df = odd(ADMISSIONS).withColumn("duration_of_stay", F.lit(1))
    assert collect_predictions(predict_control_types(filings_df)) == {(): "Public"}
    assert collect_predictions(predict_readmissions(patients_df, odd(SERVICES))) == {
        (): 0.0
    }
    assert collect_predictions(predict_length_of_stay(admissions_df)) == {(): 1.0}


def test_predictions_are_null_without_training_data(odd):
    for result in (
        predict_control_types(odd(STAFFING).filter("facility_number = 5")),
        predict_readmissions(odd(PATIENTS).filter("patient_id = 'P10'"), odd(SERVICES)),
        predict_length_of_stay(odd(ADMISSIONS).filter("doa = '2024-03-01'")),
    ):
        assert {row[-1] for row in result.rows.collect()} == {None}


def make_synthetic_df(spark, table: str, num_rows: int, **column_exprs: str):
    """Generate ``num_rows`` rows of ``table`` from SQL expressions over the row ``id``; other columns are null."""
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    return df.to(HEALTHCARE_SCHEMAS[table])


def test_control_type_model_supports_many_classes(spark):
    filings_df = make_synthetic_df(
        spark,
        STAFFING,
        610,
        facility_number="id",
        facility_name="'W' || id % 61",
        type_of_control="'K' || id % 61",
    )
    result = predict_control_types(filings_df)
    assert result.quality["accuracy"] == 1
    assert result.rows.select("predicted_control").distinct().count() == 61


def test_control_type_model_uses_rare_tokens_in_large_vocabulary(spark):
    # The 2,100 noise tokens appear in 20 facility names each; the predictive tokens appear in only 10.
    noise_expr = (
        "array_join(transform(sequence(1, 21), n -> 'F' || id div 20 || 'X' || n), ' ')"
    )
    name_expr = f"{noise_expr} || ' R' || id div 10"
    filings_df = make_synthetic_df(
        spark,
        STAFFING,
        2000,
        facility_number="id",
        facility_name=name_expr,
        type_of_control="id div 10 % 2",
    )
    assert predict_control_types(filings_df).quality["accuracy"] >= 0.95


def test_readmission_model_uses_rare_services_at_high_cardinality(spark):
    service_expr = "if(id < 2500, id div 100, id div 20)"
    label_expr = "if(if(id < 2500, id, id div 20) % 2 = 0, 'Yes', 'No')"
    patients_df = make_synthetic_df(
        spark, PATIENTS, 7500, patient_id="string(id)", readmis=label_expr
    )
    services_df = make_synthetic_df(
        spark,
        SERVICES,
        7500,
        patient_id="string(id)",
        services=f"'S' || {service_expr}",
    )
    assert (
        predict_readmissions(patients_df, services_df).quality["area_under_roc"] >= 0.9
    )


def test_length_of_stay_model_uses_rare_admission_types_despite_noisy_genders(spark):
    admissions_df = make_synthetic_df(
        spark,
        ADMISSIONS,
        2000,
        mrd_no="string(id)",
        doa="if(id < 1500, '2023-01-01', '2024-06-01')",
        gender="'G' || id % 41",
        type_of_admission="'T' || id % 100",
        duration_of_stay="int(1 + id % 100)",
    )
    metrics = predict_length_of_stay(admissions_df).quality
    assert metrics["mean_absolute_error"] <= 0.1 * metrics["baseline"]
