"""Clean admissions into a typed table for analysis, with an audit trail of removed rows and values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.dates import typed_in_date
from smeltery.functions.text import is_blank, parse_reading
from smeltery.operators.dedup import label_duplicates
from smeltery.operators.outliers import Z_SCORE_THRESHOLD, with_z_score
from smeltery.runtime.paths import SharedPath
from smeltery.runtime.scratch import materialize, create_scratch_folder
from smeltery.schemas import (
    ADMISSION_FLAGS,
    ADMISSIONS,
    LAB_COLUMNS,
    VALID_AGE_RANGE,
    STAY_KEY,
)
from smeltery.sources.inputs import read_input
from smeltery.sources.releases import Release, TableGroup

CLEAN = "admissions"
DUPLICATES = "removed_duplicates"
DISCARDS = "discarded_values"

# Parsed dates are added alongside their source columns; all other columns are parsed in place.
_DATE_SOURCES = {"admitted": "doa", "discharged": "dod"}


def clean_admissions(raw: DataFrame, location: str | SharedPath) -> Release:
    """Atomically publish three tables at ``location``, replacing any previous versions.

    ``admissions`` holds the first record of each stay with typed values, ``removed_duplicates`` the raw
    duplicate records, and ``discarded_values`` every non-blank raw value that failed parsing or validation.
    """
    labelled = materialize(label_duplicates(raw, STAY_KEY, "sno"))
    is_first = F.col("duplicate_status") == "Unique"
    typed = _with_typed_values(labelled.filter(is_first).drop("duplicate_status"))
    quality_cols = {
        "discarded_values": F.size("discards"),
        "stay_outlier": (F.abs("z_score") > Z_SCORE_THRESHOLD).eqNullSafe(True),
    }
    tables = {
        CLEAN: with_z_score(typed, "duration_of_stay")
        .withColumns(quality_cols)
        .drop("discards", "z_score"),
        DUPLICATES: labelled.filter(~is_first).drop("duplicate_status"),
        DISCARDS: typed.select("sno", *STAY_KEY, F.inline("discards")),
    }
    return TableGroup(
        raw.sparkSession, location, {name: df.schema for name, df in tables.items()}
    ).replace(tables)


def admissions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated admissions with strings parsed, invalid values nulled and outliers flagged."""
    return clean_admissions(
        read_input(spark, data_dir, ADMISSIONS),
        create_scratch_folder(spark, "admissions"),
    ).read(CLEAN)


def _with_typed_values(admissions: DataFrame) -> DataFrame:
    """Parse each value once and collect the non-blank raw values that became null in ``discards``."""
    gender = F.upper(F.trim("gender"))
    age = F.col("age")
    parsed_cols = {
        **{lab: parse_reading(lab) for lab in LAB_COLUMNS},
        **{
            flag: F.when(F.trim(flag).isin("0", "1"), F.trim(flag) == "1")
            for flag in ADMISSION_FLAGS
        },
        **{name: typed_in_date(source) for name, source in _DATE_SOURCES.items()},
        "gender": F.when(gender.isin("F", "M"), gender),
        "age": F.when(age.between(*VALID_AGE_RANGE), age),
    }

    def build_discard(name: str) -> Column:
        source = _DATE_SOURCES.get(name, name)
        raw_value = F.col("_raw")[source].cast("string")
        record = F.struct(
            F.lit(source).alias("column_name"), raw_value.alias("raw_value")
        )
        return F.when(F.isnull(name) & ~is_blank(raw_value), record)

    typed = admissions.withColumn("_raw", F.struct("*")).withColumns(parsed_cols)
    return materialize(
        typed.withColumn(
            "discards", F.array_compact(F.array(*map(build_discard, parsed_cols)))
        ).drop("_raw")
    )
