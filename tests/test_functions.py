"""Edge-case tests for row-level transformations, with manually computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from smeltery.functions import codes, dates, measures, text
from smeltery.plans.warehouse import silver
from smeltery.schemas import INT
from smeltery.sources.inputs import DEFAULT_AS_OF
from tests.awkward import INT_MAX, INT_MIN, make_df
from tests.sessions import create_isolated_session


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    settings = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": "Asia/Tehran",
    }
    return create_isolated_session(spark, settings)


def assert_maps(session, data_type: str, rule, expected: dict) -> None:
    df = make_df(session, f"value {data_type}", [(value,) for value in expected])
    assert dict(df.select("value", rule(F.col("value"))).collect()) == expected


def test_measure_repairs_use_original_values(session):
    expected = {
        (20, 2, 10): (20, 10),
        (None, 2, 10): (20, 10),
        (-20, 2, 10): (20, 10),
        (25, 2, 10): (20, 10),
        (25, 2, None): (25, 12),
        (20, 2, -10): (20, 10),
        (30, 2, -10): (20, 15),
        (None, 2, -10): (20, None),
        (20, 2, 0): (0, 10),
        (-7, 2, None): (None, -3),
        (20, 0, None): (20, None),
        (20, None, 10): (20, 10),
        (None, 2, None): (None, None),
        (1, INT_MAX, INT_MAX): (INT_MAX**2, INT_MAX),
        (INT_MIN, -1, INT_MIN): (INT_MIN, -INT_MIN),
    }
    raw_cols = [F.col(name) for name in "aqp"]
    rows = (
        make_df(session, "a int, q int, p int", expected)
        .select(
            *raw_cols,
            measures.repair_amount(*raw_cols),
            measures.repair_price(*raw_cols),
            measures.violates_measure_rule(*raw_cols),
        )
        .collect()
    )
    assert {row[:3]: row[3:5] for row in rows} == expected
    assert [row[:3] for row in rows if not row[5]] == [(20, 2, 10)]


def test_int_date_matches_python_date(session):
    def to_date_or_none(number: int) -> date | None:
        try:
            return date(number // 10_000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    numbers = [
        year * 10_000 + month_day
        for year in (1900, 2000, 2023, 9999)
        for month_day in range(1400)
    ]
    malformed_cases = dict.fromkeys(
        [0, -1, -20230101, 9990101, 100000101, INT_MIN, None]
    )
    assert_maps(
        session,
        "int",
        dates.int_date,
        {n: to_date_or_none(n) for n in numbers} | malformed_cases,
    )


def test_strict_int_date_raises_only_on_invalid_calendar_dates(session):
    def parse_strict(col):
        return dates.int_date(col, strict=True)

    assert_maps(
        session, "int", parse_strict, {20240229: date(2024, 2, 29), 0: None, None: None}
    )
    with pytest.raises(PySparkException, match="no such day: 20230229"):
        assert_maps(session, "int", parse_strict, {20230229: None})


def test_parses_manually_entered_dates(session):
    valid_cases = dict.fromkeys(
        ["2024-02-09", "2/9/2024", " 02/09/2024 "], date(2024, 2, 9)
    )
    invalid_inputs = [
        "2024-2-9",
        "2/30/2024",
        "13/1/2024",
        "2/9/24",
        "\t2/9/2024",
        "1/1/0000",
        "",
        None,
    ]
    assert_maps(
        session,
        "string",
        dates.typed_in_date,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_timestamps_ignore_session_time_zone(session):
    dst_gap_timestamp = datetime(2021, 3, 22, 0, 30)
    expected = {
        "2021-03-22 00:30:00": dst_gap_timestamp,
        "2021-03-22": datetime(2021, 3, 22),
        "2021-03-22 00:30": None,
        "2021-03-22 23:59:60": None,
    }
    assert_maps(session, "string", dates.iso_timestamp, expected)
    assert (
        silver.with_load_time(session.range(1), dst_gap_timestamp).first()[1]
        == dst_gap_timestamp
    )


def test_only_future_dates_become_null(session):
    unchanged_cases = {day: day for day in (date(2025, 1, 1), date(1910, 1, 1))}
    expected = unchanged_cases | {date(2025, 1, 2): None}
    assert_maps(
        session, "date", lambda col: dates.null_if_future(col, DEFAULT_AS_OF), expected
    )


def test_parse_integer_rejects_malformed_and_out_of_range_values(session):
    expected = {"+007": 7, str(INT_MIN): INT_MIN}
    expected |= dict.fromkeys(
        [str(INT_MAX + 1), " 1", "1\r", "1.0", "1e3", "٣", "-", "", None]
    )
    assert_maps(session, "string", lambda col: text.parse_integer(col, INT), expected)


@pytest.mark.parametrize(
    "rule, expected",
    [
        (
            lambda code: codes.decode(code, silver.CRM_GENDERS),
            {" f ": "Female", "Female": "n/a", "": "n/a", None: "n/a"},
        ),
        (
            lambda code: codes.decode(code, silver.ERP_GENDERS),
            {"F": "Female", " female ": "Female", "MALE": "Male", "M\r": "n/a"},
        ),
        (
            lambda code: codes.standardize(code, silver.COUNTRIES),
            {
                "de": "Germany",
                "USA ": "United States",
                " peru ": "peru",
                " ": "n/a",
                None: "n/a",
            },
        ),
        (
            lambda primary: codes.coalesce_known(primary, F.lit("Female")),
            {"Male": "Male", "n/a": "Female", None: "Female"},
        ),
        (
            silver.demographic_key,
            {
                "NASX1": "X1",
                "nasX1": "X1",
                "XNAS1": "XNAS1",
                "NASNAS1": "NAS1",
                None: None,
            },
        ),
        (silver.location_key, {"-A--1 ": "A1 ", None: None}),
        (silver.category_id, {"AB-CD-EF-12": "AB_CD", "AB": "AB"}),
        (silver.product_number, {"AB-CD-EF-12": "EF-12", "AB": ""}),
        (text.match_key, {" ab ": " AB", "ab\t": "AB\t"}),
        (
            text.has_outer_space,
            {" a": True, " ": True, "a ": False, "": False, None: False},
        ),
        (text.unpadded_length, {" ab  ": 3, None: None}),
        (text.spacing_normal_form, {" A  B - - C , D.\tE ": "A B--C,D.\tE"}),
        (text.name_words, {"A & B,C-": ["A", "B", "C"], " ": []}),
        (
            text.parse_reading,
            {" 13.40 ": 13.4, "<84": None, "9,5": None, "-3": None, "1.": None},
        ),
    ],
)
def test_text_rules(session, rule, expected):
    assert_maps(session, "string", rule, expected)
