"""Parse raw CSV lines into typed rows and report a reject reason for each invalid line.

Spark's CSV reader tolerates malformed quotes and loosely formatted numbers, and does not report
which line or field failed. Loads that quarantine or reject lines therefore read raw lines
(``schemas.LINES_SCHEMA``) and validate them with column expressions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from smeltery.functions.dates import parse_iso_date, iso_timestamp
from smeltery.functions.expressions import collection_literal, evaluate_once
from smeltery.functions.text import parse_integer
from smeltery.schemas import DATE, INT, LONG, TEXT, TIMESTAMP

# Matches a fully quoted or quote-free field and its trailing comma, anchored to the previous match.
_QUOTED_FIELD = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

_REJECT_REASONS = {
    INT: "bad_integer",
    LONG: "bad_integer",
    DATE: "bad_date",
    TIMESTAMP: "bad_date",
    TEXT: "too_long",
}


@dataclass(frozen=True)
class CsvLayout:
    """CSV format options for a table. Fields map to ``schema`` by position and are not trimmed.

    If ``header`` is set, the first line is skipped without validation. Double quotes are literal
    unless ``quoted`` is set. An empty field is null, but a quoted empty field is an empty string.
    """

    schema: StructType
    header: bool = True
    quoted: bool = False
    skip_empty_lines: bool = False
    max_text_length: int | None = None


def filter_lines_for_table(lines_df: DataFrame, table: str) -> DataFrame:
    """Return the lines whose target table is ``table``."""
    return lines_df.filter(F.col("target_table") == table)


def is_data_line(layout: CsvLayout) -> Column:
    """Return a predicate that excludes the header and, if the layout skips them, empty lines."""
    is_after_header = F.col("line_no") > int(layout.header)
    return (
        is_after_header & ~F.col("line_text").isin("", "\r")
        if layout.skip_empty_lines
        else is_after_header
    )


def is_rejected() -> Column:
    """Return a predicate that is true for parsed lines that failed validation."""
    return F.isnotnull("reason")


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse data lines, adding typed columns and a ``reason`` column that is null for valid lines.

    The reason is ``bad_quotes``, ``field_count``, or the error of the first invalid field
    (``bad_integer``, ``bad_date`` or ``too_long``), in which case ``column_name`` identifies the field.
    """
    return parse_fields(lines_df.filter(is_data_line(layout)), layout)


def parse_fields(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse lines like ``parse_lines``, without filtering out headers or empty lines."""
    fields = F.col("_fields")
    parsed_columns = []
    error_conditions = {("bad_quotes", None): fields.isNull()}
    error_conditions["field_count", None] = F.size(fields) != len(layout.schema)
    for index, column in enumerate(layout.schema):
        value = text = (
            F.get(fields, index)
            if layout.quoted
            else _null_if_empty(F.get(fields, index))
        )
        if column.dataType != TEXT or layout.max_text_length is not None:
            value = _strict_cast(text, column.dataType, layout)
            error_conditions[_REJECT_REASONS[column.dataType], column.name] = (
                text.isNotNull() & F.isnull(column.name)
            )
        parsed_columns.append(value.alias(column.name))
    return (
        _with_fields(lines_df, layout)
        .select("*", *parsed_columns)
        .withColumn("_fault", evaluate_once(_first_error(error_conditions)))
        .select("*", "_fault.*")
        .drop("_fields", "_fault")
    )


def _with_fields(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Split each line into a ``_fields`` string array, which is null if the quoting is malformed."""
    line = F.col("line_text")
    text = F.when(
        line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)
    ).otherwise(line)
    if not layout.quoted:
        return lines_df.withColumn("_fields", evaluate_once(F.split(text, ",")))
    tokens = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_QUOTED_FIELD), 1)
    is_full_match = F.array_join("_fields", ",") == text
    return lines_df.withColumn("_fields", evaluate_once(tokens)).withColumn(
        "_fields",
        evaluate_once(F.when(is_full_match, F.transform("_fields", _unquote))),
    )


def _null_if_empty(token: Column) -> Column:
    return F.when(token != "", token)


def _unquote(token: Column) -> Column:
    unquoted = F.replace(
        F.substr(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(token.startswith('"'), unquoted).otherwise(_null_if_empty(token))


def _strict_cast(text: Column, data_type: DataType, layout: CsvLayout) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is not in the exact format or is too long."""
    if data_type == TEXT:
        return F.when(F.length(text) <= layout.max_text_length, text)
    if data_type == DATE:
        return parse_iso_date(text)
    if data_type == TIMESTAMP:
        return iso_timestamp(text)
    if data_type in (INT, LONG):
        return parse_integer(text, data_type)
    raise ValueError(f"CSV fields of type {data_type.simpleString()} are not supported")


def _first_error(error_conditions: Mapping[tuple[str, str | None], Column]) -> Column:
    """Return a struct with the reason and column name of the first true condition."""
    errors = [
        {"reason": reason, "column_name": name} for reason, name in error_conditions
    ]
    first_index = F.coalesce(
        *(
            F.when(condition, index)
            for index, condition in enumerate(error_conditions.values())
        )
    )
    return collection_literal(
        errors, "array<struct<reason: string, column_name: string>>"
    )[first_index]
