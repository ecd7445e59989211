"""Strict date parsing. Invalid dates become null regardless of ANSI mode or session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.text import full_match

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_MONTH_FIRST_DATE = "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def int_date_error(number: Column) -> Column:
    """Return the error code for an invalid ``yyyyMMdd`` integer, or null if it is valid or null."""
    return (
        F.when(number <= 0, "not_positive")
        .when(~_has_eight_digits(number), "wrong_length")
        .when(number.isNotNull() & int_date(number).isNull(), "no_such_day")
    )


def int_date(number: Column, strict: bool = False) -> Column:
    """Convert a ``yyyyMMdd`` integer to a date without casting to string.

    With ``strict``, an eight-digit value that is not a valid date fails the job instead of returning null.
    """
    year = (number / 10_000).cast("int")
    month = (number % 10_000 / 100).cast("int")
    day = number % 100
    date = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    # Day 0 or a day past month end rolls into another month, so the day of month no longer matches.
    valid_date = F.when(month.between(1, 12), F.when(F.dayofmonth(date) == day, date))
    if strict:
        valid_date = F.coalesce(
            valid_date, F.raise_error(F.format_string("no such day: %d", number))
        )
    return F.when(_has_eight_digits(number), valid_date)


def parse_iso_date(text: Column) -> Column:
    """Parse a date formatted exactly as ``yyyy-MM-dd``."""
    return F.when(full_match(text, _ISO_DATE), text.try_cast("date"))


def iso_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``."""
    is_valid_format = full_match(text, f"{_ISO_DATE}(?: {_TIME_OF_DAY})?")
    return F.when(is_valid_format, text.try_cast("timestamp_ntz"))


def typed_in_date(text: Column | str) -> Column:
    """Parse a manually entered ``yyyy-MM-dd`` or ``M/d/yyyy`` date, ignoring surrounding spaces."""
    trimmed = F.trim(text)
    year_first = F.concat_ws(
        "-",
        F.substring_index(trimmed, "/", -1),
        F.replace(F.substring_index(trimmed, "/", 2), F.lit("/"), F.lit("-")),
    )
    is_month_first = full_match(trimmed, _MONTH_FIRST_DATE)
    return F.when(is_month_first, year_first.try_cast("date")).otherwise(
        parse_iso_date(trimmed)
    )


def null_if_future(date: Column, as_of: datetime) -> Column:
    """Return ``date`` if it is on or before the ``as_of`` date, otherwise null."""
    return F.when(date <= F.lit(as_of.date()), date)


def month_start(date: Column | str) -> Column:
    """Truncate ``date`` to the first day of the month."""
    return F.trunc(date, "month")


def _has_eight_digits(number: Column) -> Column:
    return number.between(10_000_000, 99_999_999)
