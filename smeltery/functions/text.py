"""String helpers for keys, names and numbers. "Space" always means U+0020, not other whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Word delimiters in names, written for use inside a regex character class.
NAME_PUNCTUATION = r"\-/,.&"


def match_key(key: Column | str) -> Column:
    """Normalize a string key so that comparisons ignore case and trailing spaces."""
    return F.upper(F.rtrim(key))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column | str) -> Column:
    """Return true if ``text`` is null, empty or only spaces; never null."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def has_outer_space(text: Column | str) -> Column:
    """Return true if ``text`` has leading or trailing spaces; false for null."""
    return F.coalesce(F.octet_length(F.trim(text)) < F.octet_length(text), F.lit(False))


def unpadded_length(value: Column) -> Column:
    """Return the character length of ``value`` cast to string, excluding trailing spaces."""
    return F.length(F.rtrim(value.cast("string")))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, ignoring case."""
    has_prefix = F.upper(F.substring(text, 1, len(prefix))) == prefix.upper()
    return F.when(has_prefix, F.substr(text, F.lit(len(prefix) + 1))).otherwise(text)


def strip_separator(text: Column, separator: str) -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(text, F.lit(separator), F.lit(""))


def spacing_normal_form(name: Column | str) -> Column:
    """Trim ``name``, collapse repeated spaces and remove spaces around punctuation."""
    single_spaced = F.regexp_replace(F.trim(name), " {2,}", " ")
    return F.regexp_replace(single_spaced, f" ?([{NAME_PUNCTUATION}]) ?", "$1")


def name_words(name: Column | str) -> Column:
    """Split ``name`` on spaces and punctuation, dropping empty tokens."""
    return F.array_remove(F.split(name, f"[ {NAME_PUNCTUATION}]"), "")


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as the integer type ``data_type``; return null for anything else."""
    return F.when(full_match(text, "[+-]?[0-9]+"), text.try_cast(data_type))


def parse_reading(text: Column | str) -> Column:
    """Parse a plain unsigned decimal such as `` 13.4`` as a double; values like ``<84`` or ``9,5`` become null."""
    trimmed = F.trim(text)
    return F.when(
        full_match(trimmed, r"[0-9]{1,9}(?:\.[0-9]{1,9})?"), trimmed.try_cast("double")
    )
