"""Map source codes to standard labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.expressions import collection_literal

UNKNOWN = "n/a"


def decode(
    code: Column | str, labels: Mapping[str, str], default: Column | str = UNKNOWN
) -> Column:
    """Return the label for ``code``, or ``default`` if it is unmapped or null.

    ``code`` is trimmed and matched case-insensitively. Several codes may share a label.
    """
    labels_by_code = {
        source_code.upper(): label for source_code, label in labels.items()
    }
    label_map = collection_literal(labels_by_code, "map<string, string>")
    return F.coalesce(
        F.try_element_at(label_map, F.upper(F.trim(code))), F.lit(default)
    )


def standardize(value: Column | str, labels: Mapping[str, str]) -> Column:
    """Like ``decode``, but pass unmapped values through trimmed; only blanks and nulls become ``UNKNOWN``."""
    return decode(
        value, {**labels, "": UNKNOWN}, F.coalesce(F.trim(value), F.lit(UNKNOWN))
    )


def coalesce_known(primary: Column | str, fallback: Column | str) -> Column:
    """Return the ``primary`` label, or ``fallback`` if it is unknown or null. Defaults to ``UNKNOWN``."""
    return F.coalesce(F.nullif(primary, F.lit(UNKNOWN)), fallback, F.lit(UNKNOWN))
