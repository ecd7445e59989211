"""Small helpers for building expressions."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with a logical OR."""
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Emit one row per label whose condition is true. Rows that match no condition are dropped."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*labels)))


def collection_literal(values: Sequence | Mapping, data_type: str) -> Column:
    """Convert a list or dict to a single constant of SQL type ``data_type``, avoiding an expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a wall-clock ``timestamp_ntz`` literal, unaffected by time zone settings."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into downstream expressions.

    A filter would otherwise re-evaluate an expensive expression for every reference to it. Use at
    most once per ``select``.
    """
    return F.explode(F.array(value))
