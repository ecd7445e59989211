"""Version histories (SCD Type 2): multiple rows per entity, each valid for an inclusive date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.windows import (
    lag,
    lead,
    number_rows_by_group,
    with_group_totals,
)


def with_validity_ranges(
    versions: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Add ``end``: the day before the entity's next version starts, or null if there is no next start.

    Versions are ordered by ``start``, then by the other columns from left to right, with
    nulls first.
    """
    with_next = lead(
        versions,
        keys,
        _version_order(versions, keys, start),
        F.col(start),
        "_next_start",
    )
    return with_next.withColumn(
        end, F.date_sub(F.col("_next_start").cast("date"), 1)
    ).drop("_next_start")


def changes_between_versions(
    versions: DataFrame, key: str, start: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per version for each of ``columns`` that changed since the previous version.

    Each row has the later version's columns, its 1-based ``version_no``, ``column_name``, and ``old_value``
    and ``new_value`` as strings. Versions are ordered as in ``with_validity_ranges``; comparison is null-safe.
    """
    numbered = number_rows_by_group(
        versions, [key], _version_order(versions, [key], start), "version_no"
    )
    with_previous = lag(
        numbered, [key], ["version_no"], F.struct(*columns), "_before"
    ).filter(F.col("version_no") > 1)

    def diff_column(name: str) -> Column:
        old = F.col("_before")[name].cast("string")
        new = F.col(name).cast("string")
        change = F.struct(
            F.lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), change)

    return with_previous.select(
        *numbered.columns,
        F.inline(F.array_compact(F.array(*map(diff_column, columns))))
    )


def rank_versions(versions: DataFrame, key: str, start: str) -> DataFrame:
    """Add ``flag_last``, numbering each key's versions from 1, newest first. Null keys form one group."""
    newest_first = [
        F.desc_nulls_last(name) for name in _version_order(versions, [key], start)
    ]
    return number_rows_by_group(versions, [key], newest_first, "flag_last")


def key_history(versions: DataFrame, key: str, start: str) -> DataFrame:
    """Apply ``rank_versions``, keeping only keys that have more than one version."""
    with_counts = with_group_totals(versions, [key], _versions=F.count("*"))
    return rank_versions(
        with_counts.filter(F.col("_versions") > 1).drop("_versions"), key, start
    )


def current_versions(versions: DataFrame, end: str) -> DataFrame:
    """Return the current versions, whose ``end`` is null."""
    return versions.filter(F.col(end).isNull())


def reversed_ranges(versions: DataFrame, start: str, end: str) -> DataFrame:
    """Return rows whose ``end`` is before their ``start``, ignoring rows where either is null."""
    return versions.filter(F.col(start) > F.col(end))


def _version_order(versions: DataFrame, keys: Sequence[str], start: str) -> list[str]:
    return [start, *(name for name in versions.columns if name not in (*keys, start))]
