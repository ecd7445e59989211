"""Lookup joins that preserve every input row and handle key skew on either side."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.skew import HotKeys, find_hot_keys, find_hot_keys_per_column
from smeltery.operators.windows import carry_forward, last_preceding_value
from smeltery.runtime.sizing import check_broadcast, materialize_if_expensive

_KEY = "_lookup_key"


@dataclass(frozen=True)
class Lookup:
    """Fetch ``columns`` from the rows of ``table`` whose ``key`` equals the left side's ``on``."""

    table: DataFrame
    key: Column
    on: Column
    columns: Sequence[Column | str]

    def keyed_rows(self) -> DataFrame:
        """Select the join key and requested columns, dropping rows with a null key."""
        return materialize_if_expensive(
            self.table.select(self.key.alias(_KEY), *self.columns).dropna(subset=[_KEY])
        )


def enrich(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup. Unmatched rows get nulls, multiple matches fan out, and null keys never match.

    Spark broadcasts tables within the broadcast threshold. Larger tables use a shuffle join in which
    hot keys, including null, are salted. Every ``on`` must refer to columns of
    ``df`` itself.
    """
    tables = [check_broadcast(lookup.keyed_rows()) for lookup in lookups]
    shuffle_keys = [
        lookup.on
        for lookup, (_, is_broadcast) in zip(lookups, tables)
        if not is_broadcast
    ]
    enriched = materialize_if_expensive(df) if shuffle_keys else df
    initial_hot_keys = iter(find_hot_keys_per_column(enriched, shuffle_keys))
    fanned_out = False
    for lookup, (table, is_broadcast) in zip(lookups, tables):
        left_hot_keys = right_hot_keys = HotKeys()
        if not is_broadcast:
            left_hot_keys = next(initial_hot_keys)
            right_hot_keys = find_hot_keys(table, F.col(_KEY))
            if fanned_out:
                # Fan-out from an earlier lookup may have created new hot keys.
                enriched = materialize_if_expensive(enriched)
                left_hot_keys = find_hot_keys(enriched, lookup.on)
            fanned_out |= bool(right_hot_keys)
        enriched = _salted_left_join(
            enriched, table, lookup.on, left_hot_keys, right_hot_keys
        )
    return enriched


def match_count(table: DataFrame, key: Column, on: Column, output_col: str) -> Lookup:
    """Build a lookup that adds the number of matches in ``table`` (null if none) without fan-out."""
    counts = table.groupBy(key.alias("key")).agg(F.count("*").alias(output_col))
    return Lookup(counts, F.col("key"), on, [output_col])


def anti_join(df: DataFrame, table: DataFrame, key: Column, on: Column) -> DataFrame:
    """Return rows with no match in ``table``, including those where ``on`` is null."""
    with_counts = enrich(df, match_count(table, key, on, "_matches"))
    return with_counts.filter(F.col("_matches").isNull()).drop("_matches")


def semi_join(df: DataFrame, table: DataFrame, key: Column, on: Column) -> DataFrame:
    """Return rows with at least one match in ``table``, without duplicating them."""
    with_counts = enrich(df, match_count(table, key, on, "_matches"))
    return with_counts.filter(F.col("_matches").isNotNull()).drop("_matches")


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    output_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Add ``output_col``, a struct of the latest event with the same ``key`` at or before ``time``.

    Both inputs must have the ``key`` and ``time`` columns. ``forward`` selects the earliest event at or
    after that time instead, and ``strict`` excludes exact time matches. Ties resolve to the greatest
    event, comparing columns from left to right. Nulls never match.

    Rows and events are sorted into one timeline per key, so each row matches at most one event.
    Set ``bounded`` to skip hot key detection when every timeline is known to fit in one task, for
    example with one row per calendar day.
    """
    event = F.struct(*events.drop(key).columns).alias("_event")
    valid_events = events.dropna(subset=[key, time]).select(key, time, event)
    timeline = df.unionByName(valid_events, allowMissingColumns=True)
    order = [
        F.desc_nulls_first(time) if forward else F.asc_nulls_first(time),
        F.asc_nulls_first("_event") if strict else F.asc_nulls_last("_event"),
    ]
    if bounded:
        filled = timeline.withColumn(
            output_col, last_preceding_value(F.col("_event"), [key], order)
        )
    else:
        filled = carry_forward(timeline, [key], order, F.col("_event"), output_col)
    return filled.filter(F.col("_event").isNull()).drop("_event")


def _salted_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Column,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
) -> DataFrame:
    """Left-join, salting each side's hot keys and replicating the other side's rows once per salt value."""
    key = F.col(_KEY)
    condition = on == key
    if left_hot_keys:
        left = left.withColumn("_row_part", left_hot_keys.own_part(on))
        right = right.withColumn("_meets_row_part", left_hot_keys.every_part(key))
        condition &= F.col("_row_part") == F.col("_meets_row_part")
    if right_hot_keys:
        right = right.withColumn(
            "_table_part", right_hot_keys.own_part(key, right.columns)
        )
        left = left.withColumn("_meets_table_part", right_hot_keys.every_part(on))
        condition &= F.col("_meets_table_part") == F.col("_table_part")
    joined = left.join(right, condition, "left")
    if right_hot_keys:
        # These keys are known to match, so an unmatched row only means that a salt bucket was empty.
        joined = joined.filter(key.isNotNull() | ~right_hot_keys.include(on))
    return joined.drop(
        _KEY, "_row_part", "_meets_row_part", "_table_part", "_meets_table_part"
    )
