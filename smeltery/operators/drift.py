"""Compute exact per-column drift between stored and incoming data."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from smeltery.functions.expressions import timestamp_literal
from smeltery.operators.shaping import union_all
from smeltery.operators.windows import with_preceding_sum
from smeltery.runtime.scratch import materialize
from smeltery.runtime.session import create_small_dataframe
from smeltery.schemas import DATE, INT, LONG, TEXT, TIMESTAMP, columns

_SIDES = ("stored", "delivered")


def column_drift(
    stored: Mapping[str, DataFrame], delivered: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each side's row and missing counts, ``new_values`` and ``distance`` per table and column.

    Nulls and empty strings count as missing and are excluded from the comparison. The distance, from 0 to 1,
    is the total variation distance for strings and the Kolmogorov-Smirnov statistic for integers, dates and
    timestamps; it is null if either side has no values. Each table is scanned once; later steps use value counts.
    """
    names = [(table, name) for table, df in stored.items() for name in df.columns]
    values = union_all(
        df.select(
            F.lit(side).alias("side"),
            F.inline(
                F.array(
                    *(
                        _encode_value(names.index((table, field.name)), field)
                        for field in df.schema
                    )
                )
            ),
        )
        for side, tables in zip(_SIDES, (stored, delivered))
        for table, df in tables.items()
    )
    count_exprs = [F.count_if(F.col("side") == side).alias(side) for side in _SIDES]
    counts = materialize(values.groupBy("column", "text", "number").agg(*count_exprs))
    is_missing = F.isnull("text") & F.isnull("number")
    totals = materialize(
        counts.groupBy("column").agg(
            *(F.sum(side).alias(f"{side}_rows") for side in _SIDES),
            *(
                F.sum(F.when(is_missing, F.col(side)).otherwise(0)).alias(
                    f"{side}_missing"
                )
                for side in _SIDES
            ),
            F.count_if(~is_missing & (F.col("stored") == 0)).alias("new_values"),
        )
    )
    records = [
        dict(column=index, table_name=table, column_name=name)
        for index, (table, name) in enumerate(names)
    ]
    report = create_small_dataframe(
        values.sparkSession,
        records,
        columns(column=INT, table_name=TEXT, column_name=TEXT),
    )
    distances = _distribution_distances(counts.filter(~is_missing), totals)
    return (
        report.join(totals, "column", "left")
        .fillna(0)
        .join(distances, "column", "left")
        .drop("column")
    )


def _encode_value(index: int, field: StructField) -> Column:
    """Encode a value as ``text`` or as an order-preserving ``number``, tagged with its column index."""
    value = F.col(field.name)
    text = F.lit(None)
    number = F.lit(None)
    if field.dataType == TEXT:
        text = F.nullif(value, F.lit(""))
    elif field.dataType == DATE:
        number = F.unix_date(value)
    elif field.dataType == TIMESTAMP:
        number = (value - timestamp_literal(datetime(1970, 1, 1))).cast(
            "decimal(18, 6)"
        ) * 1_000_000
    elif isinstance(field.dataType, IntegralType):
        number = value
    else:
        raise ValueError(
            f"columns of type {field.dataType.simpleString()} cannot be compared"
        )
    return F.struct(
        F.lit(index).alias("column"),
        text.cast(TEXT).alias("text"),
        number.cast(LONG).alias("number"),
    )


def _distribution_distances(counts: DataFrame, totals: DataFrame) -> DataFrame:
    sum_cols = {f"{side}_below": F.col(side) for side in _SIDES}
    ordered = with_preceding_sum(
        counts.filter(F.isnull("text")), ["column"], ["number"], **sum_cols
    )
    cumulative = ordered.withColumns(
        {side: F.col(side) + F.col(f"{side}_below") for side in _SIDES}
    ).drop(*sum_cols)
    p_stored, p_delivered = (
        F.try_divide(side, F.col(f"{side}_rows") - F.col(f"{side}_missing"))
        for side in _SIDES
    )
    abs_diff = F.abs(p_stored - p_delivered)
    # ``totals`` has one row per column, so it is safe to broadcast.
    frequencies = (
        counts.filter(F.isnotnull("text"))
        .unionByName(cumulative)
        .join(F.broadcast(totals), "column")
    )
    distance = F.when(F.count("text") > 0, F.sum(abs_diff) / 2).otherwise(
        F.max(abs_diff)
    )
    return frequencies.groupBy("column").agg(distance.alias("distance"))
