"""Approximate statistics from Spark's mergeable sketches: one scan, fixed memory, no input rows shuffled."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from smeltery.functions.expressions import evaluate_once
from smeltery.operators.profiling import profile_columns
from smeltery.operators.shaping import labelled_union

# Distinct-count sketches of 2**14 entries have a standard error of about 0.8%.
_LOG_SKETCH_SIZE = 14

# The frequent-items sketch has a count error of at most 3.5 / _TRACKED_KEYS of the total rows.
_TRACKED_KEYS = 10_000

# A quantile sketch of this size has a normalized rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8_192

# Maximum number of tasks in the first merge stage.
_MERGE_BUCKETS = 512


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null_count`` and estimated cardinality (``approx_distinct``)."""

    def build_sketch(col_name: str) -> Column:
        value_hash = F.col("hashes")[col_name]
        return _sketch_with_count(
            value_hash, F.hll_sketch_agg(value_hash, _LOG_SKETCH_SIZE)
        ).alias(col_name)

    def merge_sketches(col_name: str) -> Column:
        return F.struct(
            F.zeroifnull(F.sum(F.col(col_name)["count"])).alias("non_null_count"),
            F.hll_sketch_estimate(F.hll_union_agg(F.col(col_name)["sketch"])).alias(
                "approx_distinct"
            ),
        ).alias(col_name)

    def profile_batch(batch_df: DataFrame) -> DataFrame:
        # Hash up front: inside a sketch aggregate it would run in interpreted mode, several times slower.
        hashes = F.struct(
            *(
                _to_sketch_key(F.col(col_name)).alias(col_name)
                for col_name in batch_df.columns
            )
        )
        hashed_df = batch_df.select(evaluate_once(hashes).alias("hashes"))
        return (
            _group_by_merge_bucket(hashed_df)
            .agg(*map(build_sketch, batch_df.columns))
            .agg(*map(merge_sketches, batch_df.columns))
        )

    return profile_columns(df, profile_batch)


def estimate_heavy_keys(
    df: DataFrame, col_names: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return each column's non-null values found in at least ``min_fraction`` of rows, with estimated counts.

    The threshold is set 25% below ``min_fraction`` so that sketch error causes no false negatives.
    """
    threshold = 0.75 * min_fraction
    max_keys = math.ceil(1 / threshold) + 1
    max_items_tracked = F.lit(max(_TRACKED_KEYS, 16 * max_keys))

    def build_sketch(col_name: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(col_name).cast("string"), max_items_tracked
        ).alias(col_name)

    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_keys = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(max_keys))
    return (
        _group_by_merge_bucket(df)
        .agg(F.count("*").alias("rows"), *map(build_sketch, col_names))
        .unpivot("rows", list(col_names), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), top_keys.alias("keys"))
        .select(
            "column_name",
            F.inline("keys").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= threshold * F.col("total_rows"))
        )
    )


def estimate_overlaps(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct key counts and intersection size for each pair of single-column sources."""
    keys_df = labelled_union(
        "source", {source_name: df.toDF("key") for source_name, df in sources.items()}
    )
    sketch = F.theta_sketch_agg(_to_sketch_key(F.col("key")), _LOG_SKETCH_SIZE).alias(
        "sketch"
    )

    def merge_sketches(source_name: str) -> Column:
        source_sketch = F.when(F.col("source") == source_name, F.col("sketch"))
        return F.theta_union_agg(source_sketch, _LOG_SKETCH_SIZE).alias(source_name)

    def estimate_pair_overlap(left: str, right: str) -> Column:
        left_size = F.theta_sketch_estimate(left)
        right_size = F.theta_sketch_estimate(right)
        intersection_size = F.theta_sketch_estimate(F.theta_intersection(left, right))
        return F.struct(
            F.lit(left).alias("left_source"),
            F.lit(right).alias("right_source"),
            left_size.alias("approx_left"),
            right_size.alias("approx_right"),
            F.least(intersection_size, left_size, right_size).alias("approx_both"),
        )

    overlaps = [
        estimate_pair_overlap(left, right)
        for left, right in combinations(sorted(sources), 2)
    ]
    return (
        _group_by_merge_bucket(keys_df, "source")
        .agg(sketch)
        .agg(*map(merge_sketches, sources))
        .select(F.inline(F.array(*overlaps)))
    )


def estimate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    measure_cols: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return one estimate per group, integer measure and percentile, skipping a group's all-null measures."""

    def build_sketch(col_name: str) -> Column:
        sketch = F.kll_sketch_agg_bigint(F.col(col_name), _QUANTILE_SKETCH_SIZE)
        return _sketch_with_count(F.col(col_name), sketch).alias(col_name)

    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    )
    return (
        _group_by_merge_bucket(df, *keys)
        .agg(*map(build_sketch, measure_cols))
        .unpivot(list(keys), list(measure_cols), "measure_name", "part")
        .filter(F.col("part.count") > 0)
        .groupBy(*keys, "measure_name")
        .agg(
            F.sum("part.count").alias("value_count"),
            F.kll_merge_agg_bigint("part.sketch").alias("sketch"),
        )
        .select(
            *keys,
            "measure_name",
            "value_count",
            percentile_entries.alias("pct", "approx_value"),
        )
        .select(*keys, "measure_name", "pct", "value_count", "approx_value")
    )


def _group_by_merge_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group for a partial merge, so that no single task merges the sketches of all input partitions."""
    return df.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS).groupBy(
        *keys, "_lane"
    )


def _sketch_with_count(value: Column, sketch: Column) -> Column:
    return F.struct(F.count(value).alias("count"), sketch.alias("sketch"))


def _to_sketch_key(value: Column) -> Column:
    """Hash non-null values to 64 bits, since sketches ignore empty strings and do not support dates."""
    return F.when(value.isNotNull(), F.xxhash64(value))
