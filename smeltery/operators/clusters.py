"""Cluster ids that are transitively connected by shared values."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import Lookup, enrich
from smeltery.operators.windows import with_group_totals
from smeltery.runtime.scratch import materialize
from smeltery.runtime.sizing import materialize_if_expensive, rows_per_task


def cluster_by_shared_value(df: DataFrame, id_column: str, value: Column) -> DataFrame:
    """Return one row per non-null integer id, with its ``cluster_id`` and ``cluster_size``.

    Ids are linked if they share a string ``value``; nulls and empty strings never match. The
    ``cluster_id`` is the minimum id in the cluster.
    """
    node_values = materialize_if_expensive(
        df.select(F.col(id_column).alias("node"), value.alias("value"))
        .dropna(subset=["node"])
        .distinct()
    )
    # Linking each id to the minimum id for its value takes n edges for n ids, not n squared.
    edges = with_group_totals(
        node_values.filter(F.col("value") != ""), ["value"], other=F.min("node")
    )
    components = with_group_totals(
        connected_components(edges), ["root"], cluster_size=F.count("*")
    )
    return (
        node_values.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            F.col("node").alias(id_column),
            F.coalesce("root", "node").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node connected by (``node``, ``other``) edges with ``root``, its component's minimum id.

    Each iteration splits the edges into partitions of bounded size and computes components within
    each partition. Nodes that span partitions connect those local components, giving a smaller graph
    for the next iteration. Even a single long chain shrinks by about a third per iteration.
    """
    levels = []
    while True:
        edges = materialize(_distinct_links(edges))
        num_partitions = math.ceil(edges.count() / rows_per_task(edges.sparkSession))
        if num_partitions <= 1:
            # coalesce(1) is safe: the count shows that the remaining edges fit in a single task.
            roots = materialize(_local_components(edges.coalesce(1)))
            break
        local_roots = materialize(
            _local_components(_partition_links(edges, num_partitions, seed=len(levels)))
        )
        levels.append(
            materialize_if_expensive(
                local_roots.groupBy("node").agg(F.min("root").alias("root"))
            )
        )
        edges = with_group_totals(local_roots, ["node"], other=F.min("root")).select(
            F.col("root").alias("node"), "other"
        )
    for level in reversed(levels):
        root_lookup = Lookup(
            roots, F.col("node"), F.col("root"), [F.col("root").alias("final")]
        )
        roots = materialize(
            enrich(level, root_lookup).select(
                "node", F.coalesce("final", "root").alias("root")
            )
        )
    return roots


def _distinct_links(edges: DataFrame) -> DataFrame:
    endpoints = F.col("node").cast("long"), F.col("other").cast("long")
    ordered = edges.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return ordered.filter(F.col("low") < F.col("high")).distinct()


def _partition_links(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Partition edges by a random endpoint. Range partitioning splits a high-degree node's edges evenly."""
    partition_key = F.least(
        F.xxhash64("low", F.lit(seed)), F.xxhash64("high", F.lit(seed))
    )
    return edges.repartitionByRange(num_partitions, partition_key, "low", "high")


def _local_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum id reachable through the edges in the same partition."""

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(
            np.hstack(edge_arrays).ravel(), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})

    return edges.mapInArrow(find_components, "node long, root long")
