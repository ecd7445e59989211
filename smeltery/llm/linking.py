"""Shared helpers for near-duplicate detection: bound task sizes under skew, and cluster matched pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.clusters import connected_components
from smeltery.operators.joins import Lookup, enrich
from smeltery.runtime.scratch import materialize


def split_into_tiles(
    entries: DataFrame, max_rows: int, clique: str | None = None
) -> DataFrame:
    """Tile each ``cell`` for all-pairs ``node`` comparison, so that a skewed cell does not go to a single task.

    A cell larger than ``max_rows`` is hash-partitioned into parts of about that size. A tile holds the
    parts ``low`` and ``high`` of a cell, and each row is replicated to every tile that includes its
    ``part``. Any other cell is a single tile.

    Rows with the same non-null value in the column ``clique`` are known to be connected. The parts of a
    cell's largest clique are paired only with parts outside it, so its cost is linear in its size.
    """
    clique_id = F.col(clique) if clique else F.lit(None).cast("long")
    largest_clique = F.max(F.when(F.isnotnull("known"), F.struct("count", "known")))
    clique_size = F.zeroifnull(largest_clique["count"])
    cell_sizes = (
        entries.groupBy("cell", clique_id.alias("known"))
        .count()
        .groupBy("cell")
        .agg(
            F.sum("count").alias("rows"),
            largest_clique["known"].alias("passive"),
            F.ceil(clique_size / max_rows).alias("passive_parts"),
            F.ceil((F.sum("count") - clique_size) / max_rows).alias("parts"),
        )
    )
    skewed_cells = materialize(cell_sizes.filter(F.col("rows") > max_rows))
    in_clique = clique_id == F.col("passive")
    num_parts = F.coalesce("parts", F.lit(1))
    node_hash = F.xxhash64("node")
    part = F.when(in_clique, num_parts + F.pmod(node_hash, "passive_parts")).otherwise(
        F.pmod(node_hash, num_parts)
    )
    num_replicas = F.when(in_clique, num_parts).otherwise(
        num_parts + F.zeroifnull("passive_parts")
    )
    return (
        enrich(
            entries,
            Lookup(
                skewed_cells,
                F.col("cell"),
                F.col("cell"),
                ["passive", "passive_parts", "parts"],
            ),
        )
        .filter(num_replicas > 0)
        .select(
            *entries.columns,
            part.alias("part"),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias("partner")
        )
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .drop("partner")
    )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column to ``nodes``: the minimum ``first`` in each node's connected component.

    ``nodes`` has one row per ``node``, and ``edges`` has the columns ``node`` and ``other``.
    """
    members = materialize(
        connected_components(edges).join(nodes.select("node", "first"), "node")
    )
    leaders = materialize(members.groupBy("root").agg(F.min("first").alias("leader")))
    labels = enrich(
        members, Lookup(leaders, F.col("root"), F.col("root"), ["leader"])
    ).select("node", "leader")
    return nodes.join(labels, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run a task-local union-find on ``(left, right)`` pairs, updating ``roots`` to each component's minimum index."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
