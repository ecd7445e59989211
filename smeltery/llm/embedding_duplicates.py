"""Cluster near-duplicate embeddings by counting collisions across sorted one-dimensional random projections.

Projected onto a random direction, the difference between two unit vectors is normally distributed,
with a standard deviation equal to their distance. Each vector is the centre of a window on every sorted
projection and collides with all vectors inside it. The collision count of a pair at the threshold
follows a known binomial distribution, which determines the minimum count for a candidate pair.
Candidates are verified by exact cosine similarity.

Windows over the whole table would each contain a fixed fraction of it, making the search quadratic.
Vectors are therefore first partitioned by random hyperplanes into cells (LSH buckets) of about one
task's size, and collisions are counted within each cell. Several independent layouts (hash tables)
recover the pairs that a hyperplane separates, and calibration accounts for both sources of false
negatives. Every layout shuffles all vectors, so layouts are searched in batches (waves), each of which
releases its shuffle files when it finishes.

Identical vectors are deduplicated up front and are always linked. Vectors within half the threshold
angle of the same centre (a dense cluster, the ``crowd`` column) are also always linked, which avoids
pairwise comparisons within large groups of near-duplicates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import mix64
from smeltery.llm.batches import apply_batch_udf
from smeltery.llm.linking import split_into_tiles, label_components, union_components
from smeltery.operators.joins import Lookup, enrich
from smeltery.runtime.scratch import materialize, materialized

# Window half-width, as a multiple of the threshold distance. A pair at the threshold collides 89% of the time.
_WINDOW_REACH = 1.6

_QUERY_BATCH_SIZE = 128

# Dense cluster centres are detected from a sample of this size. Missing a cluster only affects performance.
_CROWD_SAMPLE, _LEAST_SAMPLED_CROWD = 2048, 4


@dataclass(frozen=True)
class CollisionSearch:
    """A calibrated LSH search: ``layouts`` hash tables of ``cuts`` hyperplanes each, and a minimum collision count."""

    threshold: float
    cuts: int
    layouts: int
    projections: int
    reach: float
    min_collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, cells: float, projections: int, seed: int
    ) -> "CollisionSearch":
        """Return the cheapest search over about ``cells`` cells that achieves ``recall`` for pairs at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        max_miss_rate = 1 - math.sqrt(recall)
        num_hyperplanes = math.ceil(math.log2(max(cells, 1)))
        separation_prob = 1 - (1 - math.acos(threshold) / math.pi) ** num_hyperplanes
        num_layouts = (
            math.ceil(math.log(max_miss_rate, separation_prob))
            if separation_prob
            else 1
        )
        collision_prob = math.erf(_WINDOW_REACH / math.sqrt(2))
        binomial_pmf = [
            math.comb(projections, count)
            * collision_prob**count
            * (1 - collision_prob) ** (projections - count)
            for count in range(projections + 1)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(binomial_pmf), max_miss_rate, "right")
        )
        half_width = _WINDOW_REACH * math.sqrt(2 - 2 * threshold) + 1e-9
        return cls(
            threshold,
            num_hyperplanes,
            num_layouts,
            projections,
            half_width,
            min_collisions,
            seed,
        )

    def cells(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's cell id in each layout. Vectors of different dimensions never share a cell."""
        cells = np.zeros((len(vectors), self.layouts), np.int64)
        for indices, unit_vectors in _unit_vectors_by_dimension(vectors):
            dim = unit_vectors.shape[1]
            directions = np.random.default_rng([self.seed, 0]).standard_normal(
                (dim, self.layouts * self.cuts)
            )
            sign_bits = (unit_vectors @ directions > 0).reshape(
                len(unit_vectors), self.layouts, self.cuts
            )
            layout_salts = mix64(dim * self.layouts + np.arange(self.layouts)).view(
                np.int64
            )
            cells[indices] = (sign_bits @ 2 ** np.arange(self.cuts)) ^ layout_salts
        return cells

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``node`` in a tile, with its count of new ``links`` and its component root (``other``)."""
        tile = tile.sort_by("part")
        nodes, copies, parts = (
            tile[name].to_numpy() for name in ("node", "copies", "part")
        )
        cluster_ids = tile["crowd"].to_numpy()
        vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
        squared_norms = np.square(vectors).sum(axis=1)
        ranks, starts, widths = self._windows(vectors / np.sqrt(squared_norms)[:, None])
        earlier_cells = (
            tile["earlier_cells"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
            .T
        )
        roots = np.arange(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        # Compare the low part against the high part. If they are the same part, compare each row with later rows only.
        num_queries = np.searchsorted(parts, tile["low"][0].as_py(), "right")
        high_start = np.searchsorted(parts, tile["high"][0].as_py())
        for batch_start in range(0, num_queries, _QUERY_BATCH_SIZE):
            left = np.arange(
                batch_start, min(batch_start + _QUERY_BATCH_SIZE, num_queries)
            )
            right = np.arange(max(high_start, batch_start), len(tile))
            # Rows outside a dense cluster have a NaN cluster id, which never compares equal.
            is_candidate = (left[:, None] < right) & (
                cluster_ids[left, None] != cluster_ids[right]
            )
            # Count each pair only in the first layout where it shares a cell.
            for cells in earlier_cells:
                is_candidate &= cells[left, None] != cells[right]
            if not is_candidate.any():
                continue
            collisions = np.zeros(
                is_candidate.shape, np.min_scalar_type(self.projections)
            )
            for rank, start, width in zip(
                ranks[:, right[0] :], starts[:, left, None], widths[:, left, None]
            ):
                collisions += (rank - start < width).view(np.uint8)
            is_candidate &= collisions >= self.min_collisions
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            left, right = left[rows], right[columns]
            cosines = (
                vectors[left]
                @ vectors[right].T
                / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
            )
            is_link = is_candidate[rows][:, columns] & (cosines >= self.threshold)
            link_counts[left] += is_link @ copies[right]
            link_counts[right] += copies[left] @ is_link
            rows, columns = np.nonzero(is_link)
            union_components(roots, left[rows], right[columns])
        linked = np.flatnonzero(link_counts)
        return pa.table(
            {
                "node": nodes[linked],
                "other": nodes[roots[linked]],
                "links": link_counts[linked],
            }
        )

    def _windows(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each vector's rank, window start rank and window width on each projection.

        The arrays are unsigned, so for a rank before the window, ``rank - start`` wraps around past the width.
        """
        directions = np.random.default_rng([self.seed, 1]).standard_normal(
            (self.projections, unit_vectors.shape[1])
        )
        ranks, starts, ends = np.zeros(
            (3, self.projections, len(unit_vectors)),
            np.min_scalar_type(len(unit_vectors)),
        )
        for values, rank, start, end in zip(
            directions @ unit_vectors.T, ranks, starts, ends
        ):
            order = np.argsort(values)
            sorted_values = values[order]
            rank[order] = np.arange(len(sorted_values))
            start[order] = np.searchsorted(
                sorted_values, sorted_values - self.reach, "left"
            )
            end[order] = np.searchsorted(
                sorted_values, sorted_values + self.reach, "right"
            )
        return ranks, starts, ends - starts


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.99,
    projections: int = 40,
    vectors_per_cell: int = 1024,
    layouts_per_wave: int = 2,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag per input row.

    Rows are linked only if their double-precision cosine similarity is at least ``threshold``. A pair exactly at
    the threshold is found with probability ``recall`` regardless of table size, and recall is higher for closer pairs.
    ``component_id`` is the minimum id in the connected component, and rows with that id are kept.
    Peak disk usage is about ``layouts_per_wave`` + 1 copies of the vectors; the setting does not affect the result.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors of different dimensions are never linked to each other, while duplicate rows are. Null ids are
    ignored when labelling components, so a component with only null ids gets null, and its rows are kept.
    """
    if layouts_per_wave < 1:
        raise ValueError("a wave needs at least one layout")
    rows = embeddings.select(F.col(key).alias("vec_id"), F.col(vector).alias("vector"))
    rows = rows.withColumn(
        "digest", F.when(_is_valid_vector(F.col("vector")), _digest(F.col("vector")))
    )
    deduplicated = (
        rows.dropna(subset=["digest"])
        .groupBy("digest")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    with materialized(deduplicated) as distinct_vectors:
        num_vectors = distinct_vectors.count()
        search = CollisionSearch.calibrated(
            threshold, recall, num_vectors / vectors_per_cell, projections, seed
        )
        centres = _find_dense_centres(
            distinct_vectors,
            threshold,
            least_share=vectors_per_cell / max(num_vectors, 1),
        )
        bucket_columns = {
            "cells": apply_batch_udf(search.cells, "array<long>", F.col("vector")),
            "crowd": apply_batch_udf(
                partial(_assign_to_centres, centres, threshold), "long", F.col("vector")
            ),
        }
        bucketed = materialize(distinct_vectors.withColumns(bucket_columns))
    layouts = range(search.layouts)
    wave_edges = [
        materialize(
            _search_cells(
                bucketed,
                search,
                layouts[start : start + layouts_per_wave],
                2 * vectors_per_cell,
            )
        )
        for start in layouts[::layouts_per_wave]
    ]
    edges = materialize(
        reduce(DataFrame.union, [*wave_edges, _link_dense_clusters(bucketed)])
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = label_components(bucketed.drop("vector", *bucket_columns), edges).join(
        link_counts, "node", "left"
    )
    components = components.select(
        "digest", "leader", (F.col("copies") - 1 + F.zeroifnull("links")).alias("links")
    )
    labelled = enrich(
        rows,
        Lookup(
            materialize(components),
            F.col("digest"),
            F.col("digest"),
            ["leader", "links"],
        ),
    )
    component_id = F.coalesce("leader", "vec_id")
    return labelled.select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _search_cells(
    bucketed: DataFrame, search: CollisionSearch, layouts: range, max_rows: int
) -> DataFrame:
    cell = F.col("cells")[F.col("layout")].alias("cell")
    entries = bucketed.withColumn("layout", F.explode(F.lit(list(layouts)))).select(
        "node",
        "copies",
        "vector",
        "crowd",
        cell,
        F.slice("cells", 1, F.col("layout")).alias("earlier_cells"),
    )
    tiles = split_into_tiles(entries, max_rows, clique="crowd").groupBy(
        "cell", "low", "high"
    )
    return tiles.applyInArrow(
        lambda tile: search.link_tile(tile), "node long, other long, links long"
    )


def _link_dense_clusters(bucketed: DataFrame) -> DataFrame:
    """Link all members of each dense cluster through a virtual centre node with a negative id."""
    members = bucketed.dropna(subset=["crowd"])
    # Safe to broadcast: there are fewer dense clusters than sampled vectors.
    cluster_sizes = F.broadcast(
        members.groupBy("crowd").agg(F.sum("copies").alias("size"))
    )
    return members.join(cluster_sizes, "crowd").select(
        "node", -1 - F.col("crowd"), F.col("size") - F.col("copies")
    )


def _find_dense_centres(
    distinct_vectors: DataFrame, threshold: float, least_share: float
) -> list[np.ndarray]:
    """Return unit centroids of neighbourhoods with more than ``least_share`` of a sample within the threshold."""
    sample = (
        distinct_vectors.orderBy("digest")
        .limit(_CROWD_SAMPLE)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    centres = []
    for _, unit_vectors in _unit_vectors_by_dimension(sample):
        is_neighbour = unit_vectors @ unit_vectors.T >= threshold
        while (counts := is_neighbour.sum(axis=1)).max() > max(
            _LEAST_SAMPLED_CROWD, least_share * len(sample)
        ):
            members = np.flatnonzero(is_neighbour[counts.argmax()])
            centre = unit_vectors[members].sum(axis=0)
            centres.append(centre / np.linalg.norm(centre))
            is_neighbour[members] = is_neighbour[:, members] = False
    return centres


def _assign_to_centres(
    centres: list[np.ndarray], threshold: float, vectors: pa.Array
) -> np.ndarray:
    """Return, for each vector, the index of a centre within half the threshold angle, or ``None``."""
    cluster_ids = np.full(len(vectors), None)
    for indices, unit_vectors in _unit_vectors_by_dimension(vectors):
        for cluster_id, centre in enumerate(centres):
            if len(centre) == unit_vectors.shape[1]:
                cluster_ids[
                    indices[
                        unit_vectors @ centre
                        > math.cos(math.acos(threshold) / 2) + 1e-9
                    ]
                ] = cluster_id
    return cluster_ids


def _is_valid_vector(vector: Column) -> Column:
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (max_abs > 0) & (max_abs < math.inf) & ~F.exists(vector, F.isnull)


def _digest(vector: Column) -> Column:
    return F.concat_ws(
        " ", F.hex(F.xxhash64(vector)), F.hex(F.xxhash64(F.size(vector), vector))
    )


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        values = _to_scaled_matrix(vectors.take(indices))
        yield indices, values / np.linalg.norm(values, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squaring cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
