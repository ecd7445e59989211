"""Connected components match a pure-Python reference implementation."""

import random

from pyspark.sql import functions as F

from smeltery.operators.clusters import cluster_by_shared_value
from smeltery.runtime.sizing import ROWS_PER_TASK_SETTING
from tests.awkward import make_df
from tests.comparison import collect_sorted
from tests.sessions import create_isolated_session


def make_skewed_graph() -> list[tuple]:
    """Build (id, value) edges with a long chain of shuffled ids, a hub node, a hot value, and isolated ids."""
    rng = random.Random(1)
    chain = rng.sample(range(-500, 500), 300)
    edges = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [
        (node, f"spoke {spoke}")
        for spoke in range(1000, 1100)
        for node in (2**63 - 1, spoke)
    ]
    edges += [(node, "shared") for node in range(2000, 2200)]
    return edges + [
        (3000, ""),
        (3001, ""),
        (3002, None),
        (None, "shared"),
        (None, "link 0"),
    ]


def brute_force(edges: list[tuple]) -> list[tuple]:
    clusters = {node: {node} for node, _ in edges if node is not None}
    first_node_by_value = {}
    for node, value in edges:
        if node is not None and value:
            merged = (
                clusters[node] | clusters[first_node_by_value.setdefault(value, node)]
            )
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members)) for node, members in clusters.items()
    )


def compute_clusters(session) -> list[tuple]:
    edges_df = make_df(session, "id long, value string", make_skewed_graph())
    return collect_sorted(cluster_by_shared_value(edges_df, "id", F.col("value")))


def test_clusters_graph_in_single_task(spark):
    assert compute_clusters(spark) == brute_force(make_skewed_graph())


def test_clusters_graph_in_multiple_passes(spark):
    assert compute_clusters(
        create_isolated_session(spark, {ROWS_PER_TASK_SETTING: "60"})
    ) == brute_force(make_skewed_graph())
