"""The trie self-join finds the same near-duplicate groups as an all-pairs fingerprint comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from smeltery.llm import simhash
from smeltery.llm.queries import simhash_groups
from smeltery.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    connected_component_ids,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def brute_force(rows):
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return sort_rows(
        zip(
            doc_ids,
            fingerprints,
            connected_component_ids(close_pairs(fingerprints, 4), doc_ids),
        )
    )


@pytest.mark.parametrize(
    ("distance", "rows_per_join", "subtrie"),
    [(4, 100_000, 1024), (0, 500, 1024), (3, 60, 1e-9)],
)
def test_links_fingerprint_chains_and_dense_clusters(
    spark, monkeypatch, distance, rows_per_join, subtrie
):
    monkeypatch.setattr(simhash, "_AIMED_SUBTRIE", subtrie)
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 7)))
        )
    fingerprints += [
        fingerprints[2] ^ (rng.getrandbits(64) & 0x8421_0842_1084_2108)
        for _ in range(300)
    ]
    fingerprints = np.unique(np.array(fingerprints, np.uint64))
    nodes = fingerprints.view(np.int64).tolist()
    edges = link_fingerprints(
        spark.createDataFrame(pa.table({"node": nodes})), distance, rows_per_join
    ).collect()
    index_by_node = {node: index for index, node in enumerate(nodes)}
    actual = connected_component_ids(
        [(index_by_node[src], index_by_node[dst]) for src, dst in edges], nodes
    )
    assert actual == connected_component_ids(close_pairs(fingerprints, distance), nodes)


def test_groups_edge_case_texts_and_near_duplicates(spark):
    original = generate_text(1, 1500)
    rows = [
        *EDGE_CASE_TEXTS,
        *(
            (doc_id, f"{original[: 90 * doc_id]} edit {original[90 * doc_id :]}")
            for doc_id in range(20)
        ),
    ]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert sort_rows(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ) == brute_force(rows)


def test_deduplication_keeps_one_unchanged_row_per_group(any_size):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    rows = [
        *[(5, first, "a")] * 30,
        (7, first.replace(" ", "  "), "b"),
        (None, first),
        (5, second),
    ]
    corpus = documents(
        any_size, [*rows, (None, third), (None, third), (9, None), (8, " ")]
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    expected = [(5, first, "a"), (5, second, None), (None, third, None), (8, " ", None)]
    assert collect_sorted(
        deduplicated_df.select("doc_id", "text", "source")
    ) == sort_rows(expected)


def test_empty_corpus_returns_no_rows(spark):
    assert collect_sorted(near_duplicate_groups(documents(spark, []))) == []


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    )
    assert collect_sorted(simhash_groups(spark, sample_dir)) == [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]
