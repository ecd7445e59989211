"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_NAMES = """
    row row_id node first leader digest variant count size score place found spans entry turn position
    target rank key label point kind value vector cell removed kept fingerprint owner odd.name
""".split()

_SYLLABLES = "ka lo mi nu pe ra si to ve zu bré dün ña Or Es".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of synthetic words, biased toward short words."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        + rng.choice(separators)
        for _ in range(num_words)
    )


# Ids and texts that are null, empty, blank, duplicated, extreme or very long.
EDGE_CASE_TEXTS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\n\x0b\x0c\r "),
    (1003, "one"),
    (1004, "A\x00b \U0001f600   İSTANBUL\x1c\x85 é  two  spaces "),
    (1005, generate_text(1005, 60)),
    (1005, generate_text(1005, 60)),
    (1005, generate_text(1006, 60)),
    (None, generate_text(1005, 60)),
    (None, generate_text(1007, 60)),
    (None, None),
    (-(2**63), generate_text(1008, 30)),
    (2**63 - 1, generate_text(1008, 30)),
    (1009, generate_text(1009, 50_000)),
    (1010, "a" * 70_000),
    (1011, "a" * 300),
]


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, source])`` rows."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source[0] if source else None,
            "n_chars": len(text or ""),
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``make_document_table``, with an extra column for each of ``CLASHING_NAMES``."""
    df = spark.createDataFrame(make_document_table(rows)).coalesce(partitions)
    return df.select(
        "*",
        *(F.create_map(F.lit("x"), F.lit(1)).alias(name) for name in CLASHING_NAMES),
    )


def read_sample_rows(data_dir: str | Path, table_name: str = "documents") -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def connected_component_ids(
    edges: Iterable[tuple[int, int]], ids: Sequence[int | None]
) -> list[int | None]:
    """Return the minimum non-null id in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for row in components[dst]:
                components[row] = components[src]
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
