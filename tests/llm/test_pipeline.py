"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from smeltery.llm.queries import read_table
from smeltery.runtime.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows

# Fake credential, used only for testing.
LEAKED_CREDENTIAL = "password=k3Xv9Qz1Lm"


def test_pipeline_filters_deduplicates_redacts_mixes_and_packs(spark, data_root):
    # The smallest sample whose training labels cover every category of low-quality document.
    sample_dir = str(data_root / "sf0.01")
    rows_by_id = {
        row["doc_id"]: (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows(sample_dir)
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    high_quality_ids = {doc_id for doc_id, label in labels.items() if label}
    words = max((rows_by_id[doc_id][1] for doc_id in high_quality_ids), key=len).split(
        " "
    )
    text_with_secret = " ".join([*words[:400:2], LEAKED_CREDENTIAL, *words[400:800:2]])
    extra_rows = [
        (5000, text_with_secret, "src0"),
        (5001, text_with_secret.replace(" ", "  ", 1), "src1"),
        (5002, "BUY!! " * 300, "src0"),
    ]
    df = documents(spark, [*rows_by_id.values(), *extra_rows])
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, sample_dir))
        outputs[name] = df.collect()
        assert (
            name == "packing"
            or df.dtypes == read_table(spark, sample_dir, "documents").dtypes
        )
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert set(id_counts["quality"]) & {*labels, 5000, 5001, 5002} == {
        *high_quality_ids,
        5000,
        5001,
    }
    assert 5001 in id_counts["quality"] - id_counts["near_duplicates"]
    assert len({row.text for row in outputs["near_duplicates"]}) == len(
        outputs["near_duplicates"]
    )
    assert id_counts["secrets"] == id_counts["near_duplicates"]
    assert {row.doc_id: row.text for row in outputs["secrets"]}[
        5000
    ] == text_with_secret.replace(LEAKED_CREDENTIAL, "[SECRET]")
    assert all(row.n_chars == len(row.text) for row in outputs["secrets"])
    assert (
        set(outputs["mixing"]) < set(outputs["secrets"])
        and 1 < max(id_counts["mixing"].values()) <= 3
    )
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == id_counts["mixing"]
    )
    assert all(
        (len(row.ids), zlib.crc32(row.ids)) == (4 * row.length, row.ids_crc32)
        for row in outputs["packing"]
    )


def test_every_stage_handles_edge_case_rows(spark, sample_dir):
    edge_case_df = materialize(documents(spark, EDGE_CASE_TEXTS))
    outputs = {
        name: stage(spark, edge_case_df, sample_dir).collect()
        for name, stage in corpus_pipeline.STAGES
    }
    doc_counts = {
        name: Counter(row[:2] for row in rows) for name, rows in outputs.items()
    }
    assert doc_counts["quality"] <= Counter(EDGE_CASE_TEXTS)
    # A long run of the letter "a" matches the hexadecimal key pattern.
    assert doc_counts["secrets"] == Counter(
        (doc_id, "[SECRET]" if doc_id in (1010, 1011) else text)
        for doc_id, text in EDGE_CASE_TEXTS
    )
    assert len(outputs["near_duplicates"]) == len(
        {(text or "").strip() for _, text in EDGE_CASE_TEXTS}
    )
    assert doc_counts["mixing"] == Counter(
        row for row in EDGE_CASE_TEXTS if (row[1] or "").strip()
    )
    assert sum(row.start == 0 for row in outputs["packing"]) == len(EDGE_CASE_TEXTS)


def test_steps_preserve_file_order_when_part_numbers_exceed_five_digits(
    spark, sample_dir, tmp_path
):
    part_numbers = [0, 20_000, 100_000]
    for part_number in part_numbers:
        multi_step_table = pa.table(
            {"doc_id": [part_number], "text": ["word " * 200_000]}
        )
        pq.write_table(multi_step_table, tmp_path / f"part-{part_number:05}.parquet")
    pieces_df = corpus_pipeline.pack_documents(
        spark, spark.read.parquet(str(tmp_path)), sample_dir
    )
    assert [
        row.doc_id for row in pieces_df.filter("start = 0").orderBy("step").collect()
    ] == part_numbers


def test_empty_input_tables_return_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
