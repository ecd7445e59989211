"""Streaming results match batch results regardless of arrival order or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from smeltery.definitions import SqlDefinitions
from smeltery.plans.warehouse.gold import build_star_from_inputs
from smeltery.schemas import (
    ADMISSIONS,
    CUSTOMERS,
    DELIVERY,
    FACT_SALES,
    GOLD_SCHEMAS,
    INPUT_SCHEMAS,
    PATIENTS,
    REJECTED_LINES_SCHEMA,
    SALES,
    SERVICES,
    STAY_KEY,
)
from smeltery.sources.inputs import read_input
from smeltery.sources.journal import CommitLog
from smeltery.sources.tables import Table
from smeltery.streaming import healthcare, warehouse
from smeltery.streaming.backfill import Backfill
from smeltery.streaming.running import STATE_SETTINGS, run_available_now
from smeltery.streaming.sinks import UpsertTable, for_each_batch
from tests import awkward
from tests.comparison import assert_same_table, query_tables, collect_sorted

NUM_BATCHES = 3


class StreamSimulator:
    """Feeds randomly ordered rows to a stream in batches and injects a failure right after a sink commit."""

    def __init__(self, spark, folder, monkeypatch, data_dir):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.data_dir = data_dir
        self.target = str(folder / "target")
        self.shuffled = {}

    def stream(self, table_name: str):
        rows = awkward.TABLES[table_name]
        self.shuffled[table_name] = random.Random(3).sample(rows, len(rows))
        (self.folder / table_name).mkdir()
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(str(self.folder / table_name))

    def run(self, writer, restart_writer=None) -> None:
        for batch_index in range(NUM_BATCHES):
            for name, rows in self.shuffled.items():
                (self.folder / name / str(batch_index)).mkdir()
                awkward.write_tables(
                    self.folder / name / str(batch_index),
                    {name: rows[batch_index::NUM_BATCHES]},
                )
            if batch_index == 1:
                self._drain_and_stop(writer)
                writer = restart_writer or writer
            else:
                run_available_now(
                    self.spark,
                    writer,
                    str(self.folder / "checkpoint"),
                    state_partitions=2,
                )

    def assert_defined(self, table, query_name: str) -> None:
        expected = query_tables(self.data_dir, SqlDefinitions().statement(query_name))
        assert_same_table(table.read().toArrow(), expected)

    def _drain_and_stop(self, writer) -> None:
        original_add = CommitLog.add

        def commit_then_fail(*args):
            original_add(*args)
            raise OSError("outage")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="outage"
        ):
            patch.setattr(CommitLog, "add", commit_then_fail)
            run_available_now(self.spark, writer, str(self.folder / "checkpoint"))


@pytest.fixture
def arrivals(spark, tmp_path, monkeypatch, awkward_dir) -> StreamSimulator:
    return StreamSimulator(spark, tmp_path, monkeypatch, awkward_dir)


def test_lines_are_ingested_and_quarantined_exactly_once(spark, arrivals):
    raw = Table(spark, arrivals.target, warehouse.INGESTED_SALES_SCHEMA)
    quarantine = Table(spark, arrivals.target + "_rejects", REJECTED_LINES_SCHEMA)
    arrivals.run(warehouse.ingest_sales(arrivals.stream(DELIVERY), raw, quarantine))
    arrivals.assert_defined(raw, "stream_extract_ingest")
    assert sorted(row.line_no for row in quarantine.read().collect()) == [2, 3, 4]


def test_csv_files_are_ingested_incrementally(spark, tmp_path, monkeypatch):
    raw = Table(spark, str(tmp_path / "raw"), warehouse.INGESTED_SALES_SCHEMA)
    quarantine = Table(spark, str(tmp_path / "quarantine"), REJECTED_LINES_SCHEMA)
    writer = warehouse.ingest_sales_files(f"{tmp_path}/*.csv", raw, quarantine)
    scratch_files = []
    original_number_lines = warehouse.number_lines

    def track_scratch_files(*args):
        lines_df = original_number_lines(*args)
        scratch_files.extend(
            Path(file.removeprefix("file:")) for file in lines_df.inputFiles()
        )
        return lines_df

    monkeypatch.setattr(warehouse, "number_lines", track_scratch_files)
    for order in ("O1", "O2"):
        # Synthetic CSV with a truncated record before its only valid record.
        (tmp_path / f"{order}.csv").write_text(
            f"header\n{order},torn\n\n{order},P1,1,0,0,0,2,1,2\n"
        )
        run_available_now(spark, writer, str(tmp_path / "checkpoint"))
    assert scratch_files and not any(file.exists() for file in scratch_files)
    assert collect_sorted(raw.read().select("sls_order_num", "line_no")) == [
        ("O1", 4),
        ("O2", 4),
    ]
    assert collect_sorted(quarantine.read().select("line_text", "line_no")) == [
        ("O1,torn", 2),
        ("O2,torn", 2),
    ]


def test_facts_are_appended_exactly_once(spark, arrivals, awkward_dir):
    star = build_star_from_inputs(spark, awkward_dir)
    fact = Table(spark, arrivals.target, GOLD_SCHEMAS[FACT_SALES])
    arrivals.run(
        warehouse.stream_sales_to_fact(
            arrivals.stream(SALES), star.customers, star.products, fact
        )
    )
    arrivals.assert_defined(fact, "stream_fact_sales")


def test_upsert_ignores_stale_versions(spark, arrivals):
    customers = UpsertTable(
        spark,
        arrivals.target,
        warehouse.LATEST_CUSTOMERS_SCHEMA,
        ["cst_id"],
        most_batches=1,
    )
    arrivals.run(
        warehouse.stream_customer_upserts(arrivals.stream(CUSTOMERS), customers)
    )
    arrivals.assert_defined(customers, "stream_latest_customers")


def test_late_records_are_aggregated_by_event_date(spark, arrivals):
    daily_metrics = UpsertTable(
        spark, arrivals.target, warehouse.DAILY_QUALITY_SCHEMA, ["order_date"]
    )
    arrivals.run(
        warehouse.stream_daily_quality_metrics(arrivals.stream(SALES), daily_metrics)
    )
    arrivals.assert_defined(daily_metrics, "stream_daily_sales_quality")


def test_admissions_are_deduplicated_across_restarts(spark, arrivals):
    stays = UpsertTable(spark, arrivals.target, healthcare.STAYS_SCHEMA, STAY_KEY)
    arrivals.run(
        healthcare.stream_deduplicated_stays(arrivals.stream(ADMISSIONS), stays)
    )
    arrivals.assert_defined(stays, "stream_admissions_dedup")


def test_cohort_join_is_independent_of_arrival_order(spark, arrivals):
    cohort = Table(spark, arrivals.target, healthcare.BACK_PAIN_COHORT_SCHEMA)
    patients_df = arrivals.stream(PATIENTS)
    services_df = arrivals.stream(SERVICES)
    initial_writer = healthcare.stream_cohort(
        patients_df, services_df, "back_pain", cohort, spread=5
    )
    restart_writer = healthcare.stream_cohort(
        patients_df, services_df, "back_pain", cohort, spread=9
    )
    arrivals.run(initial_writer, restart_writer)
    arrivals.assert_defined(cohort, "stream_readmission_cohort")


@pytest.mark.parametrize("files", [1, 7])
def test_backfill_runs_multiple_batches_and_restores_session_config(
    spark, tmp_path, awkward_dir, files
):
    patients_df = read_input(spark, awkward_dir, PATIENTS)
    patients_df.repartition(files).write.parquet(str(tmp_path / f"{PATIENTS}.parquet"))
    backfill = Backfill(spark, str(tmp_path))
    batch_sizes = []
    backfill.run(
        for_each_batch(
            backfill.stream(PATIENTS),
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )
    )
    assert len(batch_sizes) >= 3
    assert sum(batch_sizes) == patients_df.count()
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_new_hot_key_is_salted_after_restart(spark, tmp_path, arrivals):
    cohort = Table(spark, arrivals.target, healthcare.BACK_PAIN_COHORT_SCHEMA)
    writer = healthcare.stream_cohort(
        arrivals.stream(PATIENTS), arrivals.stream(SERVICES), "back_pain", cohort
    )
    for name, rows in {
        SERVICES: awkward.TABLES[SERVICES],
        PATIENTS: [("P10", n, "Yes") for n in range(400)],
    }.items():
        awkward.write_tables(tmp_path / name, {name: rows})
        run_available_now(
            spark, writer, str(tmp_path / "checkpoint"), state_partitions=16
        )
    rows_per_task = [
        count
        for _, count in cohort.read().groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 400 / 3


def test_backfill_batch_count_scales_with_input_size(spark, tmp_path, awkward_dir):
    patients_df = read_input(spark, awkward_dir, PATIENTS)
    input_dir = tmp_path / f"{PATIENTS}.parquet"
    patients_df.repartition(12).write.parquet(str(input_dir))
    batch_bytes = 2 * max(file.stat().st_size for file in input_dir.glob("*.parquet"))
    backfill = Backfill(spark, str(tmp_path), batch_bytes=batch_bytes)
    batch_ids = []
    backfill.run(
        for_each_batch(
            backfill.stream(PATIENTS), lambda _, batch_id: batch_ids.append(batch_id)
        )
    )
    assert len(batch_ids) == 6
