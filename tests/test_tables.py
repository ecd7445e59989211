"""Table writes are atomic and avoid rewriting data unnecessarily."""

import pytest
from pyspark.sql import functions as F

from smeltery.runtime.paths import SharedPath, unique_name
from smeltery.schemas import INT, TEXT, columns
from smeltery.sources.catalog import CatalogName
from smeltery.sources.journal import CommitLog
from smeltery.sources.releases import TableGroup
from smeltery.sources.tables import BatchId, ConstraintError, Table
from tests.awkward import inject_failure, make_df
from tests.comparison import sort_rows, collect_sorted
from tests.sessions import create_isolated_session

SCHEMA = columns(id=INT, name=TEXT)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    table = Table(spark, str(tmp_path / "a table"), SCHEMA)
    table.replace(rows((1, "one"), (2, "two"), (None, "none")))
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    empty_df = Table(spark, str(tmp_path), SCHEMA).read()
    assert empty_df.dtypes == [("id", "int"), ("name", "string")]
    assert empty_df.isEmpty()


def test_append_resolves_columns_by_name_and_applies_defaults(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, defaults={"name": "'unnamed'"})
    table.append(make_df(spark, "name string, extra int, id int", [("one", 0, 1)]))
    table.append(make_df(spark, "id int", [(2,)]))
    assert collect_sorted(Table.open(spark, str(tmp_path)).read()) == [
        (1, "one"),
        (2, "unnamed"),
    ]
    with pytest.raises(ValueError, match="lack the columns"):
        table.append(make_df(spark, "name string", [("three",)]))


def merge_by_id(table: Table, rows) -> None:
    table.merge(rows, F.col("id"))


@pytest.mark.parametrize("write", [Table.replace, Table.append, merge_by_id])
def test_failed_write_leaves_table_unchanged(table, rows, write):
    original_rows = collect_sorted(table.read())
    with pytest.raises(Exception, match="outage"):
        write(
            table, inject_failure(rows((1, "new"), (9, "lost")), "name", when="id = 9")
        )
    assert collect_sorted(table.read()) == original_rows


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter(F.col("id") == 1))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)
    (superseded_dir,) = table.superseded_folders()
    assert superseded_dir.rpartition("/")[2] in snapshot_df.inputFiles()[0]


def test_append_is_idempotent_per_batch_id(table, rows):
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
    ):
        table.append(rows((batch_id.number, batch_id.source)), batch_id)
    assert collect_sorted(table.read().filter(F.length("name") == 1)) == [
        (0, "a"),
        (0, "b"),
        (1, "a"),
    ]


def test_merge_replaces_all_rows_with_matching_keys(table, rows):
    initial_files = set(table.read().inputFiles())
    table.append(rows((3, "three"), (3, "again"), (4, "four")))
    merge_by_id(table, rows((3, "new"), (5, "five")))
    assert collect_sorted(table.read().filter(F.col("id") > 2)) == [
        (3, "new"),
        (4, "four"),
        (5, "five"),
    ]
    assert initial_files < set(table.read().inputFiles())
    assert table.read().count() == 6


def test_replaced_rows_do_not_reappear_after_later_merges(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, defaults={"name": "'old'"})
    table.replace(spark.range(4, numPartitions=4))
    for updated_id in (0, 1, 0):
        merge_by_id(table, make_df(spark, SCHEMA, [(updated_id, "new")]))
    assert collect_sorted(table.read()) == [
        (0, "new"),
        (1, "new"),
        (2, "old"),
        (3, "old"),
    ]


def test_merge_does_not_fragment_unaffected_folder(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, defaults={"name": "'old'"})
    table.replace(spark.range(4, numPartitions=4))
    merge_by_id(table, rows((9, "new")))
    assert (table.pieces(), table.read().count()) == (2, 5)


def test_merge_into_many_files_writes_only_source_rows_and_minimal_metadata(
    spark, tmp_path
):
    catalog_name = CatalogName("default", unique_name("merged"))
    table = Table(
        spark,
        str(tmp_path),
        SCHEMA,
        defaults={"name": "'old'"},
        catalog_name=catalog_name,
    )
    table.replace(spark.range(2000, numPartitions=200))
    initial_dirs = set(tmp_path.glob("data_*"))
    merge_by_id(
        table, make_df(spark, SCHEMA, [(key, "new") for key in range(0, 2000, 10)])
    )
    (new_dir,) = set(tmp_path.glob("data_*")) - initial_dirs
    assert spark.read.parquet(str(new_dir)).count() == 200
    assert max(entry.stat().st_size for entry in tmp_path.glob("_journal/*.json")) < 500
    assert len(spark.sql(f"SHOW CREATE TABLE {catalog_name}").first()[0]) < 1500
    assert collect_sorted(spark.table(str(catalog_name)).groupBy("name").count()) == [
        ("new", 200),
        ("old", 1800),
    ]


def test_catalog_reads_match_table_after_merge_append_and_compaction(
    any_size, tmp_path
):
    catalog_name = CatalogName("default", unique_name("merged"))
    table, expected = (
        Table(any_size, str(tmp_path), SCHEMA, catalog_name=catalog_name),
        [],
    )
    merge_keys = {
        "id": (F.col("id"), lambda row: row[0]),
        "name": (F.upper("name"), lambda row: row[1].upper()),
    }
    for key_name, source_rows, expected_fragments in [
        ("id", [(1, "a"), (2, "b"), (None, "c")], 1),
        (None, [(1, "d"), (3, "e")], 2),
        ("id", [(3, "f"), (3, "g"), (None, "h")], 3),
        ("id", [(1, "i")], 2),
        ("name", [(7, "F")], 2),
    ]:
        if key_name:
            key_expr, get_key = merge_keys[key_name]
            table.merge(make_df(any_size, SCHEMA, source_rows), key_expr, most_merges=2)
            expected = [
                row
                for row in expected
                if get_key(row) is None or get_key(row) not in map(get_key, source_rows)
            ]
        else:
            table.append(make_df(any_size, SCHEMA, source_rows))
        expected = sort_rows([*expected, *source_rows])
        assert (
            collect_sorted(table.read())
            == collect_sorted(any_size.table(str(catalog_name)))
            == expected
        )
        assert table.pieces() == expected_fragments
    table.update({"name": F.lit("j")}, where=F.col("id") == 3)
    assert (table.count(), collect_sorted(table.read().filter("id = 3"))) == (
        len(expected),
        [(3, "j")],
    )


@pytest.mark.parametrize("write", [Table.replace, Table.append, merge_by_id])
def test_write_rejects_text_exceeding_max_length(spark, tmp_path, rows, write):
    table = Table(spark, str(tmp_path), SCHEMA, max_text_length=50)
    write(table, rows((1, "é" * 50)))
    with pytest.raises(Exception, match="more than 50 characters"):
        write(table, rows((1, "e" * 51)))
    assert collect_sorted(table.read()) == [(1, "é" * 50)]


def test_update_uses_original_values_and_skips_null_predicates(table):
    table.update(
        {"id": F.col("id") + 10, "name": F.col("id").cast("string")},
        where=F.col("id") != 2,
    )
    assert collect_sorted(table.read()) == [(None, "none"), (2, "two"), (11, "1")]


@pytest.mark.parametrize(
    "bad", [[(3, None)], [(None, "x")], [(1, "again")], [(3, "a"), (3, "b")]]
)
def test_constraints_are_validated_before_write(spark, tmp_path, rows, bad):
    table = Table(spark, str(tmp_path), SCHEMA, required=["name"], primary_key="id")
    table.append(rows((1, "one")))
    with pytest.raises(ConstraintError):
        table.append(rows((2, "two"), *bad))
    assert collect_sorted(table.read()) == [(1, "one")]
    assert table.superseded_folders() == []


def test_commit_log_returns_latest_entry_and_rejects_stale_writer(spark, tmp_path):
    commit_log = CommitLog(SharedPath(spark, tmp_path))
    assert commit_log.latest() == (0, None)
    for version in range(10):
        commit_log.add(version, {"step": version})
        assert commit_log.latest() == (version + 1, {"step": version})
    with pytest.raises(FileExistsError):
        commit_log.add(9, {})


def test_catalog_name_resolves_to_latest_release_across_locations(
    spark, tmp_path, rows
):
    database = unique_name("test")
    for version, folder in enumerate(["first place", "second place", "second place"]):
        group = TableGroup(spark, str(tmp_path / folder), {"people": SCHEMA}, database)
        release = group.draft()
        release.write("people", rows((version, folder)))
        group.publish(release)
        assert collect_sorted(group.by_name("people")) == [(version, folder)]
    (superseded_dir,) = group.superseded_folders()
    assert release.name not in superseded_dir


def test_read_after_large_merge_avoids_shuffle(as_if_large, tmp_path, capsys):
    table = Table(as_if_large, str(tmp_path), SCHEMA)
    target_rows = [(key, "old") for key in [*range(300), 7, None]]
    source_rows = [(key, "new") for key in (7, 8, 8, 900, None)]
    table.replace(make_df(as_if_large, SCHEMA, target_rows))
    merge_by_id(table, make_df(as_if_large, SCHEMA, source_rows))
    merged_df = table.read()
    merged_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted(merged_df) == sort_rows(
        [*(row for row in target_rows if row[0] not in (7, 8)), *source_rows]
    )


@pytest.mark.parametrize("stored", [[], [1, 2, 2, 3, None, None]])
def test_snapshot_has_precomputed_row_count_after_large_merges(spark, tmp_path, stored):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    table = Table(session, str(tmp_path), columns(id=INT))
    table.replace(make_df(session, table.schema, zip(stored)))
    for source_keys in ([], [2, 9, 9, None], [9, 3]):
        merge_by_id(table, make_df(session, table.schema, zip(source_keys)))
        stored = [
            *(key for key in stored if key is None or key not in source_keys),
            *source_keys,
        ]
        snapshot = table.snapshot()
        assert (snapshot.known_count, collect_sorted(snapshot.rows)) == (
            len(stored),
            sort_rows(zip(stored)),
        )


def test_count_scans_merged_table_when_commit_log_has_no_row_count(any_size, tmp_path):
    table = Table(any_size, str(tmp_path), SCHEMA)
    table.replace(
        make_df(any_size, SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    )
    table.update({"name": F.lit("e")}, where=F.col("id") == 2)
    merge_by_id(table, make_df(any_size, SCHEMA, [(1, "f")]))
    assert table.count() == 3


@pytest.mark.parametrize(
    "kept, diverted",
    [([1, 1, None], [9, 9]), ([1, None], []), ([], [9]), ([], [])],
)
def test_release_routes_rows_to_two_tables_even_if_either_is_empty(
    spark, tmp_path, rows, kept, diverted
):
    group = TableGroup(
        spark,
        str(tmp_path / "a group"),
        {"low": columns(id=INT), "high": SCHEMA},
        unique_name("test"),
    )
    draft = group.draft()
    draft.write_or_divert(
        "low", rows(*((key, "x") for key in kept + diverted)), F.col("id") > 5, "high"
    )
    with pytest.raises(FileNotFoundError):
        group.current()
    group.replace({}, draft)
    assert collect_sorted(group.by_name("low")) == sort_rows(zip(kept))
    assert collect_sorted(group.by_name("high")) == [(key, "x") for key in diverted]
    assert {path.name for path in (tmp_path / "a group").iterdir()} == {
        "low",
        "high",
        "_journal",
    }
