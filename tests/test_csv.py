"""CSV reader tests using files with synthetic data, including malformed lines."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from smeltery.schemas import INT, LINES_SCHEMA, TEXT, columns
from smeltery.sources.csv_files import delivery_paths, read_csv, read_lines
from smeltery.sources.csv_lines import CsvLayout, parse_lines
from tests.awkward import make_file_lines, make_df
from tests.comparison import collect_sorted
from tests.sessions import create_isolated_session

PEOPLE_SCHEMA = columns(id=INT, name=TEXT)


def test_numbers_lines_across_file_splits(spark, tmp_path):
    lines = [
        f"{number},é{'x' * (number % 40)}\r" if number % 7 else ""
        for number in range(1, 900)
    ]
    content = "\n".join(lines).encode()
    (tmp_path / "large.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content + b"\n"))
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "2000"}
    )
    numbered_lines = collect_sorted(read_lines(session, {"people": str(tmp_path)}))
    assert [row[1:] for row in numbered_lines] == [
        row[1:] for row in make_file_lines("people", "", lines)
    ] * 2


def test_raises_when_table_has_no_files(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, delivery_paths(str(tmp_path), ["people"]))


def test_parses_quoted_fields_and_flags_malformed_lines(spark):
    expected = {
        '1,"a,""b"""\r': (1, 'a,"b"', None),
        '"2",""': (2, "", None),
        ", x ": (None, " x ", None),
        '"",x': (None, "x", "bad_integer"),
        "3": (3, None, "field_count"),
        '4,a"b': (None, None, "bad_quotes"),
        '5,"a" ': (None, None, "bad_quotes"),
        '6,"a': (None, None, "bad_quotes"),
        '"': (None, None, "bad_quotes"),
    }
    lines_df = make_df(
        spark, LINES_SCHEMA, make_file_lines("people", "people.csv", list(expected))
    )
    parsed_rows = parse_lines(
        lines_df, CsvLayout(PEOPLE_SCHEMA, header=False, quoted=True)
    ).collect()
    assert {
        row.line_text: (row.id, row.name, row.reason) for row in parsed_rows
    } == expected


def test_unquoted_layout_preserves_spaces_and_quotes(spark, tmp_path):
    (tmp_path / "people.csv").write_bytes(b'any,header\r\n1, "Ann" \r\n2,\r\n3,"Bo"')
    df = read_csv(spark, str(tmp_path), CsvLayout(PEOPLE_SCHEMA))
    assert collect_sorted(df) == [(1, ' "Ann" '), (2, None), (3, '"Bo"')]


def test_reorders_listed_columns_to_match_schema(spark, tmp_path):
    (tmp_path / "people.csv").write_text('"a,""b""",1\n"",2\n,3\n')
    layout = CsvLayout(columns(id=INT, note=TEXT, name=TEXT), header=False, quoted=True)
    df = read_csv(spark, str(tmp_path), layout, columns=["name", "id"])
    assert collect_sorted(df) == [(1, None, 'a,"b"'), (2, None, ""), (3, None, None)]


def test_read_csv_raises_on_malformed_row(spark, tmp_path):
    (tmp_path / "people.csv").write_text("id,name\n1,Ann\nx,Bo\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_csv(spark, str(tmp_path), CsvLayout(PEOPLE_SCHEMA)).collect()


def test_read_csv_enforces_max_text_length(spark, tmp_path):
    (tmp_path / "people.csv").write_text(f"id,name\n1,{'x' * 51}\n")
    assert (
        read_csv(spark, str(tmp_path), CsvLayout(PEOPLE_SCHEMA, max_text_length=51))
        .first()
        .id
        == 1
    )
    with pytest.raises(Exception, match="name holds text of more than 50"):
        read_csv(
            spark, str(tmp_path), CsvLayout(PEOPLE_SCHEMA, max_text_length=50)
        ).collect()
