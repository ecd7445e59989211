"""End-to-end CLI tests using CSV files with synthetic data."""

from itertools import groupby

import pytest

from smeltery.cli import main
from smeltery.jobs import all_jobs
from smeltery.plans.warehouse.gold import StarSchema
from smeltery.schemas import ADMISSIONS, DELIVERY, PATIENTS, PRODUCTS, SALES, SERVICES
from smeltery.sources.inputs import read_input
from smeltery.sources.tables import Table
from tests import awkward


@pytest.fixture
def source(tmp_path) -> str:
    for (file_name, table), lines in groupby(
        awkward.TABLES[DELIVERY], lambda line: (line[0], line[2])
    ):
        (tmp_path / f"{table}_{file_name}").write_bytes(
            "".join(line[3] + "\n" for line in lines).encode()
        )
    return str(tmp_path)


def test_imports_healthcare_tables_and_runs_job(spark, tmp_path, source, capsys):
    data_dir = str(tmp_path / "tables")
    (tmp_path / "patient.csv").write_text(
        "id,age,readmis\nN1,61,Yes\nN2,30,Yes\nn1,,No\n"
    )
    for table in (ADMISSIONS, SERVICES, PATIENTS):
        main(
            ["import", table, "--source", f"{source}/{table}*.csv", "--data", data_dir]
        )
    assert read_input(spark, data_dir, ADMISSIONS).count() == 2
    assert Table.open(spark, f"{data_dir}/{ADMISSIONS}_refused").read().count() == 3

    main(["run", "readmission_cohort", "--data", data_dir])
    stdout = capsys.readouterr().out
    assert "|N1 " in stdout
    assert "|N2 " not in stdout


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(all_jobs())
