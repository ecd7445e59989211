"""Small test tables of edge-case rows. All people, records and malformed lines are synthetic."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery import schemas
from smeltery.runtime.session import create_small_dataframe

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def make_df(spark: SparkSession, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def inject_failure(df: DataFrame, name: str, when: str = "true") -> DataFrame:
    """Return ``df`` with column ``name`` set to fail the task when evaluated on rows matching ``when``."""
    failure = F.when(
        F.expr(when) & (F.spark_partition_id() >= 0), F.raise_error("outage")
    )
    return df.repartition(2).withColumn(name, failure.otherwise(F.col(name)))


def make_file_lines(table_name: str, file_name: str, lines: list[str]) -> list[tuple]:
    """Build the delivery rows for one file, numbering its lines from 1."""
    return [
        (file_name, line_no, table_name, text) for line_no, text in enumerate(lines, 1)
    ]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(schemas.INPUT_SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_rows(count: int, *choices: list) -> list[tuple]:
    """Sample ``count`` rows from per-column ``choices``, then add ``count // 2`` rows of the first choices."""
    rng = random.Random(count)
    rows = [tuple(rng.choice(values) for values in choices) for _ in range(count)]
    return rows + [tuple(values[0] for values in choices)] * (count // 2)


def _admission_choices(name: str) -> list:
    valid_dates = [
        "1/2/2023",
        "2023-01-05",
        " 01/05/2023 ",
        "2/29/2024",
        "2024-03-01",
        "3/31/2024",
    ]
    invalid_dates = [
        "2/29/2023",
        "13/1/2023",
        "2023-1-5",
        "0000-01-01",
        "2023-01-05\n",
        "",
        None,
    ]
    choices_by_column = {
        "sno": ["9", "10", "", "é", None],
        "mrd_no": ["7", "8", "7 ", "0", None],
        "doa": valid_dates * 3 + invalid_dates,
        "dod": valid_dates * 3 + invalid_dates,
        "age": [40, 9, 100, -1, 999, None],
        "duration_of_stay": [1, 2, 4, 5] * 12 + [-3, 60, INT_MAX, None],
        "duration_of_intensive_unit_stay": [0, None],
    }
    if name in schemas.LAB_COLUMNS:
        return [
            "1.5",
            " 12 ",
            "007",
            "<84",
            "9,5",
            "-3",
            "1.",
            "1234567890",
            "",
            " ",
            None,
        ]
    return choices_by_column.get(name, ["0", "1", "1 ", "", None])


def _admission_line(**fields: str) -> str:
    names = schemas.HEALTHCARE_SCHEMAS[schemas.ADMISSIONS].names
    return ",".join(fields.get(name, "1") for name in names)


_YES_FIELDS = ",Yes" * 9

_DELIVERY = [
    *make_file_lines(
        schemas.CUSTOMERS,
        "customers.csv",
        [
            "﻿any header\r",
            "1,K1,Ann,Lee,S,F,2024-12-01\r",
            "2,K2,Old,Row,M,M,1999-01-01",
            '-9,k9 , "Bo" ,,m,,\r',
            "+0099,K99," + "😀" * 50 + ",X,S,F,2024-02-29",
            ",K0,No,Id,S,F,2024-01-01",
            "",
            "\r",
            " ",
            "9223372036854775808,K,A,B,S,F,2024-01-01",
            "5,K," + "x" * 51 + ",B,S,F,2023-02-29",
            "5,K,A,B,S,F,2024-1-1",
            "5,K,A,B,S,F,2024-01-01 00:00:00",
            "5,K,A,B,S,F,2024-01-01\r\r",
            "5,K,A,B,S,F,2024-01-01,",
        ],
    ),
    *make_file_lines(schemas.CUSTOMERS, "header_only.csv", ["cst_id"]),
    *make_file_lines(
        schemas.PRODUCTS,
        "products.csv",
        [
            "header",
            "20,aa-bb-p1 ,Corrected,7,M,2023-01-01,",
            "21,AA-BB-P1,Back-dated,,r ,2022-06-01 08:30:00,2020-01-01",
            "22,,No key,1,T,,",
            "23,CC-DD-P9,New,3,S,2024-10-01,",
            "23,CC-DD-P9,New,3,S,2024-10-01,",
            "24,CC-DD-P9,Bad,3,S,2024-10-01 24:00:00,",
            "25,CC-DD-P9,Bad,2147483648,S,2024-10-01T00:00:00,",
        ],
    ),
    *make_file_lines(
        schemas.SALES,
        "sales.csv",
        [
            "header",
            "o1 ,P1,1,20241001,20241002,20241003,20,2,10\r",
            "O7,P9,99,20230230,0,,-2147483648,-1,",
            "O7,P9,99,20230230,0,,-2147483648,-1,",
            ",P1,1,20241001,20241002,20241003,20,2,10",
        ],
    ),
    *make_file_lines(
        schemas.SALES,
        "all_bad.csv",
        [
            "header",
            "O8,P1, 1,1,1,1,1,1,1",
            "O8,P1,1,1,1,1,1.0,1,1",
            "O8,P1,1,1,1,1,1,٣,-",
        ],
    ),
    *make_file_lines(
        schemas.LOCATIONS, "places.csv", ["h", "K-1,DE", "K-1, usa", ",", "K-9"]
    ),
    *make_file_lines(
        schemas.DEMOGRAPHICS,
        "people.csv",
        ["h", "NASK9,2025-01-02,F", "K1,0000-01-01,M"],
    ),
    *make_file_lines(
        schemas.CATEGORIES, "categories.csv", ["h", "AA_BB,Tents, Dome ,Yes"]
    ),
    *make_file_lines(
        schemas.ADMISSIONS,
        "sound.csv",
        [
            '"broken header',
            _admission_line(sno='"a,""b"""', age='"+62"', hb="", ef='""', dm=" 1 ")
            + "\r",
            _admission_line(
                outcome='"' + 'long ""note"", ' * 3000 + '"', duration_of_stay=""
            ),
        ],
    ),
    *make_file_lines(schemas.ADMISSIONS, "gap.csv", ["h", _admission_line(), ""]),
    *make_file_lines(
        schemas.ADMISSIONS,
        "quotes.csv",
        ["h", _admission_line(sno='a"b'), _admission_line()],
    ),
    *make_file_lines(
        schemas.ADMISSIONS,
        "age.csv",
        ["h", _admission_line(), _admission_line(age='""')],
    ),
    *make_file_lines(
        schemas.SERVICES,
        "new.csv",
        [f'N1,"a, ""b"""{_YES_FIELDS}\r', f'n1,""{_YES_FIELDS}'],
    ),
    *make_file_lines(
        schemas.SERVICES, "known.csv", [f"N2,Lab{_YES_FIELDS}", f"P10,{_YES_FIELDS}"]
    ),
    *make_file_lines(
        schemas.SERVICES, "twice.csv", [f'"N2",Lab{_YES_FIELDS}', f",Lab{_YES_FIELDS}"]
    ),
    *make_file_lines(
        schemas.SERVICES,
        "torn.csv",
        [f'N1,"Lab"x{_YES_FIELDS}', "", f"N3{_YES_FIELDS}"],
    ),
]

_INT_DATES = [20230101, 20230102, 20230301, 20240229] * 3
_INT_DATES += [
    20230229,
    20231301,
    20230100,
    99991231,
    10000101,
    2023011,
    0,
    -1,
    INT_MAX,
    None,
]

TABLES = {
    schemas.CUSTOMERS: generate_rows(
        40,
        [1, 2, 3, 4, 5, 6, 7, 8, -(2**63), 2**63 - 1, None],
        ["K1", "k1 ", " K1", "K2", "K3", "K4", "K5", "", " ", None],
        ["Ann", " Ann ", "Ann\t", " Bo", "￿", "😀", "  ", "", None],
        ["Lee", "Lee ", None],
        ["S", " m ", "Single", "", None],
        ["F", "m", "Female", "X", None],
        [date(2020, 1, 1), date(2024, 12, 1), None],
    ),
    schemas.PRODUCTS: generate_rows(
        50,
        [1, 2, 3, 4, None],
        [
            "AA-BB-P1",
            "aa-bb-p1 ",
            "AA_BB-P1",
            "AA-BBxP1",
            "CC-DD-P1",
            "CC-DD-P2",
            "AA",
            "",
            None,
        ],
        ["Tent", "tent", None],
        [5, -2, 0, None],
        ["M ", "r", "S", "T", "X", None],
        [
            datetime(2023, 1, 1),
            datetime(2023, 1, 1, 9),
            datetime(2023, 3, 1),
            datetime(2021, 5, 5),
            None,
        ],
        [datetime(2023, 1, 1), None],
    ),
    schemas.SALES: [
        *generate_rows(
            120,
            ["O1", "o1 ", " O1", "O2", "", None],
            ["P1", "p1 ", "P2", "P9", "", None],
            [1, 2, 3, 99, 404, -9, None],
            _INT_DATES,
            _INT_DATES,
            _INT_DATES,
            [20, 25, -7, 0, INT_MIN, None],
            [2, 1, -1, 0, None],
            [10, -10, 0, INT_MIN, None],
        ),
        ("O3", "P8", 404, 20230101, 20230101, 20230101, 1, 100_000, INT_MAX),
    ],
    schemas.DEMOGRAPHICS: generate_rows(
        24,
        ["NASK4", "NASK1", "nask2", "NASNASK1", " NASK3", "K3 ", "NAS", "", None],
        [
            date(1980, 1, 1),
            date(1924, 12, 31),
            date(1925, 1, 1),
            date(2025, 1, 1),
            date(2999, 1, 2),
            None,
        ],
        ["F", " male ", "FEMALE", "M\r", "", None],
    ),
    schemas.LOCATIONS: generate_rows(
        22,
        ["K-5", "K-1", "-k--2 ", "K3", "K-8", "K-9", "-", None],
        ["DE", " us ", "USA", " peru ", "DE\t", " ", None],
    ),
    schemas.CATEGORIES: [
        ("AA_BB", "Tents", " Dome", "Yes"),
        ("aa_bb ", "Tents ", None, "No"),
        ("ZZ_ZZ", "Unused", "", " "),
        (None, None, None, None),
    ],
    schemas.ADMISSIONS: generate_rows(
        150,
        *map(_admission_choices, schemas.HEALTHCARE_SCHEMAS[schemas.ADMISSIONS].names),
    ),
    schemas.STAFFING: generate_rows(
        200,
        [2020, 2021, 2022, 2024, INT_MIN, INT_MAX, None],
        [*range(1, 40), None],
        [
            *[
                "OAK CARE-EAST",
                " OAK  CARE - EAST",
                "OAK CARE-EASTERN",
                "OAK CAR-EAST",
                "oak care",
            ],
            *["ELM_1", "ELMX1", "ASH", "ÄSH", "A😀H", "A", "- -", "  ", "", None],
            *(f"SITE {number} HALL" for number in range(150)),
        ],
        [date(2020, 1, 1), None],
        [date(2020, 12, 31)],
        ["North", "North", "South", "Statewide", "statewide", None],
        [None, "Public", "Charitable", " Public", "", " "],
        ["Nursing", None],
        [100, -100, 0, 7, None],
        [0.1] * 12 + [0.2, 900.0, float("nan"), float("-inf"), None],
    ),
    schemas.NAME_RULES: [
        (7, "OAK CARE-E", "OAK UNITED"),
        (1, "OAK ", "OAK CARE-EAST"),
        (3, "ELM_", "OAK TREE"),
        (4, "NOWHERE%", "NOTHING"),
    ],
    schemas.PATIENTS: generate_rows(
        60,
        ["P10", "P11", "P12", "P13", "p10", "P10 ", "P99", None],
        [0, 9, 10, 45, -5, INT_MAX, None],
        ["Yes", "No", "yes", "Yes ", "", None],
    ),
    schemas.SERVICES: [
        ("P10", "Lab", *["Yes"] * 9),
        ("P11", 'a,\n"b"', *["No"] * 9),
        ("P12", "", *["yes", "No", "", "Yes ", "Yes"], *["No"] * 4),
        ("P13", "Lab", *["No"] * 9),
        ("P77", "Lab", *["Yes"] * 9),
    ],
    schemas.DELIVERY: _DELIVERY,
}
