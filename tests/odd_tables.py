"""Small tables of edge-case rows. All names, numbers, messages and malformed files are synthetic test data."""

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accordant.sources.tables import SCHEMAS

LINEITEM_SCHEMA = (
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_returnflag string, l_shipdate timestamp"
)

ENTITIES = [
    (2, "ALDORIA", "AL", "ALD", ["Republic of Aldoria", "Алдория", "aldoria", None]),
    (3, "Nambria", "NA", "nam", None),
    (5, "BELLMARK", "", None, ["Bell-Mark", "Aldoria"]),
    (7, "CÔTE VERTE", "cv", "CVE", []),
    (8, "NORTH ALDORIA", "AL", "ALD", ["N. Aldoria", "Bellmark"]),
    (9, "Aldoria", None, "OLD", ["Old Aldoria"]),
    (11, "GROSSLAND", "GR", "GRO", ["Greatland"]),
    (12, "DOTLAND", "DO", "DOT", ["..."]),
]
LABELS = [
    *["Aldoria"] * 8,
    *(
        " a.l.d. ",
        "АЛДОРИЯ",
        "Old Aldoria",
        "NA",
        "na",
        " NA",
        "Bell-Mark",
        "Côte  Verte",
        "Côte Verte",
    ),
    *(
        "N. Aldoria",
        "Großland",
        "Greatland",
        "Aldorya",
        "Aldoryo",
        "All regions",
        'The "Isles", etc',
        "Two\nlines",
    ),
    *("NAN", "n.a.n", "??", " ", "", "null", None),
]
YEARS = [
    *(
        "2021",
        "2022",
        "2022",
        " 2023 ",
        "2021-02-30",
        "20211345",
        "20210304",
        "31.12.99",
        "30.02.21",
        "05/06/1850",
    ),
    *("FY 2021/22", "2,022", "2100.0", "2262", "9999", "tbd", "n/a", None),
]
PLAIN_NUMBERS = [
    "5",
    "5.0",
    "70.5",
    "74",
    "-5",
    "-0.0",
    "0",
    "1e2",
    ".594",
    "120",
    "120.5",
    " 7 ",
    "",
    "NaN",
]
NUMBERS = [
    *PLAIN_NUMBERS,
    "71.4 yrs",
    "1,257.49",
    "66,5",
    "3.24e-01",
    "-99.9",
    "0.00001",
    "1234567",
    "inf",
    None,
]
DOUBLES = [5.0, 70.5, 74.0, 3.25, 0.0, -0.0, -1.5, nan, None]
FOOTNOTES = [
    None,
    None,
    None,
    "",
    "N/A",
    "12",
    " est.",
    'a "b", c\\',
    "one\ntwo",
    "one\r\ntwo",
    "x" * 9000,
]

HEADERS = [
    ["Country", "Year", "GDP", "Population", "Life Expectancy"],
    ["Country", "Year", "GDP", "Population", "Life Expectancy"],
    [
        "country_name",
        "iso_alpha2",
        "iso_alpha3",
        "gdp",
        "population",
        "year",
        "life_expectancy",
    ],
    ["Nation ", "Male share", "Popularity", "yyyy", "note", "note"],
    ["col1", "col2", "gdp_usd"],
    ["country population", "gdp"],
    ["gdp", "gdp", "year"],
]
VALID_FILE = """country,year,gdp,pop,le
Aldoria,2021,5,6,70
ALD,2021,7,,71
Greatland,,8,9,72
CV,2020,,3,73
,2020,1,2,3
"""
EDGE_CASE_FILES = [
    b"",
    b"\xef\xbb\xbf",
    b"country,gdp\n",
    b'country,gdp\nAldoria,"5\n',
    b"country\na,b\nc,d\n",
    b'\n\r\ncountry;note\r"Al""d"oria; "x;\ny" z\r \r5" disk;a"b\r;\r"";;',
    b"\xef\xbb\xbfnation\tle\nC\xf4te Verte\t 70\n",
    b"a,b\n1e999,1\n2e999,1.0\n3,1\n",
    b"year,pop\n2021,1\n2021.5,1\n1e10,1\n2021,1\n2021,1\n",
    b"country,gdp\n" + b"too,many,fields\n" * 9 + b"Aldoria,5\n" * 25,
    b"country,gdp\n" + b"Aldoria,5\n" * 20 + b'"never closed',
]
CONFIGS = [
    "{}",
    "{}",
    '{"conflict_policy": "keep_first_row"}',
    '{"conflict_policy": null, "missing_imputation": "mean", "colour": "red"}',
    '{"year_imputation": "default", "default_year": 2020, "missing_imputation": "column_mean"}',
    '{"year_imputation": "default", "default_year": "2020", "conflict_policy": "keep_first_row"}',
    '{"default_year": 2020.5, "year_imputation": "default", "missing_imputation": "mean"}',
    '{"conflict_policy": "newest"}',
    '{"conflict_policy": 5}',
    '[{"conflict_policy": "newest"}]',
    '{"conflict_policy": "newest"',
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in {**SCHEMAS, "lineitem": LINEITEM_SCHEMA}.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    timestamps = [
        datetime(2025, 3, 31, 23, tzinfo=UTC) + timedelta(hours=hours)
        for hours in (0, 1, 24, 25, 2300, 4500)
    ]
    owner_ids = [1] * 9 + [2]
    workspace_ids = [1, 1, 2, 3, 9]
    file_ids = range(1, 38)
    job_ids = range(1, 42)

    def generate_rows(size: int, *choices) -> list[tuple]:
        """Generate rows with shuffled ids from 1 to ``size`` and a random value from each list of choices."""
        return [
            (row_id, *map(rng.choice, choices))
            for row_id in rng.sample(range(1, size + 1), size)
        ]

    def generate_link_rows(size: int, left_ids, right_ids, *choices) -> list[tuple]:
        return list(
            {
                row[1:3]: row[1:]
                for row in generate_rows(size, left_ids, right_ids, *choices)
            }.values()
        )

    contents = (
        [VALID_FILE.encode()] * 4
        + [_generate_csv_file(rng) for _ in range(21)]
        + EDGE_CASE_FILES
    )
    uploads = generate_rows(
        len(contents), owner_ids, [*workspace_ids, None], ["a.csv", "ü.txt"], timestamps
    )
    toggles = generate_rows(
        50, owner_ids, workspace_ids, file_ids, [True, False, None], timestamps
    )
    updates = generate_rows(
        50,
        job_ids,
        ["running", "running", "succeeded", "failed", "FAILED"],
        [None, "out of ink"],
        timestamps,
    )
    metric_values = [*DOUBLES, inf, -inf, 1234567.0]
    names = [
        "ALDORIA",
        "aldoria",
        "",
        None,
        "Ａ",
        "😀",
        "ÉLAN",
        *(f"PLACE {index}" for index in range(12)),
    ]
    canonical_choices = (
        names,
        ["AL", "", None],
        ["ALD"],
        metric_values,
        [5.0],
        [2020, 2020, 1800, None],
        metric_values,
    )
    stored_rows = generate_rows(
        150, [1] * 14 + [2, 2, 3, 3, *range(4, 24)], timestamps, *canonical_choices
    )
    return {
        "country_aliases": ENTITIES,
        "economy_rows": generate_rows(50, LABELS, DOUBLES, DOUBLES, FOOTNOTES),
        "health_rows": _append_duplicates(
            generate_rows(50, LABELS, YEARS, NUMBERS, NUMBERS, FOOTNOTES)
        ),
        "bulletin_rows": _append_duplicates(
            generate_rows(
                150,
                ["a", "A", "b", ""],
                LABELS,
                YEARS,
                *[NUMBERS] * 3,
                FOOTNOTES,
                [*timestamps, None],
                timestamps,
            )
        ),
        "uploads": [(*upload, contents[upload[0] - 1]) for upload in uploads],
        "workspaces": generate_rows(4, owner_ids, ["Census", ""], [None], timestamps),
        "workspace_sources": generate_link_rows(
            40, workspace_ids, file_ids, [True, True, False], [0, 0, 1]
        ),
        "source_toggles": toggles + toggles[:5],
        "job_requests": generate_rows(
            40, owner_ids, [*workspace_ids, None], ["run"], CONFIGS, timestamps
        ),
        "job_sources": generate_link_rows(
            95, job_ids, [*file_ids, *range(1, 26), *[1, 2, 3, 4] * 8], [0, 1]
        ),
        "job_updates": updates + updates[:8],
        "stored_rows": [
            (row_id, dataset_id, None if dataset_id < 4 else dataset_id // 2, *rest)
            for row_id, dataset_id, *rest in stored_rows
        ],
        "lineitem": [
            row[1:]
            for row in generate_rows(
                40,
                [1, 2, 3],
                [7, 8, None],
                [9, None],
                [1, 2, None],
                DOUBLES,
                DOUBLES,
                ["A", "", "5", None],
                timestamps,
            )
        ],
    }


def _append_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + [(row[0] + 1000, *row[1:]) for row in rows[:10]]


def _generate_csv_file(rng: Random) -> bytes:
    header = rng.choice(HEADERS)
    delimiter = rng.choice(",;\t")
    pools = [
        LABELS,
        *(rng.choice([PLAIN_NUMBERS, PLAIN_NUMBERS, NUMBERS, YEARS]) for _ in header),
    ]

    def format_field(cell: str | None) -> str:
        text = cell or ""
        needs_quotes = (
            any(char in text for char in (delimiter, '"', "\n")) or rng.random() < 0.1
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_record() -> str:
        field_count = len(header) + rng.choice([0] * 8 + [-1, 1])
        return (delimiter + rng.choice(["", "", " "])).join(
            format_field(rng.choice(pool)) for pool in pools[:field_count]
        )

    records = [generate_record() for _ in range(rng.randint(1, 9))]
    text = rng.choice(["\n", "\r\n"]).join(
        [delimiter.join(header), *records, "", records[0]]
    )
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), errors="replace")
