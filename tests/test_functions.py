"""Test column functions against known examples and Python reference implementations."""

import re
from datetime import UTC, date, datetime
from fractions import Fraction
from math import inf, nan
from random import Random

from accordant.functions import csv_text
from accordant.functions.labels import label_key
from accordant.functions.missing import MISSING_MARKERS, null_if_marker
from accordant.functions.numbers import (
    FIRST_NUMBER,
    first_number,
    full_number,
    general_format,
    is_tidy_number,
    plain_number,
)
from accordant.functions.products import exact_product
from accordant.functions.ratios import rounded_ratio
from accordant.functions.roles import find_role, match_roles
from accordant.functions.years import extract_year, utc_date
from accordant.schema import ROLE_HEADERS, ROLES
from tests.support import apply_column_function, create_df


def assert_examples(spark, function, examples, data_type="string"):
    assert (
        dict(zip(examples, apply_column_function(spark, function, examples, data_type)))
        == examples
    )


def test_label_key(spark):
    examples = {
        "  U.S.A. ": "usa",
        "United States of America": "united states of america",
        "Côte  d'Ivoire": "côte divoire",
        "Côte": "cote",
        "a - b\tc\n": "a b c",
        "ΟΔΟΣ": "οδος",
        "İzmir 2": "izmir 2",
        "?!": "",
        None: None,
    }
    assert_examples(spark, label_key, examples)


def test_only_exact_missing_markers_become_null(spark):
    near_misses = ["N/a", " ", "NA ", "none", "n/a,N/A", ",", "A"]
    assert_examples(
        spark,
        null_if_marker,
        dict.fromkeys(MISSING_MARKERS) | {text: text for text in near_misses},
    )


def test_first_number(spark):
    examples = {
        "77.2 years": 77.2,
        "approx. 3.25": 3.25,
        "-5.5": -5.5,
        "-5": 5.0,
        "1,234": 1.0,
        "1e6": 1.0,
        ".594": 0.594,
        "70-72": 70.0,
        "note\n8\n9": 8.0,
        "٣": None,
        "withheld": None,
        None: None,
    }
    assert_examples(spark, first_number, examples)


def test_plain_and_full_numbers(spark):
    examples = {"-5": -5.0, "5.": 5.0, " .5 ": 0.5, "1.1E+2": 110.0} | dict.fromkeys(
        ["1,2", "1.5f", ".", "inf", "5\n"]
    )
    assert_examples(spark, plain_number, examples | {"1,257.49": None})
    assert_examples(spark, full_number, examples | {"1,257.49": 1257.49})


def test_general_format_matches_printf_g(spark):
    rng = Random(0)
    numbers = [
        0.0,
        74.0,
        68.25,
        0.0001,
        0.00001,
        999999.5,
        1234565.0,
        100000.5,
        1e300,
        -2.5e-300,
        inf,
        -inf,
        nan,
    ]
    numbers += [
        round(rng.uniform(-1, 1), rng.randint(1, 9)) * 10 ** rng.randint(-8, 9)
        for _ in range(500)
    ]
    assert apply_column_function(spark, general_format, numbers, "double") == [
        f"{number:g}" for number in numbers
    ]


def test_is_tidy_number_checks_format_round_trip(spark):
    rng = Random(0)
    texts = {
        "".join(rng.choices("-.0001234", k=rng.randint(1, 10))) for _ in range(4000)
    } | {" 74 ", "+1.5"}
    matches = {
        text: match[0] for text in texts if (match := re.search(FIRST_NUMBER, text))
    }
    assert_examples(
        spark,
        is_tidy_number,
        {
            text: text.strip() == f"{float(number):g}"
            for text, number in matches.items()
        },
    )


def test_extract_year(spark):
    texts_by_year = {
        2023: [
            "2023-01-01",
            "23/01/2023",
            "2023.01",
            "Jan 2023",
            "FY 2023/24",
            "2,023",
            "20230115",
            "2023-02-30",
        ],
        1999: ["1999 to 2005", "31.12.99", "x12345 1999"],
        1977: ["01.01.77"],
        2076: ["31.12.76"],
        1850: ["1850", " 1850-06-30 ", "18500630", "30/06/1850"],
        2100: ["2,100.0"],
        None: [
            "9999",
            "45",
            "20211345",
            "1850-0630",
            "1850-02-30",
            "29.02.01",
            "2,101",
            "12:30",
            "today",
            "",
            None,
        ],
    }
    assert_examples(
        spark,
        extract_year,
        {text: year for year, texts in texts_by_year.items() for text in texts},
    )


def test_standalone_year_must_be_in_supported_range(spark):
    assert_examples(
        spark,
        extract_year,
        {
            str(year): year if 1678 <= year <= 2261 else None
            for year in range(1500, 2400)
        },
    )


def test_two_digit_years_use_configured_pivot_year(spark):
    assert_examples(
        spark,
        lambda text: extract_year(text, 2030),
        {"01.01.30": 2030, "01.01.31": 1931},
    )


def test_utc_date_ignores_session_time_zone(splitting_spark):
    examples = {datetime(2025, 3, 31, 23, 59, tzinfo=UTC): date(2025, 3, 31)}
    assert_examples(splitting_spark, utc_date, examples, "timestamp")


def test_ratios_round_half_even_from_exact_fraction(spark):
    fractions = [(2675, 1000), (1, 8), (3, 8), (1, 3), (125 * 10**14 + 1, 10**17)]
    results = apply_column_function(
        spark,
        lambda parts: rounded_ratio(parts[0], parts[1]),
        fractions,
        "array<bigint>",
    )
    assert list(map(Fraction, results)) == [
        round(Fraction(*parts), 2) for parts in fractions
    ]


def test_products_are_exact_or_null_on_overflow(spark):
    factors = [
        ("large", 10**9 + 7, 4),
        ("large", 1, 500),
        ("zero", 0, 1),
        ("zero", 2, 999),
        ("too large", 2, 127),
    ]
    groups = create_df(
        spark, "name string, factor bigint, times bigint", factors
    ).groupBy("name")
    products = dict(groups.agg(exact_product("factor", "times")).collect())
    assert products == {"large": (10**9 + 7) ** 4, "zero": 0, "too large": None}


def test_find_role():
    header = ["Male share", " COUNTRY ", "Country Name", "gdp per head", "GDP_USD"]
    assert [find_role(header, field) for field in ROLES] == [
        "Country Name",
        None,
        "GDP_USD",
        None,
        "Male share",
    ]
    assert find_role(header, "life_expectancy", strict=True) is None


def test_match_roles_is_consistent_with_find_role(spark):
    rng = Random(0)
    names = [name for names in ROLE_HEADERS.values() for name in names]
    names += [
        "Nation ",
        "Male share",
        "Popularity",
        "my_country name",
        "Fiscal Year",
        "col1",
        "",
    ]
    headers = [rng.sample(names, rng.randint(1, 6)) for _ in range(200)]
    for header, roles in zip(
        headers, apply_column_function(spark, match_roles, headers, "array<string>")
    ):
        assert [role and header[role.column_index] for role in roles] == [
            find_role(header, field) for field in ROLES
        ]


def test_detect_delimiter_samples_only_start_of_file(spark):
    contents = [b"", b"a;b,c", b"a;b\tc", b"\t\t,", b";" + b"x" * 8191 + b",,"]
    assert apply_column_function(
        spark, csv_text.detect_delimiter, contents, "binary"
    ) == [",", ",", ";", "\t", ";"]
