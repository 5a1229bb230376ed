"""Test the merge and its conflict counts against a row-by-row reference implementation of the equivalent outer join."""

from collections import Counter, namedtuple
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from accordant.config import KEEP_FIRST_NON_NULL, KEEP_FIRST_ROW
from accordant.errors import ConfigError
from accordant.operators.duplicates import resolve_duplicates
from accordant.operators.scoring import DEDUCTION_COLUMNS, compute_weighted_scores
from accordant.schema import CANONICAL_COLUMNS, NUMERIC_FIELDS
from tests.support import assert_same_rows, create_df

SOURCES = ["first", "second", "third", "fourth"]
Cleaned = namedtuple("Cleaned", ["source", "priority", "row_id", *CANONICAL_COLUMNS])


def generate_rows():
    rng = Random(0)
    codes = ["A", "B", None]
    numbers = [1.0, 2.0, 3.0, None, None]
    choices = (
        ["", *"BCDEFGHIJKLM"],
        codes,
        codes,
        numbers,
        numbers,
        [2020, 2021, None],
        numbers,
    )
    return [
        Cleaned(source, priority, row_id, *map(rng.choice, choices))
        for priority, source in enumerate(SOURCES)
        for row_id in range(24)
    ]


ROWS = generate_rows()
NAMES = {row.country_name for row in ROWS}


def reference_outer_join(country_name, sources=SOURCES):
    """Return the Cartesian product of a country's rows across the sources that contain it, in nested-loop order."""
    groups = [
        [
            row
            for row in ROWS
            if (row.source, row.country_name) == (source, country_name)
        ]
        for source in sources
    ]
    return list(product(*filter(None, groups)))


def first_non_null(values):
    return next((value for value in values if value is not None), None)


def coalesce_column(joined_rows, column):
    return first_non_null(getattr(row, column) for row in joined_rows)


def resolve_by_policy(country_name, column, policy):
    values = [
        coalesce_column(joined_rows, column)
        for joined_rows in reference_outer_join(country_name)
    ]
    return values[0] if policy == KEEP_FIRST_ROW else first_non_null(values)


def get_candidate_values(country_name, field):
    values = (
        coalesce_column(joined_rows, field)
        for joined_rows in reference_outer_join(country_name)
    )
    return [value for value in dict.fromkeys(values) if value is not None]


def count_merge_conflicts():
    return Counter(
        (row.source, row.country_name, field, existing, incoming)
        for row in ROWS
        for joined_rows in reference_outer_join(
            row.country_name, SOURCES[: row.priority]
        )
        for field in NUMERIC_FIELDS
        if None
        not in (
            existing := coalesce_column(joined_rows, field),
            incoming := getattr(row, field),
        )
        and existing != incoming
    )


def test_resolve_duplicates_applies_policies_to_arbitrary_schema(spark):
    rows = [
        (2, "A", 1.0),
        (1, "A", None),
        (3, "A", 2.0),
        (4, None, 5.0),
        (5, None, 5.0),
    ]
    df = create_df(spark, "place int, `the.key` string, value double", rows)

    def deduplicate(policy):
        return resolve_duplicates(df, ["the.key"], ["value"], F.col("place"), policy)

    assert_same_rows(deduplicate(KEEP_FIRST_NON_NULL), [("A", 1.0, 3, ["value"])])
    assert_same_rows(
        deduplicate(KEEP_FIRST_ROW), [("A", None, 3, ["value"]), (None, 5.0, 2, [])]
    )
    with pytest.raises(ConfigError):
        deduplicate("newest")


def test_weighted_deductions_are_rounded_after_each_source(spark):
    rng = Random(0)
    runs = {
        run: [(2, rng.randint(0, 9)) for _ in range(rng.choice([1, 2, 4]))]
        for run in range(40)
    }
    # Use more sources than fit in one aggregation block, with rounding ties throughout.
    runs[40] = [(1, rng.choice([0, 2500, 3000])) for _ in range(5000)]
    sources = [
        (run, priority, row_count, *[hundredths / 100] * (len(DEDUCTION_COLUMNS) + 1))
        for run, files in runs.items()
        for priority, (row_count, hundredths) in enumerate(files)
    ]
    schema = ", ".join(
        [
            "run int, priority int, row_count bigint",
            *[f"{name} double" for name in (*DEDUCTION_COLUMNS, "score")],
        ]
    )

    def compute_expected_scores(files):
        contributions = [
            Fraction(count * hundredths, sum(count for count, _ in files))
            for count, hundredths in files
        ]
        total = 0
        for contribution in contributions:
            total = round(total + contribution)
        return total / 100, round(sum(contributions)) / 100

    scores = compute_weighted_scores(create_df(spark, schema, sources), ["run"]).select(
        "run", "missing_points", "score"
    )
    assert_same_rows(
        scores, [(run, *compute_expected_scores(files)) for run, files in runs.items()]
    )
