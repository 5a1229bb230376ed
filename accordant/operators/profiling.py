"""Describing raw data: per column, and per source as a whole.

Column statistics work on *cells*: rows that name their column and hold their value in ``text``, ``number``
or ``whole``, all null for a missing cell. One plan then serves any number of columns, tables or files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from accordant.dataflow.frames import fill_missing_groups
from accordant.dataflow.joins import skew_aware_join
from accordant.dataflow.storage import checkpoint
from accordant.functions.columns import quoted, sql_text
from accordant.functions.missing import is_missing_marker, null_if_marker, null_if_nan
from accordant.functions.numbers import is_plain_number, plain_number
from accordant.functions.ratios import percentage
from accordant.operators.aliases import AliasLookup, with_label_key
from accordant.schema import ROLES

DEFECT_COUNT_COLUMNS = (
    "missing_cells",
    "duplicate_rows",
    "label_count",
    "unresolved_labels",
    "conversion_failures",
)

# 2^14 registers give a standard error of about 0.8 percent.
_SKETCH_BITS = 14
# Quantiles are off by at most one rank in this many.
_QUANTILE_ACCURACY = 2000


def profile_type_name(kind: DataType) -> str:
    """How a profile calls a stored type: ``numeric``, ``timestamp`` or ``text``."""
    if isinstance(kind, (NumericType, BooleanType)):
        return "numeric"
    return (
        "timestamp"
        if isinstance(kind, (TimestampType, TimestampNTZType, DateType))
        else "text"
    )


def _typed_value_exprs(column: StructField) -> dict[str, str]:
    """Where a column's values go. Integers and times stay whole, so that no two of them fall together."""
    value, kind = quoted(column.name), column.dataType
    if isinstance(kind, (IntegralType, BooleanType)):
        return {"number": value, "whole": value}
    if isinstance(kind, DecimalType):
        return {"number": value, "text": value}
    if isinstance(kind, NumericType):
        return {"number": value}
    if isinstance(kind, TimestampType):
        return {"whole": f"unix_micros({value})"}
    if profile_type_name(kind) == "timestamp":
        return {
            "whole": f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', CAST({value} AS TIMESTAMP_NTZ))"
        }
    return {"text": value}


def unpivot_raw_cells(table: DataFrame, columns: Sequence[StructField]) -> DataFrame:
    """The cells of a table as they are written, by ``column_name``."""

    def cell(column: StructField) -> str:
        slots = {
            "text": "NULL",
            "number": "NULL",
            "whole": "NULL",
        } | _typed_value_exprs(column)
        return (
            f"struct({sql_text(column.name)} AS column_name, CAST({slots['text']} AS STRING) AS text, "
            f"CAST({slots['number']} AS DOUBLE) AS number, CAST({slots['whole']} AS BIGINT) AS whole)"
        )

    return table.selectExpr(f"inline(array({', '.join(map(cell, columns))}))")


def nullify_missing_values(cells: DataFrame, markers: bool = True) -> DataFrame:
    """Raw cells with null for NaN and, if ``markers``, for the missing markers."""
    cells = cells.withColumn("number", null_if_nan(F.col("number")))
    return cells.withColumn("text", null_if_marker(F.col("text"))) if markers else cells


def count_markers(cells: DataFrame, column: Sequence[str]) -> DataFrame:
    """How often each way of writing a missing value occurs in each column of raw cells."""
    marker = (
        F.when(F.expr("text IS NULL AND number IS NULL AND whole IS NULL"), "(null)")
        .when(F.isnan("number"), "(nan)")
        .when(is_missing_marker(F.col("text")), F.col("text"))
    )
    missing = cells.withColumn("marker", marker).filter("marker IS NOT NULL")
    return missing.groupBy(*column, "marker").agg(F.expr("count(*) AS cell_count"))


def infer_types(cells: DataFrame, column: Sequence[str]) -> DataFrame:
    """Per column of text cells: it is ``numeric`` unless one of them is not a plain number."""
    counts = (
        cells.withColumn("is_number", is_plain_number(F.col("text")))
        .groupBy(*column)
        .agg(
            F.expr("count_if(is_number) AS number_cells"),
            F.expr("count_if(NOT is_number) AS text_cells"),
        )
    )
    return counts.selectExpr("*", "if(text_cells = 0, 'numeric', 'text') AS data_type")


def profile_cells(
    cells: DataFrame, column: Sequence[str], infer_numeric: bool = False
) -> DataFrame:
    """Exact counts and the numeric range and mean per column. All missing cells count as one distinct value.

    Cells are first reduced to distinct values, which spreads a column over all tasks and leaves one text
    to parse per value. With ``infer_numeric``, a text column of nothing but numbers is compared by value.
    """
    values = cells.groupBy(*column, "text", "number", "whole").agg(
        F.expr("count(*) AS cells")
    )
    values = values.withColumns(
        {
            "missing": F.expr("text IS NULL AND number IS NULL AND whole IS NULL"),
            "number": F.coalesce(F.col("number"), plain_number(F.col("text"))),
        }
    )
    unique_count = "count(*)"
    if infer_numeric:
        by_number = values.groupBy(*column, "missing", "number")
        values = by_number.agg(
            F.expr("sum(cells) AS cells"), F.expr("count(*) AS spellings")
        )
        unique_count = (
            "if(bool_and(missing OR number IS NOT NULL), count(*), sum(spellings))"
        )
    return values.groupBy(*column).agg(
        F.expr("sum(if(missing, 0, cells)) AS non_null_count"),
        F.expr("sum(if(missing, cells, 0)) AS missing_count"),
        percentage(F.expr("sum(if(missing, cells, 0))"), F.expr("sum(cells)")).alias(
            "missing_percentage"
        ),
        F.expr(f"{unique_count} AS unique_count"),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
        F.expr(
            "sum(number * cells) / sum(if(number IS NULL, NULL, cells)) AS mean_value"
        ),
    )


def estimate_profile(cells: DataFrame, column: Sequence[str]) -> DataFrame:
    """Exact missing counts with a sketched number of distinct values: no cell is shuffled."""
    hashed = cells.selectExpr(
        *column,
        "if(text IS NULL AND number IS NULL AND whole IS NULL, NULL, xxhash64(text, number, whole)) AS fingerprint",
    )
    return hashed.groupBy(*column).agg(
        F.expr("count(fingerprint) AS non_null_count"),
        F.expr("count_if(fingerprint IS NULL) AS missing_count"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(fingerprint, {_SKETCH_BITS})) "
            "+ CAST(bool_or(fingerprint IS NULL) AS INT) AS unique_estimate"
        ),
    )


def profile_table(table: DataFrame) -> DataFrame:
    """The profile of every column of a typed table, in which no text counts as missing."""
    cells = nullify_missing_values(
        unpivot_raw_cells(table, table.schema.fields), markers=False
    )
    columns = [
        (column.name, profile_type_name(column.dataType)) for column in table.schema
    ]
    profile = fill_missing_groups(
        profile_cells(cells, ["column_name"]), ["column_name", "data_type"], columns
    )
    return profile.fillna(0, ["missing_percentage"])


def estimate_quantiles(
    values: DataFrame, groups: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Per group and ``percentile``, an ``estimate`` that is one of the group's non-null values."""
    levels = f"array({', '.join(map(str, percentiles))})"
    shares = f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    sketches = values.groupBy(*groups).agg(
        F.expr("count(value) AS value_count"),
        F.expr(
            f"percentile_approx(value, {shares}, {_QUANTILE_ACCURACY}) AS estimates"
        ),
    )
    estimates = sketches.selectExpr(
        *groups, "value_count", "posexplode(estimates) AS (place, estimate)"
    )
    return estimates.selectExpr(
        *groups, f"{levels}[place] AS percentile", "value_count", "estimate"
    )


def find_magnitude_outliers(
    values: DataFrame, groups: Sequence[str], powers: int = 2, fewest: int = 3
) -> DataFrame:
    """The positive values that are ``powers`` or more powers of ten off the median of their group.

    Such a value has usually lost its decimal point or is in another unit. Groups with less than ``fewest`` values
    are not judged. The median is exact: doubles span some 600 powers, so a group's histogram is always small.
    """
    usable = values.filter("value > 0 AND value < double('inf')")
    placed = checkpoint(usable.selectExpr("*", "int(floor(log10(value))) AS magnitude"))
    group = Window.partitionBy(*groups)
    histogram = placed.groupBy(*groups, "magnitude").count()
    histogram = histogram.withColumns(
        {
            "so_far": F.sum("count").over(group.orderBy("magnitude")),
            "total": F.sum("count").over(group),
        }
    )
    medians = histogram.filter(
        f"total >= {fewest} AND 2 * (so_far - count) < total AND total <= 2 * so_far"
    )
    compared = skew_aware_join(
        placed, medians.selectExpr(*groups, "magnitude AS usual"), groups
    )
    return compared.selectExpr(
        *values.columns, "magnitude - usual AS powers_off"
    ).filter(f"abs(powers_off) >= {powers}")


def profile_sources(
    staged: DataFrame, lookup: AliasLookup, source: Sequence[str]
) -> DataFrame:
    """The counts by which each raw source is scored. Every distinct label is resolved only once."""
    labels = staged.withColumns(_cell_counts()).groupBy(
        *source, "column_count", "has_label", "raw_label"
    )
    labels = labels.agg(
        F.expr("count(*) AS row_count"),
        F.expr("sum(column_count - filled_cells) AS missing_cells"),
        F.expr("sum(text_cells) AS text_cells"),
    )
    return (
        lookup.resolve_tallies(with_label_key(labels, "raw_label"))
        .groupBy(*source, "column_count", "has_label")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(missing_cells) AS missing_cells"),
            F.expr(
                "sum(if(has_label AND row_count > 1, row_count, 0)) AS duplicate_rows"
            ),
            F.expr("sum(if(raw_label IS NULL, 0, row_count)) AS label_count"),
            F.expr(
                "sum(if(raw_label IS NULL OR resolved, 0, row_count)) AS unresolved_labels"
            ),
            F.expr("sum(text_cells) AS conversion_failures"),
        )
    )


def _cell_counts() -> dict[str, Column]:
    """How many raw cells a staged row has, how many are filled, and how many are text that is no plain number."""
    mapped = [f"int({field}_column IS NOT NULL)" for field in ROLES]
    filled = [
        f"int({field}_text IS NOT NULL OR {field}_number IS NOT NULL)"
        for field in ROLES
    ]
    texts = [
        F.when(~is_plain_number(F.expr(f"{field}_text")), 1).otherwise(0)
        for field in ROLES
    ]
    return {
        "column_count": F.expr(" + ".join([*mapped, "array_size(extras)"])),
        "filled_cells": F.expr(
            " + ".join([*filled, "array_size(array_compact(extras))"])
        ),
        "text_cells": sum(
            texts, F.array_size(F.filter("extras", lambda cell: ~is_plain_number(cell)))
        ),
    }


def with_issues(profiles: DataFrame) -> DataFrame:
    """Add ``issues``: a message for each kind of defect that a source profile shows."""
    defects = {
        "duplicate_rows": "Rows that share their label with another",
        "unresolved_labels": "Labels that match no known entity",
        "conversion_failures": "Text cells that are not numbers",
        "missing_cells": "Missing cells",
    }
    issues = ["if(NOT has_label, 'No header names a country column', NULL)"]
    issues += [
        f"if({count} > 0, concat('{defect}: ', {count}), NULL)"
        for count, defect in defects.items()
    ]
    return profiles.selectExpr(
        "*", f"array_compact(array({', '.join(issues)})) AS issues"
    )
