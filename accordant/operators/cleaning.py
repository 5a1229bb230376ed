"""Clean staged rows into canonical values. All rules are row-level, so they work for both batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.config import DEFAULTS, Config
from accordant.dataflow.storage import spool
from accordant.functions.columns import names_where, sql_list
from accordant.functions.numbers import first_number, full_number, is_within_bounds
from accordant.functions.years import extract_year
from accordant.operators.aliases import AliasLookup
from accordant.schema import KEY, METRICS, YEAR

# Outcomes of parsing and validating a cell.
OK = "OK"
MISSING = "MISSING"
CONVERSION_ERROR = "CONVERSION_ERROR"
RANGE_VIOLATION = "RANGE_VIOLATION"
REJECTED_OUTCOMES = (CONVERSION_ERROR, RANGE_VIOLATION)

_REJECTION_OUTCOME_BY_COUNTER = {
    "conversion_errors": CONVERSION_ERROR,
    "range_violations": RANGE_VIOLATION,
}


def parse_numeric_fields(staged: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Add the parsed metrics and year, each with a ``<field>_outcome``. A value is null unless its outcome is OK."""
    parsed_columns = {
        f"_{metric}": F.coalesce(
            F.col(f"{metric}_number"), first_number(F.col(f"{metric}_text"))
        )
        for metric in METRICS
    }
    parsed_columns[f"_{YEAR}"] = F.coalesce(
        F.expr(
            "if(try_cast(year_number AS INT) = year_number, try_cast(year_number AS INT), NULL)"
        ),
        extract_year(
            F.col("year_text"), config.last_short_year, config.loose_short_dates
        ),
    )
    output_columns = {}
    for field in (*METRICS, YEAR):
        value = F.col(f"_{field}")
        is_valid = (
            value.isNotNull()
            if field == YEAR
            else is_within_bounds(value, config.ranges.of(field))
        )
        failure_outcome_sql = (
            f"CASE WHEN _{field} IS NOT NULL THEN '{RANGE_VIOLATION}' "
            f"WHEN {field}_text IS NULL AND {field}_number IS NULL THEN '{MISSING}' ELSE '{CONVERSION_ERROR}' END"
        )
        output_columns[field] = F.when(is_valid, value)
        output_columns[f"{field}_outcome"] = F.when(is_valid, OK).otherwise(
            F.expr(failure_outcome_sql)
        )
    return (
        staged.withColumns(parsed_columns)
        .withColumns(output_columns)
        .drop(*parsed_columns)
    )


def resolve_labels(staged: DataFrame, lookup: AliasLookup) -> DataFrame:
    """Add the name and ISO codes. The name is empty for a missing label, and null if the source has no label column."""
    id_columns = [
        column for column in ("source_id", "row_id") if column in staged.columns
    ]
    resolved = lookup.resolve(staged, f"{KEY}_text", apart_by=id_columns)
    return resolved.withColumn(KEY, F.expr(f"if({KEY}_column IS NULL, NULL, {KEY})"))


def clean_staged_rows(
    staged: DataFrame, lookup: AliasLookup, config: Config = DEFAULTS
) -> DataFrame:
    """Add the seven canonical columns to staged rows, keeping the raw values for lineage."""
    return resolve_labels(parse_numeric_fields(staged, config), lookup)


def clean_parsed_rows(
    staged: DataFrame,
    lookup: AliasLookup,
    config: Config = DEFAULTS,
    reused: bool = False,
) -> DataFrame:
    """Like :func:`clean_staged_rows`, for rows that are expensive to stage. Staging is computed only once.

    If ``reused`` is set, the staged and joined rows are materialized; parsing the numeric fields from them is cheap.
    """
    resolved = resolve_labels(
        staged if lookup.known.is_small else spool(staged), lookup
    )
    return parse_numeric_fields(spool(resolved) if reused else resolved, config)


def cell_lineage_columns(field: str) -> list[str]:
    """Return the names of the columns holding a numeric field's source column, raw value and cleaning outcome."""
    return [f"{field}_{suffix}" for suffix in ("column", "text", "number", "outcome")]


def count_cells_with_outcomes(*outcomes: str) -> Column:
    """Count the metric cells in a cleaned row that have one of the given outcomes."""
    return F.expr(
        " + ".join(
            f"CAST({metric}_outcome IN ({sql_list(outcomes)}) AS INT)"
            for metric in METRICS
        )
    )


def row_rejection_counts() -> dict[str, Column]:
    """Return expressions for a cleaned row's ``conversion_errors`` and ``range_violations`` counts."""
    return {
        name: count_cells_with_outcomes(outcome)
        for name, outcome in _REJECTION_OUTCOME_BY_COUNTER.items()
    }


def rejection_count_aggs() -> list[Column]:
    """Return aggregate expressions that sum :func:`row_rejection_counts` over cleaned rows."""
    return [F.sum(count).alias(name) for name, count in row_rejection_counts().items()]


def rejection_total_aggs() -> list[Column]:
    """Return aggregate expressions that sum existing rejection count columns."""
    return [F.expr(f"sum({name}) AS {name}") for name in _REJECTION_OUTCOME_BY_COUNTER]


def unpivot_numeric_cells(
    df: DataFrame, fields: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot ``fields`` to one row per cell, skipping fields that the source has no column for.

    Returns ``passthrough_columns`` plus ``field``, ``raw_text``, ``value``, ``outcome`` and ``imputed``.
    """
    cells_sql = ", ".join(
        f"struct('{field}' AS field, {field}_column AS source_column, {field}_text AS raw_text, "
        f"CAST({field} AS DOUBLE) AS value, {field}_outcome AS outcome)"
        for field in fields
    )
    return (
        df.selectExpr(*passthrough_columns, f"inline(array({cells_sql}))")
        .filter("source_column IS NOT NULL")
        .selectExpr(
            "* EXCEPT (source_column)",
            f"value IS NOT NULL AND outcome != '{OK}' AS imputed",
        )
    )


def find_lossy_conversions(cells: DataFrame) -> DataFrame:
    """Return the accepted cells whose full text parses to a different number than the one cleaning extracted."""
    parsed = cells.withColumn("full_value", full_number(F.col("raw_text")))
    return parsed.filter(f"outcome = '{OK}' AND full_value != value").selectExpr(
        "*",
        "CASE WHEN contains(raw_text, ',') THEN 'comma' WHEN raw_text RLIKE '[eE]' THEN 'exponent' "
        "ELSE 'sign' END AS loss",
    )


def quarantine_reasons(config: Config = DEFAULTS) -> Column:
    """Return a cleaned row's quarantine reasons, which are empty if it is valid. Missing numeric values are allowed."""
    return names_where(
        {
            "NO_LABEL": F.expr(f"{KEY} = ''"),
            "UNRESOLVED_LABEL": F.expr(f"NOT resolved AND {KEY} != ''"),
            CONVERSION_ERROR: count_cells_with_outcomes(CONVERSION_ERROR) > 0,
            RANGE_VIOLATION: count_cells_with_outcomes(RANGE_VIOLATION) > 0,
            "UNREADABLE_YEAR": F.expr(f"year_outcome = '{CONVERSION_ERROR}'"),
            "YEAR_OUT_OF_RANGE": ~is_within_bounds(F.col(YEAR), config.ranges.of(YEAR)),
        }
    )
