"""Jobs that run individual cleaning steps on the source tables and report their lineage."""

from pyspark.sql import DataFrame, SparkSession

from accordant.config import Config
from accordant.dataflow.storage import new_temp_path, write_table
from accordant.operators import lineage
from accordant.operators.cleaning import (
    REJECTED_OUTCOMES,
    count_cells_with_outcomes,
    unpivot_numeric_cells,
    find_lossy_conversions,
    parse_numeric_fields,
    quarantine_reasons,
)
from accordant.operators.imputation import impute_missing_values
from accordant.plans.harmonization import Harmonization
from accordant.queries import inputs
from accordant.queries.inputs import SOURCE_TABLE_EXPR
from accordant.schema import CANONICAL_COLUMNS, ISO_CODE_COLUMNS, KEY, METRICS, YEAR
from accordant.sources.source import RAW_CELLS
from accordant.sources.tables import BULLETINS, HEALTH, read_sources

DEFAULT_YEAR = 2023


def resolve_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's normalized label key and the country and ISO codes it resolves to."""
    rows = inputs.build_harmonization(spark, folder).rows
    return rows.selectExpr(
        SOURCE_TABLE_EXPR, "row_id", "label_key", KEY, *ISO_CODE_COLUMNS, "resolved"
    )


def extract_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each metric cell and return its numeric value, or the reason it has none."""
    cells = unpivot_numeric_cells(
        parse_numeric_fields(inputs.load_staged_sources(spark, folder)),
        METRICS,
        SOURCE_TABLE_EXPR,
        "row_id",
    )
    return cells.selectExpr("source_table", "row_id", "field", "outcome", "value")


def extract_years(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the year from each date or free-text cell, or null if it contains no year."""
    rows = parse_numeric_fields(
        inputs.load_staged_sources(spark, folder, HEALTH, BULLETINS)
    )
    return rows.selectExpr(SOURCE_TABLE_EXPR, "row_id", YEAR)


def lossy_number_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find cells where cleaning silently drops a sign, an exponent or the digits after a comma."""
    rows = parse_numeric_fields(
        inputs.load_staged_sources(spark, folder, HEALTH, BULLETINS)
    )
    lossy_cells = find_lossy_conversions(
        unpivot_numeric_cells(rows, METRICS, SOURCE_TABLE_EXPR, "row_id")
    )
    return lossy_cells.selectExpr(
        "source_table", "row_id", "field", "raw_text", "value", "full_value", "loss"
    )


def clean_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each source to the canonical schema and drop exact duplicates, counting occurrences in ``copies``."""
    rows = inputs.build_harmonization(spark, folder).distinct_rows()
    return rows.selectExpr(SOURCE_TABLE_EXPR, "row_id", *CANONICAL_COLUMNS, "copies")


def _impute_numeric_cells(staged: DataFrame, config: Config, output: str) -> DataFrame:
    rows = impute_missing_values(parse_numeric_fields(staged, config), config)
    lineage.build_imputation_events(rows, ["source"], config).write.parquet(
        f"{output}/lineage"
    )
    return unpivot_numeric_cells(
        rows, config.imputed_fields, SOURCE_TABLE_EXPR, "row_id"
    )


def impute_column_mean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Impute missing metrics with the per-source column mean, write the lineage, and return all metric cells."""
    config = Config(missing_imputation="column_mean")
    cells = _impute_numeric_cells(
        inputs.load_staged_sources(spark, folder),
        config,
        output or new_temp_path(spark, "column_mean"),
    )
    return cells.selectExpr("source_table", "row_id", "field", "value", "imputed")


def impute_constant(
    spark: SparkSession, folder: str, output: str | None = None, value: float = 0
) -> DataFrame:
    """Impute missing metrics with a constant, write the lineage, and return all metric cells.

    Intended for downstream consumers that cannot handle nulls.
    """
    config = Config(missing_imputation="constant", fill_value=value)
    cells = _impute_numeric_cells(
        inputs.load_staged_sources(spark, folder),
        config,
        output or new_temp_path(spark, "constant"),
    )
    return cells.selectExpr("source_table", "row_id", "field", "value", "imputed")


def impute_default_year(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Impute missing years with a constant, write the lineage, and return every row's year."""
    config = Config(year_imputation="default", default_year=year)
    staged = inputs.load_staged_sources(spark, folder, HEALTH, BULLETINS)
    cells = _impute_numeric_cells(
        staged, config, output or new_temp_path(spark, "default_year")
    )
    return cells.selectExpr(
        "source_table", "row_id", f"int(value) AS {YEAR}", "imputed"
    )


def quarantine_bad_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write rows that need review to ``quarantine`` and the rest to ``accepted``.

    Returns the quarantined rows with all of their quarantine reasons.
    """
    output = output or new_temp_path(spark, "quarantine")
    sources = [source.with_raw_cells() for source in read_sources(spark, folder)]
    checked_rows = Harmonization(
        sources, inputs.entities(spark, folder)
    ).rows.withColumns(
        {
            "reasons": quarantine_reasons(),
            "rejected_cells": count_cells_with_outcomes(*REJECTED_OUTCOMES),
        }
    )
    routed_rows = checked_rows.selectExpr(
        SOURCE_TABLE_EXPR,
        "row_id",
        *CANONICAL_COLUMNS,
        "reasons",
        "rejected_cells",
        f"if(array_size(reasons) = 0, NULL, {RAW_CELLS}) AS raw_cells",
        "if(array_size(reasons) = 0, 'accepted', 'quarantine') AS destination",
    )
    # A single partitioned write ensures that every row goes to exactly one destination.
    quarantined_rows = write_table(routed_rows, output, "destination").filter(
        "destination = 'quarantine'"
    )
    return quarantined_rows.selectExpr(
        "source_table", "row_id", KEY, "reasons", "rejected_cells"
    )


def transformation_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return one event per renamed, changed, rejected or dropped value, partitioned by source and kind."""
    output = output or new_temp_path(spark, "lineage")
    events = lineage.build_cleaning_events(
        inputs.build_harmonization(spark, folder).stored_rows(), ["source"]
    )
    events = events.withColumnRenamed("source", "source_table")
    return (
        write_table(events, output, "source_table", "kind")
        .selectExpr(*events.columns)
        .drop(KEY, "source_column")
    )


def lineage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count lineage events per source, field and kind, including each count as a fraction of the source's rows."""
    return lineage.count_events(
        inputs.build_harmonization(spark, folder).rows, ["source"]
    ).selectExpr(
        SOURCE_TABLE_EXPR,
        "field",
        "kind",
        "event_count",
        "first_row_id",
        "event_count / row_count AS row_share",
    )
