"""Deduplication, conflict resolution and merge queries within and across source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accordant.config import KEEP_FIRST_NON_NULL, KEEP_FIRST_ROW
from accordant.dataflow.frames import fill_missing_groups
from accordant.dataflow.storage import new_temp_path, write_table
from accordant.functions.missing import null_if_nan
from accordant.operators import lineage, provenance
from accordant.operators.conflicts import SOURCE_PRIORITY, MergeConflicts, rival_values
from accordant.operators.duplicates import (
    count_duplicates,
    nulls_last,
    resolve_duplicates,
)
from accordant.operators.merge import compute_source_coverage
from accordant.queries import inputs
from accordant.schema import ATTRIBUTES, CANONICAL_COLUMNS, KEY, YEAR
from accordant.sources.tables import BULLETINS, SOURCE_TABLES, read_parallelized

DUPLICATE_KEYS = {"label": ["raw_label"], KEY: [KEY], f"{KEY}+{YEAR}": [KEY, YEAR]}


def count_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate groups and rows in each source by raw label, by country, and by country and year."""
    counts = count_duplicates(
        inputs.build_harmonization(spark, folder).rows, DUPLICATE_KEYS, ["source"]
    )
    expected_groups = [
        (source, key) for source in SOURCE_TABLES for key in DUPLICATE_KEYS
    ]
    return fill_missing_groups(
        counts, ["source", "key_name"], expected_groups
    ).withColumnRenamed("source", "source_table")


def collapse_first_row(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate bulletins by country and year, keeping the entire first row and counting the rows removed."""
    value_columns = ["row_id", *[column for column in ATTRIBUTES if column != YEAR]]
    rows = inputs.build_harmonization(spark, folder, BULLETINS).rows
    first_rows = resolve_duplicates(
        rows, [KEY, YEAR], value_columns, F.col("row_id"), KEEP_FIRST_ROW
    )
    return first_rows.selectExpr(
        "row_id", *CANONICAL_COLUMNS, "row_count - 1 AS rows_removed"
    )


def dedup_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the typed ``lineitem`` table to one row per order line, with audit columns."""
    value_columns = [
        "l_partkey",
        "l_suppkey",
        "l_quantity",
        "l_extendedprice",
        "l_returnflag",
    ]
    cleaned_amounts = {
        column: null_if_nan(F.col(column))
        for column in ("l_quantity", "l_extendedprice")
    }
    line_items = read_parallelized(spark, folder, "lineitem").withColumns(
        cleaned_amounts
    )
    return resolve_duplicates(
        line_items,
        ["l_orderkey", "l_linenumber"],
        value_columns,
        nulls_last("l_shipdate", *value_columns),
    )


def _write_conflict_log(conflicts: DataFrame, policy: str, output: str) -> DataFrame:
    """Write conflicts with their resolution policy and read the log back."""
    return write_table(
        conflicts.withColumn("policy", F.lit(policy)), f"{output}/conflicts"
    )


def duplicate_conflicts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Log all conflicting values for a country within each source, flagging the selected value."""
    output = output or new_temp_path(spark, "duplicate_conflicts")
    conflicts = rival_values(
        inputs.build_harmonization(spark, folder).distinct_rows(), ["source", KEY]
    )
    conflict_log = _write_conflict_log(
        conflicts.withColumnRenamed("source", "source_table"),
        KEEP_FIRST_NON_NULL,
        output,
    )
    selected_values = conflict_log.filter("selected").withColumnRenamed(
        "value", "selected_value"
    )
    lineage.build_conflict_events(
        selected_values, ["source_table", "first_row_id AS row_id"]
    ).write.parquet(f"{output}/lineage")
    return conflict_log.drop("policy")


def merge_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which sources cover each country and how many rows their many-to-many join would produce."""
    rows = inputs.build_harmonization(spark, folder).distinct_rows()
    coverage = compute_source_coverage(
        rows, ["economy_count", "health_count", "bulletin_count"]
    )
    return coverage.selectExpr("*", "merged_rows - 1 AS rows_removed")


def merge_conflicts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Log conflicts between sources, where earlier sources take precedence over later ones."""
    conflicts = MergeConflicts(
        inputs.build_harmonization(spark, folder).distinct_rows(), SOURCE_TABLES
    ).between_sources()
    return _write_conflict_log(
        conflicts, SOURCE_PRIORITY, output or new_temp_path(spark, "merge_conflicts")
    ).drop("policy")


def collapse_conflicts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Log conflicts that remain after the merge and are resolved by deduplicating to one row per country."""
    conflicts = MergeConflicts(
        inputs.build_harmonization(spark, folder).rows, SOURCE_TABLES
    ).after_merge()
    return _write_conflict_log(
        conflicts,
        KEEP_FIRST_NON_NULL,
        output or new_temp_path(spark, "collapse_conflicts"),
    ).drop("policy")


def rejected_value_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Log each value rejected by the merge with its source, the retained value and the resolution policy."""
    rejected = MergeConflicts(
        inputs.build_harmonization(spark, folder).distinct_rows(), SOURCE_TABLES
    ).rejected()
    output = output or new_temp_path(spark, "rejected_values")
    return write_table(
        rejected.withColumnRenamed("source", "source_table"), f"{output}/conflicts"
    )


def value_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each value in the harmonized dataset to its source row and raw cell."""
    harmonization = inputs.build_harmonization(spark, folder)
    return provenance.trace_value_provenance(
        harmonization.figures, harmonization.lookup
    ).withColumnRenamed("source", "source_table")


def compare_source_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Find the harmonized values that would change if the source priority were reversed."""
    return provenance.find_order_dependent_values(
        inputs.build_harmonization(spark, folder).digests()
    )
