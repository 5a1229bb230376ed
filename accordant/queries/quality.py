"""Profiling, quality scoring and validation for the source tables and the harmonized dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accordant.dataflow.frames import fill_missing_groups, union_by_name
from accordant.dataflow.storage import new_temp_path
from accordant.operators import profiling
from accordant.operators.cleaning import unpivot_numeric_cells, parse_numeric_fields
from accordant.plans.reports import report_checks
from accordant.queries import inputs
from accordant.queries.inputs import SOURCE_TABLE_EXPR
from accordant.schema import KEY, METRICS
from accordant.sources.source import Source
from accordant.sources.tables import read_sources, read_parallelized

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_COLUMN_KEYS = ["source_table", "column_name"]


def _raw_cells(sources: list[Source]) -> DataFrame:
    return union_by_name(
        profiling.unpivot_raw_cells(source.rows, source.data_fields).withColumn(
            "source_table", F.lit(source.name)
        )
        for source in sources
    )


def _for_each_column(statistics: DataFrame, sources: list[Source]) -> DataFrame:
    expected_columns = [
        (source.name, column) for source in sources for column in source.data_columns
    ]
    return fill_missing_groups(statistics, _COLUMN_KEYS, expected_columns)


def count_missing_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values in each source column by missing-value marker."""
    return profiling.count_markers(
        _raw_cells(read_sources(spark, folder)), _COLUMN_KEYS
    )


def profile_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column: non-null, missing and distinct counts, plus numeric range and mean."""
    sources = read_sources(spark, folder)
    profile = profiling.profile_cells(
        profiling.nullify_missing_values(_raw_cells(sources)), _COLUMN_KEYS
    )
    return _for_each_column(profile, sources).fillna(0, ["missing_percentage"])


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a low-cost profile for very large sources: exact missing counts and approximate distinct counts."""
    sources = read_sources(spark, folder)
    profile = profiling.estimate_profile(
        profiling.nullify_missing_values(_raw_cells(sources)), _COLUMN_KEYS
    )
    return _for_each_column(profile, sources)


def profile_typed_table(
    spark: SparkSession, folder: str, table: str = "lineitem"
) -> DataFrame:
    """Compute the standard column profile for a typed table."""
    return profiling.profile_table(read_parallelized(spark, folder, table))


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of each cleaned metric per source, for comparing sources and choosing valid ranges."""
    cells = unpivot_numeric_cells(
        parse_numeric_fields(inputs.load_staged_sources(spark, folder)),
        METRICS,
        SOURCE_TABLE_EXPR,
    )
    return profiling.estimate_quantiles(cells, ["source_table", "field"], PERCENTILES)


def magnitude_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find metric values that pass the range check but differ by orders of magnitude from others for the same country."""
    rows = inputs.build_harmonization(spark, folder).rows
    cells = unpivot_numeric_cells(
        rows, METRICS, SOURCE_TABLE_EXPR, "row_id", KEY, "resolved"
    )
    resolved_values = cells.selectExpr(
        "source_table", "row_id", KEY, "field", "if(resolved, value, NULL) AS value"
    )
    return profiling.find_magnitude_outliers(resolved_values, [KEY, "field"])


def profile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report each raw source's size and defect counts, with a human-readable list of issues."""
    profiles = profiling.with_issues(
        inputs.build_harmonization(spark, folder).source_profiles()
    )
    return profiles.selectExpr(
        SOURCE_TABLE_EXPR,
        "row_count",
        "column_count",
        *profiling.DEFECT_COUNT_COLUMNS,
        "issues"
    )


def score_raw_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each raw source's quality score, with deductions per defect type."""
    deduction_columns = (
        "missing_points",
        "duplicate_points",
        "unresolved_points",
        "conversion_points",
    )
    return (
        inputs.build_harmonization(spark, folder)
        .source_scores()
        .selectExpr(SOURCE_TABLE_EXPR, "row_count", *deduction_columns, "score")
    )


def score_harmonized(spark: SparkSession, folder: str) -> DataFrame:
    """Score the harmonized dataset, deducting points for missing values and cells rejected during processing."""
    score = inputs.build_harmonization(spark, folder).score()
    return score.drop(
        "ratios", "duplicate_points", "unresolved_points", "schema_points"
    )


def validate_harmonized(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the 19 validation checks on the harmonized dataset and write a report that includes their thresholds."""
    checks = report_checks(
        inputs.build_harmonization(spark, folder).checks(),
        output or new_temp_path(spark, "validation"),
    )
    return checks.selectExpr("check_code", "passed", "actual", "validation_status")
