"""Parsing, profiling, cleaning and validation of uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accordant.config import DEFAULTS, Config
from accordant.dataflow.numbering import with_row_number
from accordant.dataflow.storage import checkpoint, new_temp_path
from accordant.operators import profiling, upload_mapping, validation
from accordant.operators.duplicates import drop_exact_duplicates
from accordant.operators.scoring import RAW_DEDUCTION_COLUMNS, score_raw_profiles
from accordant.plans.file_reports import build_quality_reports
from accordant.plans.intake import SourceRegistry
from accordant.queries import inputs
from accordant.sources.shards import write_sharded
from accordant.sources.tables import read_table
from accordant.sources.uploads import (
    FILE_COLUMNS,
    ParsedUploads,
    build_preview,
    detect_csv_format,
    get_unreadable_files,
)

_COLUMN_KEYS = ["source_id", "column_index", "column_name"]


def _load_text_cells(spark: SparkSession, folder: str) -> DataFrame:
    cells = inputs.load_parsed_uploads(spark, folder).cells()
    return cells.selectExpr(
        *_COLUMN_KEYS, "cell AS text", "double(NULL) AS number", "bigint(NULL) AS whole"
    )


def sniff_file_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the size, text encoding and delimiter of each upload."""
    formats = detect_csv_format(read_table(spark, folder, "uploads"))
    return formats.selectExpr(
        "source_id", "byte_count", "encoding", "has_bom", "delimiter"
    )


def load_uploads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all uploads into one table of cells. Unreadable files are skipped and listed in ``unreadable``."""
    output = output or new_temp_path(spark, "load_uploads")
    uploads = ParsedUploads(inputs.uploads(spark, folder), stored=True)
    get_unreadable_files(uploads.files()).write.parquet(f"{output}/unreadable")
    return uploads.cells()


def quarantine_malformed_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return records whose field count differs from the header's, and write the dropped ones to ``quarantine``."""
    output = output or new_temp_path(spark, "malformed_rows")
    malformed_rows = checkpoint(
        inputs.load_parsed_uploads(spark, folder).ragged_records()
    )
    malformed_rows.filter("outcome = 'dropped'").write.parquet(f"{output}/quarantine")
    return malformed_rows


def preview_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 rows of each readable upload."""
    rows = (
        inputs.load_parsed_uploads(spark, folder)
        .files()
        .select("source_id", F.posexplode(build_preview()))
    )
    return rows.selectExpr("source_id", "bigint(pos) AS row_index", "col AS cells")


def register_uploads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Register readable uploads as sources and reject the rest. Previously processed uploads are skipped."""
    registry = SourceRegistry(spark, output or new_temp_path(spark, "registry"))
    registry.register(inputs.uploads(spark, folder))
    return registry.outcomes().selectExpr(
        "source_id",
        "owner_id",
        "file_name",
        "accepted",
        "row_count",
        "malformed_rows",
        "column_names",
        "error_code",
    )


def list_owner_sources(spark: SparkSession, folder: str) -> DataFrame:
    """List each owner's readable uploads, newest first, with row counts and column names."""
    files = inputs.load_parsed_uploads(spark, folder).files().filter("readable")
    sources = files.selectExpr(
        *FILE_COLUMNS, "file_name", "row_count", "header AS column_names"
    )
    ranked = with_row_number(
        sources,
        ["owner_id"],
        [F.desc("created_at"), F.desc("source_id")],
        "source_number",
    )
    return ranked.select(
        "owner_id",
        "source_number",
        "source_id",
        "file_name",
        "created_at",
        "row_count",
        "column_names",
    )


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer whether each uploaded column is numeric or text."""
    return profiling.infer_types(_load_text_cells(spark, folder), _COLUMN_KEYS)


def profile_upload_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each uploaded column: non-null, missing and distinct counts, plus numeric range and mean."""
    return profiling.profile_cells(
        _load_text_cells(spark, folder), _COLUMN_KEYS, infer_numeric=True
    )


def detect_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Detect which column holds each canonical field from each upload's header."""
    return upload_mapping.detect_upload_roles(inputs.load_parsed_uploads(spark, folder))


def map_upload_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Map uploaded columns to canonical fields, inferring the label column from its values if no header matches."""
    return upload_mapping.upload_schemas(inputs.load_parsed_uploads(spark, folder))


def clean_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each upload to the canonical schema and drop exact duplicates, counting occurrences in ``copies``."""
    distinct_rows = drop_exact_duplicates(
        inputs.load_cleaned_uploads(spark, folder), ["source_id"]
    )
    return distinct_rows.withColumnRenamed("row_id", "row_index")


def profile_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Report each readable upload's size and defect counts, with a human-readable list of issues for its owner."""
    profiles = profiling.with_issues(inputs.load_upload_profiles(spark, folder))
    return profiles.select(
        "source_id",
        "row_count",
        "column_count",
        "has_label",
        *profiling.DEFECT_COUNT_COLUMNS,
        "issues",
    )


def score_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each raw upload's quality score, with deductions per defect type."""
    return score_raw_profiles(inputs.load_upload_profiles(spark, folder)).selectExpr(
        "source_id", "row_count", *RAW_DEDUCTION_COLUMNS, "score"
    )


def audit_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate uploads that are presented as already harmonized, without cleaning them."""
    validation_results = validation.judge(
        validation.compute_upload_validation_stats(
            inputs.load_parsed_uploads(spark, folder)
        )
    )
    checks = validation.explode_checks(validation_results, "source_id")
    return checks.selectExpr("source_id", "check_code", "passed", "validation_status")


def upload_quality_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Harmonize each upload separately, write the full JSON report, and return missing counts, scores and failed checks."""
    reports = checkpoint(
        build_quality_reports(
            *inputs.load_cleaned_uploads_and_profiles(spark, folder, config), config
        )
    )
    write_sharded(
        reports, output or new_temp_path(spark, "upload_reports"), "source_id", "json"
    )
    return reports.selectExpr(
        *("source_id", "input_rows", "output_rows", "missing_before", "missing_after"),
        *("conversion_errors", "range_violations"),
        *(
            "ratios_before.missing_ratio",
            "ratios_before.duplicate_ratio AS duplicates_ratio",
            "resolved_ratio",
        ),
        *("quality_before", "quality_after", "failed_checks"),
        "sort_array(filter(checks, check -> NOT check.passed)).message AS messages",
        "run_status",
    )
