"""Queries for user-requested harmonization jobs: sources, datasets, conflicts, scores and states."""

import logging

from pyspark.sql import DataFrame, SparkSession

from accordant.dataflow.frames import full_outer_join, union_by_name
from accordant.dataflow.storage import checkpoint, new_temp_path, spool
from accordant.operators.combinations import outer_join_sources
from accordant.operators.conflicts import conflicting_pairs
from accordant.operators.duplicates import drop_exact_duplicates
from accordant.operators.merge import named
from accordant.operators.scoring import (
    RAW_DEDUCTION_COLUMNS,
    compare_deductions,
    score_raw_profiles,
    compute_weighted_scores,
)
from accordant.operators.validation import explode_checks
from accordant.plans import job_states
from accordant.plans.job_logs import JobLogs
from accordant.plans.jobs import (
    JobHarmonization,
    count_job_events,
    input_columns,
    with_sequential_priority,
    join_rows_to_jobs,
    score_job_inputs,
)
from accordant.plans.service import JobService
from accordant.queries import inputs
from accordant.schema import CANONICAL_COLUMNS, NUMERIC_FIELDS, KEY
from accordant.sources.shards import write_sharded
from accordant.sources.tables import read_table
from accordant.sources.uploads import FILE_COLUMNS

log = logging.getLogger(__name__)


def _load_readable_files(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return (
        inputs.load_parsed_uploads(spark, folder)
        .files()
        .filter("readable")
        .selectExpr(*FILE_COLUMNS, *columns)
    )


def _file_rows(spark: SparkSession, folder: str, reused: bool = False) -> DataFrame:
    return inputs.load_cleaned_uploads(spark, folder, reused, for_jobs=True)


def _load_distinct_rows_by_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = checkpoint(drop_exact_duplicates(_file_rows(spark, folder), FILE_COLUMNS))
    job_files = inputs.jobs(spark, folder).files(
        rows.selectExpr(*FILE_COLUMNS).distinct()
    )
    return join_rows_to_jobs(
        named(rows),
        with_sequential_priority(job_files),
        "source_id AS source",
        "priority",
        "source_count",
    )


def resolve_job_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Match each requested source to a readable file of the job's owner and assign priorities to the matches."""
    sources = inputs.jobs(spark, folder).resolve(
        _load_readable_files(spark, folder, "file_name")
    )
    ranked = union_by_name(
        [
            with_sequential_priority(sources.filter("is_found")),
            sources.filter("NOT is_found"),
        ]
    )
    return ranked.selectExpr(
        "job_id", "source_id", "is_found", "priority", "file_name", "job_loadable"
    )


def job_input_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's distinct raw column names in order of first appearance."""
    return input_columns(
        inputs.jobs(spark, folder).files(_load_readable_files(spark, folder, "header"))
    )


def harmonize_job_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonize each job's sources using its own conflict and imputation policies."""
    return JobHarmonization(
        inputs.jobs(spark, folder), _file_rows(spark, folder)
    ).datasets()


def job_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each job for its owner: input and output rows, duplicates, rejected cells, missing values and score."""
    harmonization = JobHarmonization(
        inputs.jobs(spark, folder), _file_rows(spark, folder), counts_duplicates=True
    )
    detail_columns = (
        "deductions_after",
        "validation_status",
        "failed_checks",
        "checks",
    )
    summaries = checkpoint(
        harmonization.summaries(harmonization.datasets()).drop(*detail_columns)
    )
    if overflow_count := summaries.filter("count_overflowed").count():
        log.warning(
            "%d jobs have no duplicates_removed, since their joined rows number over 38 digits",
            overflow_count,
        )
    return summaries.drop("count_overflowed")


def weighted_job_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each job's quality before harmonization from its file scores, weighted by row count."""
    job_files = inputs.jobs(spark, folder).files(
        score_raw_profiles(inputs.load_upload_profiles(spark, folder, for_jobs=True))
    )
    scores = compute_weighted_scores(with_sequential_priority(job_files), ["job_id"])
    return scores.selectExpr(
        "job_id", "input_rows", *RAW_DEDUCTION_COLUMNS, "score AS quality_before"
    )


def job_quality_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's quality chart data: score deductions per defect type, before and after harmonization."""
    file_rows, file_profiles = inputs.load_cleaned_uploads_and_profiles(spark, folder)
    harmonization = JobHarmonization(
        inputs.jobs(spark, folder), file_rows, counts_duplicates=True
    )
    input_scores = score_job_inputs(harmonization.files, file_profiles)
    return compare_deductions(
        full_outer_join(
            [input_scores, harmonization.summaries(harmonization.datasets())],
            ["job_id"],
        ),
        "job_id",
    )


def validate_job_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 19 validation checks on each job's dataset, so owners can see by how much a threshold was missed."""
    harmonization = JobHarmonization(
        inputs.jobs(spark, folder), _file_rows(spark, folder)
    )
    return explode_checks(
        harmonization.verdicts(harmonization.datasets()), "job_id"
    ).drop("rule", "limit")


def job_lineage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cells and rows in each job's files that are renamed, changed, rejected or dropped during cleaning."""
    return count_job_events(
        inputs.jobs(spark, folder), _file_rows(spark, folder, reused=True)
    )


def outer_merge_job_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's full outer join before deduplication by key, showing which source rows were joined."""
    joined = outer_join_sources(
        _load_distinct_rows_by_job(spark, folder), ["job_id", KEY]
    )
    row_indexes_expr = "array_join(CAST(row_ids AS ARRAY<STRING>), ',') AS row_indexes"
    return joined.selectExpr(
        "job_id", row_indexes_expr, *CANONICAL_COLUMNS, "has_conflict"
    )


def job_conflict_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conflicts between each job's files as pairs of kept and rejected values."""
    rows = spool(
        _load_distinct_rows_by_job(spark, folder).select(
            "job_id", KEY, "source", "priority", *NUMERIC_FIELDS
        )
    )
    return conflicting_pairs(rows, ["job_id", KEY]).selectExpr(
        "job_id",
        "joining_source AS source_id",
        KEY,
        "field",
        "kept_value",
        "rejected_value",
        "conflicts",
    )


def _build_job_logs(spark: SparkSession, folder: str) -> JobLogs:
    file_rows = _file_rows(spark, folder, reused=True)
    return JobLogs(
        JobHarmonization(inputs.jobs(spark, folder), file_rows).files, file_rows
    )


def job_collapse_conflicts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Log the conflicting values left after each job's merge and the value selected by its conflict policy."""
    return write_sharded(
        _build_job_logs(spark, folder).conflicts,
        output or new_temp_path(spark, "job_conflicts"),
        "job_id",
    )


def job_transformation_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one lineage event per value that a job renamed, changed, rejected, imputed or dropped under its policies."""
    return _build_job_logs(spark, folder).write_lineage(
        output or new_temp_path(spark, "job_lineage")
    )


def run_service_jobs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run every requested job, then store and register the datasets that pass validation."""
    service = JobService(spark, output or new_temp_path(spark, "service"))
    outcomes = service.run(inputs.jobs(spark, folder), inputs.entities(spark, folder))
    return outcomes.drop("error_message")


def resume_unfinished_jobs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resume after a shutdown, running only the jobs that the status log shows as still queued or running."""
    service = JobService(spark, output or new_temp_path(spark, "service"))
    jobs = inputs.jobs(spark, folder)
    service.ledger.record(jobs.requests, read_table(spark, folder, "job_updates"))
    return service.resume(jobs, inputs.entities(spark, folder))


def apply_job_updates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the status change log into the job table and return the updated table."""
    ledger = job_states.JobLedger(spark, output or new_temp_path(spark, "ledger"))
    ledger.record(
        read_table(spark, folder, "job_requests"),
        read_table(spark, folder, "job_updates"),
    )
    return ledger.jobs.read()


def list_job_history(spark: SparkSession, folder: str) -> DataFrame:
    """List each owner's jobs, newest first, with their saved datasets."""
    return job_states.build_job_history(
        read_table(spark, folder, "job_requests"), inputs.stored_rows(spark, folder)
    )
