"""Run requested jobs end to end: harmonize, validate, write and register.

::

    <folder>/updates/, <folder>/jobs/     the job ledger
    <folder>/datasets/                    one row per successful job, pointing to its outputs
    <folder>/outputs/<attempt>/           rows (CSV), quality (JSON), lineage and conflicts (Parquet), sharded by job

A job is marked finished only after its outputs have been written and then registered. An interrupted
attempt leaves an orphaned output folder, and its jobs are rerun.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from accordant.config import require_one_of
from accordant.dataflow.frames import full_outer_join
from accordant.dataflow.joins import Dimension
from accordant.dataflow.storage import checkpoint, new_id
from accordant.errors import NothingStored
from accordant.operators.aliases import AliasLookup
from accordant.operators.cleaning import clean_parsed_rows
from accordant.operators.merge import nullify_placeholder_name
from accordant.operators.profiling import profile_sources
from accordant.operators.upload_mapping import stage_uploads
from accordant.operators.validation import CHECKS_WITH_MESSAGES_SQL
from accordant.plans.job_logs import JobLogs
from accordant.plans.job_states import FAILED, QUEUED, RUNNING, SUCCEEDED, JobLedger
from accordant.plans.jobs import (
    JobHarmonization,
    Jobs,
    has_known_policy,
    score_job_inputs,
)
from accordant.schema import CANONICAL_COLUMNS, KEY
from accordant.session import run_concurrently
from accordant.sources.shards import read_by_key, write_sharded
from accordant.sources.stored_table import StoredTable
from accordant.sources.uploads import ParsedUploads

# Job error codes and messages, in the order they are checked.
ERROR_MESSAGES = {
    "NO_SOURCES": "The job names no source",
    "SOURCE_NOT_FOUND": "A source is unknown, unreadable or belongs to another owner",
    "UNKNOWN_POLICY": "The conflict policy is unknown",
    "VALIDATION_FAILED": "The dataset failed validation",
}


class JobService:
    """Runs jobs and maintains the job ledger and dataset registry in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.ledger = JobLedger(spark, folder)
        self.datasets = StoredTable(spark, f"{folder}/datasets", ["job_id"])

    def run(self, jobs: Jobs, entities: DataFrame) -> DataFrame:
        """Run all jobs and return each job's ``job_status``, ``error_code``, ``row_count`` and ``failed_checks``."""
        running_updates = jobs.requests.selectExpr(
            "job_id", f"'{RUNNING}' AS new_status", "string(NULL) AS error_message"
        )
        _, attempt = run_concurrently(
            self.spark,
            lambda: self.ledger.record_now(jobs.requests, running_updates),
            lambda: _JobBatchAttempt(jobs, entities),
        )
        self.datasets.add(attempt.write(f"{self.folder}/outputs/{new_id()}"))
        final_updates = attempt.outcomes.selectExpr(
            "job_id", "job_status AS new_status", "error_message"
        )
        self.ledger.record_now(jobs.requests, final_updates)
        return attempt.outcomes

    def resume(self, jobs: Jobs, entities: DataFrame) -> DataFrame:
        """Run jobs that are queued, running or missing from the ledger. Nothing is written if there are none.

        Returns all jobs with their ``status_before``, a ``rerun`` flag, and the outcome of any rerun.
        """
        states = jobs.requests.selectExpr("job_id", "string(NULL) AS job_status")
        if self.ledger.jobs.exists():
            states = jobs.requests.select("job_id").join(
                self.ledger.jobs.read(), "job_id", "left"
            )
        prior_states = states.selectExpr(
            "job_id", f"coalesce(job_status, '{QUEUED}') AS status_before"
        )
        prior_states = checkpoint(
            prior_states.selectExpr(
                "*", f"status_before IN ('{QUEUED}', '{RUNNING}') AS rerun"
            )
        )

        unfinished = prior_states.filter("rerun")
        finished = prior_states.filter("NOT rerun").selectExpr(
            "*",
            "status_before AS job_status",
            "string(NULL) AS error_code",
            "bigint(NULL) AS row_count",
        )
        if unfinished.isEmpty():
            return finished
        outcomes = self.run(jobs.only(unfinished.select("job_id")), entities)
        return finished.union(
            unfinished.join(outcomes, "job_id").select(finished.columns)
        )

    def read_rows(self, job_id: int) -> DataFrame:
        """Read the dataset of a successful job."""
        return read_by_key(
            self.spark, f"{self._registered(job_id).outputs}/rows", job_id
        ).select(*CANONICAL_COLUMNS)

    def read_report(self, job_id: int, name: str) -> DataFrame:
        """Read the ``quality``, ``lineage`` or ``conflicts`` report of a successful job."""
        require_one_of("report", name, ("quality", "lineage", "conflicts"))
        return read_by_key(
            self.spark, f"{self._registered(job_id).outputs}/{name}", job_id
        )

    def _registered(self, job_id: int) -> Row:
        entry = self.datasets.read().filter(F.col("job_id") == job_id).first()
        if entry is None:
            raise NothingStored(f"Job {job_id} has no dataset")
        return entry


class _JobBatchAttempt:
    """A single attempt to run a batch of jobs. Holds their ``outcomes`` and the outputs of the successful jobs."""

    def __init__(self, jobs: Jobs, entities: DataFrame):
        self._spark = entities.sparkSession
        self._lookup, staged = run_concurrently(
            self._spark,
            lambda: AliasLookup.of(entities),
            lambda: stage_uploads(ParsedUploads(jobs.uploads)),
        )
        self._file_rows = clean_parsed_rows(staged, self._lookup, reused=True)
        harmonization = JobHarmonization(jobs, self._file_rows, counts_duplicates=True)
        merged = checkpoint(harmonization.merged())
        summaries = checkpoint(
            harmonization.summaries(nullify_placeholder_name(merged))
        )
        self.outcomes = checkpoint(
            _compute_job_outcomes(jobs.options(), harmonization.sources, summaries)
        )

        succeeded = Dimension(
            self.outcomes.filter("error_code IS NULL").select("job_id"), ["job_id"]
        )
        self._requests = succeeded.join(jobs.requests)
        self._files = succeeded.join(harmonization.files)
        self._merged = succeeded.join(merged)
        self._summaries = succeeded.join(summaries)

    def write(self, folder: str) -> DataFrame:
        """Write the outputs of successful jobs and return their registry entries."""
        quality, *_ = run_concurrently(
            self._spark,
            lambda: self._write_quality(folder),
            lambda: self._write_logs(folder),
            lambda: self._write_rows(folder),
        )
        return quality.select(
            "job_id",
            "owner_id",
            "workspace_id",
            F.col("output_rows").alias("row_count"),
            "quality_before",
            "quality_after",
            "validation_status",
            F.lit(folder).alias("outputs"),
            F.current_timestamp().alias("saved_at"),
        )

    def _write_rows(self, folder: str) -> None:
        rows = nullify_placeholder_name(self._merged).select(
            "job_id", *CANONICAL_COLUMNS
        )
        write_sharded(rows, f"{folder}/rows", "job_id", "csv", F.asc_nulls_last(KEY))

    def _write_quality(self, folder: str) -> DataFrame:
        input_scores = score_job_inputs(
            self._files, profile_sources(self._file_rows, self._lookup, ["source_id"])
        )
        owners = self._requests.select("job_id", "owner_id", "workspace_id")
        quality = checkpoint(
            full_outer_join([owners, input_scores, self._summaries], ["job_id"])
        )
        write_sharded(
            quality.withColumn("checks", F.expr(CHECKS_WITH_MESSAGES_SQL)),
            f"{folder}/quality",
            "job_id",
            "json",
        )
        return quality

    def _write_logs(self, folder: str) -> None:
        logs = JobLogs(self._files, self._file_rows)
        logs.write_conflicts(f"{folder}/conflicts")
        logs.write_lineage(f"{folder}/lineage")


def _compute_job_outcomes(
    options: DataFrame, sources: DataFrame, summaries: DataFrame
) -> DataFrame:
    missing_sources = sources.groupBy("job_id").agg(
        F.expr("count_if(NOT is_found) AS missing_sources"),
        F.expr("min(if(is_found, NULL, source_id)) AS first_missing_source"),
    )
    validation_results = summaries.selectExpr(
        "job_id", "output_rows AS row_count", "failed_checks"
    )

    def build_error(code: str, detail_sql: str) -> Column:
        return F.expr(
            f"struct('{code}' AS code, concat_ws(': ', '{ERROR_MESSAGES[code]}', {detail_sql}) AS message)"
        )

    missing_detail_sql = (
        "concat(missing_sources, ' in all, the first being ', first_missing_source)"
    )
    first_error = (
        F.when(F.expr("missing_sources IS NULL"), build_error("NO_SOURCES", "NULL"))
        .when(
            F.expr("missing_sources > 0"),
            build_error("SOURCE_NOT_FOUND", missing_detail_sql),
        )
        .when(~has_known_policy(), build_error("UNKNOWN_POLICY", "conflict_policy"))
        .when(
            F.expr("array_size(failed_checks) > 0"),
            build_error("VALIDATION_FAILED", "array_join(failed_checks, ', ')"),
        )
    )
    jobs = full_outer_join(
        [options, missing_sources, validation_results], ["job_id"]
    ).withColumn("error", first_error)
    return jobs.selectExpr(
        "job_id",
        f"if(error IS NULL, '{SUCCEEDED}', '{FAILED}') AS job_status",
        "error.code AS error_code",
        "error.message AS error_message",
        "row_count",
        "failed_checks",
    )
