"""Derive job states from a log of status changes, and build each owner's job history."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accordant.dataflow.numbering import with_row_number
from accordant.dataflow.storage import checkpoint
from accordant.sources.stored_table import StoredTable

QUEUED = "queued"
RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"

_UPDATE_COLUMNS = ("update_id", "job_id", "new_status", "error_message", "changed_at")


def compute_current_states(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each requested job's current state by applying its updates in timestamp and ID order.

    An update sets only its own fields, so a retried job keeps its last error. Duplicate updates count once.
    """
    job_states = updates.groupBy("job_id").agg(
        F.expr(
            "max(struct(changed_at, update_id, new_status)).new_status AS job_status"
        ),
        F.expr(f"max(if(new_status = '{RUNNING}', changed_at, NULL)) AS started_at"),
        F.expr(
            f"max(if(new_status IN ('{SUCCEEDED}', '{FAILED}'), changed_at, NULL)) AS completed_at"
        ),
        F.expr(
            f"max(if(new_status = '{FAILED}', struct(changed_at, update_id, error_message), NULL)) AS failure"
        ),
        F.expr(
            f"count(DISTINCT if(new_status = '{RUNNING}', update_id, NULL)) AS attempts"
        ),
    )
    return requests.join(job_states, "job_id", "left").selectExpr(
        "job_id",
        "owner_id",
        f"coalesce(job_status, '{QUEUED}') AS job_status",
        "started_at",
        "completed_at",
        "failure.error_message",
        "coalesce(attempts, 0) AS attempts",
    )


class JobLedger:
    """A persisted log of status changes and the job state table derived from it."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.log = StoredTable(spark, f"{base_dir}/updates")
        self.jobs = StoredTable(spark, f"{base_dir}/jobs", ["job_id"])

    def record(self, requests: DataFrame, updates: DataFrame) -> None:
        """Merge updates, including late-arriving ones, into the log and job table. Replayed updates cause no write."""
        _append_if_absent(self.log, updates.selectExpr(*_UPDATE_COLUMNS))
        _append_if_absent(self.jobs, compute_current_states(requests, self.log.read()))

    def record_now(self, requests: DataFrame, status_changes: DataFrame) -> None:
        """Record each requested job's ``new_status`` and ``error_message``, timestamped after all logged updates."""
        timestamp_micros = time.time_ns() // 1000
        if self.log.exists():
            timestamp_micros = (
                self.log.read()
                .selectExpr(
                    f"greatest({timestamp_micros}, unix_micros(max(changed_at)) + 1)"
                )
                .first()[0]
            )
        updates = status_changes.selectExpr(
            "*",
            f"{timestamp_micros} AS update_id",
            f"timestamp_micros({timestamp_micros}) AS changed_at",
        )
        self.log.add(updates.selectExpr(*_UPDATE_COLUMNS))
        self.jobs.add(compute_current_states(requests, self.log.read()))


def _append_if_absent(table: StoredTable, df: DataFrame) -> None:
    if table.exists():
        df = checkpoint(df.distinct().exceptAll(table.read()))
        if df.isEmpty():
            return
    table.add(df)


def build_job_history(requests: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Return each owner's jobs, numbered newest first, with their saved dataset IDs and row counts."""
    dataset_counts = (
        stored_rows.filter("job_id IS NOT NULL").groupBy("job_id", "dataset_id").count()
    )
    job_outputs = dataset_counts.groupBy("job_id").agg(
        F.expr("sort_array(collect_list(dataset_id)) AS dataset_ids"),
        F.expr("sum(count) AS saved_rows"),
    )
    jobs = requests.select("job_id", "owner_id", "job_name", "created_at")
    numbered_jobs = with_row_number(
        jobs, ["owner_id"], [F.desc("created_at"), F.desc("job_id")], "job_number"
    )
    return numbered_jobs.join(job_outputs, "job_id", "left").selectExpr(
        "job_id",
        "owner_id",
        "job_number",
        "job_name",
        "created_at",
        "coalesce(dataset_ids, array()) AS dataset_ids",
        "coalesce(saved_rows, 0) AS saved_rows",
    )
