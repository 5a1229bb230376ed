"""Streaming jobs for the job service's file uploads and status updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from accordant.plans.intake import (
    SourceRegistry,
    inspect_uploads,
    summarize_uploads_by_owner,
)
from accordant.plans.job_states import QUEUED
from accordant.session import run_concurrently
from accordant.sources.stored_table import StoredTable
from accordant.streaming.job import StreamingJob, UpsertingJob, cached


class UploadIngestion(StreamingJob):
    """Registers or rejects files as they are uploaded, and keeps running totals per owner."""

    feed_table = "uploads"

    def __init__(self, spark: SparkSession, folder: str, inbox: str | None = None):
        super().__init__(spark, folder, inbox)
        self.registry = SourceRegistry(spark, folder)
        self._totals_by_batch = StoredTable(spark, f"{folder}/totals")

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        return feed_df.writeStream.foreachBatch(self._take_in)

    def read(self) -> DataFrame:
        totals_df = self._totals_by_batch.read()
        sum_exprs = [
            F.sum(name).alias(name)
            for name in totals_df.columns
            if name not in ("owner_id", "last_upload_at")
        ]
        return totals_df.groupBy("owner_id").agg(
            *sum_exprs, F.expr("max(last_upload_at) AS last_upload_at")
        )

    def _take_in(self, uploads_df: DataFrame, batch_id: int) -> None:
        with cached(inspect_uploads(uploads_df)) as inspected_df:
            run_concurrently(
                uploads_df.sparkSession,
                lambda: self.registry.record(inspected_df, str(batch_id)),
                lambda: self._totals_by_batch.add(
                    summarize_uploads_by_owner(inspected_df), str(batch_id)
                ),
            )


class JobStates(UpsertingJob):
    """Upserts the latest status of each job and reports job counts by owner and status."""

    feed_table = "job_updates"
    keys = ("job_id",)

    def __init__(self, requests: DataFrame, folder: str, inbox: str | None = None):
        super().__init__(requests.sparkSession, folder, inbox)
        self.requests = requests

    def aggregate(self, feed_df: DataFrame) -> DataFrame:
        latest_df = feed_df.groupBy("job_id").agg(
            F.expr("max(struct(changed_at, update_id, new_status)) AS latest")
        )
        return latest_df.selectExpr(
            "job_id", "latest.new_status AS job_status", "latest.changed_at"
        )

    def read(self) -> DataFrame:
        states_df = self.requests.join(self.table.read(), "job_id", "left").fillna(
            QUEUED, ["job_status"]
        )
        return states_df.groupBy("owner_id", "job_status").agg(
            F.expr("count(*) AS job_count"),
            F.expr("min(coalesce(changed_at, created_at)) AS oldest_since"),
        )
