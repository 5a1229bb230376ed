"""Streaming jobs that each replay a stored table in arrival order.

Rerunning a job with the same ``output`` resumes it from where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from accordant.dataflow.storage import new_temp_path
from accordant.queries import inputs
from accordant.sources.tables import BULLETINS, read_parallelized, read_table
from accordant.streaming import bulletins, service
from accordant.streaming.job import replay


def _replay_bulletins(
    spark: SparkSession,
    folder: str,
    output: str | None,
    kind: type[bulletins.BulletinJob],
) -> DataFrame:
    job = kind(inputs.entities(spark, folder), output or new_temp_path(spark, "stream"))
    return replay(read_parallelized(spark, folder, BULLETINS), "received_at", job)


def stream_clean_bulletins(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean bulletins as they arrive and log rejected cells alongside the output."""
    return _replay_bulletins(spark, folder, output, bulletins.CleanBulletins)


def stream_harmonize_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert one harmonized row per country, correcting it for late-arriving data."""
    return _replay_bulletins(spark, folder, output, bulletins.HarmonizedCountries)


def stream_drop_duplicates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate cleaned bulletins, dropping redelivered copies and spelling variants."""
    return _replay_bulletins(spark, folder, output, bulletins.DistinctBulletins)


def stream_daily_quality(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track volume, lateness and defects per provider and day, with alerts based on the validation thresholds."""
    return _replay_bulletins(spark, folder, output, bulletins.DailyQuality)


def stream_conflict_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit a conflict record for each country, year and metric on which bulletins disagree."""
    return _replay_bulletins(spark, folder, output, bulletins.ConflictAlerts)


def stream_upload_intake(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain running totals of registered and rejected files per owner as uploads arrive."""
    job = service.UploadIngestion(spark, output or new_temp_path(spark, "stream"))
    return replay(inputs.uploads(spark, folder), "created_at", job)


def stream_job_states(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain live counts of each owner's queued, running, succeeded and failed jobs."""
    job = service.JobStates(
        read_table(spark, folder, "job_requests"),
        output or new_temp_path(spark, "stream"),
    )
    return replay(read_table(spark, folder, "job_updates"), "changed_at", job)
