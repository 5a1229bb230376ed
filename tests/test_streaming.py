"""Test that streaming jobs recover from a failure after a micro-batch is written but before Spark commits it."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from accordant.cli import main
from accordant.config import Config
from accordant.dataflow.limits import BATCH_BYTES
from accordant.errors import ConfigError
from accordant.operators.cleaning import REJECTED_OUTCOMES
from accordant.queries import inputs
from accordant.schema import CANONICAL_COLUMNS
from accordant.sources.stored_table import StoredTable
from accordant.sources.tables import BULLETINS, read_table
from accordant.streaming import bulletins, service
from accordant.streaming.job import replay
from tests.support import assert_same_rows, stated_result

BULLETIN_JOBS = {
    "stream_clean_bulletins": bulletins.CleanBulletins,
    "distinct_bulletins": bulletins.DistinctBulletins,
    "stream_harmonize_upsert": bulletins.HarmonizedCountries,
    "stream_daily_quality": bulletins.DailyQuality,
    "stream_conflict_alerts": bulletins.ConflictAlerts,
}


def run_with_restart(job, df, monkeypatch):
    """Stream the rows in two out-of-order batches, fail after writing the second, then restart the job."""
    original_add = StoredTable.add

    def add_then_fail(table, batch_df, batch_id):
        original_add(table, batch_df, batch_id)
        raise InterruptedError("stopped")

    is_odd = f"{df.columns[0]} % 2 = 1"
    df.filter(is_odd).write.parquet(f"{job.inbox}/first")
    job.start().awaitTermination()
    df.filter(f"NOT {is_odd}").write.parquet(f"{job.inbox}/second")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "add", add_then_fail)
        job.start().awaitTermination()
    job.start().awaitTermination()


def assert_expected_output(job, query_name, folder):
    columns, expected = stated_result(query_name, folder)
    assert_same_rows(job.read().select(columns), expected)


@pytest.mark.parametrize("name", BULLETIN_JOBS)
def test_bulletin_jobs_recover_after_restart(
    spark, odd_folder, tmp_path, monkeypatch, name
):
    job = BULLETIN_JOBS[name](inputs.entities(spark, odd_folder), str(tmp_path))
    run_with_restart(job, read_table(spark, odd_folder, BULLETINS), monkeypatch)
    assert_expected_output(job, name, odd_folder)


def test_uploads_are_registered_exactly_once_after_restart(
    spark, odd_folder, tmp_path, monkeypatch
):
    job = service.UploadIngestion(spark, str(tmp_path))
    uploads = inputs.uploads(spark, odd_folder)
    run_with_restart(job, uploads, monkeypatch)
    assert_expected_output(job, "stream_upload_intake", odd_folder)
    assert_same_rows(
        job.registry.outcomes().select("source_id"), uploads.select("source_id")
    )


def test_no_job_status_is_lost_after_restart(spark, odd_folder, tmp_path, monkeypatch):
    job = service.JobStates(
        read_table(spark, odd_folder, "job_requests"), str(tmp_path)
    )
    run_with_restart(job, read_table(spark, odd_folder, "job_updates"), monkeypatch)
    assert_expected_output(job, "stream_job_states", odd_folder)


def test_stream_command_logs_rejected_cells(spark, odd_folder, tmp_path):
    read_table(spark, odd_folder, BULLETINS).write.parquet(str(tmp_path / "inbox"))
    path_args = ["--inbox", str(tmp_path / "inbox"), "--out", str(tmp_path / "out")]
    assert (
        main(
            [
                "stream",
                "clean",
                *path_args,
                "--entities",
                f"{odd_folder}/country_aliases.parquet",
            ],
            spark,
        )
        == 0
    )
    _, cells = stated_result("extract_numbers", odd_folder)
    rejected = [
        cell[1:4]
        for cell in cells
        if cell[0] == BULLETINS and cell[3] in REJECTED_OUTCOMES
    ]
    events = StoredTable(spark, str(tmp_path / "out/lineage")).read()
    assert_same_rows(events.select("row_id", "field", "kind"), rejected)


def test_stream_applies_supported_config_and_rejects_mean_imputation(
    spark, odd_folder, tmp_path
):
    entities = inputs.entities(spark, odd_folder)
    with pytest.raises(ConfigError):
        bulletins.HarmonizedCountries(
            entities, str(tmp_path), config=Config(missing_imputation="mean")
        )
    config = Config(
        conflict_policy="keep_first_row", year_imputation="default", default_year=1999
    )
    job = bulletins.HarmonizedCountries(entities, str(tmp_path), config=config)
    stream_result = replay(
        read_table(spark, odd_folder, BULLETINS), "received_at", job, deliveries=1
    )
    batch_result = inputs.build_harmonization(
        spark, odd_folder, BULLETINS, config=config
    ).merged()
    assert_same_rows(
        stream_result.select(*CANONICAL_COLUMNS),
        batch_result.select(*CANONICAL_COLUMNS),
    )


def test_backlog_is_split_into_batches_and_deduplicated_with_frozen_clock(
    spark, odd_folder, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES.setting, 1)
    monkeypatch.setattr(F, "current_timestamp", lambda: F.lit(0))
    job = bulletins.DistinctBulletins(
        inputs.entities(session, odd_folder), str(tmp_path)
    )
    read_table(session, odd_folder, BULLETINS).repartition(3).write.parquet(job.inbox)
    job.start().awaitTermination()
    assert len(job.table.batches()) == 3
    assert_expected_output(job, "distinct_bulletins", odd_folder)
