"""Test the side outputs that jobs persist and the idempotency of reruns."""

import json
from datetime import UTC, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from accordant.config import Config
from accordant.errors import ConfigError, NothingStored
from accordant.plans.incremental import IncrementalDataset
from accordant.plans.job_states import JobLedger
from accordant.plans.service import JobService
from accordant.queries import (
    cleaning,
    datasets,
    inputs,
    jobs,
    merging,
    streams,
    uploads,
    workspaces,
)
from accordant.sources.stored_table import StoredTable
from accordant.sources.tables import BULLETINS, read_sources, read_table
from tests.odd_tables import generate_tables, write_tables
from tests.support import assert_same_rows, create_df, collect_rows, stated_result


def list_files(folder):
    return sorted(folder.rglob("*"))


def test_stored_table_upserts_and_skips_committed_batches(spark, tmp_path):
    def create_batch(*rows):
        return create_df(spark, "key string, value int", rows)

    table = StoredTable(spark, str(tmp_path), ["key"])
    with pytest.raises(NothingStored):
        table.read()
    table.add(create_batch(("a", 1), ("b", 2), (None, 3)), "first")
    table.add(create_batch(("b", None), (None, 4)), "second")
    table.add(create_batch(("a", 9)), "first")
    assert_same_rows(table.read(), [("a", 1), ("b", None), (None, 4)])
    table.replace(table.read().filter("value = 1"))
    assert_same_rows(table.read(), [("a", 1)])


def test_keyed_table_is_compacted_automatically(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"])
    for batch in range(34):
        table.add(
            spark.range(batch, batch + 2, numPartitions=1).withColumn(
                "batch", F.lit(batch)
            ),
            str(batch),
        )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert_same_rows(table.read(), [(key, min(key, 33)) for key in range(35)])
    assert len(table.batches()) == 34


def test_service_persists_datasets_only_for_successful_jobs(
    spark, odd_folder, tmp_path
):
    outcomes = jobs.run_service_jobs(spark, odd_folder, str(tmp_path))
    service = JobService(spark, str(tmp_path))
    states = service.ledger.jobs.read()
    assert_same_rows(
        states.select("job_id", "job_status"), outcomes.select("job_id", "job_status")
    )
    assert states.filter(
        "started_at >= completed_at OR (job_status = 'failed') = (error_message IS NULL)"
    ).isEmpty()
    succeeded = outcomes.filter("error_code IS NULL").select("job_id", "row_count")
    assert_same_rows(service.datasets.read().select("job_id", "row_count"), succeeded)

    job_id = succeeded.orderBy(F.desc("row_count"), "job_id").first().job_id
    _, rows = stated_result("harmonize_job_sources", odd_folder)
    assert_same_rows(
        service.read_rows(job_id), [row[1:] for row in rows if row[0] == job_id]
    )
    quality = service.read_report(job_id, "quality").first()
    scores = {
        row[0]: row[1:3] for row in stated_result("job_quality_chart", odd_folder)[1]
    }
    assert (quality.quality_before, quality.quality_after, len(quality.checks)) == (
        *scores[job_id],
        19,
    )
    for report_name, query_name in {
        "lineage": "job_events",
        "conflicts": "job_collapse_conflicts",
    }.items():
        expected = [
            row for row in stated_result(query_name, odd_folder)[1] if row[0] == job_id
        ]
        assert expected
        assert_same_rows(
            service.read_report(job_id, report_name).drop("reason"), expected
        )
    with pytest.raises(NothingStored):
        service.read_rows(
            outcomes.filter("error_code = 'VALIDATION_FAILED'").first().job_id
        )


def test_ledger_applies_late_updates_and_ignores_duplicates(
    spark, odd_folder, tmp_path
):
    ledger = JobLedger(spark, str(tmp_path))
    requests, updates = (
        read_table(spark, odd_folder, name) for name in ("job_requests", "job_updates")
    )
    ledger.record(requests, updates.filter("update_id > 25"))
    ledger.record(requests, updates)
    assert_same_rows(
        ledger.jobs.read(), stated_result("apply_job_updates", odd_folder)[1]
    )
    files_before = list_files(tmp_path)
    ledger.record(requests, updates)
    assert list_files(tmp_path) == files_before


def test_incremental_merge_rejects_mean_imputation(spark, odd_folder, tmp_path):
    run = inputs.build_harmonization(
        spark, odd_folder, config=Config(missing_imputation="mean")
    )
    with pytest.raises(ConfigError):
        IncrementalDataset(spark, str(tmp_path)).merge(run)


@pytest.mark.parametrize("job", [streams.stream_harmonize_upsert])
@pytest.mark.parametrize("lacking", ["the end of a quarter", "rows of all times"])
def test_incremental_run_with_new_rows_matches_full_rebuild(
    spark, odd_folder, tmp_path, job, lacking
):
    tables = generate_tables(seed=1)
    if lacking == "rows of all times":
        tables[BULLETINS] = tables[BULLETINS][::2]
    else:
        tables[BULLETINS] = [
            row
            for row in tables[BULLETINS]
            if row[-1] < datetime(2025, 4, 2, tzinfo=UTC)
        ]
    job(spark, write_tables(tmp_path, tables), str(tmp_path / "output"))
    assert_same_rows(
        job(spark, odd_folder, str(tmp_path / "output")),
        stated_result(job.__name__, odd_folder)[1],
    )


@pytest.mark.parametrize(
    ("job", "reports_change"),
    [
        (uploads.register_uploads, []),
        (jobs.apply_job_updates, []),
        (streams.stream_daily_quality, []),
        (datasets.publish_workspace_tables, []),
        (workspaces.link_workspace_uploads, ["inserted"]),
        (workspaces.upsert_source_toggles, ["outcome"]),
    ],
)
def test_rerun_is_idempotent(spark, odd_folder, tmp_path, job, reports_change):
    first_run_rows = collect_rows(
        job(spark, odd_folder, str(tmp_path)).drop(*reports_change)
    )
    rerun_result = job(spark, odd_folder, str(tmp_path))
    assert_same_rows(rerun_result.drop(*reports_change), first_run_rows)
    for column in reports_change:
        assert set(collect_rows(rerun_result.select(column))) <= {
            (False,),
            ("unchanged",),
        }


def test_delete_unused_uploads_writes_table_copies_without_deleted_rows(
    spark, odd_folder, tmp_path
):
    outcomes = workspaces.delete_unused_uploads(spark, odd_folder, str(tmp_path))
    deleted_ids = [
        row.source_id for row in outcomes.filter("outcome = 'deleted'").collect()
    ]
    assert deleted_ids
    for table in ("uploads", "workspace_sources"):
        remaining = read_table(spark, odd_folder, table).filter(
            ~F.col("source_id").isin(deleted_ids)
        )
        assert_same_rows(read_table(spark, str(tmp_path), table), remaining)


def test_every_row_is_either_accepted_or_quarantined(spark, odd_folder, tmp_path):
    cleaning.quarantine_bad_rows(spark, odd_folder, str(tmp_path / "rows"))
    output = spark.read.parquet(str(tmp_path / "rows"))
    _, all_rows = stated_result("resolve_countries", odd_folder)
    assert_same_rows(
        output.select("source_table", "row_id"), [row[:2] for row in all_rows]
    )
    destinations = output.selectExpr("destination", "raw_cells IS NOT NULL").distinct()
    assert_same_rows(destinations, [("accepted", False), ("quarantine", True)])
    for source in read_sources(spark, odd_folder):
        quarantined = output.filter(
            f"destination = 'quarantine' AND source_table = '{source.name}'"
        )
        raw_cells = quarantined.select("row_id", "raw_cells.*").select(
            "row_id", *source.data_columns
        )
        assert_same_rows(
            raw_cells,
            source.rows.join(quarantined, "row_id", "left_semi").select(
                raw_cells.columns
            ),
        )
    assert not output.filter("raw_cells.countryname = 'NA'").isEmpty()
    assert not output.filter("isnan(raw_cells.gdp_2023)").isEmpty()


def test_each_conflict_within_a_source_is_logged_once(spark, odd_folder, tmp_path):
    selected = merging.duplicate_conflicts(spark, odd_folder, str(tmp_path)).filter(
        "selected"
    )
    events = spark.read.parquet(str(tmp_path / "lineage")).select(
        "source_table", "field", "new_number", "kind"
    )
    assert_same_rows(
        events,
        selected.selectExpr("source_table", "field", "value", "'DUPLICATE_RESOLUTION'"),
    )


def test_unreadable_uploads_are_reported(spark, odd_folder, tmp_path):
    loaded_ids = (
        uploads.load_uploads(spark, odd_folder, str(tmp_path))
        .select("source_id")
        .distinct()
    )
    unreadable_ids = spark.read.parquet(str(tmp_path / "unreadable")).select(
        "source_id"
    )
    assert_same_rows(
        loaded_ids.union(unreadable_ids),
        inputs.uploads(spark, odd_folder).select("source_id"),
    )
