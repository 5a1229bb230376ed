"""Test job logs, reports and folder ingestion on synthetic files with hand-computed expected results."""

from datetime import UTC, datetime

import pytest

from accordant import Config, Source, load_entities
from accordant.cli import main
from accordant.operators.aliases import build_lookup_table
from accordant.plans.extension import extend_and_harmonize
from accordant.queries import jobs, uploads
from accordant.schema import KEY
from accordant.sources.shards import read_by_key
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, create_df

FILES = {
    1: "country_name,year,GDP\nINDIA,2020,\nINDIA,,3.70\nINDIA,2024,3.7\n",
    2: "country_name,gdp\nINDIA,\nindia,3.9 tn\n",
    3: "country_name,year\nINDIA,23/01/23\n",
}
CONFIGS = {
    10: "{}",
    20: '{"conflict_policy": "keep_first_row", "year_imputation": "default", "default_year": 2024}',
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    now = datetime.now(UTC)
    tables = {
        "country_aliases": [(1, "INDIA", "IN", "IND", [])],
        "uploads": [
            (source_id, 1, None, "file.csv", now, text.encode())
            for source_id, text in FILES.items()
        ],
        "job_requests": [
            (job_id, 1, None, "job", config, now) for job_id, config in CONFIGS.items()
        ],
        "job_sources": [
            (job_id, source_id, 0) for job_id in CONFIGS for source_id in (1, 2)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("jobs"), tables)


def test_each_job_applies_its_own_conflict_policy(spark, folder, tmp_path):
    conflicts = jobs.job_collapse_conflicts(spark, folder, str(tmp_path / "log")).drop(
        KEY, "policy"
    )
    candidates = [
        ("gdp", 1, 3.9),
        ("gdp", 2, 3.7),
        ("year", 1, 2020),
        ("year", 2, 2024),
    ]
    selected = {10: {"gdp": 3.9, "year": 2020}, 20: {"gdp": None, "year": 2020}}
    assert_same_rows(
        conflicts,
        [
            (job_id, *row, selected[job_id][row[0]])
            for job_id in CONFIGS
            for row in candidates
        ],
    )
    assert_same_rows(
        read_by_key(spark, str(tmp_path / "log"), 20).select("policy"),
        [("keep_first_row",)] * 4,
    )


def test_imputed_year_is_logged_and_can_create_duplicate(spark, folder):
    events = jobs.job_transformation_log(spark, folder).drop(KEY, "reason")
    shared_events = [
        *[
            (1, row_id, "gdp", "SCHEMA_MAPPING", "GDP", cell, None)
            for row_id, cell in enumerate([None, "3.70", "3.7"])
        ],
        (2, 1, KEY, "COUNTRY_NORMALIZATION", KEY, "india", None),
        (2, 1, "gdp", "NUMERIC_CLEANING", "gdp", "3.9 tn", 3.9),
        (None, None, "year", "DUPLICATE_RESOLUTION", None, None, 2020),
    ]
    per_job_events = [
        (10, None, None, "gdp", "DUPLICATE_RESOLUTION", None, None, 3.9),
        (20, 1, 1, "year", "MISSING_VALUE", "year", None, 2024),
        (20, 1, 2, "*", "DUPLICATE_RESOLUTION", None, None, None),
    ]
    assert_same_rows(
        events,
        [(job_id, *event) for job_id in CONFIGS for event in shared_events]
        + per_job_events,
    )


def test_upload_quality_report_includes_check_results(spark, folder, tmp_path):
    reports = uploads.upload_quality_reports(spark, folder, str(tmp_path / "reports"))
    report = reports.filter("source_id = 1").first()
    assert (report.missing_before, report.missing_ratio, report.duplicates_ratio) == (
        2,
        0.2222,
        1,
    )
    assert report.failed_checks == ["MISSING_LIFE_EXPECTANCY", "MISSING_POPULATION"]
    assert report.messages[1] == "Rows without population: 100.0%; the limit is 30%"
    stored_report = read_by_key(spark, str(tmp_path / "reports"), 1).first()
    assert len(stored_report.checks) == 19 and all(
        check.message and check.limit for check in stored_report.checks
    )
    assert (
        stored_report.ratios_after.missing_ratio,
        stored_report.deductions_after.missing_points,
    ) == (0.2857, 7.14)


@pytest.mark.parametrize("loose", [False, True])
def test_short_dates_with_slashes_are_parsed_only_when_enabled(spark, folder, loose):
    reports = uploads.upload_quality_reports(
        spark, folder, config=Config(loose_short_dates=loose)
    )
    assert (
        "MISSING_YEAR" in reports.filter("source_id = 3").first().failed_checks
    ) != loose


def test_folder_command_merges_mixed_formats_and_reports_unreadable_files(
    spark, tmp_path
):
    contents = {
        "9.csv": "Nation;gdp\nTürkiye;1\n".encode("latin-1"),
        "10.csv": "gdp\tCountry\n2\tTürkiye\n3\tEspana\n".encode(),
        "no bytes.csv": b"",
        "open%.csv": b'Country\n"Peru',
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    assert (
        main(["folder", str(tmp_path / "in"), "--out", str(tmp_path / "out")], spark)
        == 1
    )
    dataset = spark.read.csv(str(tmp_path / "out/dataset"), header=True)
    assert_same_rows(
        dataset.select("iso_alpha2", "gdp"), [("TR", "1.0"), ("ES", "3.0")]
    )
    skipped = spark.read.parquet(str(tmp_path / "out/unreadable")).select("file_name")
    assert_same_rows(skipped, [("no bytes.csv",), ("open%.csv",)])


def test_builtin_aliases_cover_common_spellings_and_are_extended_with_safe_corrections(
    spark, tmp_path
):
    labels = ["Turkiye", "Korea", "England", "Germny", "Germany", "Irland", "Icland"]
    source = Source(
        "labels", create_df(spark, "row_id int, country string", enumerate(labels))
    )
    dataset = extend_and_harmonize([source], str(tmp_path)).select(
        "iso_alpha2", "gained_rows"
    )
    assert_same_rows(
        dataset, [("TR", 0), ("KR", 0), ("GB", 0), ("DE", 1), ("IE", 0), (None, 0)]
    )
    extended_lookup = build_lookup_table(
        load_entities(spark, str(tmp_path / "entities"))
    )
    assert_same_rows(
        extended_lookup.filter("label_key = 'germny'").select(KEY), [("GERMANY",)]
    )
