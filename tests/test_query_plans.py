"""Test physical plan properties that determine how the main jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from accordant.queries import inputs
from accordant.queries.catalog import JOBS

MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def untuned_spark(spark):
    """Return a session with no codegen method size limit and AQE off, so generated code is visible before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    return session


@pytest.mark.parametrize(
    "name",
    ["resolve_countries", "extract_numbers", "load_uploads", "map_upload_schemas"],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(
    spark, sample_folder, plan_of, name
):
    assert not re.search(
        "hashpartitioning|Python|Cartesian|NestedLoop",
        plan_of(JOBS[name](spark, sample_folder)),
    )


def test_scans_prune_unused_columns(spark, sample_folder, plan_of):
    schemas = re.findall(
        "ReadSchema: struct<(.*)>", plan_of(JOBS["extract_years"](spark, sample_folder))
    )
    assert schemas == [
        "row_id:bigint,year_reported:string",
        "row_id:bigint,report_year:string",
    ]


def test_merge_aggregates_before_shuffle_and_join(spark, sample_folder, plan_of):
    plan = plan_of(inputs.build_harmonization(spark, sample_folder).dataset())
    operators = re.findall(
        r"^\(\d+\) (\w*Aggregate|Exchange|\w*Join)", plan, re.MULTILINE
    )
    assert operators[:4] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "BroadcastHashJoin",
    ]
    assert operators.count("Exchange") == 2
    assert not re.search("SortMergeJoin|Window|footnote", plan)


@pytest.mark.parametrize("name", ["clean_sources", "clean_uploads", "score_harmonized"])
def test_generated_methods_stay_below_jit_size_limit(
    untuned_spark, sample_folder, plan_of, name
):
    code = plan_of(JOBS[name](untuned_spark, sample_folder), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


@pytest.fixture
def plans_run_by(spark, monkeypatch):
    """Return a function that runs a job and captures the physical plans of its checkpoints, writes and result."""
    plans = []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())

    def spy_on(method, get_df):
        return lambda target, *args, **kwargs: record_plan(get_df(target)) or method(
            target, *args, **kwargs
        )

    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class, "checkpoint", spy_on(df_class.checkpoint, lambda df: df)
    )
    for name in ("parquet", "csv", "save"):
        monkeypatch.setattr(
            DataFrameWriter,
            name,
            spy_on(getattr(DataFrameWriter, name), lambda writer: writer._df),
        )
    return lambda name, session, folder: record_plan(
        JOBS[name](session, folder)
    ) or "\n".join(plans)


@pytest.mark.parametrize(
    "name", ["transformation_log", "lineage_counts", "rejected_value_log"]
)
def test_each_source_is_read_and_cleaned_once(spark, odd_folder, plans_run_by, name):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*gdp_usd",
                plans_run_by(name, spark, odd_folder),
            )
        )
        == 1
    )


@pytest.mark.parametrize("name", ["load_uploads", "resume_unfinished_jobs"])
def test_upload_bytes_are_scanned_once(splitting_spark, odd_folder, plans_run_by, name):
    splitting_spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plans = plans_run_by(name, splitting_spark, odd_folder)
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*file_bytes.*uploads\.parquet", plans))
        == 1
    )


def test_large_entity_lookup_scans_source_once_and_avoids_sort_merge_join(
    splitting_spark, odd_folder, plan_of
):
    plan = plan_of(inputs.build_harmonization(splitting_spark, odd_folder).rows)
    assert len(re.findall("ReadSchema: .*gdp_usd", plan)) == 1
    assert "SortMergeJoin" not in plan


def test_job_duplicate_counts_avoid_sorting_by_full_rows(
    spark, odd_folder, plans_run_by
):
    assert not re.search(
        r"SortAggregate\(key=\[[^]]*struct\(",
        plans_run_by("job_summaries", spark, odd_folder),
    )


def test_duplicate_detection_avoids_row_content_as_join_key(
    splitting_spark, odd_folder, plans_run_by
):
    assert not re.search(
        r"Join \[[^]]*content",
        plans_run_by("transformation_log", splitting_spark, odd_folder),
    )


def test_job_events_are_written_without_sorting_by_shard(
    spark, odd_folder, plans_run_by
):
    assert not re.search(
        r"(?m)^Sort \[shard", plans_run_by("job_transformation_log", spark, odd_folder)
    )


def test_lineage_counts_use_one_encoded_pattern_per_row(
    spark, odd_folder, plans_run_by
):
    assert "struct<source:string,row_id:bigint,pattern:bigint>" in plans_run_by(
        "lineage_counts", spark, odd_folder
    )
