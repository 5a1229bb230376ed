"""Input loaders shared by the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from accordant.config import DEFAULTS, Config
from accordant.operators.aliases import AliasLookup, build_lookup_table
from accordant.operators.cleaning import clean_parsed_rows
from accordant.operators.mapping import stage_sources
from accordant.operators.profiling import profile_sources
from accordant.operators.upload_mapping import stage_uploads
from accordant.plans import curation
from accordant.plans.harmonization import Harmonization
from accordant.plans.jobs import Jobs
from accordant.session import run_concurrently
from accordant.sources.tables import read_sources, read_parallelized, read_table
from accordant.sources.uploads import FILE_COLUMNS, ParsedUploads

SOURCE_TABLE_EXPR = "source AS source_table"


def entities(spark: SparkSession, folder: str) -> DataFrame:
    return read_parallelized(spark, folder, "country_aliases")


def load_staged_sources(
    spark: SparkSession, folder: str, *table_names: str
) -> DataFrame:
    return stage_sources(read_sources(spark, folder, *table_names))


def build_harmonization(
    spark: SparkSession, folder: str, *table_names: str, config: Config = DEFAULTS
) -> Harmonization:
    """Build a harmonization plan for the given source tables, or all three by default."""
    return Harmonization(
        read_sources(spark, folder, *table_names), entities(spark, folder), config
    )


def load_unresolved_labels(spark: SparkSession, folder: str) -> DataFrame:
    return curation.summarize_unresolved_labels(
        read_sources(spark, folder), build_lookup_table(entities(spark, folder))
    )


def uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_parallelized(spark, folder, "uploads")


def load_parsed_uploads(spark: SparkSession, folder: str) -> ParsedUploads:
    return ParsedUploads(uploads(spark, folder))


def load_cleaned_uploads(
    spark: SparkSession, folder: str, reused: bool = False, for_jobs: bool = False
) -> DataFrame:
    """Load the retained records of all readable uploads, with their canonical values.

    If ``for_jobs`` is set, prefilter to the uploads referenced by jobs.
    """
    return clean_parsed_rows(
        *_load_staged_uploads_and_lookup(spark, folder, for_jobs), reused=reused
    )


def load_cleaned_uploads_and_profiles(
    spark: SparkSession, folder: str, config: Config = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Combine :func:`load_cleaned_uploads` and :func:`load_upload_profiles`, parsing and materializing the files once."""
    staged, lookup = _load_staged_uploads_and_lookup(spark, folder)
    rows = clean_parsed_rows(staged, lookup, config, reused=True)
    return rows, profile_sources(rows, lookup, FILE_COLUMNS)


def load_upload_profiles(
    spark: SparkSession, folder: str, for_jobs: bool = False
) -> DataFrame:
    return profile_sources(
        *_load_staged_uploads_and_lookup(spark, folder, for_jobs), FILE_COLUMNS
    )


def jobs(spark: SparkSession, folder: str) -> Jobs:
    requests = read_table(spark, folder, "job_requests")
    job_sources = read_table(spark, folder, "job_sources")
    return Jobs(requests, job_sources, uploads(spark, folder))


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of all saved datasets, using the canonical column names."""
    return read_table(spark, folder, "stored_rows").withColumnRenamed(
        "data_year", "year"
    )


def _load_staged_uploads_and_lookup(
    spark: SparkSession, folder: str, for_jobs: bool = False
) -> list:
    def load_staged_uploads() -> DataFrame:
        selected_uploads = (
            jobs(spark, folder).likely_uploads() if for_jobs else uploads(spark, folder)
        )
        return stage_uploads(ParsedUploads(selected_uploads))

    return run_concurrently(
        spark, load_staged_uploads, lambda: AliasLookup.of(entities(spark, folder))
    )
