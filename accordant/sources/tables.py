"""Schemas and readers for a data folder: three raw sources, the entity list and the job service catalog."""

from pyspark.sql import DataFrame, SparkSession

from accordant.dataflow.limits import MEBIBYTE
from accordant.sources import files
from accordant.sources.source import Source

ECONOMY = "economy_rows"
HEALTH = "health_rows"
BULLETINS = "bulletin_rows"
SOURCE_TABLES = (ECONOMY, HEALTH, BULLETINS)

FEED_COLUMNS = ("provider", "published_at", "received_at")

SCHEMAS = {
    ECONOMY: "row_id bigint, country string, gdp_2023 double, population double, footnote string",
    HEALTH: (
        "row_id bigint, nation string, year_reported string, life_expectancy string, "
        "population_millions string, footnote string"
    ),
    BULLETINS: (
        "row_id bigint, provider string, countryname string, report_year string, gdp_usd string, pop string, "
        "le string, footnote string, published_at timestamp, received_at timestamp"
    ),
    "country_aliases": (
        "entity_id bigint, canonical_name string, iso_alpha2 string, iso_alpha3 string, aliases array<string>"
    ),
    "uploads": (
        "source_id bigint, owner_id bigint, workspace_id bigint, file_name string, created_at timestamp, "
        "file_bytes binary"
    ),
    "workspaces": (
        "workspace_id bigint, owner_id bigint, workspace_name string, description string, created_at timestamp"
    ),
    "workspace_sources": "workspace_id bigint, source_id bigint, is_included boolean, sort_order int",
    "source_toggles": (
        "toggle_id bigint, owner_id bigint, workspace_id bigint, source_id bigint, is_included boolean, "
        "sent_at timestamp"
    ),
    "job_requests": (
        "job_id bigint, owner_id bigint, workspace_id bigint, job_name string, config_json string, "
        "created_at timestamp"
    ),
    "job_sources": "job_id bigint, source_id bigint, sort_order int",
    "job_updates": "update_id bigint, job_id bigint, new_status string, error_message string, changed_at timestamp",
    "stored_rows": (
        "row_id bigint, dataset_id bigint, job_id bigint, saved_at timestamp, country_name string, "
        "iso_alpha2 string, iso_alpha3 string, gdp double, population double, data_year int, life_expectancy double"
    ),
}

# Spark's minimum split size. A table with fewer bytes per core than this leaves cores idle.
_MIN_SPLIT_BYTES = 4 * MEBIBYTE
_MIN_REPARTITION_BYTES = MEBIBYTE
_MIN_BYTES_PER_TASK = MEBIBYTE // 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data folder, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def read_parallelized(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if its files are too small to use all cores.

    Large tables keep their input partitioning and are not shuffled.
    """
    df = read_table(spark, folder, name)
    num_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    total_bytes = files.get_total_bytes(spark, f"{folder}/{name}.parquet")
    if not _MIN_REPARTITION_BYTES < total_bytes < num_cores * _MIN_SPLIT_BYTES:
        return df
    # Declared schemas start with an ID column. The first column of any other table could be skewed.
    partition_cols = df.columns[:1] if name in SCHEMAS else []
    return df.repartition(
        min(num_cores, total_bytes // _MIN_BYTES_PER_TASK), *partition_cols
    )


def as_source(name: str, df: DataFrame) -> Source:
    """Wrap a source table in a ``Source``. The bulletin provider and timestamps are passthrough columns."""
    return Source(name, df, carried=FEED_COLUMNS if name == BULLETINS else ())


def read_sources(spark: SparkSession, folder: str, *names: str) -> list[Source]:
    """Read the named source tables in priority order, defaulting to all three."""
    return [
        as_source(name, read_parallelized(spark, folder, name))
        for name in names or SOURCE_TABLES
    ]
