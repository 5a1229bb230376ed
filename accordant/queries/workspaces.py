"""Workspace management: links, uploads and harmonized datasets. Input tables are never modified."""

from pyspark.sql import DataFrame, SparkSession

from accordant.dataflow.storage import checkpoint, new_temp_path
from accordant.plans import workspaces
from accordant.plans.workspaces import LINK_KEYS, LINK_COLUMNS
from accordant.queries import inputs
from accordant.schema import KEY
from accordant.session import run_concurrently
from accordant.sources.stored_table import StoredTable
from accordant.sources.tables import read_table


def _read_workspace_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        read_table(spark, folder, name)
        for name in ("workspaces", "workspace_sources", "uploads")
    ]


def _init_link_table(links: DataFrame, output: str) -> StoredTable:
    """Return the writable link table in ``output``, initializing it from ``links`` if it does not exist."""
    table = StoredTable(links.sparkSession, f"{output}/links", LINK_KEYS)
    if not table.exists():
        table.replace(links)
    return table


def harmonize_workspaces(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Harmonize each workspace's included uploads into one row per country and store them sorted by workspace."""
    workspace_rows, links, _ = _read_workspace_tables(spark, folder)
    datasets = workspaces.harmonize_included_uploads(
        workspace_rows, links, inputs.load_cleaned_uploads(spark, folder)
    )
    table = StoredTable(spark, output or new_temp_path(spark, "workspace_datasets"))
    table.replace(datasets.orderBy("workspace_id", KEY))
    return table.read()


def list_workspace_sources(spark: SparkSession, folder: str) -> DataFrame:
    """List each workspace with its linked uploads in order, marking links whose upload no longer exists."""
    links = workspaces.list_links(*_read_workspace_tables(spark, folder))
    source_columns = ("source_id", "is_included", "source_name", "uploaded_at")
    return links.selectExpr(
        "workspace_id", "link_number", "owner_id", "workspace_name", *source_columns
    )


def link_workspace_uploads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Link each upload to its workspace and return the link table, with new links flagged as ``inserted``."""
    workspace_rows, links, uploads = _read_workspace_tables(spark, folder)
    table = _init_link_table(links, output or new_temp_path(spark, "links"))
    existing_links = table.read()
    new_links = checkpoint(
        workspaces.build_missing_links(workspace_rows, existing_links, uploads)
    )
    table.add(new_links)
    return existing_links.selectExpr("*", "false AS inserted").unionByName(
        new_links.selectExpr("*", "true AS inserted")
    )


def upsert_source_toggles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert include/exclude requests into the link table and return it. Rejected requests are written to ``refused``."""
    output = output or new_temp_path(spark, "toggles")
    workspace_rows, links, uploads = _read_workspace_tables(spark, folder)
    table = _init_link_table(links, output)
    toggles = checkpoint(
        workspaces.validate_toggles(
            read_table(spark, folder, "source_toggles"), workspace_rows, uploads
        )
    )
    updated_links = checkpoint(
        workspaces.apply_toggles(table.read(), toggles.filter("reason IS NULL"))
    )
    run_concurrently(
        spark,
        lambda: table.add(
            updated_links.filter("outcome != 'unchanged'").selectExpr(*LINK_COLUMNS)
        ),
        lambda: StoredTable(spark, f"{output}/refused").replace(
            toggles.filter("reason IS NOT NULL")
        ),
    )
    return updated_links


def delete_unused_uploads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Identify unused uploads and copy the catalog and link table to ``output`` without them."""
    output = output or new_temp_path(spark, "pruned_catalog")
    _, links, uploads = _read_workspace_tables(spark, folder)
    deletions = checkpoint(
        workspaces.plan_deletions(
            uploads, read_table(spark, folder, "job_sources"), links
        )
    )
    run_concurrently(
        spark,
        lambda: workspaces.exclude_deleted(uploads, deletions).write.parquet(
            f"{output}/uploads.parquet"
        ),
        lambda: workspaces.exclude_deleted(links, deletions).write.parquet(
            f"{output}/workspace_sources.parquet"
        ),
    )
    return deletions
