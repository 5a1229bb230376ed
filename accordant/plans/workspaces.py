"""Operations on workspaces and their links to uploads.

Each link is uniquely keyed by ``workspace_id`` and ``source_id``, and has ``is_included`` and ``sort_order`` columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.joins import Dimension, skew_aware_join, many_to_many_join
from accordant.dataflow.numbering import with_row_number
from accordant.dataflow.storage import checkpoint
from accordant.operators.merge import (
    ORIGIN_ID_COLUMNS,
    build_digests,
    nullify_placeholder_name,
    named,
    resolve_source_conflicts,
)
from accordant.plans.jobs import with_upload_order_priority
from accordant.schema import KEY
from accordant.sources.uploads import FILE_COLUMNS

LINK_KEYS = ["workspace_id", "source_id"]
LINK_COLUMNS = [*LINK_KEYS, "is_included", "sort_order"]
DELETED_SOURCE = "deleted source"


def harmonize_included_uploads(
    workspaces: DataFrame, links: DataFrame, file_rows: DataFrame
) -> DataFrame:
    """Merge cleaned rows into one row per workspace and country, using the workspace owner's included uploads."""
    owners = workspaces.select("workspace_id", "owner_id")
    included_links = skew_aware_join(
        links.filter("is_included").select(LINK_KEYS), owners, ["workspace_id"]
    )
    file_digests = checkpoint(
        build_digests(named(file_rows), [*FILE_COLUMNS, KEY]).drop(*ORIGIN_ID_COLUMNS)
    )
    digests = many_to_many_join(file_digests, included_links, ["source_id", "owner_id"])
    datasets = resolve_source_conflicts(
        with_upload_order_priority(digests),
        ["workspace_id", KEY],
        also=[F.expr("count(*) AS file_count")],
    )
    return nullify_placeholder_name(datasets)


def list_links(
    workspaces: DataFrame, links: DataFrame, uploads: DataFrame
) -> DataFrame:
    """List each workspace's links, numbered in sort order, or one placeholder row if it has none.

    File names are shown only for uploads that belong to the workspace owner.
    """
    workspace_details = workspaces.select("workspace_id", "owner_id", "workspace_name")
    numbered = with_row_number(
        links, ["workspace_id"], ["sort_order", "source_id"], "link_number"
    )
    upload_details = uploads.selectExpr(
        "source_id", "owner_id", "file_name", "created_at AS uploaded_at"
    )
    links_with_owner = skew_aware_join(numbered, workspace_details, ["workspace_id"])
    linked = skew_aware_join(
        links_with_owner, upload_details, ["source_id", "owner_id"], "left"
    )
    linked = linked.withColumn(
        "source_name", F.coalesce("file_name", F.lit(DELETED_SOURCE))
    )
    unlinked = workspace_details.join(
        links.select("workspace_id").distinct(), "workspace_id", "left_anti"
    )
    return linked.unionByName(
        unlinked.selectExpr("*", "0L AS link_number"), allowMissingColumns=True
    )


def build_missing_links(
    workspaces: DataFrame, links: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Build links for uploads not yet linked to their workspace, with ``sort_order`` based on upload order."""
    assigned_uploads = uploads.filter("workspace_id IS NOT NULL").select(
        *LINK_KEYS, "created_at"
    )
    numbered = with_row_number(
        assigned_uploads, ["workspace_id"], ["created_at", "source_id"], "number"
    )
    matched_uploads = skew_aware_join(
        numbered, workspaces.select("workspace_id"), ["workspace_id"]
    )
    unlinked = matched_uploads.join(links, LINK_KEYS, "left_anti")
    return unlinked.selectExpr(
        *LINK_KEYS, "true AS is_included", "int(number - 1) AS sort_order"
    )


def validate_toggles(
    toggles: DataFrame, workspaces: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Deduplicate toggles and add a rejection ``reason``, which is null for valid toggles."""
    owners = workspaces.selectExpr("workspace_id", "owner_id AS workspace_owner")
    known_sources = uploads.selectExpr("source_id", "true AS is_known")
    toggles_with_owner = skew_aware_join(
        toggles.distinct(), owners, ["workspace_id"], "left"
    )
    return skew_aware_join(
        toggles_with_owner, known_sources, ["source_id"], "left"
    ).selectExpr(
        *toggles.columns,
        "CASE WHEN workspace_owner IS NULL THEN 'UNKNOWN_WORKSPACE' "
        "WHEN workspace_owner != owner_id THEN 'NOT_THE_OWNER' "
        "WHEN is_known IS NULL THEN 'UNKNOWN_SOURCE' END AS reason",
    )


def apply_toggles(links: DataFrame, valid_toggles: DataFrame) -> DataFrame:
    """Upsert the latest toggle for each link and add the ``outcome``. A null toggle flag defaults to included."""
    latest_flag = F.expr(
        "max(struct(sent_at, toggle_id, coalesce(is_included, true) AS wanted)).wanted AS wanted"
    )
    return links.join(
        valid_toggles.groupBy(LINK_KEYS).agg(latest_flag), LINK_KEYS, "full"
    ).selectExpr(
        *LINK_KEYS,
        "coalesce(wanted, is_included) AS is_included",
        "coalesce(sort_order, 0) AS sort_order",
        "CASE WHEN is_included IS NULL THEN 'inserted' WHEN wanted != is_included THEN 'updated' "
        "ELSE 'unchanged' END AS outcome",
    )


def plan_deletions(
    uploads: DataFrame, job_sources: DataFrame, links: DataFrame
) -> DataFrame:
    """Classify each upload as retained (``used_by_job`` or ``included``) or ``deleted``.

    Also reports the links removed and bytes freed by each deletion.
    """
    used_sources = (
        job_sources.select("source_id")
        .distinct()
        .selectExpr("source_id", "true AS is_used")
    )
    link_stats = links.groupBy("source_id").agg(
        F.expr("bool_or(is_included) AS is_included"), F.expr("count(*) AS links")
    )
    upload_sizes = uploads.selectExpr(
        "source_id", "owner_id", "bigint(length(file_bytes)) AS byte_count"
    )
    outcome_sql = "CASE WHEN is_used THEN 'used_by_job' WHEN is_included THEN 'included' ELSE 'deleted' END AS outcome"
    return (
        upload_sizes.join(used_sources, "source_id", "left")
        .join(link_stats, "source_id", "left")
        .selectExpr("*", outcome_sql)
        .selectExpr(
            "source_id",
            "owner_id",
            "outcome",
            "if(outcome = 'deleted', coalesce(links, 0), 0) AS links_removed",
            "if(outcome = 'deleted', byte_count, 0) AS bytes_freed",
        )
    )


def exclude_deleted(table: DataFrame, deletions: DataFrame) -> DataFrame:
    """Filter out uploads or links whose source is marked as deleted by :func:`plan_deletions`."""
    deleted_sources = Dimension(
        deletions.filter("outcome = 'deleted'").select("source_id"), ["source_id"]
    )
    return deleted_sources.join_wide(table, "left_anti").select(table.columns)
