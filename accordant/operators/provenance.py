"""Merge provenance: trace each value to its source and find values that depend on source order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.config import KEEP_FIRST_NON_NULL, KEEP_FIRST_ROW
from accordant.operators.aliases import AliasLookup
from accordant.operators.merge import build_source_digests, conflict_resolution_agg
from accordant.schema import NUMERIC_FIELDS, KEY


def trace_value_provenance(
    unresolved: DataFrame, lookup: AliasLookup, policy: str = KEEP_FIRST_NON_NULL
) -> DataFrame:
    """Return the source row and raw cell for each name and non-null numeric field of the merged dataset.

    Each value carries its provenance through the merge, so both follow the same conflict resolution rule.
    """
    provenance_structs = {
        field: F.when(
            F.isnotnull(field),
            F.expr(f"(double({field}) AS value, source, row_id, {field}_text AS raw)"),
        )
        for field in NUMERIC_FIELDS
    }
    resolution_aggs = [
        F.struct(
            F.lit(field).alias("field"),
            conflict_resolution_agg(field, policy).alias("cell"),
            conflict_resolution_agg(field, KEEP_FIRST_ROW)
            .isNotNull()
            .alias("from_first_row"),
        )
        for field in NUMERIC_FIELDS
    ]
    digests = build_source_digests(unresolved.withColumns(provenance_structs), lookup)
    cells = (
        digests.groupBy(KEY)
        .agg(F.array(*resolution_aggs).alias("picks"))
        .selectExpr(KEY, "inline_outer(picks)")
    )
    return cells.filter("cell IS NOT NULL").selectExpr(
        KEY,
        "field",
        "cell.value",
        "cell.source",
        "cell.row_id",
        "from_first_row",
        "cell.raw AS raw_text",
    )


def find_order_dependent_values(
    digests: DataFrame, policy: str = KEEP_FIRST_NON_NULL
) -> DataFrame:
    """Find merged numeric values that change when source priority is reversed."""
    comparison_aggs = [
        F.struct(
            F.lit(field).alias("field"),
            conflict_resolution_agg(field, policy).cast("double").alias("usual_value"),
            conflict_resolution_agg(field, policy, priority="-priority")
            .cast("double")
            .alias("reversed_value"),
        )
        for field in NUMERIC_FIELDS
    ]
    comparisons = digests.groupBy(KEY).agg(F.array(*comparison_aggs).alias("results"))
    return comparisons.selectExpr(KEY, "inline_outer(results)").filter(
        "usual_value != reversed_value"
    )
