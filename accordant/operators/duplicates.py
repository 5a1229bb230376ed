"""Count and remove duplicate rows.

The first row is always determined by a column, never by physical order. Aggregations are used instead of window
functions, so a hot key is reduced map-side and only one of its rows per task is shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.config import (
    CONFLICT_POLICIES,
    KEEP_FIRST_NON_NULL,
    KEEP_FIRST_ROW,
    require_one_of,
)
from accordant.dataflow.joins import Dimension
from accordant.functions.columns import names_where, quoted, sql_text
from accordant.schema import CANONICAL_COLUMNS, KEY, METRICS


def drop_exact_duplicates(
    cleaned: DataFrame, group_by: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate rows on ``group_by``, the canonical columns and the unmapped values.

    ``row_id`` is the lowest in each group and ``copies`` is the group size. ``also`` adds extra aggregates.
    """
    return group_exact_duplicates(cleaned, group_by, also).drop("extras")


def group_exact_duplicates(
    cleaned: DataFrame, group_by: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Like :func:`drop_exact_duplicates`, but keep ``extras`` for multi-row groups so they can be joined back."""
    grouped = cleaned.groupBy(*group_by, *CANONICAL_COLUMNS, "extras")
    deduplicated = grouped.agg(
        F.expr("min(row_id) AS row_id"), F.expr("count(*) AS copies"), *also
    )
    other_columns_sql = f"* EXCEPT ({', '.join(group_by)}, row_id, extras)"
    return deduplicated.selectExpr(
        *group_by, "row_id", other_columns_sql, "if(copies > 1, extras, NULL) AS extras"
    )


def find_dropped_duplicates(
    cleaned: DataFrame, groups: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return the ``row_id`` and name of each row that is not first in its :func:`group_exact_duplicates` group.

    Only multi-row groups are joined back, so most rows are not sorted or shuffled again.
    """
    # Adding zero normalizes -0.0 to 0.0, matching groupBy semantics.
    value_exprs = [
        f"{column} + 0 AS {column}" if column in METRICS else column
        for column in CANONICAL_COLUMNS
    ]
    content_sql = f"struct({', '.join([*group_by, *value_exprs])}, extras)"
    hash_sql = f"xxhash64({content_sql}) AS fingerprint"
    first_rows = groups.filter("copies > 1").selectExpr(
        hash_sql, f"{content_sql} AS first_content", "row_id AS first_row_id"
    )
    lookup = Dimension(first_rows, ["fingerprint"])
    candidates = lookup.sift(
        cleaned.selectExpr(hash_sql, f"{content_sql} AS content", "row_id")
    )
    # An equality predicate would make the whole struct a join key, and Spark is very slow on nested join keys.
    is_duplicate = (
        "row_id != first_row_id AND array_contains(array(first_content), content)"
    )
    duplicates = lookup.look_up(candidates, apart_by=["row_id"]).filter(is_duplicate)
    return duplicates.select(
        *[f"content.{name}" for name in (*group_by, KEY)], "row_id"
    )


def count_duplicates(
    df: DataFrame, keys: Mapping[str, Sequence[str]], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count duplicates for several named keys at once, per group and ``key_name``. Key comparison is null-safe.

    ``duplicate_rows`` counts all rows with a duplicated key, ``extra_rows`` excludes each key's first row, and
    ``duplicate_groups`` counts the duplicated keys that contain no nulls.
    """
    key_structs_sql = ", ".join(
        f"struct({sql_text(name)} AS key_name, "
        f"array({', '.join(f'CAST({quoted(column)} AS STRING)' for column in columns)}) AS key)"
        for name, columns in keys.items()
    )
    counts = (
        df.selectExpr(*group_by, f"inline(array({key_structs_sql}))")
        .groupBy(*group_by, "key_name", "key")
        .count()
    )
    return counts.groupBy(*group_by, "key_name").agg(
        F.expr(
            "count_if(count > 1 AND forall(key, part -> part IS NOT NULL)) AS duplicate_groups"
        ),
        F.expr("sum(if(count > 1, count, 0)) AS duplicate_rows"),
        F.expr("sum(count - 1) AS extra_rows"),
    )


def nulls_last(*columns: str) -> Column:
    """Build a sort key for :func:`resolve_duplicates` that orders by the columns ascending, with nulls last."""
    return F.expr(
        f"struct({', '.join(f'{quoted(column)} IS NULL, {quoted(column)}' for column in columns)})"
    )


def resolve_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    order: Column,
    policy: str = KEEP_FIRST_NON_NULL,
) -> DataFrame:
    """Deduplicate any table by key, adding ``row_count`` and the ``conflict_fields`` on which a key's rows disagree.

    ``keep_first_row`` keeps the first row by ``order`` and treats null as a regular key value.
    ``keep_first_non_null`` takes each column's first non-null value and drops rows whose key
    contains a null.
    """
    require_one_of("conflict_policy", policy, CONFLICT_POLICIES)
    key_columns = [quoted(key) for key in keys]
    if policy == KEEP_FIRST_ROW:
        agg_exprs = [f"min_by({quoted(column)}, _order)" for column in value_columns]
    else:
        df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in key_columns))
        agg_exprs = _first_non_null_exprs([quoted(column) for column in value_columns])
    conflicts = {
        column: F.expr(f"min({quoted(column)}) != max({quoted(column)})")
        for column in value_columns
    }
    return (
        df.withColumn("_order", order)
        .groupBy(*key_columns)
        .agg(
            *[
                F.expr(expr).alias(column)
                for expr, column in zip(agg_exprs, value_columns)
            ],
            F.expr("count(*) AS row_count"),
            names_where(conflicts).alias("conflict_fields"),
        )
    )


def _first_non_null_exprs(columns: Sequence[str]) -> list[str]:
    """Build SQL aggregates that select each column's first non-null value by ``_order``.

    Rows without nulls share a single aggregate. Otherwise each key would hold a copy of the sort key per column,
    making the shuffled data many times larger than the row itself.
    """
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    complete = f"min(if({is_complete}, struct(_order, {', '.join(columns)}), NULL))"
    agg_exprs = []
    for column in columns:
        incomplete = f"min(if({column} IS NULL OR {is_complete}, NULL, struct(_order, {column})))"
        earlier = f"if({incomplete}._order < {complete}._order, {incomplete}.{column}, {complete}.{column})"
        agg_exprs.append(f"coalesce({earlier}, {incomplete}.{column})")
    return agg_exprs
