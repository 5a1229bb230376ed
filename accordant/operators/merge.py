"""Merge sources by priority into one row per key.

The result is equivalent to outer-joining the sources on the key, preferring the earlier source within each
joined row, then deduplicating by key according to the conflict policy. That join causes row explosion, so it
is never materialized. Deduplication only needs two things per source and key: the first row and the
earliest non-null value of each column. These form the source's *digest*, and are merged as follows:

1. a column takes the first non-null value among the sources' first rows, in priority order;
2. under ``keep_first_non_null``, a remaining null takes the earliest value of the last source that has one,
   because the last source's rows vary fastest in the joined rows.

Digests are partial aggregates, so a hot key costs no more than any other, and they can be merged
incrementally with the digests of rows that arrive later.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.config import CONFLICT_POLICIES, KEEP_FIRST_NON_NULL, require_one_of
from accordant.functions.products import multiply_counts
from accordant.operators.aliases import AliasLookup, with_label_key
from accordant.schema import ATTRIBUTES, ISO_CODE_COLUMNS, KEY

# IDs of the rows that supplied a digest's values. Only needed by :func:`merge_digests`.
ORIGIN_ID_COLUMNS = (
    "first_row_id",
    *[f"{column}_earliest_id" for column in ATTRIBUTES],
)


def named(df: DataFrame) -> DataFrame:
    """Filter cleaned rows to those with a merge key, which excludes sources without a label column."""
    return df.filter(f"{KEY} IS NOT NULL")


def build_digests(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = ATTRIBUTES,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``row_count``, each column's ``_first`` and ``_earliest`` value, and ``ORIGIN_ID_COLUMNS`` per key."""
    agg_exprs = ["count(*) AS row_count", "min(row_id) AS first_row_id"]
    for column in columns:
        non_null_row_id = f"if({column} IS NULL, NULL, row_id)"
        agg_exprs += [
            f"min_by({column}, row_id) AS {column}_first",
            f"min_by({column}, {non_null_row_id}) AS {column}_earliest",
            f"min({non_null_row_id}) AS {column}_earliest_id",
        ]
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs), *also)


def merge_digests(
    digests: DataFrame, keys: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial digests into a single digest per key."""
    agg_exprs = ["sum(row_count) AS row_count", "min(first_row_id) AS first_row_id"]
    for column in _non_key_attributes(keys):
        agg_exprs += [
            f"min_by({column}_first, first_row_id) AS {column}_first",
            f"min_by({column}_earliest, {column}_earliest_id) AS {column}_earliest",
            f"min({column}_earliest_id) AS {column}_earliest_id",
        ]
    return digests.groupBy(*keys).agg(*map(F.expr, agg_exprs), *also)


def build_source_digests(
    unresolved: DataFrame,
    lookup: AliasLookup,
    extra_keys: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Build the digests of one run's sources, grouped by name, ``extra_keys`` and ``priority``.

    Rows are pre-aggregated by label key before labels are resolved. Input rows are thus never joined or shuffled,
    regardless of the entity list's size, and only numeric columns are aggregated, which Spark does without sorting.
    The aggregates in ``also`` are applied twice, so they must have a form like ``sum(x) AS x``.
    """
    labelled = with_label_key(
        unresolved.filter(f"{KEY}_column IS NOT NULL"), f"{KEY}_text"
    )
    numeric_columns = [
        column
        for column in _non_key_attributes(extra_keys)
        if column not in ISO_CODE_COLUMNS
    ]
    label_digests = build_digests(
        labelled, ["label_key", *extra_keys, "priority"], numeric_columns, also
    )

    iso_code_exprs = []
    for code in ISO_CODE_COLUMNS:
        non_null_row_id = f"if({code} IS NULL, NULL, first_row_id)"
        iso_code_exprs += [
            f"{code} AS {code}_first",
            f"{code} AS {code}_earliest",
            f"{non_null_row_id} AS {code}_earliest_id",
        ]
    resolved = lookup.resolve_tallies(label_digests).selectExpr("*", *iso_code_exprs)
    # Each name now has at most one row per source and alias. Conflict resolution reuses this shuffle.
    return merge_digests(
        resolved.repartition(KEY, *extra_keys), [KEY, *extra_keys, "priority"], also
    )


def conflict_resolution_agg(
    column: str, policy: str | Column = KEEP_FIRST_NON_NULL, priority: str = "priority"
) -> Column:
    """Build the aggregate that selects a column's value from a key's source digests.

    ``policy`` may be a grouping column, for jobs that merge multiple runs with different policies.
    """
    if isinstance(policy, str):
        require_one_of("conflict_policy", policy, CONFLICT_POLICIES)
    from_first_rows = F.expr(
        f"min_by({column}_first, if({column}_first IS NULL, NULL, {priority}))"
    )
    from_later_rows = F.expr(
        f"max_by({column}_earliest, if({column}_earliest IS NULL, NULL, {priority}))"
    )
    return F.coalesce(
        from_first_rows, F.when(F.lit(policy == KEEP_FIRST_NON_NULL), from_later_rows)
    )


def resolve_source_conflicts(
    digests: DataFrame,
    keys: Sequence[str],
    policy: str | Column = KEEP_FIRST_NON_NULL,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Resolve source digests to one row per key, ranking sources by ascending ``priority``."""
    return digests.groupBy(*keys).agg(
        *[
            conflict_resolution_agg(column, policy).alias(column)
            for column in _non_key_attributes(keys)
        ],
        *also,
    )


def nullify_placeholder_name(dataset: DataFrame) -> DataFrame:
    """Replace the name ``NAN``, left over from an unusually spelled missing-value marker, with null."""
    return dataset.withColumn(KEY, F.expr(f"nullif({KEY}, 'NAN')"))


def null_count_aggs() -> list[Column]:
    """Return null-count aggregates for :func:`build_digests`, as required by :func:`outer_join_size_aggs`."""
    return [
        F.expr(f"count_if({column} IS NULL) AS {column}_gaps") for column in ATTRIBUTES
    ]


def outer_join_size_aggs(source_count: int) -> list[Column]:
    """Return per-key ``merged_rows`` and ``null_cells`` aggregates for :func:`resolve_source_conflicts` on one run."""

    def multiply_across_sources(count_column: str) -> Column:
        return multiply_counts(
            f"coalesce(max(if(priority = {priority}, {count_column}, NULL)), 1)"
            for priority in range(source_count)
        )

    null_cells = reduce(
        F.try_add, [multiply_across_sources(f"{column}_gaps") for column in ATTRIBUTES]
    )
    return [
        multiply_across_sources("row_count").alias("merged_rows"),
        null_cells.alias("null_cells"),
    ]


def compute_source_coverage(
    distinct_rows: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Count each name's rows per source, in priority order, and the ``merged_rows`` an outer join would produce."""
    count_aggs = [
        F.expr(f"count_if(priority = {priority}) AS {name}")
        for priority, name in enumerate(count_columns)
    ]
    merged_rows = multiply_counts(f"greatest({name}, 1)" for name in count_columns)
    source_count = F.expr(" + ".join(f"int({name} > 0)" for name in count_columns))
    counts_by_name = distinct_rows.groupBy(KEY).agg(*count_aggs)
    return counts_by_name.withColumns(
        {"source_count": source_count, "merged_rows": merged_rows}
    )


def _non_key_attributes(keys: Sequence[str]) -> list[str]:
    """Return the attributes to merge, excluding any that are part of the key (e.g. the year)."""
    return [column for column in ATTRIBUTES if column not in keys]
