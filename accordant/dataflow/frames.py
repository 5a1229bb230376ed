"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from accordant.dataflow.limits import get_shuffle_partitions
from accordant.functions.columns import quoted, sql_text


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. Each must have at most one row per key.

    With no keys, this combines the columns of single-row DataFrames into one row.
    """
    union_df = union_by_name(dfs)
    aggregates = [
        F.expr(f"any_value({name}, true) AS {name}")
        for name in union_df.columns
        if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*aggregates)


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, since the same number would hash differently as ``int`` and as ``bigint``."""
    return F.xxhash64(*[F.expr(f"string({quoted(key)})") for key in keys])


def repartition_for_explode(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Spread rows across all shuffle partitions before a fan-out, since AQE only sees the small input size."""
    # Partitioning by the columns' hash stops Spark from substituting an earlier, coalesced shuffle for this one.
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), F.xxhash64(*columns)
    )


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    The optimizer inlines a plain projection into downstream filters and lambdas, which could reparse a file
    for each of its records. It does not inline generator output.
    """
    values = F.named_struct(
        *[arg for name, column in columns.items() for arg in (F.lit(name), column)]
    )
    return rows.select("*", F.inline_outer(F.array(values)))


def fill_missing_groups(
    stats_df: DataFrame,
    group_cols: Sequence[str],
    groups: Sequence[Sequence[str | int]],
) -> DataFrame:
    """Return a statistics row for each combination of ``group_cols`` in ``groups``, even those with no data.

    Grouping columns missing from ``stats_df`` are added. Counts are 0 for groups with no data.
    """
    sql_rows = [
        ", ".join(
            sql_text(value) if isinstance(value, str) else str(value) for value in row
        )
        for row in groups
    ]
    expected_df = stats_df.sparkSession.sql(f"VALUES ({'), ('.join(sql_rows)})").toDF(
        *group_cols
    )
    count_cols = [
        field.name
        for field in stats_df.schema
        if isinstance(field.dataType, IntegralType)
    ]
    join_keys = [name for name in group_cols if name in stats_df.columns]
    # Safe to broadcast: there is at most one statistics row per expected group.
    return expected_df.join(F.broadcast(stats_df), join_keys, "left").fillna(
        0, count_cols
    )
