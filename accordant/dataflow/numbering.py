"""Row numbers and running totals that avoid sorting a large group in a single task.

Rows are range-partitioned evenly, so a large group spans several partitions. Each partition is numbered
independently and offset by the totals of earlier ones. Range boundaries come from sampling, so the partitioned
rows are checkpointed before they are reused.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accordant.dataflow.limits import MAX_GROUP_ROWS, get_shuffle_partitions
from accordant.dataflow.storage import checkpoint, materialize_with_metrics

Order = Sequence[Column | str]


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``, and optionally the group size as the column ``size``."""
    df, metrics = materialize_with_metrics(df, F.expr("count(*) AS row_count"))
    max_rows = MAX_GROUP_ROWS.of(df.sparkSession)
    if (
        metrics["row_count"] <= max_rows
        or df.groupBy(*group_cols).count().filter(f"count > {max_rows}").isEmpty()
    ):
        offset_df = df.selectExpr("*", "0L AS _before", "bigint(NULL) AS _total")
        window = Window.partitionBy(*group_cols)
    else:
        offset_df = _repartition_by_range_id(
            _compute_group_offsets(
                _partition_by_range(df, [*group_cols, *order_by]), group_cols
            )
        )
        window = Window.partitionBy("_range", *group_cols)

    new_columns = {
        output_col: F.row_number().over(window.orderBy(*order_by))
        + F.expr("coalesce(_before, 0)")
    }
    if size:
        new_columns[size] = F.coalesce("_total", F.count("*").over(window))
    return offset_df.withColumns(new_columns).drop("_range", "_before", "_total")


def with_running_total(
    df: DataFrame, order_by: Order, amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer ``amount``, including the current row, as ``output_col``."""
    ranged_df = _partition_by_range(df, order_by)
    # Collects only one row per range partition.
    totals = dict(ranged_df.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(range_id, 0) for range_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _repartition_by_range_id(ranged_df)
        .withColumn(output_col, offset + F.sum(amount).over(window))
        .drop("_range")
    )


def _partition_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def _repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    return ranged_df.repartitionById(
        get_shuffle_partitions(ranged_df.sparkSession), "_range"
    )


def _compute_group_offsets(
    ranged_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """For groups spanning several ranges, add their row count in earlier ranges (``_before``) and in ``_total``."""
    join_key = F.struct("_range", *group_cols).alias("_piece")
    group_window = Window.partitionBy(*group_cols)
    offsets = ranged_df.groupBy("_range", *group_cols).count()
    offsets = offsets.select(
        join_key,
        "count",
        (F.sum("count").over(group_window.orderBy("_range")) - F.col("count")).alias(
            "_before"
        ),
        F.sum("count").over(group_window).alias("_total"),
    )
    # A range has two boundaries, so this broadcasts at most two rows per range.
    boundary_offsets = F.broadcast(offsets.filter("_total > count").drop("count"))
    return (
        ranged_df.select("*", join_key)
        .join(boundary_offsets, "_piece", "left")
        .drop("_piece")
    )
