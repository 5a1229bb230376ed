"""Skew-aware joins that spread hot keys across multiple tasks.

The smaller side is materialized and its size is measured in the same pass. If it is small enough it is
broadcast, so the other side is not shuffled. Otherwise each hot key is salted across a number of partitions
proportional to its load, and the matching rows from the other side are replicated to those partitions.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from accordant.dataflow.bloom import BloomFilter
from accordant.dataflow.frames import key_hash, repartition_for_explode
from accordant.dataflow.limits import BROADCAST_BYTES, estimate_task_count
from accordant.dataflow.storage import checkpoint, materialize_with_metrics
from accordant.functions.columns import quoted

_SAMPLED_ROWS_PER_TASK = 1000
# A hot key gets enough salts to add at most a quarter of the average task load to any one task.
_SALTS_PER_TASK = 4


class Dimension:
    """A lookup table keyed by ``keys``, materialized once for reuse across joins."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        row_bytes = " + ".join(
            _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
        )
        self.rows, metrics = materialize_with_metrics(
            df,
            F.expr("count(*) AS row_count"),
            F.expr(f"coalesce(sum(16L + {row_bytes}), 0) AS byte_count"),
        )
        self.keys = list(keys)
        self.row_count: int = metrics["row_count"]
        self.is_small: bool = metrics["byte_count"] <= BROADCAST_BYTES.of(
            df.sparkSession
        )

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        *,
        apart_by: Sequence[str] = (),
        costly: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to this dimension (``inner`` or ``left``). Each row should have at most a few matches.

        Args:
            apart_by: columns to derive the salt from, which should vary within a key; defaults to all atomic columns.
            costly: checkpoint ``rows`` if hot key detection is needed, to avoid computing them twice.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self.keys, how)
        if costly:
            rows = checkpoint(rows)
        return _salted_join(rows, self, how, self._loads(rows), "merge", apart_by)

    def look_up(
        self,
        rows: DataFrame,
        how: str = "inner",
        *,
        apart_by: Sequence[str] = (),
        **keys: Column,
    ) -> DataFrame:
        """Like :meth:`join`, but for narrow dimension rows. Uses an in-memory hash join to avoid sorting.

        Expensive ``keys`` may be passed as expressions. They are added here and evaluated twice only for sampled rows.
        """
        if self.is_small:
            return self.join(rows.withColumns(keys), how)
        return _salted_join(
            rows.withColumns(keys),
            self,
            how,
            self._loads(rows, **keys),
            "shuffle_hash",
            apart_by,
        )

    def join_wide(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join wide ``rows``, such as files, by ID. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``.

        Rows rejected by the Bloom filter are not shuffled, so shuffle size scales with the matching rows.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self.keys, how)
        candidates, unmatched = self._bloom_filter.split(rows)
        joined_df = candidates.join(self.rows.hint("merge"), self.keys, how)
        return (
            joined_df.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined_df
        )

    def sift(self, rows: DataFrame) -> DataFrame:
        """Drop most unmatched rows to reduce an inner join's shuffle. No-op if the dimension is broadcast."""
        return rows if self.is_small else self._bloom_filter.split(rows)[0]

    def _loads(self, rows: DataFrame, **keys: Column) -> DataFrame:
        # A key only causes a straggler if it exceeds its task's share of the dimension rows, so a sample detects it.
        num_tasks = estimate_task_count(self.rows.sparkSession, self.row_count)
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK * num_tasks / max(self.row_count, 1))
        counts = _count_keys(
            rows.sample(fraction, seed=0).withColumns(keys), self.keys, "_count"
        )
        return counts.selectExpr(
            "_key", f"_count / {fraction}D AS _load", "true AS _deal_left"
        )

    @cached_property
    def _bloom_filter(self) -> BloomFilter:
        return BloomFilter(self.rows, self.keys, self.row_count)


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-one join against a lookup table that is used only once."""
    return Dimension(lookup_df, keys).join(rows, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join balanced by output size. ``left`` should be materialized and the larger side."""
    dimension = Dimension(right, keys)
    if dimension.is_small:
        # Precompute the hash as a column so that its inputs can be pruned before the shuffle.
        repartitioned_df = repartition_for_explode(
            left.withColumn("_hash", _row_hash(left)), "_hash"
        ).drop("_hash")
        return repartitioned_df.join(F.broadcast(dimension.rows), dimension.keys)
    counts = _count_keys(left, keys, "_left").join(
        _count_keys(dimension.rows, keys, "_right").hint("merge"), "_key"
    )
    key_loads = counts.selectExpr(
        "_key", "double(_left) * _right AS _load", "_left >= _right AS _deal_left"
    )
    return _salted_join(left, dimension, "inner", key_loads, "merge")


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. Unlike a window, this never sends a whole group to one task."""
    agg_df = rows.groupBy(*group_cols).agg(*aggregates)
    if group_cols:
        return skew_aware_join(rows, agg_df, group_cols, "left")
    agg_row = agg_df.first()
    return rows.withColumns(
        {
            field.name: F.lit(agg_row[field.name]).cast(field.dataType)
            for field in agg_df.schema
        }
    )


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16",
                *[
                    _byte_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in dtype
                ],
            ]
        )
    if isinstance(dtype, ArrayType):
        return f"16 + coalesce(aggregate({expr}, 0L, (n, item) -> n + {_byte_size_sql('item', dtype.elementType)}), 0)"
    return "8"


def _row_hash(rows: DataFrame, columns: Sequence[str] = ()) -> Column:
    """Return a hash for distributing rows. It is deterministic, so a retried task partitions them the same way."""
    return F.hash(
        *columns
        or [
            quoted(field.name)
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
    )


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a fixed-size hash of the join keys, which lets null be handled like any other hot key."""
    return rows.withColumn("_key", key_hash(keys))


def _count_keys(rows: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    return (
        _with_key_hash(rows, keys)
        .groupBy("_key")
        .agg(F.expr(f"count(*) AS {count_col}"))
    )


def _find_hot_keys(key_loads: DataFrame, right_row_count: int) -> tuple[DataFrame, int]:
    """Return hot keys (fewer than ``_SALTS_PER_TASK`` per task) with their salt count ``_ways``, and the task count."""
    key_loads, metrics = materialize_with_metrics(
        key_loads, F.expr("coalesce(sum(_load), 0) AS load")
    )
    num_tasks = estimate_task_count(
        key_loads.sparkSession, max(metrics["load"], right_row_count)
    )
    load_per_salt = max(1.0, metrics["load"] / (_SALTS_PER_TASK * num_tasks))
    num_salts_sql = f"int(least(ceil(_load / {load_per_salt}D), {num_tasks})) AS _ways"
    return (
        key_loads.selectExpr("_key", "_deal_left", num_salts_sql).filter("_ways > 1"),
        num_tasks,
    )


def _salted_join(
    left: DataFrame,
    right: Dimension,
    how: str,
    key_loads: DataFrame,
    join_hint: str,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Join with each hot key salted over consecutive partitions from its hash partition, so its salts never collide."""
    hot_keys, num_tasks = _find_hot_keys(key_loads, right.row_count)

    def repartition_by_salt(
        rows: DataFrame, is_split_sql: str, columns: Sequence[str] = ()
    ) -> DataFrame:
        num_salts = F.expr("coalesce(_ways, 1)")
        row_salt = F.array(F.pmod(_row_hash(rows, columns), num_salts))
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        keyed = _with_key_hash(rows, right.keys).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        salted = keyed.withColumn(
            "_salt",
            F.explode(F.when(F.expr(is_split_sql), row_salt).otherwise(all_salts)),
        )
        partition_id_sql = (
            f"int((pmod(_key, {num_tasks}) + _salt) % {num_tasks}) AS _task"
        )
        return salted.selectExpr(
            *map(quoted, rows.columns), partition_id_sql
        ).repartitionById(num_tasks, "_task")

    right_df = repartition_by_salt(right.rows, "NOT _deal_left").hint(join_hint)
    return (
        repartition_by_salt(left, "_deal_left", apart_by)
        .join(right_df, [*right.keys, "_task"], how)
        .drop("_task")
    )
