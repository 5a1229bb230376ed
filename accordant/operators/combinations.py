"""Full outer join of any number of sources, for users who want to inspect which rows were combined.

Nothing else in the library depends on this output. Combinations are enumerated instead of built by chained joins:
each key's combinations are numbered, and the mixed-radix digits of a number select one row from each source.
The work is proportional to the output size and is partitioned into blocks, so even a skewed key is distributed.
No intermediate array is longer than an output row's ``row_ids``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import repartition_for_explode
from accordant.dataflow.joins import Dimension
from accordant.dataflow.numbering import with_row_number
from accordant.schema import ATTRIBUTES, NUMERIC_FIELDS

_BLOCK_SIZE = 4096

# The stride of each mixed-radix digit. Only sources with several rows for the key have a digit, and they sort first.
_STRIDES_SQL = """
    aggregate(
        filter(sources, source -> source.choices > 1),
        array(1L),
        (so_far, next) -> array_append(so_far, array_max(so_far) * next.choices))"""
# The selected row ids in priority order, padded with -1 for each source that lacks the key.
_ROW_IDS_SQL = """
    concat(
        flatten(transform(used, (next, n) ->
            array_append(array_repeat(-1L, next.priority - coalesce(get(used, n - 1).priority + 1, 0)), next.row_id))),
        array_repeat(-1L, source_count - 1 - element_at(used, -1).priority))"""


def outer_join_sources(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return, per join key, every combination of one row from each source that has the key.

    ``df`` must have a zero-based ``priority`` and the run's ``source_count``. Each attribute takes the first
    non-null value in priority order. ``row_ids`` lists the row used from each source, or -1 if there is none, and
    ``has_conflict`` flags combinations whose rows disagree on a numeric field.
    """
    numbered = with_row_number(
        df, [*keys, "priority"], ["row_id"], "choice", size="choices"
    )
    join_keys = [*keys, "priority", "choice"]
    lookup = Dimension(
        numbered.select(*join_keys, "choices", "source_count", "row_id", *ATTRIBUTES),
        join_keys,
    )
    joined = lookup.join(
        _enumerate_combinations(lookup.rows.filter("choice = 1"), keys),
        "left",
        apart_by=["combination"],
    )
    combined = joined.groupBy(*keys, "source_count", "combination").agg(
        F.expr("sort_array(collect_list(struct(priority, row_id))) AS used"),
        *[
            F.expr(f"min_by({name}, if({name} IS NULL, NULL, priority)) AS {name}")
            for name in ATTRIBUTES
        ],
        F.expr(
            " OR ".join(f"NOT min({name}) <=> max({name})" for name in NUMERIC_FIELDS)
        ).alias("has_conflict"),
    )
    return combined.selectExpr(
        *keys, f"{_ROW_IDS_SQL} AS row_ids", *ATTRIBUTES, "has_conflict"
    )


def _enumerate_combinations(sources: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, ``combination`` and source, with the selected row number in ``choice``."""
    grouped = sources.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(choices, priority)), false) AS sources")
    )
    strides = grouped.selectExpr("*", f"{_STRIDES_SQL} AS strides").selectExpr(
        "*", "array_max(strides) - 1 AS last"
    )
    blocks = repartition_for_explode(
        strides.selectExpr("*", f"explode(sequence(0L, last, {_BLOCK_SIZE})) AS block"),
        *keys,
        "block",
    )
    choice_sql = "combination DIV coalesce(get(strides, place), 1) % source.choices + 1 AS choice"
    return (
        blocks.selectExpr(
            "*",
            f"explode(sequence(block, least(block + {_BLOCK_SIZE - 1}, last))) AS combination",
        )
        .selectExpr(
            *keys, "combination", "strides", "posexplode(sources) AS (place, source)"
        )
        .selectExpr(*keys, "combination", "source.priority", choice_sql)
    )
