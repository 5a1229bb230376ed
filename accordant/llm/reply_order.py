"""Preorder traversal of reply trees: each message is followed by the subtrees of its replies, in order.

A tree's Euler tour is a linked list of edges, and pointer jumping ranks all such lists at once in a number of joins
logarithmic in the length of the longest (Tarjan and Vishkin, 1985). No conversation has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import union_by_name
from accordant.dataflow.joins import Dimension, skew_aware_join
from accordant.dataflow.numbering import with_row_number
from accordant.dataflow.storage import spool

# Each tour node is a (message, replies visited) pair. The tour starts at the virtual root, message 0.
_IS_FINISHED = "previous.message = 0 AND previous.replies = 0"


def compute_reply_order(tree: DataFrame) -> DataFrame:
    """Return the zero-based preorder ``position`` and ``depth`` for each ``conversation`` and ``number``.

    ``tree`` must be materialized. Each message has a one-based ``number`` and a smaller ``parent`` number (0 if none).
    """
    branching = (
        tree.filter("parent != number - 1")
        .select("conversation")
        .distinct()
        .withColumn("forks", F.lit(True))
    )
    flagged = skew_aware_join(
        tree.select("conversation", "number", "parent"),
        branching,
        ["conversation"],
        "left",
    )
    linear = flagged.filter("forks IS NULL").selectExpr(
        "conversation", "number", "number AS read", "number AS descent"
    )
    first_visits = _rank_by_pointer_jumping(
        spool(_build_euler_tour(flagged.filter("forks")))
    ).filter("stop.replies = 0")
    ranked = union_by_name(
        [linear, first_visits.withColumn("number", F.col("stop.message"))]
    )
    return ranked.selectExpr(
        "conversation", "number", "read - 1 AS position", "descent - 1 AS depth"
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build a down edge and an up edge per message, from ``previous`` to ``stop``, with position and depth deltas."""
    siblings = with_row_number(tree, ["conversation", "parent"], ["number"], "sibling")
    reply_counts = tree.groupBy("conversation", F.col("parent").alias("number")).agg(
        F.count("*").alias("replies")
    )

    def build_edge(src: str, dst: str, position_delta: int, depth_delta: int) -> str:
        nodes = [
            f"CAST(({node}) AS STRUCT<message: LONG, replies: LONG>)"
            for node in (src, dst)
        ]
        return f"struct({nodes[0]} AS previous, {nodes[1]} AS stop, {position_delta}L AS read, {depth_delta}L AS descent)"

    down_edge = build_edge(
        "parent, sibling - 1", "number, 0", position_delta=1, depth_delta=1
    )
    up_edge = build_edge(
        "number, coalesce(replies, 0)",
        "parent, sibling",
        position_delta=0,
        depth_delta=-1,
    )
    with_reply_counts = siblings.join(reply_counts, ["conversation", "number"], "left")
    return with_reply_counts.selectExpr(
        "conversation", f"inline(array({down_edge}, {up_edge}))"
    )


def _rank_by_pointer_jumping(edges: DataFrame) -> DataFrame:
    """Merge each edge with its predecessor until all begin at the tour's start. No two edges share a predecessor."""
    finished = [edges.filter(_IS_FINISHED)]
    while (
        unfinished := Dimension(
            edges.filter(f"NOT ({_IS_FINISHED})"), ["conversation", "previous"]
        )
    ).row_count:
        predecessors = union_by_name([*finished, unfinished.rows]).select(
            "conversation",
            F.col("stop").alias("previous"),
            F.struct("previous", "read", "descent").alias("earlier"),
        )
        sums = ["earlier.read + read AS read", "earlier.descent + descent AS descent"]
        edges = spool(
            unfinished.join_wide(predecessors).selectExpr(
                "conversation", "earlier.previous", "stop", *sums
            )
        )
        finished.append(edges.filter(_IS_FINISHED))
    return union_by_name(finished)
