"""Connected components for graphs of any diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.joins import Dimension, skew_aware_join
from accordant.dataflow.storage import spool, materialize_with_metrics


def build_token_edges(tokens: DataFrame, id_col: str) -> DataFrame:
    """Build edges ``(a, b)`` connecting nodes that share a ``token``, as a star per token rather than all pairs."""
    hubs = (
        tokens.groupBy("token")
        .agg(F.expr(f"min({id_col}) AS b"), F.expr(f"max({id_col}) AS last"))
        .filter("b != last")
    )
    return skew_aware_join(tokens, hubs.drop("last"), ["token"], "left").selectExpr(
        f"{id_col} AS a", "b"
    )


def with_connected_components(
    nodes: DataFrame, id_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column holding a representative node ID shared by all nodes connected through ``edges``.

    Uses graph contraction. Each iteration maps every node to the node with the smallest hash in its neighbourhood
    and relabels the edges. Rehashing each time shrinks the graph by a constant factor regardless of topology, so the
    iteration count is logarithmic and each iteration gets cheaper (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). The mappings are then composed from the last iteration back to the first.
    """
    mappings = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        adjacency = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        min_hash = f"least(struct(xxhash64(a, {len(mappings)}), a AS node), struct(xxhash64(b, {len(mappings)}), b AS node))"
        targets = adjacency.groupBy(F.expr("a AS _origin")).agg(
            F.expr(f"min({min_hash}).node AS _target")
        )
        mapping = Dimension(targets, ["_origin"])
        edges, edge_count = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )
        mappings.append(mapping)

    labeled_nodes = nodes.withColumn("component", F.col(id_col))
    if not mappings:
        return labeled_nodes
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed_df = _relabel_nodes(
            mapping.rows.toDF("start", "stop"), "stop", final_mapping
        )
        final_mapping = Dimension(
            composed_df.selectExpr("start AS _origin", "stop AS _target"), ["_origin"]
        )
    return _relabel_nodes(labeled_nodes, "component", final_mapping)


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Remove self-loops and duplicates, and return the materialized edges and their count."""
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    materialized_df, metrics = materialize_with_metrics(
        distinct_edges, F.expr("count(*) AS edges"), store=spool
    )
    return materialized_df, metrics["edges"]


def _relabel_nodes(df: DataFrame, column: str, mapping: Dimension) -> DataFrame:
    joined_df = mapping.join(df.withColumnRenamed(column, "_origin"), "left")
    return joined_df.selectExpr(
        "* EXCEPT (_origin, _target)", f"coalesce(_target, _origin) AS {column}"
    )
