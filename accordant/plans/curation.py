"""Entity list curation: find unresolved labels, suggest aliases, and detect entities with overlapping names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.components import build_token_edges, with_connected_components
from accordant.dataflow.frames import compute_once, union_by_name
from accordant.dataflow.joins import skew_aware_join, with_group_aggregates
from accordant.dataflow.numbering import with_running_total
from accordant.dataflow.storage import checkpoint
from accordant.functions.labels import decompose_accents, label_key
from accordant.functions.ratios import exceeds_percent
from accordant.operators.aliases import explode_name_keys
from accordant.operators.mapping import stage_sources
from accordant.operators.similarity import edit_distance_join, build_one_edit_edges
from accordant.schema import KEY
from accordant.sources.source import Source

# Shorter keys produce too many false positives in edit distance matching.
MIN_FUZZY_KEY_LENGTH = 5
MAX_SUGGESTION_DISTANCE = 2

# Reasons for adding an alias. If both apply, the alphabetically first takes precedence.
ACCENT_FREE = "accent_free"
ONE_EDIT = "one_edit"


def summarize_unresolved_labels(
    sources: Sequence[Source], lookup_table: DataFrame
) -> DataFrame:
    """Return ``row_count``, ``spellings``, ``source_count`` and ``top_spelling`` for each unmatched label key.

    Rows are pre-aggregated by raw label, so each spelling is normalized once and the join is not skewed.
    """
    priorities = range(len(sources))
    grouped_labels = stage_sources(sources).groupBy(F.expr(f"{KEY}_text AS spelling"))
    source_flags = [
        F.expr(f"bool_or(priority = {priority}) AS in_source{priority}")
        for priority in priorities
    ]
    spellings = compute_once(
        grouped_labels.agg(F.expr("count(*) AS row_count"), *source_flags),
        label_key=label_key(F.col("spelling")),
    )
    key_stats = spellings.groupBy("label_key").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("count(*) AS spellings"),
        F.expr(
            " + ".join(f"int(bool_or(in_source{priority}))" for priority in priorities)
        ).alias("source_count"),
        F.expr("min(struct(-row_count, spelling)).spelling AS top_spelling"),
    )
    return key_stats.filter("label_key != ''").join(
        lookup_table.select("label_key"), "label_key", "left_anti"
    )


def rank_by_frequency(labels: DataFrame) -> DataFrame:
    """Add ``frequency_rank``, with ties sharing a rank. Only the distinct row counts are ranked."""
    labels = checkpoint(labels)
    cumulative_counts = with_running_total(
        labels.groupBy("row_count").count(),
        [F.desc("row_count")],
        F.col("count"),
        "so_far",
    )
    return skew_aware_join(
        labels,
        cumulative_counts.selectExpr(
            "row_count", "so_far - count + 1 AS frequency_rank"
        ),
        ["row_count"],
    )


def filter_frequent_labels(labels: DataFrame, percent: float = 1) -> DataFrame:
    """Return the labels that account for more than ``percent`` of ``unresolved_rows``."""
    label_counts = checkpoint(labels.select("label_key", "row_count"))
    counts_with_total = with_group_aggregates(
        label_counts, [], F.expr("sum(row_count) AS unresolved_rows")
    )
    return counts_with_total.filter(
        exceeds_percent(F.col("row_count"), F.col("unresolved_rows"), percent)
    )


def _prepare_fuzzy_match_labels(labels: DataFrame) -> DataFrame:
    """Keep labels long enough for fuzzy matching, assign each a unique ``node`` ID, and checkpoint the result."""
    eligible_labels = labels.filter(f"length(label_key) >= {MIN_FUZZY_KEY_LENGTH}")
    return checkpoint(
        eligible_labels.selectExpr(
            "label_key", "row_count", "monotonically_increasing_id() AS node"
        )
    )


def suggest_aliases(labels: DataFrame, lookup_table: DataFrame) -> DataFrame:
    """Match each unresolved label to the nearest known key within an edit distance of two.

    A suggestion is ``ambiguous`` if another entity has a key at the same distance.
    """
    known_keys = lookup_table.selectExpr("label_key AS target", "entity_id", KEY)
    probes = _prepare_fuzzy_match_labels(labels).selectExpr("label_key AS probe")
    min_shared_length = MIN_FUZZY_KEY_LENGTH - MAX_SUGGESTION_DISTANCE
    matches = checkpoint(
        edit_distance_join(
            probes,
            known_keys.select("target"),
            MAX_SUGGESTION_DISTANCE,
            min_shared_length,
        )
    )
    nearest = skew_aware_join(matches, known_keys, ["target"]).groupBy("probe")
    nearest = nearest.agg(
        F.expr(f"min(struct(distance, entity_id, target, {KEY})) AS best"),
        F.expr("max(struct(-distance, entity_id)).entity_id AS last_entity_id"),
    )
    return nearest.selectExpr(
        "probe AS label_key",
        "best.target AS matched_key",
        "best.distance",
        "best.entity_id",
        f"best.{KEY}",
        "best.entity_id != last_entity_id AS ambiguous",
    )


def find_safe_aliases(labels: DataFrame, lookup_table: DataFrame) -> DataFrame:
    """Return keys that are safe to add to the materialized lookup, with their ``entity_id``, name and ``reason``.

    Candidates are accent-stripped lookup keys, followed by unresolved ``labels`` one edit away from the keys of
    exactly one entity. Both are checked against the existing lookup, so resolved labels are never remapped.
    """
    accented_keys = lookup_table.filter("octet_length(label_key) > length(label_key)")
    unaccented_keys = checkpoint(
        accented_keys.withColumn(
            "label_key", label_key(decompose_accents(F.col("label_key")))
        )
    )
    unaccented_keys = unaccented_keys.join(
        lookup_table.select("label_key"), "label_key", "left_anti"
    )
    fuzzy_matches = suggest_aliases(labels, lookup_table).filter(
        "distance = 1 AND NOT ambiguous"
    )
    candidates = union_by_name(
        [
            unaccented_keys.withColumn("reason", F.lit(ACCENT_FREE)),
            fuzzy_matches.withColumn("reason", F.lit(ONE_EDIT)),
        ]
    )
    best_candidates = candidates.groupBy("label_key").agg(
        F.expr(f"min(struct(reason, entity_id, {KEY})) AS winner")
    )
    return best_candidates.select("label_key", "winner.*")


def with_aliases(entities: DataFrame, new_aliases: DataFrame) -> DataFrame:
    """Append each ``label_key`` in ``new_aliases`` to the ``aliases`` of its entity."""
    aliases_by_entity = new_aliases.groupBy("entity_id").agg(
        F.expr("sort_array(collect_list(label_key)) AS gained")
    )
    joined = entities.join(aliases_by_entity, "entity_id", "left")
    return joined.withColumn(
        "aliases", F.expr("coalesce(concat(aliases, gained), aliases, gained)")
    ).drop("gained")


def cluster_labels(labels: DataFrame) -> DataFrame:
    """Cluster unresolved labels connected by single edits, identifying each cluster by its most frequent key."""
    nodes = _prepare_fuzzy_match_labels(labels)
    edges = build_one_edit_edges(nodes.selectExpr("label_key AS text", "node"))
    return with_group_aggregates(
        checkpoint(with_connected_components(nodes, "node", edges)),
        ["component"],
        F.expr("min(struct(-row_count, label_key)).label_key AS cluster_key"),
        F.expr("count(*) AS cluster_size"),
        F.expr("sum(row_count) AS cluster_rows"),
    ).drop("component", "node")


def group_entities(entities: DataFrame) -> DataFrame:
    """Group entities connected by shared names or aliases, identifying each group by its lowest ``entity_id``."""
    tokens = (
        explode_name_keys(entities)
        .filter("label_key != ''")
        .selectExpr("entity_id", "label_key AS token")
    )
    nodes = entities.selectExpr("entity_id", "upper(canonical_name) AS name")
    return with_group_aggregates(
        checkpoint(
            with_connected_components(
                nodes, "entity_id", build_token_edges(tokens, "entity_id")
            )
        ),
        ["component"],
        F.expr("min(entity_id) AS group_id"),
        F.expr("min_by(name, entity_id) AS group_name"),
        F.expr("count(*) AS group_size"),
    ).drop("component", "name")
