"""Exact edit-distance matching of strings without a cross join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accordant.dataflow.bloom import BloomFilter
from accordant.dataflow.components import build_token_edges
from accordant.dataflow.frames import compute_once, repartition_for_explode
from accordant.dataflow.joins import (
    Dimension,
    skew_aware_join,
    many_to_many_join,
    with_group_aggregates,
)
from accordant.dataflow.storage import checkpoint

# The number of deletion variants grows polynomially with length, so longer strings are matched by segments instead.
LONG_TEXT_THRESHOLD = 64
_NUM_SEGMENTS = 24


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, max_distance: int, least_shared: int
) -> DataFrame:
    """Return all ``(probe, target)`` pairs within ``max_distance`` edits, with their Levenshtein ``distance``.

    The inputs must be materialized and deduplicated, with the single column ``probe`` and ``target`` respectively.
    Unequal strings must retain ``least_shared`` characters in common. This allows short strings fewer edits,
    as they would otherwise all match each other.
    """

    def build_variants(df: DataFrame, text_column: str, max_length: int) -> DataFrame:
        return _deletion_variants(
            df.filter(f"length({text_column}) <= {max_length}"),
            text_column,
            max_distance,
            least_shared,
        )

    # Most target variants match no probe, so drop them with a Bloom filter before the shuffle.
    probe_variants = Dimension(
        build_variants(probes, "probe", LONG_TEXT_THRESHOLD), ["variant"]
    )
    bloom_filter = BloomFilter(
        probe_variants.rows, probe_variants.keys, probe_variants.row_count
    )
    target_variants, _ = bloom_filter.split(
        build_variants(targets, "target", LONG_TEXT_THRESHOLD + max_distance)
    )
    candidates = many_to_many_join(
        probe_variants.rows, target_variants, ["variant"]
    ).select("probe", "target")

    long_probes = probes.filter(f"length(probe) > {LONG_TEXT_THRESHOLD}")
    if not long_probes.isEmpty():
        long_targets = targets.filter(
            f"length(target) > {LONG_TEXT_THRESHOLD - max_distance}"
        )
        candidates = candidates.unionByName(
            _find_segment_candidates(long_probes, long_targets, max_distance)
        )
    distance = F.levenshtein("probe", "target", max_distance)
    return compute_once(candidates.distinct(), distance=distance).filter(
        "distance >= 0"
    )


def _deletion_variants(
    df: DataFrame, text_column: str, max_deletions: int, min_length: int
) -> DataFrame:
    """Hash each string's variants with up to ``max_deletions`` characters removed, down to ``min_length``.

    Similar strings share at least one variant.
    """
    variants = repartition_for_explode(df, text_column).selectExpr(
        text_column, f"{text_column} AS variant", "1 AS start"
    )
    for _ in range(max_deletions):
        # Deleting past the end is a no-op. A run of identical characters needs only one deletion position.
        variants = (
            variants.selectExpr(
                "*", "explode(sequence(start, length(variant) + 1)) AS place"
            )
            .filter(f"place > length(variant) OR length(variant) > {min_length}")
            .filter(
                "place = start OR substr(variant, place, 1) != substr(variant, place - 1, 1)"
            )
            .selectExpr(
                text_column,
                "overlay(variant, '', place, 1) AS variant",
                "place AS start",
            )
        )
    return variants.selectExpr(text_column, "xxhash64(variant) AS variant")


def _find_segment_candidates(
    probes: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Find candidate pairs of long strings by joining on shared segments.

    Of any ``max_distance + 1`` segments of a target, at least one appears unchanged in a matching probe.
    Each target is indexed by its rarest segments, so common substrings do not produce spurious candidates.
    """
    segment_numbers_sql = f"explode(sequence(0, {_NUM_SEGMENTS - 1})) AS number"
    offset = f"size * number DIV {_NUM_SEGMENTS}"
    width = f"size * (number + 1) DIV {_NUM_SEGMENTS} - {offset}"

    def build_segment_hash_sql(text_column: str, shift: str) -> str:
        return f"xxhash64(size, number, substr({text_column}, {offset} + {shift} + 1, {width})) AS piece"

    target_segments = targets.selectExpr(
        "target", "length(target) AS size", segment_numbers_sql
    ).selectExpr("target", build_segment_hash_sql("target", "0"))
    rarity_rank = F.row_number().over(
        Window.partitionBy("target").orderBy("uses", "piece")
    )
    ranked_segments = with_group_aggregates(
        target_segments, ["piece"], F.expr("count(*) AS uses")
    ).withColumn("rarity", rarity_rank)
    probe_segments = (
        repartition_for_explode(probes, "probe")
        .selectExpr(
            "*",
            f"explode(sequence(length(probe) - {max_distance}, length(probe) + {max_distance})) AS size",
        )
        .selectExpr("*", segment_numbers_sql)
        .selectExpr("*", f"explode(sequence(-{max_distance}, {max_distance})) AS shift")
        .selectExpr("probe", build_segment_hash_sql("probe", "shift"))
        .distinct()
    )
    segment_index = ranked_segments.filter(f"rarity <= {max_distance + 1}").select(
        "piece", "target"
    )
    return many_to_many_join(
        checkpoint(probe_segments), segment_index, ["piece"]
    ).select("probe", "target")


def build_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` that put all strings one edit apart in the same connected component.

    ``texts`` must be materialized and deduplicated, with the columns ``text`` and ``node``, its numeric vertex ID.
    """
    edges = build_token_edges(
        _wildcard_tokens(texts.filter(f"length(text) <= {LONG_TEXT_THRESHOLD + 1}")),
        "node",
    )
    long_texts = texts.filter(f"length(text) > {LONG_TEXT_THRESHOLD}")
    if long_texts.isEmpty():
        return edges
    probes = long_texts.selectExpr("text AS probe", "node AS a")
    targets = long_texts.selectExpr("text AS target", "node AS b")
    pairs = checkpoint(
        edit_distance_join(probes.drop("a"), targets.drop("b"), 1, LONG_TEXT_THRESHOLD)
    )
    return edges.union(
        skew_aware_join(
            skew_aware_join(pairs, probes, ["probe"]), targets, ["target"]
        ).select("a", "b")
    )


def _wildcard_tokens(texts: DataFrame) -> DataFrame:
    """Generate tokens such that two distinct strings share one if and only if they are one edit apart.

    A token represents the string with a wildcard either replacing one character or inserted at one position.
    It holds the hashes of the prefix and suffix around the wildcard, so its size is independent of string length.
    """
    positions = repartition_for_explode(texts, "node").selectExpr(
        "*", "explode(sequence(0, length(text))) AS before"
    )
    wildcards = positions.selectExpr(
        "*", "explode(if(before < length(text), array(0, 1), array(0))) AS skipped"
    )
    token_sql = "struct(xxhash64(left(text, before)), xxhash64(substr(text, before + skipped + 1))) AS token"
    return wildcards.selectExpr("node", token_sql)
