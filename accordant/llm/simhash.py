"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join.

Anchors are the codewords of a covering code. Each fingerprint is assigned to a *home* anchor within the covering
radius and replicated as a *visitor* to every anchor within that radius plus the distance threshold. By the triangle
inequality, it reaches the home anchor of each of its neighbours (Afrati et al., "Anchor-points algorithms for Hamming
and edit distances using MapReduce", 2014).

A code over all 64 bits would need about 10,000 replicas for a Hamming distance of 3. Instead, each half of the
fingerprint is covered separately by the perfect 31-bit Hamming code of radius 1. One of the halves holds at most half
of a pair's differing bits, so no pair is missed. This gives 32 replicas over 2 x 2^26 anchors.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from accordant.dataflow.components import with_connected_components
from accordant.dataflow.joins import Dimension, skew_aware_join, with_group_aggregates
from accordant.dataflow.limits import Limit, get_shuffle_partitions
from accordant.dataflow.storage import spool, materialize_with_metrics
from accordant.errors import ConfigError
from accordant.llm.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    slice_by_size,
    concat_ranges,
    to_numpy,
)
from accordant.llm.documents import (
    NamedColumns,
    join_findings,
    document_key,
    map_groups,
    map_texts,
)
from accordant.llm.texts import Texts, to_utf8_bytes

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# To mitigate skew, an anchor with more home or visitor rows than this is split into tiles spread across tasks.
TILE_SIDE = Limit("spark.accordant.llm.anchorTileSide", 4096)

_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_MAX_SUPPORTED_DISTANCE = 7
_ROWS_PER_BUCKET = 250_000
_BUCKETS_PER_TASK = 4
_SAMPLES_PER_TILE = 64
_PAIR_BATCH_SIZE = 1 << 20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class NearDuplicates:
    """Connected components of documents, linked when their fingerprints differ by at most ``max_distance`` bits.

    A text without words, including a null text, has fingerprint 0 and is linked like any other.
    """

    # One row per input row: document, fingerprint.
    fingerprints: DataFrame
    # Maps fingerprint to component_id, only for groups with more than one row.
    groups: Dimension

    @classmethod
    def find(
        cls,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        max_distance: int = MAX_DISTANCE,
    ) -> "NearDuplicates":
        key = document_key()
        fingerprints = map_texts(
            documents,
            lambda texts, columns: {
                "document": columns["document"],
                "fingerprint": fingerprint(texts, shingle_words),
            },
            f"{documents.select(key).schema.toDDL()}, fingerprint long",
            key,
        )
        return cls.among(spool(fingerprints), max_distance)

    @classmethod
    def among(
        cls, fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
    ) -> "NearDuplicates":
        """Group materialized fingerprints, deduplicating them first so that exact duplicates add no search cost."""
        aggregates = [
            F.min("document.doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        ]
        distinct, metrics = materialize_with_metrics(
            fingerprints.groupBy("fingerprint").agg(*aggregates),
            F.count("*").alias("count"),
            store=spool,
        )
        edges = build_near_duplicate_edges(
            distinct.select("fingerprint"), metrics["count"], max_distance
        )
        components = spool(with_connected_components(distinct, "fingerprint", edges))
        totals = [
            F.min("first_id").alias("component_id"),
            F.sum("copies").alias("copies"),
        ]
        clusters = (
            components.groupBy("component")
            .agg(*totals)
            .filter("copies > 1")
            .drop("copies")
        )
        groups = skew_aware_join(components, clusters, ["component"]).select(
            "fingerprint", "component_id", "component"
        )
        return cls(fingerprints, Dimension(groups, ["fingerprint"]))

    def members(self) -> DataFrame:
        """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group)."""
        return self.groups.join(
            self.fingerprints, "left", apart_by=["document"]
        ).select(
            "document.doc_id",
            "fingerprint",
            F.coalesce("component_id", "document.doc_id").alias("component_id"),
        )

    def keep_one(self, documents: DataFrame) -> DataFrame:
        """Deduplicate the searched documents to one row per group: that with the smallest id, even if it repeats."""
        grouped = (
            self.groups.join(self.fingerprints, apart_by=["document"])
            .groupBy("document", "component")
            .count()
        )
        ranked = with_group_aggregates(
            grouped, ["component"], F.min("document").alias("first")
        )
        duplicates = ranked.filter("document != first OR count > 1").selectExpr(
            "document", "document = first AS once"
        )
        flagged = join_findings(documents, duplicates)
        deduplicated = flagged.filter("once").dropDuplicates(["document"])
        return (
            flagged.filter("once IS NULL")
            .unionByName(deduplicated)
            .select("original.*")
        )


def fingerprint(texts: Texts, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of the XXH64 hashes of its shingles.

    Shingles are ASCII-lowercased word n-grams joined by spaces. A text shorter than ``shingle_words`` is one shingle.
    """
    words = texts.lower_ascii().split_words()
    joined = to_utf8_bytes(words, " ")
    word_offsets = sizes_to_offsets(to_numpy(pc.binary_length(words)) + 1)
    widths = np.minimum(texts.n_words, shingle_words)
    counts = np.where(widths > 0, texts.n_words - widths + 1, 0)
    text_indices = list_parent_indices(counts)
    starts = concat_ranges(sizes_to_offsets(texts.n_words)[:-1], counts)
    spans = map(
        slice,
        word_offsets[starts].data,
        (word_offsets[starts + widths[text_indices]] - 1).data,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)),
        "<u8",
        len(starts),
    )
    bit_counts = [
        np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def build_near_duplicate_edges(
    fingerprints: DataFrame, row_count: int, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build edges ``(a, b)`` between ``row_count`` distinct fingerprints.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ConfigError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    spark = fingerprints.sparkSession
    flip_masks = _build_syndrome_flip_masks(_COVERING_RADIUS + max_distance // 2)
    tile_side = TILE_SIDE.of(spark)
    # A sample is enough to detect skewed anchors, since tiling only affects load balancing.
    sample_modulus = max(1, tile_side // _SAMPLES_PER_TILE)
    sampled = _replicate_to_anchors(
        fingerprints.filter(f"pmod(xxhash64(fingerprint), {sample_modulus}) = 0"),
        flip_masks,
    )
    splits = sampled.groupBy("anchor").agg(
        F.expr(
            f"greatest(1, ceil(count_if(is_home) * {sample_modulus} / {tile_side})) AS home_parts"
        ),
        F.expr(
            f"ceil(count_if(NOT is_home) * {sample_modulus} / {tile_side}) AS visitor_parts"
        ),
    )
    salted = skew_aware_join(
        _replicate_to_anchors(fingerprints, flip_masks),
        splits.filter("visitor_parts > 1"),
        ["anchor"],
        "left",
    )
    for parts_col, is_salted_side in (
        ("home_parts", "is_home"),
        ("visitor_parts", "NOT is_home"),
    ):
        hash_salt = f"array(pmod(hash(fingerprint), {parts_col}))"
        all_salts = f"sequence(0L, {parts_col} - 1)"
        salts = f"CASE WHEN {parts_col} IS NULL THEN array(0L) WHEN {is_salted_side} THEN {hash_salt} ELSE {all_salts} END"
        salted = salted.withColumn(parts_col, F.explode(F.expr(salts)))

    replication_factor = 2 * (1 + max(map(len, flip_masks)))
    num_buckets = max(
        _BUCKETS_PER_TASK * get_shuffle_partitions(spark),
        row_count * replication_factor // _ROWS_PER_BUCKET,
    )
    tiled = salted.selectExpr(
        "xxhash64(anchor, home_parts, visitor_parts) AS tile", "fingerprint", "is_home"
    )
    bucketed = tiled.withColumn("bucket", F.pmod("tile", F.lit(num_buckets)))
    return map_groups(
        bucketed,
        "bucket",
        lambda bucket: _find_bucket_edges(bucket, max_distance),
        "a long, b long",
    )


def _build_syndrome_flip_masks(radius: int) -> list[list[int]]:
    """List each syndrome's XOR masks of at most ``radius`` bits that yield a codeword, the home anchor's mask first."""
    flip_masks: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for num_flips in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), num_flips):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return flip_masks


def _replicate_to_anchors(
    fingerprints: DataFrame, flip_masks: list[list[int]]
) -> DataFrame:
    """Explode into (fingerprint, anchor, is_home): for each half, one home row and one row per visited anchor."""
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> i & 1)
        for i in range(_CHECK_BITS)
    ]
    syndrome = " + ".join(
        f"(bit_count(half & {mask}L) & 1) * {1 << i}"
        for i, mask in enumerate(parity_masks)
    )
    mask_table = ", ".join(
        f"array({', '.join(f'{flip}L' for flip in [flips[0], *flips])})"
        for flips in flip_masks
    )
    # Tag the upper half with an extra high bit so that anchors from the two halves cannot collide.
    mask = (1 << _CODE_BITS) - 1
    tag_bit = 1 << _CODE_BITS
    halves = f"explode(array(fingerprint & {mask}L, shiftrightunsigned(fingerprint, 33) | {tag_bit}L)) AS half"
    return (
        fingerprints.selectExpr("fingerprint", halves)
        .selectExpr("*", f"posexplode(array({mask_table})[{syndrome}]) AS (place, way)")
        .selectExpr("fingerprint", "half ^ way AS anchor", "place = 0 AS is_home")
    )


def _find_bucket_edges(bucket: pa.Table, max_distance: int) -> NamedColumns:
    """Compare each tile's home and visitor rows, merging matches incrementally to emit at most one edge per row."""
    tiles = to_numpy(bucket["tile"])
    is_home = to_numpy(bucket["is_home"])
    fingerprints, nodes = np.unique(
        to_numpy(bucket["fingerprint"]), return_inverse=True
    )
    bits = fingerprints.view(np.uint64)
    order = np.argsort(tiles[~is_home])
    visitor_tiles = tiles[~is_home][order]
    visitor_nodes = nodes[~is_home][order]
    home_nodes = nodes[is_home]
    starts = np.searchsorted(visitor_tiles, tiles[is_home])
    sizes = np.searchsorted(visitor_tiles, tiles[is_home], "right") - starts
    roots = np.arange(len(fingerprints))
    for batch in slice_by_size(sizes, _PAIR_BATCH_SIZE):
        src = np.repeat(home_nodes[batch], sizes[batch])
        dst = visitor_nodes[concat_ranges(starts[batch], sizes[batch])]
        is_match = np.bitwise_count(bits[src] ^ bits[dst]) <= max_distance
        roots = _union_components(roots, src[is_match], dst[is_match])
    is_child = roots != np.arange(len(fingerprints))
    return {"a": fingerprints[is_child], "b": fingerprints[roots[is_child]]}


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge node pairs by union-find with path compression. Return each node's root, its component's lowest index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
