import random
from itertools import combinations

import pytest
import xxhash

from accordant.llm import queries
from accordant.llm.documents import document_key
from accordant.llm.simhash import NearDuplicates, build_near_duplicate_edges
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_documents_df,
    generate_edge_case_rows,
    stored_rows,
    tokenize,
)
from tests.support import assert_same_rows, create_df


def reference_fingerprint(text):
    words = tokenize(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows, max_distance=3):
    """Label each (id, fingerprint) with the minimum id in its connected component, comparing all pairs."""
    groups = {fingerprint: {fingerprint} for _, fingerprint in rows}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    rows_with_id = sorted(row for row in rows if row[0] is not None)
    return [
        (
            doc_id,
            fingerprint,
            next(
                (
                    other_id
                    for other_id, other_fingerprint in rows_with_id
                    if other_fingerprint in groups[fingerprint]
                ),
                None,
            ),
        )
        for doc_id, fingerprint in rows
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_anchors_link_exactly_the_fingerprints_within_hamming_distance(
    either_spark, distance
):
    rng, fingerprints = random.Random(distance), []
    for _ in range(70):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(5):
            bits = rng.choice(
                [range(64), range(28, 36), (0, 1, 30, 31, 32, 33, 62, 63)]
            )
            fingerprints.append(
                fingerprints[-1]
                ^ sum(
                    1 << bit for bit in rng.sample(bits, rng.choice([0, 1, 3, 3, 4, 5]))
                )
            )
    rng.shuffle(fingerprints)
    rows = [
        (doc_id, "", to_signed_int64(fingerprint))
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    fingerprints_df = create_df(
        either_spark, "doc_id long, text string, fingerprint long", rows
    )
    members_df = NearDuplicates.among(
        fingerprints_df.select(document_key(), "fingerprint"), distance
    ).members()
    expected = reference_groups(list(enumerate(fingerprints)), distance)
    assert_same_rows(
        members_df,
        [
            (doc_id, to_signed_int64(fingerprint), canonical_id)
            for doc_id, fingerprint, canonical_id in expected
        ],
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    rows = [
        (sum(1 << 5 * bit for bit in range(12) if mask >> bit & 1),)
        for mask in range(4096)
    ]
    pair_count = 4096 * (12 + 66 + 220) // 2
    assert (
        build_near_duplicate_edges(
            create_df(spark, "fingerprint long", rows), len(rows)
        ).count()
        < pair_count / 8
    )


def test_groups_edge_case_documents_and_keeps_one_row_per_group(either_spark):
    rows = generate_edge_case_rows()
    documents_df = create_documents_df(either_spark, rows)
    duplicates = NearDuplicates.find(documents_df)
    expected = reference_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert_same_rows(
        duplicates.members(),
        [
            (doc_id, to_signed_int64(fingerprint), canonical_id)
            for doc_id, fingerprint, canonical_id in expected
        ],
    )
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(rows, expected, strict=True)
        if doc_id == canonical_id
    }
    assert_same_rows(
        duplicates.keep_one(documents_df),
        [(*row, *CLASHING_COLUMNS) for row in canonical_rows],
    )


def test_job_matches_brute_force(spark, sample_folder):
    rows = stored_rows(sample_folder, "documents", "doc_id", "text")
    expected = reference_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert any(doc_id != canonical_id for doc_id, _, canonical_id in expected)
    groups_df = queries.near_duplicate_groups(spark, sample_folder)
    assert_same_rows(
        groups_df,
        [
            (doc_id, f"{fingerprint:016x}", canonical_id)
            for doc_id, fingerprint, canonical_id in expected
        ],
    )
