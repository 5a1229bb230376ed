"""Test alias suggestions and clustering on synthetic misspelled labels against a brute-force pairwise comparison."""

from collections import Counter
from functools import cache
from itertools import product
from random import Random
from string import ascii_lowercase

import pytest

from accordant.operators.similarity import LONG_TEXT_THRESHOLD, edit_distance_join
from accordant.queries import labels
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, create_df


@cache
def distance(one, other):
    costs = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        prev_costs, costs = costs, [i]
        for j, other_char in enumerate(other):
            costs.append(
                min(
                    prev_costs[j] + (char != other_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def generate_labels():
    """Return a key-to-entity mapping and input labels. The small alphabet yields many near matches at every length."""
    rng = Random(0)

    def add_typos(text, num_edits):
        for _ in range(num_edits):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["a", "ж", "𐐨", ""])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = (
        4,
        5,
        5,
        6,
        7,
        12,
        LONG_TEXT_THRESHOLD - 2,
        LONG_TEXT_THRESHOLD,
        LONG_TEXT_THRESHOLD + 1,
        LONG_TEXT_THRESHOLD + 3,
        2 * LONG_TEXT_THRESHOLD,
    )
    base_labels = ["".join(rng.choices("abж𐐨", k=length)) for length in lengths]
    keys = sorted(
        {
            add_typos(label, num_edits)
            for label in base_labels
            for num_edits in (0, 1, 2)
        }
    )
    input_labels = [add_typos(rng.choice(keys), rng.randint(0, 3)) for _ in range(160)]
    return {key: i // 2 for i, key in enumerate(keys)}, input_labels + input_labels[::7]


KNOWN, USED = generate_labels()
UNRESOLVED_LABEL_COUNTS = Counter(
    label for label in USED if label not in KNOWN and len(label) >= 5
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    entities = [
        (
            entity_id,
            str(entity_id),
            None,
            None,
            [key for key in KNOWN if KNOWN[key] == entity_id],
        )
        for entity_id in set(KNOWN.values())
    ]
    rows = [
        (row_id, label, None, None, None)
        for row_id, label in enumerate([*USED, None, "", "?!"])
    ]
    return write_tables(
        tmp_path_factory.mktemp("labels"),
        {"country_aliases": entities, "economy_rows": rows},
    )


def test_alias_suggestions_match_brute_force_search(either_spark, folder):
    expected = []
    for label in UNRESOLVED_LABEL_COUNTS:
        candidates = sorted(
            (distance(label, key), entity_id, key) for key, entity_id in KNOWN.items()
        )
        min_distance, entity_id, key = candidates[0]
        if min_distance <= 2:
            is_ambiguous = any(
                candidate[0] == min_distance and candidate[1] != entity_id
                for candidate in candidates
            )
            expected.append(
                (label, key, min_distance, entity_id, str(entity_id), is_ambiguous)
            )
    assert_same_rows(labels.suggest_aliases(either_spark, folder), expected)


def test_clusters_are_connected_components_at_edit_distance_one(spark, folder):
    clusters = []
    for label in UNRESOLVED_LABEL_COUNTS:
        connected = [
            cluster
            for cluster in clusters
            if any(distance(label, member) == 1 for member in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in connected] + [
            {label}.union(*connected)
        ]
    expected = []
    for cluster in clusters:
        representative = min(
            cluster, key=lambda label: (-UNRESOLVED_LABEL_COUNTS[label], label)
        )
        row_count = sum(UNRESOLVED_LABEL_COUNTS[label] for label in cluster)
        expected += [
            (
                label,
                UNRESOLVED_LABEL_COUNTS[label],
                representative,
                len(cluster),
                row_count,
            )
            for label in cluster
        ]
    assert max(map(len, clusters)) > 2
    assert_same_rows(labels.cluster_unresolved_labels(spark, folder), expected)


def test_short_strings_match_only_themselves(spark):
    names = create_df(
        spark,
        "probe string",
        [("".join(pair),) for pair in product(ascii_lowercase, repeat=2)],
    )
    assert (
        edit_distance_join(
            names, names.toDF("target"), max_distance=2, least_shared=3
        ).count()
        == 26 * 26
    )
