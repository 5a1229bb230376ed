import random
import re

import numpy as np
import pyarrow as pa
import pytest

from accordant.llm import queries
from accordant.llm.decontamination import (
    ItemIndex,
    find_best_match_end,
    drop_contaminated,
    find_leaks,
    report_leaks,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_documents_df,
    assign_ids,
    generate_edge_case_rows,
    generate_text,
    stored_rows,
)
from tests.support import assert_same_rows, create_df

QUESTION = "Which river flows through the capital of the smallest island nation?"


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower())


def reference_edit_distances(pattern, text):
    """Return the last row of the DP table: the minimum edit distance of a match ending at each text position."""
    text_chars = np.array(list(text), str)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row


def corrupt_text(rng, text, num_edits):
    """Return the text with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "x" + text[position]])
            + text[position + 1 :]
        )
    return text


def test_bit_parallel_edit_distance_matches_dp_reference():
    rng = random.Random(0)
    for _ in range(200):
        pattern, text = (
            "".join(rng.choices("abc", k=rng.randint(min_length, 150)))
            for min_length in (1, 0)
        )
        distances = reference_edit_distances(pattern, text)
        assert find_best_match_end(pattern, text) == (
            distances.min(),
            distances.argmin(),
        )


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.25])
def test_filters_keep_all_matches_within_max_edit_distance(error_rate):
    rng = random.Random(1)
    items = [generate_text(rng, num_words) for num_words in (8, 12, 25, 60)] + [
        "la " * 20
    ]
    texts = ["la " * 300]
    for item in items * 12:
        num_edits = max(0, int(len(item) * error_rate) + rng.randint(-2, 2))
        prefix, suffix = (generate_text(rng, rng.choice([0, 15])) for _ in range(2))
        texts.append(f"{prefix} {corrupt_text(rng, item, num_edits)} {suffix}".strip())
    expected = []
    for i, text in enumerate(texts):
        for item_id, item in enumerate(normalize_text(item).strip() for item in items):
            if (
                distance := reference_edit_distances(
                    item, normalize_text(text).strip()
                ).min()
            ) <= int(len(item) * error_rate + 1e-9):
                expected.append((i, item_id, distance))

    index = ItemIndex(
        pa.table({"item_id": range(len(items)), "text": items}), error_rate, 1
    )
    leaks = list(index.search(pa.array(texts)))
    assert sorted(leak[:3] for leak in leaks) == expected and len(expected) > 20
    for leak in leaks:
        matched_text = texts[leak.text][leak.start : leak.stop]
        assert (
            reference_edit_distances(
                normalize_text(items[leak.item_id]).strip(),
                normalize_text(matched_text),
            ).min()
            == leak.distance
        )


def test_matches_do_not_span_document_boundaries():
    index = ItemIndex(pa.table({"item_id": [1], "text": [QUESTION]}), 0.1, 20)
    assert not list(index.search(pa.array([QUESTION[:35], QUESTION[35:]])))


def test_reports_and_drops_leaks_among_edge_case_rows(either_spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 20_000)
    contaminated_rows = [
        (200, f"Ünï 🙂: {QUESTION}"),
        (200, f"Ünï 🙂: {QUESTION}"),
        (None, QUESTION.upper().replace(" ", ",\n ")),
        (100, f"{long_text} {QUESTION.replace('river', 'rivr')}"),
    ]
    unrelated_items = assign_ids(
        [f"unrelated {generate_text(rng, 40)}" for _ in range(4)], first=10
    )
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION.lower()),
        (3, None),
        (4, "one"),
        (None, "?" * 50),
        *unrelated_items,
    ]
    documents_df = create_documents_df(
        either_spark, generate_edge_case_rows() + contaminated_rows
    )
    leaks = find_leaks(
        documents_df, create_df(either_spark, "item_id long, text string", items)
    )

    end = len(QUESTION) - 1
    spans = [(0, 7, 7 + end)] * 2 + [
        (0, 0, end + 20),
        (1, len(long_text) + 1, len(long_text) + end),
    ]
    expected = [
        (doc_id, True, 2, distance, 1, *span)
        for (doc_id, _), (distance, *span) in zip(contaminated_rows, spans)
    ]
    expected += [
        (doc_id, False, 0, None, None, None, None)
        for doc_id, _ in generate_edge_case_rows()
    ]
    short_matches = [
        (1, 4) if text == "one" else (0, None)
        for _, text in contaminated_rows + generate_edge_case_rows()
    ]
    assert_same_rows(
        report_leaks(documents_df, leaks),
        [row + short_match for row, short_match in zip(expected, short_matches)],
    )
    assert_same_rows(
        drop_contaminated(documents_df, leaks),
        [(*row, *CLASHING_COLUMNS) for row in generate_edge_case_rows()],
    )


def test_short_items_require_exact_match_and_are_reported_separately(spark):
    # The questions, including the deliberately misspelled one, are synthetic test data.
    items = [
        (1, "Who wrote Zarnak?"),
        (2, "最小的岛国是哪个？"),
        (3, "wrote"),
        (4, QUESTION),
    ]
    texts = [
        "So: WHO wrote  Zarnak? Who wrote it?",
        "请问最小的岛国是哪个呢",
        "Who wrxte Zarnak?",
        "wro",
        "te",
        "wro",
    ]
    documents_df = create_documents_df(
        spark, assign_ids([*texts, f"te wrote {QUESTION}"])
    ).coalesce(1)
    leaks = find_leaks(
        documents_df, create_df(spark, "item_id long, text string", items)
    )
    report_df = report_leaks(documents_df, leaks).select(
        "doc_id", "contaminated", "n_short_items", "short_item_id"
    )
    clean_rows = [(doc_id, False, 0, None) for doc_id in range(2, 6)]
    assert_same_rows(
        report_df, [(0, False, 2, 1), (1, False, 1, 2), *clean_rows, (6, True, 1, 3)]
    )
    assert {
        row.doc_id for row in drop_contaminated(documents_df, leaks).collect()
    } == set(range(6))
    assert {
        row.doc_id
        for row in drop_contaminated(documents_df, leaks, short_items=True).collect()
    } == set(range(2, 6))


def test_benchmark_leaks_finds_documents_containing_an_item(spark, medium_folder):
    items = [text for (text,) in stored_rows(medium_folder, "benchmark", "text")]
    texts = dict(stored_rows(medium_folder, "documents", "doc_id", "text"))
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    contaminated_rows = (
        queries.benchmark_leaks(spark, medium_folder).filter("contaminated").collect()
    )
    assert expected_ids and expected_ids == {
        row.doc_id for row in contaminated_rows if row.distance == 0
    }
