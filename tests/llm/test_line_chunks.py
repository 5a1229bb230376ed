import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from accordant.llm import line_chunks
from accordant.llm.line_chunks import (
    cut_into_chunks,
    cut_into_windows,
    remove_repeated_chunks,
    without_repeated_chunks,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_documents_df,
    assign_ids,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def generate_lines(rng, count):
    return [generate_text(rng, 6) + f" {rng.random()}" for _ in range(count)]


def collect_chunks_by_id(documents_df, **chunk_options):
    chunks = defaultdict(list)
    for row in cut_into_chunks(documents_df, **chunk_options).collect():
        chunks[row.document.doc_id].append(tuple(row.chunk))
    return {doc_id: sorted(spans) for doc_id, spans in chunks.items()}


def generate_shared_passage_rows():
    rng = random.Random(0)
    passage = generate_lines(rng, 25)
    texts = [
        generate_lines(rng, offset) + passage + generate_lines(rng, 3)
        for offset in range(12)
    ]
    double_spaced = "\n\n".join(generate_lines(rng, 9))
    return assign_ids(
        ["\n".join(text) for text in [*texts, passage * 3, ["same"] * 40]]
        + [double_spaced, double_spaced, "a", "a"]
    )


def reference_chunk_dedup(rows, chunks):
    """Deduplicate chunks and line pairs in document order, keeping the first occurrence of each."""
    seen, first_occurrences = set(), {}
    for doc_id, text in rows:
        lines, duplicate_spans, duplicate_pair_indices = (
            re.split(r"\n(?=[^\S\n]*\S)", text),
            [],
            set(),
        )
        for start, size in chunks.get(doc_id, []):
            content = "\n".join(lines[start : start + size])
            if content in seen:
                duplicate_spans.append(range(start, start + size))
            seen.add(content)
        for start in range(len(lines) - 1):
            pair = "\n".join(lines[start : start + 2]).rstrip("\n")
            if first_occurrences.setdefault(pair, (doc_id, start)) < (
                doc_id,
                start - 1,
            ):
                duplicate_pair_indices |= {start, start + 1}
        removed_indices, pair_only_indices = duplicate_pair_indices.union(
            *duplicate_spans
        ), duplicate_pair_indices.difference(*duplicate_spans)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, deduped_text, len(duplicate_spans) + sum(
            index - 1 not in pair_only_indices for index in pair_only_indices
        ), len(removed_indices)


def run_chunk_dedup(documents_df):
    return remove_repeated_chunks(documents_df).select(
        "original.doc_id", "text", "n_chunks_removed", "n_lines_removed"
    )


@pytest.mark.parametrize(("window_lines", "radius"), [(2, 1), (3, 2)])
def test_chunks_cover_text_with_shift_invariant_boundaries(spark, window_lines, radius):
    chunks = collect_chunks_by_id(
        create_documents_df(spark, generate_shared_passage_rows()[:12]),
        window_lines=window_lines,
        radius=radius,
    )
    interior_boundaries = set()
    for offset, spans in chunks.items():
        assert [start for start, _ in spans] + [offset + 28] == [0] + [
            start + size for start, size in spans
        ]
        assert min(size for _, size in spans) > radius
        interior = range(window_lines + radius, 25 - radius)
        interior_boundaries.add(
            tuple(start - offset for start, _ in spans if start - offset in interior)
        )
    assert (
        len(chunks) == 12
        and len(interior_boundaries) == 1
        and len(interior_boundaries.pop()) >= 2
    )


def test_dedup_keeps_first_occurrence_of_each_chunk(either_spark):
    rows = generate_shared_passage_rows()
    documents_df = create_documents_df(either_spark, rows[::-1])
    expected = list(reference_chunk_dedup(rows, collect_chunks_by_id(documents_df)))
    assert_same_rows(run_chunk_dedup(documents_df), expected)
    assert expected[0][1] == rows[0][1] and all(
        removed_lines >= 15 for *_, removed_lines in expected[1:13]
    )


def test_removes_short_duplicate_passages_and_preserves_adjacent_lines(either_spark):
    rng, texts, expected = random.Random(2), [], []
    for size in range(2, 9):
        passage = generate_lines(rng, size)
        texts.append(generate_lines(rng, 2) + passage + generate_lines(rng, 2))
        expected.append(texts[-1])
        for shared in (passage, passage[:2], passage[-2:]):
            for counts in ((0, 1), (1, 0), (1, 1), (3, 4)):
                prefix, suffix = (generate_lines(rng, count) for count in counts)
                texts.append(prefix + shared + suffix)
                expected.append(prefix + suffix)
    deduped_df = without_repeated_chunks(
        create_documents_df(either_spark, assign_ids(map("\n".join, texts)))
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), assign_ids(map("\n".join, expected))
    )


def test_passage_matching_ignores_trailing_content_and_self_overlap(spark):
    unchanged_texts = ["a\nb\n\nc", "\nd\ne", "\nd\nf", "g\ng\ng", "h\r\ni\r\nj"]
    expected_by_input = {
        "k\na\nb": "k",
        "a\nb\nl": "l",
        "h\r\ni": "",
        "m\nm\nm\nm\nm": "m\nm",
    }
    deduped_df = without_repeated_chunks(
        create_documents_df(spark, assign_ids([*unchanged_texts, *expected_by_input]))
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        assign_ids([*unchanged_texts, *expected_by_input.values()]),
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    rows = generate_shared_passage_rows()
    documents_df = create_documents_df(spark, rows)
    colliding_chunks_df = cut_into_chunks(documents_df).withColumn(
        "chunk_hash", F.lit(0)
    )
    monkeypatch.setattr(line_chunks, "cut_into_chunks", lambda *_: colliding_chunks_df)
    colliding_windows_df = cut_into_windows(documents_df, 2).withColumn(
        "chunk_hash", F.lit(0)
    )
    monkeypatch.setattr(
        line_chunks, "cut_into_windows", lambda *_: colliding_windows_df
    )
    assert_same_rows(
        run_chunk_dedup(documents_df),
        reference_chunk_dedup(rows, collect_chunks_by_id(documents_df)),
    )


def test_preserves_edge_case_rows_and_empties_duplicate_documents(either_spark):
    text = "\n".join(generate_lines(random.Random(1), 3000))
    unchanged_rows = [
        *generate_edge_case_rows(),
        (200, text),
        (200, text),
        (201, "\n\nalone\n"),
        (202, "\n\nalone\n"),
    ]
    documents_df = create_documents_df(
        either_spark,
        [(None, text), *assign_ids([text] * 5, first=300), *unchanged_rows],
    )
    emptied_rows = [(None, ""), *assign_ids([""] * 5, first=300)]
    assert_same_rows(
        without_repeated_chunks(documents_df),
        [(*row, *CLASHING_COLUMNS) for row in unchanged_rows + emptied_rows],
    )


def test_n_chars_is_recomputed_after_dedup(spark):
    documents_df = create_documents_df(
        spark, generate_shared_passage_rows()
    ).withColumn("n_chars", F.length("text").cast("long"))
    deduped_df = without_repeated_chunks(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert all(len(row.text) == row.n_chars for row in deduped_df.collect())
