import math
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from accordant.llm import queries, statements
from accordant.llm.language_model import DISCOUNT, NgramModel, score_corpus
from accordant.llm.ngram_trie import QUANTISATION_LEVELS, quantise
from accordant.llm.vocabulary import BEGINNING, FIRST_WORD, UNKNOWN, Vocabulary
from tests.llm.corpus import (
    create_documents_df,
    assign_ids,
    generate_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import assert_same_rows


def reference_scores(rows, is_training, order):
    """Score rows in memory using interpolated absolute discounting, quantised the same way as the stored model."""

    def extract_ngrams(text):
        tokens = [None] * (order - 1) + tokenize(text) + [""]
        return [
            tuple(tokens[start : start + order])
            for start in range(len(tokens) - order + 1)
        ]

    training_ngrams = [
        ngram
        for doc_id, text in rows
        if is_training(doc_id)
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[offset:] for ngram in training_ngrams for offset in range(order)
    )
    context_totals = Counter()
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count

    def compute_probability(ngram):
        context = ngram[:-1]
        if not context:
            return (counts[ngram] + 0.1) / (
                context_totals[()] + 0.1 * (successor_counts[()] + 1)
            )
        if not context_totals[context]:
            return compute_probability(ngram[1:])
        discounted_prob = (
            QUANTISATION_LEVELS[
                quantise((counts[ngram] - DISCOUNT) / context_totals[context])
            ]
            if counts[ngram]
            else 0
        )
        return discounted_prob + QUANTISATION_LEVELS[
            quantise(DISCOUNT * successor_counts[context] / context_totals[context])
        ] * compute_probability(ngram[1:])

    return [
        (
            doc_id,
            sum(
                math.log10(min(compute_probability(ngram), 1))
                for ngram in extract_ngrams(text)
            ),
        )
        for doc_id, text in rows
    ]


def generate_skewed_rows():
    """Generate edge-case rows plus texts heavily skewed toward one bigram and one full n-gram."""
    rng = random.Random(1)
    skewed_texts = [
        " ".join(f"of the {word}" for word in generate_text(rng, 150).split())
        for _ in range(40)
    ]
    return generate_edge_case_rows() + assign_ids(
        [*skewed_texts, "la " * 4000, "la " * 4000], first=200
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model_regardless_of_sharding(either_spark, order):
    rows = generate_skewed_rows()
    scores_df = score_corpus(
        create_documents_df(either_spark, rows), F.col("doc_id") % 4 != 1, order
    )
    reference_rows = reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 4 != 1, order
    )
    actual, expected = (
        sorted((str(doc_id), score) for doc_id, score in score_rows)
        for score_rows in (
            scores_df.select("doc_id", "score").collect(),
            reference_rows,
        )
    )
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in expected]
    assert [score for _, score in actual] == pytest.approx(
        [score for _, score in expected], rel=1e-5, abs=0.03
    )


def test_probabilities_sum_to_one_when_frequent_contexts_span_shards(splitting_spark):
    documents_df = create_documents_df(splitting_spark, generate_skewed_rows())
    vocabulary = Vocabulary.count(documents_df)
    model = NgramModel.train(
        vocabulary.encode(documents_df, F.lit(True)), vocabulary.unigrams
    )
    word_to_id = dict(vocabulary.words.collect())
    assert sorted(word_to_id.values()) == list(
        range(FIRST_WORD, FIRST_WORD + len(word_to_id))
    )
    assert (
        Counter(map(tuple, model.bounds[:, :2]))[word_to_id["the"], word_to_id["of"]]
        >= 2
    )

    word_ids = np.arange(UNKNOWN, FIRST_WORD + len(word_to_id))
    for context in [
        *model.cut_backoffs,
        (BEGINNING, BEGINNING),
        (UNKNOWN, word_to_id["the"]),
        (word_to_id["one"], BEGINNING),
    ]:
        context_columns = [
            np.full(len(word_ids), word_id or UNKNOWN) for word_id in context
        ]
        assert model.probabilities([*context_columns, word_ids]).sum() == pytest.approx(
            1, abs=0.05
        )


def test_base_scores_match_sql_and_model_beats_unigrams_on_held_out_documents(
    spark, medium_folder
):
    scores_df = queries.language_model_scores(spark, medium_folder).checkpoint()
    documents = pq.read_table(f"{medium_folder}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in documents["doc_id"].to_pylist()
    ]
    with duckdb.connect() as conn:
        conn.register(
            "documents_in_folds", documents.append_column("held_out", [held_out])
        )
        expected = sorted(conn.sql(statements.UNIGRAM_SCORES_SQL).fetchall())
    assert_same_rows(
        scores_df.drop("base_score", "score"), [row[:-1] for row in expected]
    )
    assert [row.base_score for row in sorted(scores_df.collect())] == pytest.approx(
        [row[-1] for row in expected]
    )
    model_score, unigram_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert unigram_score < model_score < 0


def test_all_tokens_are_unknown_without_training_documents(spark):
    scores_df = score_corpus(
        create_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert_same_rows(
        scores_df.select("doc_id", "n_tokens", "n_known", "score"),
        [(1, 3, 0, 0.0), (2, 1, 0, 0.0)],
    )
