import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from accordant.llm import queries
from accordant.llm.labels import resolve_majority_labels
from accordant.llm.quality_classifier import (
    RIDGE,
    FourierMap,
    QualityModel,
    fit_isotonic_curve,
    compute_document_statistics,
)
from accordant.llm.string_kernel import DECAY, SUBSEQUENCE_LENGTH, Nystroem
from accordant.llm.toxicity import ToxicityModel, fit_linear_svm
from tests.llm.corpus import (
    create_documents_df,
    assign_ids,
    generate_edge_case_rows,
    generate_text,
    stored_rows,
    write_data_folder,
)
from tests.support import assert_same_rows, create_df

INSULTS = ["idiot", "stupid", "worthless", "pathetic"]
CLASSIFIERS = [
    (queries.toxicity_scores, "toxic", 5, 0),
    (queries.quality_scores, "quality", 4, 2),
]


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, label int", rows)


def reference_kernel(left, right):
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
            weights["".join(padded[i] for i in indices)] += DECAY ** (
                indices[-1] - indices[0]
            )
        norm = np.linalg.norm(list(weights.values()))
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    right_features = extract_features(right)
    return sum(
        weight * right_features[subsequence]
        for subsequence, weight in extract_features(left).items()
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    """Train a toxicity model on synthetic sentences, where every fifth sentence contains an insult."""
    rng, sentences = random.Random(0), []
    for i in range(1500):
        words = generate_text(rng, 8).split()
        if i % 5 == 0:
            words[rng.randrange(8)] = rng.choice(INSULTS)
        sentences.append(" ".join(words))
    labels = [(i, int(i % 5 == 0)) for i in range(len(sentences))]
    return ToxicityModel.fit(
        create_documents_df(spark, assign_ids(sentences)),
        create_labels_df(spark, labels),
    )


def test_string_kernel_matches_brute_force_reference():
    landmarks = ["stupid", "banana", "a", "дурак"]
    words = ["stuupid", "ananas", "a", "ab", "дуурак", "xyz", "a" * 24]
    basis = Nystroem(pa.array(landmarks))
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    assert basis.kernel(pa.array(words)) == pytest.approx(expected, abs=1e-5)
    embeddings = basis.embed(pa.array(words))
    assert embeddings @ basis.embed(pa.array(landmarks)).T == pytest.approx(
        expected, abs=1e-5
    )
    weights = np.array([1.0, -2.0, 0.5, 3.0])
    assert basis.linear_function(weights)(pa.array(words)) == pytest.approx(
        embeddings @ weights, abs=1e-5
    )


def test_linear_svm_maximizes_margin():
    points = np.array([[0.0, 1], [5, 3], [0, -1], [-4, -2]])
    weights, bias = fit_linear_svm(points, np.array([1.0, 1, -1, -1]), np.full(4, 1e6))
    assert [*weights, bias] == pytest.approx([0, 1, 0], abs=1e-3)


def test_detects_obfuscated_insults_anywhere_in_text(spark, insult_model):
    rng = random.Random(1)
    obfuscated_insults = [
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "stuupid",
        "wor-th_less",
        "pathxetic",
        "worthlesss",
        "id1iot",
    ]
    toxic_texts = [
        f"{generate_text(rng, 30)} {word} {generate_text(rng, 5)}"
        for word in obfuscated_insults
    ]
    toxic_texts.append(generate_text(rng, 30_000) + " idiot")
    clean_texts = [generate_text(rng, 60) for _ in range(50)]
    scores = sorted(
        insult_model.score(
            create_documents_df(spark, assign_ids(toxic_texts + clean_texts))
        ).collect()
    )
    assert [row.score >= 0.5 for row in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert [row.worst_word for row in scores[:3]] == ["idiot", "idiot", "stupid"]


def test_detects_insults_split_by_whitespace_but_not_across_documents(
    spark, insult_model
):
    # The split insults are synthetic test data.
    rng = random.Random(3)
    split_insults = ["id iot", "stu pid", "wort - hless", "path\netic"]
    texts = [
        f"{generate_text(rng, 30)} {split_insult} {generate_text(rng, 5)}"
        for split_insult in split_insults
    ] + ["ke id", "iot ke"]
    scores = sorted(
        insult_model.score(
            create_documents_df(spark, assign_ids(texts)).coalesce(1)
        ).collect()
    )
    assert [(row.worst_word, row.score >= 0.5) for row in scores[:4]] == [
        (insult, True) for insult in INSULTS
    ]
    assert all(row.worst_word != "idiot" for row in scores[4:])


def test_learns_toxic_phrase_of_non_toxic_words(spark):
    # The sentences are synthetic test data.
    rng = random.Random(4)
    phrases = ["get lost", "get", "lost", "get home", "lost keys"]
    rows = assign_ids(
        f"{generate_text(rng, 4)} {phrases[i % 5]} {generate_text(rng, 3)}"
        for i in range(1050)
    )
    labels_df = create_labels_df(spark, [(i, int(i % 5 == 0)) for i in range(1000)])
    scores = (
        ToxicityModel.fit(create_documents_df(spark, rows), labels_df)
        .score(create_documents_df(spark, rows[1000:]))
        .collect()
    )
    assert sorted(row.doc_id for row in scores if row.score >= 0.5) == list(
        range(1000, 1050, 5)
    )


def test_edge_case_texts_are_not_toxic(either_spark, insult_model):
    scores = insult_model.score(
        create_documents_df(either_spark, generate_edge_case_rows())
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in generate_edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    assert {
        row.doc_id for row in scores if row.score == 0 and row.worst_word is None
    } == {0, 1, 2, 3}


def test_toxicity_model_samples_whole_documents_within_byte_limit(spark):
    documents_df = create_documents_df(
        spark, [(1, "you idiot " * 50), (2, "hello there")]
    )
    model = ToxicityModel.fit(
        documents_df, create_labels_df(spark, [(1, 1), (2, 0)]), sample_bytes=100
    )
    assert model.decision is None


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierMap.draw(scales, 20_000)(points)[:, :-1]
    exact_kernel = np.exp(
        -0.5 * (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    )
    assert features @ features.T == pytest.approx(exact_kernel, abs=0.03)


def test_isotonic_regression_matches_min_max_formula():
    rng = np.random.default_rng(0)
    rates = rng.random(12)
    counts = rng.integers(1, 9, 12).astype(float)
    means = {
        (a, b): np.average(rates[a : b + 1], weights=counts[a : b + 1])
        for a in range(12)
        for b in range(a, 12)
    }
    fitted = [
        max(min(means[a, b] for b in range(i, 12)) for a in range(i + 1))
        for i in range(12)
    ]
    assert fit_isotonic_curve(np.arange(12.0), rates, counts)[1] == pytest.approx(
        sorted(set(fitted))
    )


def test_distributed_ridge_regression_matches_local_solution(either_spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(120)]
    rows = assign_ids(
        text.upper().replace(" ", "!! ") if i % 3 == 0 else text
        for i, text in enumerate(texts)
    )
    stats_df = compute_document_statistics(
        create_documents_df(either_spark, [*rows, (200, None), (201, " ")])
    )
    labels = [(i, int(i % 3 > 0)) for i in range(90)]
    model = QualityModel.fit(stats_df, create_labels_df(either_spark, labels))

    features = model.features(
        np.array([row[1:] for row in sorted(stats_df.collect())[:90]])
    )
    gram = features.T @ features + RIDGE * np.eye(features.shape[1])
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, features.T @ [label for _, label in labels]), abs=1e-8
    )
    scores = [row.score for row in sorted(model.score(stats_df).collect())]
    assert [score > 0.7 for score in scores[90:120]] == [
        i % 3 > 0 for i in range(90, 120)
    ]
    assert scores[120:] == [0, 0]


def test_majority_vote_ignores_ties_and_invalid_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert_same_rows(
        resolve_majority_labels(create_labels_df(spark, labels)), [(1, 1), (5, 0)]
    )


@pytest.mark.parametrize(("job", "label", "folds", "fold"), CLASSIFIERS)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, medium_folder, tmp_path, job, label, folds, fold
):
    scores = {row.doc_id: row for row in job(spark, medium_folder).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, row in scores.items()
    )
    ground_truth = [
        row
        for row in stored_rows(medium_folder, "labels", "doc_id", label)
        if scores[row[0]].held_out
    ]
    recalls = [
        np.mean(
            [
                scores[doc_id].predicted == class_label
                for doc_id, value in ground_truth
                if value == class_label
            ]
        )
        for class_label in (0, 1)
    ]
    assert np.mean(recalls) > 0.85

    labels = stored_rows(medium_folder, "labels", "doc_id", "quality", "toxic")
    flipped_labels = [
        (doc_id, *[value ^ scores[doc_id].held_out for value in values])
        for doc_id, *values in labels
    ]
    rescored_df = job(
        spark,
        write_data_folder(
            tmp_path,
            stored_rows(medium_folder, "documents", "doc_id", "text"),
            flipped_labels,
        ),
    )
    assert all(
        row.score == pytest.approx(scores[row.doc_id].score, abs=1e-6)
        for row in rescored_df.collect()
    )
