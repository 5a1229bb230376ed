"""Toxicity classification using a support vector machine (SVM) with a subsequence string kernel.

A text is scored by its most toxic words, so length does not dilute an insult. Training on labelled sentences is
therefore multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002): every word of a clean sentence must
lie on the negative side of the margin, and one word of a toxic sentence, its *witness*, on the positive side. The SVM
is linear over Nystroem features, with landmarks selected from the witnesses and hard negatives (the clean words most
similar to them). Concatenated pairs of adjacent words also count as words. Scoring requires no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import union_by_name
from accordant.dataflow.limits import MEBIBYTE
from accordant.dataflow.storage import spool
from accordant.llm.arrays import (
    is_run_start,
    list_parent_indices,
    reduce_lists,
    to_numpy,
)
from accordant.llm.documents import (
    NamedColumns,
    map_documents,
    text_slices,
    sanitized_text,
)
from accordant.llm.labels import resolve_majority_labels
from accordant.llm.sentences import LabelledSentences, Spellings
from accordant.llm.string_kernel import MAX_WORD_LENGTH, KernelSum, Nystroem
from accordant.llm.texts import Texts

# Training sample limits, applied separately to each of the two labels.
MAX_SAMPLE_ROWS = 20_000
MAX_SAMPLE_BYTES = 8 * MEBIBYTE
NUM_LANDMARKS = 512
SVM_PENALTY = 2.0

_TRAINING_PASSES = 5
_HARD_WORDS_PER_PASS = 1000
_MAX_WITNESSES = 1000
_NUM_OBFUSCATIONS = 3
# Sigmoid slope: margins of +1 and -1 map to scores of 0.95 and 0.05.
_STEEPNESS = 3.0
_SECONDARY_WEIGHTS = (0.0, 0.15, 0.3, 0.45)
_NEWTON_STEPS = 30
_SLICE_BYTES = 12 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. A word's margin is ``decision(word) + bias``, or just ``bias`` if ``decision`` is None.

    A text's margin is the weighted average of its top two word margins, with weight ``second_say`` on the second. That
    weight is positive only if the labels show that a single borderline word does not make a text toxic.
    """

    decision: KernelSum | None
    bias: float
    second_say: float = 0.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_rows: int = MAX_SAMPLE_ROWS,
        sample_bytes: int = MAX_SAMPLE_BYTES,
        num_landmarks: int = NUM_LANDMARKS,
        penalty: float = SVM_PENALTY,
    ) -> "ToxicityModel":
        """Train on the sentences or longer documents that have a ``label``: 1 for toxic, 0 for clean.

        Samples at most ``sample_rows`` rows and ``sample_bytes`` of text per label, selected by a hash of the id.
        If there are no toxic examples, the model classifies everything as clean.
        """
        sample = _collect_bounded_sample(
            documents, resolve_majority_labels(labels), sample_rows, sample_bytes
        )
        texts = Texts(sample["text"].combine_chunks())
        is_toxic = to_numpy(sample["label"]) == 1
        return train(
            LabelledSentences.of(texts, is_toxic), num_landmarks, penalty
        ).pooled_for(texts, is_toxic)

    def pooled_for(self, texts: Texts, is_toxic: np.ndarray) -> "ToxicityModel":
        """Return a copy with the smallest ``second_say`` that minimizes classification errors on the labelled texts."""
        top1, top2 = np.zeros((2, len(texts)))
        for batch in text_slices(texts.strings):
            _, top1[batch], top2[batch] = self._worst_words(Texts(texts.strings[batch]))
        errors = [
            np.count_nonzero(((1 - w) * top1 + w * top2 >= 0) != is_toxic)
            for w in _SECONDARY_WEIGHTS
        ]
        return replace(self, second_say=_SECONDARY_WEIGHTS[np.argmin(errors)])

    def margins(self, words: pa.Array) -> np.ndarray:
        return self.bias + (
            self.decision(words) if self.decision else np.zeros(len(words))
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``score`` (0 to 1, toxic at 0.5 or above) and ``worst_word``.

        A text without letters scores 0 and has a null ``worst_word``.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        schema = "score double, worst_word string"
        return map_documents(
            documents,
            lambda texts: broadcast_model.value.judge(texts),
            schema,
            _SLICE_BYTES,
        )

    def judge(self, texts: Texts) -> NamedColumns:
        words, top1, top2 = self._worst_words(texts)
        margins = (1 - self.second_say) * top1 + self.second_say * top2
        return {
            "score": np.nan_to_num(1 / (1 + np.exp(-_STEEPNESS * margins))),
            "worst_word": words,
        }

    def _worst_words(self, texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's most toxic word, its margin, and the highest margin of any non-overlapping word.

        The second margin defaults to the first if there is no such word. Both are NaN for a text without words.
        """
        spellings = Spellings.of(texts)
        # Round off floating-point noise, which varies with the other words in the batch.
        margins = self.margins(spellings.distinct).round(8)[spellings.tokens]
        sizes = spellings.count_in(texts.n_words)
        indices = _argmax_per_list(margins, sizes)
        top_tokens = np.zeros(len(texts), np.int64)
        top1 = np.full(len(texts), np.nan)
        top_tokens[sizes > 0], top1[sizes > 0] = (
            spellings.tokens[indices],
            margins[indices],
        )
        # Mask the top word and any word pair that overlaps it to avoid double counting.
        starts, ends = (
            np.repeat(bound[indices], sizes[sizes > 0])
            for bound in (spellings.words, spellings.last_words)
        )
        margins[(spellings.words <= ends) & (spellings.last_words >= starts)] = -np.inf
        top2 = reduce_lists(np.maximum, margins, sizes, np.nan)
        top2 = np.where(np.isfinite(top2), top2, top1)
        return (
            spellings.distinct.take(pa.array(top_tokens, mask=sizes == 0)),
            top1,
            top2,
        )


def train(
    sentences: LabelledSentences,
    num_landmarks: int = NUM_LANDMARKS,
    penalty: float = SVM_PENALTY,
) -> ToxicityModel:
    """Train a model by alternately selecting witnesses and hard negatives, and fitting the SVM to them."""
    model = ToxicityModel(None, -1.0)
    words = sentences.spellings
    rng = np.random.default_rng(0)
    toxic_mask = np.repeat(sentences.is_toxic, sentences.sizes)
    toxic_tokens = sentences.tokens[toxic_mask]
    toxic_sizes = sentences.sizes[sentences.is_toxic]
    if not len(toxic_sizes):
        return model
    clean_counts = np.bincount(sentences.tokens[~toxic_mask], minlength=len(words))
    clean_ids = np.flatnonzero(clean_counts)
    scores = sentences.suspicion
    hard_negatives = _select_top_k(clean_ids, clean_counts, _HARD_WORDS_PER_PASS)
    for _ in range(_TRAINING_PASSES):
        witness_counts = np.bincount(
            toxic_tokens[_argmax_per_list(scores[toxic_tokens], toxic_sizes)],
            minlength=len(words),
        )
        witnesses = _select_top_k(
            np.flatnonzero(witness_counts), witness_counts, _MAX_WITNESSES
        )
        landmark_ids = np.append(
            witnesses[: num_landmarks // 2],
            _select_top_k(hard_negatives, scores, num_landmarks),
        )
        basis = Nystroem(words.take(landmark_ids[:num_landmarks]))

        obfuscated = _insert_random_letters(
            words.take(np.repeat(witnesses, _NUM_OBFUSCATIONS)), rng
        )
        examples = pa.concat_arrays(
            [words.take(witnesses), obfuscated, words.take(hard_negatives)]
        )
        labels = np.where(
            np.arange(len(examples)) < len(examples) - len(hard_negatives), 1.0, -1.0
        )
        counts = np.concatenate(
            [
                witness_counts[witnesses],
                np.full(len(obfuscated), 0.01),
                clean_counts[hard_negatives],
            ]
        )
        weights, bias = fit_linear_svm(
            basis.embed(examples), labels, penalty * np.sqrt(counts)
        )
        model = ToxicityModel(basis.linear_function(weights), bias)

        scores = model.margins(words)
        hard_negatives = np.union1d(
            hard_negatives, _select_top_k(clean_ids, scores, _HARD_WORDS_PER_PASS)
        )
    return model


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss to +1/-1 labels by Newton's method. Return its weights and bias."""
    signed = np.column_stack([features, np.ones(len(features))]) * labels[:, None]

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + penalties @ np.maximum(1 - signed @ weights, 0) ** 2

    weights = np.zeros(signed.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = signed @ weights < 1
        scaled = signed[is_support] * np.sqrt(penalties[is_support, None])
        target = np.linalg.solve(
            scaled.T @ scaled + np.eye(len(weights)),
            penalties[is_support] @ signed[is_support],
        )
        if np.allclose(target, weights):
            break
        weights = min(
            (weights + (target - weights) / 2**halvings for halvings in range(8)),
            key=objective,
        )
    return weights[:-1], float(weights[-1])


def _collect_bounded_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample whole documents within the per-label limits and return their ``text`` and ``label``.

    Only the sampled documents are collected to the driver.
    """
    hashed = labels.withColumn("lot", F.xxhash64("doc_id"))
    sampled = union_by_name(
        hashed.filter(F.col("label") == label).orderBy("lot").limit(max_rows)
        for label in (0, 1)
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    texts = spool(
        texts.join(F.broadcast(sampled), "doc_id").withColumn(
            "bytes", F.octet_length("text")
        )
    )
    # This collect is bounded: it returns one row per sampled id.
    sizes = sorted(
        texts.groupBy("label", "lot").agg(F.sum(F.col("bytes") + 1)).collect()
    )
    remaining_bytes = [max_bytes, max_bytes]
    selected_hashes = []
    for label, id_hash, size in sizes:
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(id_hash)
    selected = documents.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_hashes, pa.int64())})
    )
    return (
        texts.join(F.broadcast(selected), "lot")
        .toArrow()
        .sort_by([("lot", "ascending"), ("text", "ascending")])
    )


def _argmax_per_list(scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the flat index of the first maximum in each non-empty list."""
    parent_indices = list_parent_indices(sizes)
    max_indices = np.flatnonzero(
        scores == reduce_lists(np.maximum, scores, sizes, -np.inf)[parent_indices]
    )
    return max_indices[is_run_start([parent_indices[max_indices]])]


def _select_top_k(candidates: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _insert_random_letters(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert a random letter into each word.

    Used as low-weight training examples, the results widen the margin towards obfuscated spellings.
    """
    originals = words.to_pylist()
    letters = rng.choice(list("".join(originals)), len(originals))
    positions = rng.integers(1, [max(len(word), 2) for word in originals])
    obfuscated = (
        word[:i] + letter + word[i:]
        for word, letter, i in zip(originals, letters, positions, strict=True)
    )
    return pa.array([word[:MAX_WORD_LENGTH] for word in obfuscated], words.type)
