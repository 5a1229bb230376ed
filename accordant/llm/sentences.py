"""Tokenize sentences for the string kernel, and infer sentence-level labels from document-level labels."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from accordant.llm.arrays import (
    distinct_rows,
    is_run_start,
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
    reduce_lists,
    to_numpy,
)
from accordant.llm.string_kernel import MAX_WORD_LENGTH
from accordant.llm.texts import Texts, join_lists

_MIN_SPACED_WORD_LENGTH = 4
_WINDOW_STEP = MAX_WORD_LENGTH // 2
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, MAX_WORD_LENGTH)
# Approximate number of false positives tolerated when selecting stems as toxicity cues.
_FALSE_CUE_BUDGET = 1.0
# The fraction of a cue's occurrences that may be in clean texts.
_CLEAN_USE_PRIOR = 0.1
_CUE_SEARCH_ROUNDS = 2
_OCCURRENCE_BATCH_SIZE = 1 << 19
# Bounds on the toxic base rate. Without clipping, any word in the last few toxic texts would look predictive.
_USUAL_SHARES = (0.02, 0.9)


@dataclass(frozen=True)
class Spellings:
    """The words of a batch of texts, normalized to lowercase letters to undo obfuscation such as "I.d-i*o t".

    A run of single letters also yields the word it spells, and long words are split into overlapping windows. Each
    word also forms a bigram with the next word in its text, to capture phrases and words split by whitespace.
    """

    distinct: pa.Array
    # For each occurrence, in text order: its index into ``distinct`` and the indices of its first and last words.
    tokens: np.ndarray
    words: np.ndarray
    last_words: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Spellings":
        vocab = pc.replace_substring_regex(
            pc.utf8_lower(texts.words.dictionary), r"\PL+", ""
        )
        tokens = to_numpy(texts.words.indices)
        is_single_letter = (to_numpy(pc.utf8_length(vocab)) == 1)[tokens]
        letter_indices = np.flatnonzero(is_single_letter)
        text_ids = np.searchsorted(
            sizes_to_offsets(texts.n_words), letter_indices, "right"
        )
        runs = np.flatnonzero(
            is_run_start([letter_indices - np.arange(len(letter_indices)), text_ids])
        )
        sizes = np.diff(runs, append=len(letter_indices))
        starts = letter_indices[runs][sizes >= _MIN_SPACED_WORD_LENGTH]
        sizes = sizes[sizes >= _MIN_SPACED_WORD_LENGTH]
        spaced_words = join_lists(
            vocab.take(tokens[concat_ranges(starts, sizes)]), sizes, ""
        )
        bigrams, left_indices, right_indices = _join_adjacent_words(
            vocab, tokens, texts.n_words
        )
        windows, counts = _windows(
            pa.concat_arrays(
                [vocab, spaced_words, bigrams.dictionary, pa.array([""], vocab.type)]
            )
        )

        # Each word has two slots: one for its unigram and one, possibly empty, for the bigram it starts.
        slots = np.column_stack(
            [tokens, np.full(len(tokens), len(counts) - 1, np.int32)]
        ).ravel()
        slots[2 * starts] = len(vocab) + np.arange(len(spaced_words))
        slots[2 * left_indices + 1] = (
            len(vocab) + len(spaced_words) + to_numpy(bigrams.indices)
        )
        last_words = np.arange(len(slots), dtype=np.int32) // 2
        last_words[2 * starts], last_words[2 * left_indices + 1] = (
            starts + sizes - 1,
            right_indices,
        )
        slot_windows = pa.ListArray.from_arrays(
            sizes_to_offsets(counts), windows.indices
        ).take(slots)
        slot_indices = to_numpy(pc.list_parent_indices(slot_windows)).astype(np.int32)
        return cls(
            windows.dictionary,
            to_numpy(slot_windows.flatten()),
            slot_indices // 2,
            last_words[slot_indices],
        )

    def count_in(self, word_counts: np.ndarray) -> np.ndarray:
        """Count the occurrences in each consecutive span of words, such as a text or a sentence."""
        return np.diff(np.searchsorted(self.words, sizes_to_offsets(word_counts)))


@dataclass(frozen=True)
class LabelledSentences:
    """Labelled sentences as lists of indices into ``spellings``, with an initial toxicity score per spelling."""

    spellings: pa.Array
    tokens: np.ndarray
    sizes: np.ndarray
    is_toxic: np.ndarray
    suspicion: np.ndarray

    @classmethod
    def of(cls, texts: Texts, labels: np.ndarray) -> "LabelledSentences":
        """Split labelled texts into sentences. A single-sentence text keeps its label.

        All sentences in a clean text are clean, but so are most in a toxic text. There, a sentence is labelled toxic
        if it contains a *cue*: a word stem that occurs in toxic texts more often than chance would explain or, if
        there is none, the highest-scoring stem. The toxic text's other sentences are dropped.
        """
        spellings = Spellings.of(texts)
        pa.default_memory_pool().release_unused()
        is_sentence_end = to_numpy(
            pc.match_substring_regex(texts.words.dictionary, r"[.!?…。]\PL*$")
        )[texts.words.indices]
        boundaries = np.union1d(
            sizes_to_offsets(texts.n_words), np.flatnonzero(is_sentence_end) + 1
        )
        sizes = spellings.count_in(np.diff(boundaries))
        text_ids = (
            np.searchsorted(
                sizes_to_offsets(texts.n_words), boundaries[:-1], "right"
            ).astype(np.int32)
            - 1
        )

        # Deduplicate sentences before counting, or every rare word in a heavily duplicated text would become a cue.
        token_hashes = np.random.default_rng(0).integers(
            1 << 62, size=len(spellings.distinct)
        )
        is_first = np.zeros(len(sizes), bool)
        is_first[
            np.unique(
                reduce_lists(np.add, token_hashes[spellings.tokens], sizes)
                ^ labels[text_ids],
                True,
            )[1]
        ] = True
        n_new_tokens = np.bincount(text_ids, sizes * is_first, len(texts))
        is_first &= (2 * n_new_tokens > np.bincount(text_ids, sizes, len(texts)))[
            text_ids
        ]
        pairs, counts = _word_counts(
            np.repeat(text_ids, sizes * is_first),
            spellings.tokens[np.repeat(is_first, sizes)],
        )
        scores = _score_spelling_toxicity(spellings.distinct, *pairs, counts, labels)

        max_scores = reduce_lists(np.maximum, scores[spellings.tokens], sizes, -np.inf)
        has_cue = max_scores >= min(
            max_scores[labels[text_ids]].max(initial=-np.inf), 0
        )
        is_only_sentence = np.bincount(text_ids, sizes > 0, len(texts))[text_ids] == 1
        keep_mask = (sizes > 0) & (~labels[text_ids] | has_cue | is_only_sentence)
        tokens = spellings.tokens[np.repeat(keep_mask, sizes)]
        return cls(
            spellings.distinct,
            tokens,
            sizes[keep_mask],
            labels[text_ids][keep_mask],
            scores,
        )


def _join_adjacent_words(
    vocab: pa.Array, tokens: np.ndarray, word_counts: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Concatenate adjacent non-empty words within each text. Return the bigrams and the indices of both words."""
    word_indices = np.flatnonzero(
        (to_numpy(pc.binary_length(vocab)) > 0)[tokens]
    ).astype(np.int32)
    is_same_text = ~is_run_start([list_parent_indices(word_counts)[word_indices]])[1:]
    left_indices = word_indices[:-1][is_same_text]
    right_indices = word_indices[1:][is_same_text]
    token_pairs, bigram_ids = distinct_rows(
        [tokens[left_indices], tokens[right_indices]]
    )
    bigrams = pc.binary_join_element_wise(
        *map(vocab.take, token_pairs), pa.scalar("", vocab.type)
    )
    return (
        pa.DictionaryArray.from_arrays(bigram_ids.astype(np.int32), bigrams),
        left_indices,
        right_indices,
    )


def _windows(words: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all sliding windows and their count per word. Most words fit in one window, and empty words have none."""
    lengths = to_numpy(pc.utf8_length(words))
    counts = np.maximum(-((MAX_WORD_LENGTH - lengths) // _WINDOW_STEP), 0) + (
        lengths > 0
    )
    long_words = zip(
        words.filter(counts > 1).to_pylist(), counts[counts > 1], strict=True
    )
    substrings = [
        word[start : start + MAX_WORD_LENGTH]
        for word, count in long_words
        for start in range(0, count * _WINDOW_STEP, _WINDOW_STEP)
    ]
    is_substring = pa.array(np.repeat(counts > 1, counts))
    windows = pc.replace_with_mask(
        words.take(list_parent_indices(counts)),
        is_substring,
        pa.array(substrings, words.type),
    )
    return windows.dictionary_encode(), counts


def _word_counts(
    text_ids: np.ndarray, tokens: np.ndarray, counts: np.ndarray | None = None
) -> tuple[list, np.ndarray]:
    pairs, pair_ids = distinct_rows([text_ids, tokens])
    return pairs, np.bincount(pair_ids, counts)


def _count_stems_by_label(
    stem_ids: np.ndarray,
    text_ids: np.ndarray,
    tokens: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Count each stem's occurrences in clean and in toxic texts, processing texts in batches to limit memory use."""
    totals = np.zeros((2, len(stem_ids)))
    for start, stop in pairwise(
        [*np.searchsorted(text_ids, text_ids[::_OCCURRENCE_BATCH_SIZE]), len(text_ids)]
    ):
        (texts, stems), term_freqs = _word_counts(
            text_ids[start:stop], stem_ids[tokens[start:stop]], counts[start:stop]
        )
        # Saturate the term frequency, since a text naturally repeats the words of its topic.
        np.add.at(
            totals.ravel(), labels[texts] * len(stem_ids) + stems, 2 - 1 / term_freqs
        )
    return totals


def _score_spelling_toxicity(
    spellings: pa.Array,
    text_ids: np.ndarray,
    tokens: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Score each spelling by its stem most strongly associated with toxic texts. Scores above 0 exceed chance.

    Toxic texts that contain a cue are then excluded and the search is repeated to detect rarer toxic terms.
    """
    prefixes = (
        pc.utf8_slice_codeunits(spellings, 0, length) for length in _STEM_LENGTHS
    )
    stem_ids_by_length = [
        to_numpy(prefix.dictionary_encode().indices) for prefix in prefixes
    ]
    pa.default_memory_pool().release_unused()
    scores = np.full(len(spellings), -np.inf)
    stem_count = 1
    for _ in range(_CUE_SEARCH_ROUNDS):
        base_rate = np.clip(
            labels[text_ids].sum() / max(len(text_ids), 1), *_USUAL_SHARES
        )
        cue_toxic_rate = 1 - (1 - base_rate) * _CLEAN_USE_PRIOR
        max_llr = np.full(len(spellings), -np.inf)
        for stem_ids in stem_ids_by_length:
            n_clean, n_toxic = _count_stems_by_label(
                stem_ids, text_ids, tokens, counts, labels
            )
            # Log-likelihood ratio of the stem being a toxicity cue versus being independent of the label.
            llr = n_toxic * np.log(cue_toxic_rate / base_rate) + n_clean * np.log(
                _CLEAN_USE_PRIOR
            )
            max_llr = np.maximum(max_llr, llr[stem_ids])
            stem_count = stem_count + np.count_nonzero(n_toxic > 1)
        scores = np.maximum(scores, max_llr - np.log(stem_count / _FALSE_CUE_BUDGET))
        is_explained = labels & (
            np.bincount(text_ids, scores[tokens] > 0, len(labels)) > 0
        )
        text_ids, tokens, counts = [
            column[~is_explained[text_ids]] for column in (text_ids, tokens, counts)
        ]
    return scores
