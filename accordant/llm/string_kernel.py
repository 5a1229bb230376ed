"""Gap-weighted subsequence kernel between words, and its Nystroem approximation.

A word's features are its fixed-length subsequences, including start and end markers. Each skipped character decays
the weight of an occurrence (Lodhi et al., "Text classification using string kernels", 2002), so "stuupid" and
"stupxid" stay close to "stupid". The kernel is the cosine similarity of two words' feature vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from accordant.llm.arrays import sizes_to_offsets, to_numpy
from accordant.llm.texts import to_code_points

SUBSEQUENCE_LENGTH = 3
DECAY = 0.5
# Callers split longer words into overlapping windows, which keeps the cost linear in text length.
MAX_WORD_LENGTH = 24

_OPENING, _CLOSING = 1, 2
# If the landmarks have more distinct characters than this, some share a symbol id.
_MAX_ALPHABET_SIZE = 127
_SUBSEQUENCE_BATCH_SIZE = 1 << 17
_MIN_EIGENVALUE = 1e-3


@dataclass(frozen=True)
class Alphabet:
    """Maps characters to small integer ids. Unknown characters map to 0, and their subsequences have zero weight."""

    symbols: np.ndarray
    size: int

    @classmethod
    def of(cls, words: pa.Array) -> "Alphabet":
        code_points = np.union1d(to_code_points(words), [_OPENING, _CLOSING])
        symbols = np.zeros(code_points[-1] + 2, np.int32)
        symbols[code_points] = np.arange(len(code_points)) % _MAX_ALPHABET_SIZE + 1
        return cls(symbols, int(symbols.max()) + 1)

    def features(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word indices, feature ids (one column per word), decays and norms for batches of equal-length words."""
        code_points = to_code_points(words)
        lengths = to_numpy(pc.utf8_length(words))
        offsets = sizes_to_offsets(lengths)
        for length in np.unique(lengths[lengths + 2 >= SUBSEQUENCE_LENGTH]).tolist():
            positions, decays, gap_decays = _enumerate_subsequences(length + 2)
            same_length = np.flatnonzero(lengths == length)
            for indices in np.array_split(
                same_length,
                len(same_length) * len(decays) // _SUBSEQUENCE_BATCH_SIZE + 1,
            ):
                chars = code_points[offsets[indices] + np.arange(length)[:, None]]
                chars = np.pad(
                    chars, [(1, 1), (0, 0)], constant_values=(_OPENING, _CLOSING)
                )
                symbols = self.symbols.take(chars, mode="clip")
                feature_ids = sum(
                    (symbols * self.size**power)[rows]
                    for power, rows in enumerate(positions)
                )
                yield indices, feature_ids, decays, _compute_kernel_norms(
                    chars, gap_decays
                )


@dataclass(frozen=True)
class KernelSum:
    """A weighted sum of landmark kernels, precomputed as one weight per subsequence.

    Evaluation is exact, and its cost is independent of the number of landmarks.
    """

    alphabet: Alphabet
    weights: np.ndarray

    def __call__(self, words: pa.Array) -> np.ndarray:
        sums = np.zeros(len(words))
        for indices, feature_ids, decays, norms in self.alphabet.features(words):
            sums[indices] = decays @ self.weights.take(feature_ids) / norms
        return sums


class Nystroem:
    """Embeds words in the span of a set of landmark words, so that dot products approximate the kernel.

    See Williams and Seeger, "Using the Nyström method to speed up kernel machines", 2001.
    """

    def __init__(self, landmarks: pa.Array):
        self._alphabet = Alphabet.of(landmarks)
        features = list(self._alphabet.features(landmarks))
        used_ids = np.unique(
            np.concatenate([feature_ids.ravel() for _, feature_ids, _, _ in features])
        )
        # Row 0 is all zeros, reserved for subsequences that occur in no landmark.
        self._rows = np.zeros(self._alphabet.size**SUBSEQUENCE_LENGTH, np.int32)
        self._rows[used_ids] = np.arange(1, len(used_ids) + 1)
        self._features = np.zeros((len(used_ids) + 1, len(landmarks)), np.float32)
        for indices, feature_ids, decays, norms in features:
            np.add.at(
                self._features,
                (self._rows[feature_ids], indices),
                np.outer(decays, 1 / norms),
            )
        eigvals, eigvecs = np.linalg.eigh(self.kernel(landmarks))
        self._whitening = eigvecs[:, eigvals > _MIN_EIGENVALUE] / np.sqrt(
            eigvals[eigvals > _MIN_EIGENVALUE]
        )

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the words and the landmarks."""
        similarities = np.zeros((len(words), self._features.shape[1]))
        for indices, feature_ids, decays, norms in self._alphabet.features(words):
            for index, rows, norm in zip(
                indices, self._rows[feature_ids].T, norms, strict=True
            ):
                similarities[index] = (
                    decays.astype(np.float32) @ self._features[rows] / norm
                )
        return similarities

    def embed(self, words: pa.Array) -> np.ndarray:
        return self.kernel(words) @ self._whitening

    def linear_function(self, weights: np.ndarray) -> KernelSum:
        """Return a callable that computes ``embed(words) @ weights``."""
        return KernelSum(
            self._alphabet,
            np.einsum("ij,j->i", self._features, self._whitening @ weights)[self._rows],
        )


@cache
def _enumerate_subsequences(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions and decay of each subsequence, and the matrix of gap decays between positions."""
    positions = np.array(list(combinations(range(length), SUBSEQUENCE_LENGTH))).T
    gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    gap_decays = np.where(gaps >= 0, DECAY ** np.abs(gaps), 0)
    return (
        positions,
        DECAY ** (positions[-1] - positions[0] + 1 - SUBSEQUENCE_LENGTH),
        gap_decays,
    )


def _compute_kernel_norms(chars: np.ndarray, gap_decays: np.ndarray) -> np.ndarray:
    """Compute ``sqrt(k(x, x))`` for each column by dynamic programming over pairs of matching characters."""
    prefix_weights = matches = (chars[:, None] == chars).astype(float)
    for _ in range(SUBSEQUENCE_LENGTH - 1):
        prefix_weights = matches * np.tensordot(
            gap_decays, gap_decays @ prefix_weights, 1
        )
    return np.sqrt(prefix_weights.sum(axis=(0, 1)))
