"""Elias-Fano encoding of a monotone sequence, with vectorized search directly on the encoded data.

The low bits of the values are bit-packed. The high parts are unary-coded: a zero starts the bucket for each possible
high part, followed by a one for each value in that bucket. This takes 2 + log2(max_value / count) bits per value.
"""

import numpy as np

from accordant.llm.arrays import sizes_to_offsets

_ONE = np.uint64(1)
_HEADER_WORDS = 2
# Above this many select queries per word, listing all bit positions is faster than searching for each one.
_DENSE_RANKS_PER_WORD = 2
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Lookup table from each byte value to the positions of its set bits.
_SET_BIT_POSITIONS = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable")


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing sequence of non-negative integers as 64-bit words."""
    count = len(values)
    width = max((int(values[-1]) // count).bit_length() - 1, 0)
    low_words = np.zeros(_count_low_words(count, width), np.uint64)
    low_parts = (values & ((1 << width) - 1)).astype(np.uint64)
    word_indices, shift = _locate_bits(np.arange(count), width)
    np.add.at(low_words, word_indices, low_parts << shift)
    np.add.at(low_words, word_indices + 1, low_parts >> _ONE >> (63 - shift))

    one_positions = (values >> width) + np.arange(1, count + 1)
    high_bits = np.zeros(((one_positions[-1] + 1) // 64 + 1) * 64, bool)
    high_bits[one_positions] = True
    return np.concatenate(
        [
            np.uint64([count, width]),
            low_words,
            np.packbits(high_bits, bitorder="little").view("<u8"),
        ]
    )


class EliasFano:
    """A view over encoded words, which may be memory-mapped. Only a per-word rank index of the high bits is built."""

    def __init__(self, words: np.ndarray):
        self._count, self._width = map(int, words[:_HEADER_WORDS])
        self._lows, self._highs = np.split(
            words[_HEADER_WORDS:], [_count_low_words(self._count, self._width)]
        )
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(len(self._highs) + 1) - self._ones_before
        self._largest = self[np.array([self._count - 1])][0]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices - 1
        ) << self._width | self._low_parts(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``len(self)`` if none) and whether it matches exactly."""
        clamped = np.minimum(targets, self._largest)
        buckets = clamped >> self._width
        target_lows = clamped & ((1 << self._width) - 1)
        indices = self._select(buckets, ones=False) - buckets
        ends = self._select(buckets + 1, ones=False) - buckets - 1

        # Sort the largest buckets first so the binary searches that are still active always form a prefix.
        steps = np.frexp(ends - indices)[1].astype(np.int8)
        order = np.argsort(-steps, kind="stable")
        left = indices[order]
        right = ends[order] - 1
        search_keys = target_lows[order]
        for step in reversed(range(steps.max(initial=0))):
            n_active = np.count_nonzero(steps > step)
            probes = np.minimum(left[:n_active] + ((1 << step) - 1), right[:n_active])
            left[:n_active] += (self._low_parts(probes) < search_keys[:n_active]) * (
                probes + 1 - left[:n_active]
            )
        indices[order] = left
        is_equal = (indices < ends) & (self._low_parts(indices) == target_lows)
        return np.where(clamped == targets, indices, self._count), is_equal & (
            clamped == targets
        )

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        word_indices, shift = _locate_bits(indices, self._width)
        bits = self._lows.take(word_indices) >> shift | self._lows[1:].take(
            word_indices
        ) << _ONE << (63 - shift)
        return bits.view(np.int64) & ((1 << self._width) - 1)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in the high bits for each zero-based rank: select1 if ``ones``, otherwise select0."""
        rank_index = self._ones_before if ones else self._zeros_before
        first, last = (
            np.searchsorted(
                rank_index,
                [ranks.min(initial=rank_index[-1]), ranks.max(initial=0)],
                "right",
            )
            - 1
        )
        if _DENSE_RANKS_PER_WORD * (last - first) < len(ranks):
            bits = (
                self._highs[first : last + 1]
                if ones
                else ~self._highs[first : last + 1]
            )
            positions = np.flatnonzero(
                np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)
            )
            return 64 * first + positions[ranks - rank_index[first]]

        word_indices = np.searchsorted(rank_index, ranks, "right") - 1
        bits = self._highs[word_indices] if ones else ~self._highs[word_indices]
        remaining = (ranks - rank_index[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8):
            lower_popcount = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            in_upper_half = remaining >= lower_popcount
            shift = in_upper_half * np.uint8(width)
            remaining = remaining - in_upper_half * lower_popcount
            bit_offsets = bit_offsets + shift
            bits = bits >> shift
        return (
            64 * word_indices
            + bit_offsets
            + _SET_BIT_POSITIONS.take((bits.view(np.int64) & 255) << 3 | remaining)
        )


def _count_low_words(count: int, width: int) -> int:
    """Return the word count for the low bits, padded because every read loads two words, even at index ``count``."""
    return count * width // 64 + 2


def _locate_bits(indices: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    positions = indices * width
    return positions >> 6, (positions & 63).view(np.uint64)
