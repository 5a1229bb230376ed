"""A batch of texts inside a task, with its words and measures. Each is computed when first asked for."""

import sys
import unicodedata
from collections.abc import Callable
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from accordant.llm.arrays import (
    count_in_lists,
    is_run_start,
    sizes_to_offsets,
    list_parent_indices,
    row_keys,
    to_numpy,
)

_SPACE_BYTES = b" \t\n\v\f\r"
_SYMBOL_BYTES = b"#*$%&|<>"
# In UTF-8 every code point has exactly one byte that is not one of these.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextMetric(cached_property):
    """A number per text. Unlike other cached values, it is carried over to a selection of the texts."""


class Texts:
    """Texts without nulls. A *word* is a run of anything but ASCII white space, and a *line* ends at a line feed."""

    def __init__(self, strings: pa.Array):
        # Some Arrow functions misread a slice that has been cast, so a slice gets buffers of its own.
        self.strings = (
            pa.concat_arrays([strings]) if strings.offset else strings
        ).cast(pa.large_string())

    def __len__(self) -> int:
        return len(self.strings)

    def select(self, chosen: np.ndarray) -> "Texts":
        """The texts for which ``chosen`` is true, with the measures that are already known."""
        if chosen.all():
            return self
        selection = Texts(self.strings.filter(chosen))
        known = [
            name
            for name in vars(self)
            if isinstance(getattr(Texts, name, None), TextMetric)
        ]
        vars(selection).update({name: getattr(self, name)[chosen] for name in known})
        if "words" in vars(self):
            selection.words = self.words.filter(np.repeat(chosen, self.n_words))
        return selection

    def lower_ascii(self) -> "Texts":
        return Texts(pc.ascii_lower(self.strings))

    def split_words(self) -> pa.Array:
        """The words of all texts, one text after the other."""
        pieces = pc.ascii_split_whitespace(self.strings).flatten()
        return pieces.filter(pc.greater(pc.binary_length(pieces), 0))

    @cached_property
    def words(self) -> pa.DictionaryArray:
        """The same words as places in a dictionary, so that work is done once per distinct word."""
        return self.split_words().dictionary_encode()

    @cached_property
    def _utf8(self) -> bytes:
        return to_utf8_bytes(self.strings)

    @TextMetric
    def n_bytes(self) -> np.ndarray:
        return to_numpy(pc.binary_length(self.strings))

    @TextMetric
    def n_words(self) -> np.ndarray:
        is_space = self._is_one_of(_SPACE_BYTES)
        after_space = np.roll(is_space, 1)
        after_space[sizes_to_offsets(self.n_bytes)[:-1][self.n_bytes > 0]] = True
        return count_in_lists(after_space & ~is_space, self.n_bytes)

    @TextMetric
    def word_chars(self) -> np.ndarray:
        """The code points in words."""
        return self.n_bytes - self.count_bytes(_SPACE_BYTES + _CONTINUATION_BYTES)

    @TextMetric
    def n_symbols(self) -> np.ndarray:
        return self.count_bytes(_SYMBOL_BYTES)

    @TextMetric
    def n_digits(self) -> np.ndarray:
        return self.count_bytes(b"0123456789")

    @TextMetric
    def n_shouted_words(self) -> np.ndarray:
        """The words of several characters whose letters are all capitals."""
        return self.count_words(
            lambda words: pc.and_(
                pc.utf8_is_upper(words), pc.greater(pc.utf8_length(words), 1)
            )
        )

    @TextMetric
    def n_lettered_words(self) -> np.ndarray:
        return self.count_words(lambda words: pc.match_substring_regex(words, r"\pL"))

    @TextMetric
    def n_distinct_words(self) -> np.ndarray:
        return self._count_distinct(list_parent_indices(self.n_words), self.words)

    @TextMetric
    def n_repeat_words(self) -> np.ndarray:
        """The words in any three-word window that the text has more than once."""
        owners = list_parent_indices(self.n_words)
        words = to_numpy(self.words.indices)
        starts = np.flatnonzero(owners[:-2] == owners[2:])
        keys = row_keys(
            [owners[starts], words[starts], words[starts + 1], words[starts + 2]]
        )
        order = np.argsort(keys)
        is_first = is_run_start([keys[order]])
        repeated = starts[order[~(is_first & np.roll(is_first, -1))]]
        covered = np.zeros(len(words), bool)
        covered[repeated[:, None] + np.arange(3)] = True
        return count_in_lists(covered, self.n_words)

    @TextMetric
    def n_lines(self) -> np.ndarray:
        """The lines with a word."""
        return np.bincount(self._lines[0], minlength=len(self))

    @TextMetric
    def n_dup_lines(self) -> np.ndarray:
        """The lines with a word that equal an earlier line."""
        owners, lines = self._lines
        return self.n_lines - self._count_distinct(owners, lines.dictionary_encode())

    def count_bytes(self, wanted: bytes) -> np.ndarray:
        return count_in_lists(self._is_one_of(wanted), self.n_bytes)

    def count_words(self, test: Callable[[pa.Array], pa.BooleanArray]) -> np.ndarray:
        return count_in_lists(
            to_numpy(test(self.words.dictionary))[to_numpy(self.words.indices)],
            self.n_words,
        )

    @cached_property
    def _lines(self) -> tuple[np.ndarray, pa.Array]:
        split = pc.split_pattern(self.strings, "\n")
        lines = split.flatten()
        has_word = pc.and_not(
            pc.greater(pc.binary_length(lines), 0), pc.ascii_is_space(lines)
        )
        return to_numpy(pc.list_parent_indices(split).filter(has_word)), lines.filter(
            has_word
        )

    def _is_one_of(self, wanted: bytes) -> np.ndarray:
        return np.frombuffer(
            self._utf8.translate(bytes(byte in wanted for byte in range(256))), bool
        )

    def _count_distinct(
        self, owners: np.ndarray, items: pa.DictionaryArray
    ) -> np.ndarray:
        width = max(len(items.dictionary), 1)
        keys = np.sort(owners * width + to_numpy(items.indices))
        return np.bincount(keys[is_run_start([keys])] // width, minlength=len(self))


def join_lists(items: pa.Array, sizes: np.ndarray, separator: str) -> pa.Array:
    """One string for each of some consecutive lists of strings."""
    lists = pa.LargeListArray.from_arrays(
        sizes_to_offsets(sizes), items.cast(pa.large_string())
    )
    return pc.binary_join(lists, pa.scalar(separator, pa.large_string()))


def to_utf8_bytes(strings: pa.Array, separator: str = "") -> bytes:
    """The bytes of all the strings."""
    return (
        join_lists(strings, np.array([len(strings)]), separator)
        .cast(pa.large_binary())[0]
        .as_py()
    )


def to_code_points(strings: pa.Array) -> np.ndarray:
    """The code points of all the strings."""
    return np.frombuffer(to_utf8_bytes(strings).decode().encode("utf-32-le"), np.uint32)


@cache
def folded_characters() -> np.ndarray:
    """For every code point its lower case if it is a letter, mark or digit, and a blank otherwise."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = "".join(
        each.lower()[0] if unicodedata.category(each)[0] in "LMN" else " "
        for each in characters
    )
    return np.frombuffer(folded.replace("ς", "σ").encode("utf-32-le"), np.uint32)
