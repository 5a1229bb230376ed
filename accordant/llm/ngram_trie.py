"""An n-gram trie stored in a single compact file (Pibiri and Venturini, "Efficient data structures for massive n-gram
datasets", 2017).

Each level has two Elias-Fano sequences. The *pointers* give the offset of each parent node's first child. The *words*
of those children are sorted and offset by the value preceding the first child, which makes the whole level
monotonic. A child is found by a successor query on its context's base value plus its word id. The last level stores a
quantised probability per node, and the level above it, whose nodes are contexts, a quantised back-off weight.
"""

import mmap
import shutil
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from accordant.llm import elias_fano
from accordant.llm.arrays import Columns, is_run_start, sizes_to_offsets, concat_tables
from accordant.llm.elias_fano import EliasFano

_NOT_FOUND = -1
# Small enough for a batch of searches to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 14
_LOG10_RANGE = 14
# Lookup table from quantised byte to probability. Resolution is highest near 1, where most of the mass is.
QUANTISATION_LEVELS = 10.0 ** (-_LOG10_RANGE * np.linspace(0, 1, 256) ** 2)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(
        255 * np.sqrt(np.clip(-np.log10(probabilities) / _LOG10_RANGE, 0, 1))
    ).astype(np.uint8)


def write_trie(
    path: str, ngrams: Columns, probabilities: np.ndarray, backoffs: np.ndarray
) -> int:
    """Write sorted, distinct n-grams, their probabilities and per-context back-off weights. Return the byte count."""
    sections, parent_rows = [], np.zeros(1, np.int64)
    for depth, column in enumerate(ngrams, 1):
        is_node = is_run_start(ngrams[:depth])
        words = column[is_node]
        pointers = sizes_to_offsets(is_node)[np.append(parent_rows, len(column))]
        deltas = np.diff(words, prepend=0)
        deltas[pointers[:-1]] = words[pointers[:-1]] + np.int64(1)
        sections += [
            elias_fano.encode(pointers),
            elias_fano.encode(sizes_to_offsets(deltas)),
        ]
        parent_rows = np.flatnonzero(is_node)
    sections += [quantise(backoffs), quantise(probabilities)]
    header = np.array([len(sections), *[section.nbytes for section in sections]], "<i8")
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_output_stream(fs_path) as file:
        for section in [header, *sections]:
            file.write(section)
        return file.tell()


class Trie:
    """A memory-mapped trie file, queried directly in its encoded form."""

    def __init__(self, path: str):
        data = np.frombuffer(_memory_map(path), np.uint8)
        header_bytes = 8 * (1 + int(data[:8].view("<i8")[0]))
        section_offsets = sizes_to_offsets(data[8:header_bytes].view("<i8"))[1:-1]
        *encoded_sections, self._backoffs, self._probabilities = np.split(
            data[header_bytes:], section_offsets
        )
        sequences = [EliasFano(section.view("<u8")) for section in encoded_sections]
        self._levels = list(zip(sequences[::2], sequences[1::2], strict=True))

    def look_up(self, ngrams: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's probability (0 if missing) and its context's back-off weight (1 if missing).

        Adjacent rows share the search for their common prefix, so lookups are fastest on sorted input.
        """
        starts = range(0, len(ngrams[0]), _SEARCH_BATCH_SIZE)
        results = [
            self._find(
                [column[start : start + _SEARCH_BATCH_SIZE] for column in ngrams]
            )
            for start in starts
        ]
        contexts, nodes = concat_tables(results)
        probabilities = np.where(
            nodes == _NOT_FOUND, 0, QUANTISATION_LEVELS.take(self._probabilities[nodes])
        )
        return probabilities, np.where(
            contexts == _NOT_FOUND,
            1,
            QUANTISATION_LEVELS.take(self._backoffs[contexts]),
        )

    def _find(self, ngrams: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's nodes in the last two levels. ``nodes`` tracks one node per distinct prefix."""
        prefix_ids = np.zeros(len(ngrams[0]), np.int64)
        nodes = np.zeros(1, np.int64)
        for (pointers, words), column in zip(self._levels, ngrams, strict=True):
            contexts = nodes[prefix_ids]
            is_found = nodes != _NOT_FOUND
            found_nodes = nodes[is_found]
            bases = words[pointers[found_nodes]]
            child_ends = pointers[found_nodes + 1]

            is_new_prefix = is_run_start([prefix_ids, column])
            rows = np.flatnonzero(is_new_prefix & (contexts != _NOT_FOUND))
            parents = (np.cumsum(is_found) - 1)[prefix_ids[rows]]
            positions, is_equal = words.successor(bases[parents] + column[rows] + 1)
            prefix_ids = np.cumsum(is_new_prefix) - 1
            nodes = np.full(prefix_ids[-1] + 1, _NOT_FOUND)
            nodes[prefix_ids[rows]] = (
                positions * (is_equal & (positions <= child_ends[parents])) - 1
            )
        return contexts, nodes[prefix_ids]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _memory_map(path: str) -> pa.Buffer | mmap.mmap:
    """Memory-map a local or mounted file directly, or copy a remote file into an anonymous mapping."""
    filesystem, fs_path = _resolve_filesystem(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        with pa.memory_map(fs_path) as file:
            return file.read_buffer()
    with filesystem.open_input_file(fs_path) as file:
        mapping = mmap.mmap(-1, file.size())
        shutil.copyfileobj(file, mapping)
        return mapping
