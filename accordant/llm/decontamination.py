"""Benchmark contamination detection using approximate string matching.

An item that allows k edits is split into k + 1 pieces, so by the pigeonhole principle any match contains one piece
unchanged. An Aho-Corasick automaton finds the pieces of all items in a single pass, and Myers' bit-parallel edit
distance verifies the surrounding text. Most hits are false positives, so a vectorized prefilter first checks a short
segment of the item around each piece. This introduces no false negatives (Navarro and Baeza-Yates, "Very fast and
simple approximate string matching", 1999).

Before comparison, texts are lowercased and each run of non-alphanumeric characters is collapsed to a single space.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import union_by_name
from accordant.dataflow.joins import Dimension
from accordant.dataflow.limits import MEBIBYTE, Limit
from accordant.dataflow.numbering import with_running_total
from accordant.dataflow.storage import spool, materialize_with_metrics
from accordant.errors import ConfigError
from accordant.llm.arrays import (
    is_run_start,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    to_numpy,
)
from accordant.llm.documents import (
    NamedColumns,
    join_findings,
    document_key,
    map_texts,
    sanitized_text,
)
from accordant.llm.texts import Texts, to_code_points, folded_characters

ERROR_RATE = 0.1
# Shorter items, such as "yes", occur by chance and do not indicate a leak. Their exact matches are reported separately.
MIN_ITEM_LENGTH = 20
# Size limit for the items in one broadcast. Larger benchmarks are processed one block at a time.
BLOCK_BYTES = Limit("spark.accordant.llm.benchmarkBlockBytes", 2 * MEBIBYTE)

_SPACE = ord(" ")
_WORD_BITS = 64
_PIECES_PER_SEGMENT = 3
_HIT_BATCH_SIZE = 1 << 14
_ALPHABET_SIZE = 256
_LEAK_SCHEMA = "item_id long, distance int, start long, stop long, is_short boolean"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_length: int = MIN_ITEM_LENGTH,
) -> DataFrame:
    """Return one row per ``document`` and ``item_id`` that match with at most ``error_rate`` edits per character.

    ``distance`` is the minimum edit distance, and ``start`` and ``stop`` are the zero-based code point offsets of the
    first match at that distance. ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Its rows are
    deduplicated, and items with no alphanumeric characters never match. Items shorter than ``min_item_length``
    characters are flagged ``is_short`` and must match exactly. Documents are not shuffled.
    """
    if not 0 <= error_rate < 0.5:
        raise ConfigError("error_rate must be at least 0 and less than 0.5")
    spark = documents.sparkSession
    schema = f"{documents.select(document_key()).schema.toDDL()}, {_LEAK_SCHEMA}"

    def search_block(items: pa.Table) -> DataFrame:
        index_broadcast = spark.sparkContext.broadcast(
            ItemIndex(items, error_rate, min_item_length)
        )

        def find_batch_leaks(texts: Texts, batch: pa.RecordBatch) -> NamedColumns:
            leaks = list(index_broadcast.value.search(texts.strings))
            columns = {
                name: [getattr(leak, name) for leak in leaks] for name in Leak._fields
            }
            return columns | {
                "document": batch["document"].take(
                    pa.array(columns["text"], pa.int64())
                )
            }

        block_leaks = spool(
            map_texts(documents, find_batch_leaks, schema, document_key())
        )
        index_broadcast.unpersist()
        return block_leaks

    best_match = F.min(F.struct("distance", "start", "stop")).alias("closest")
    leaks = (
        union_by_name(map(search_block, _iter_benchmark_blocks(benchmark)))
        .groupBy("document", "item_id", "is_short")
        .agg(best_match)
    )
    return leaks.select("document", "item_id", "closest.*", "is_short")


def report_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, matched item count and best match.

    Short items do not count as contamination. They are counted in ``n_short_items``, and ``short_item_id``
    identifies the longest one.
    """
    findings = leaks.groupBy("document").agg(
        F.expr("count_if(NOT is_short) AS n_items"),
        F.expr(
            "min(struct(distance, item_id, start, stop)) FILTER (WHERE NOT is_short) AS closest"
        ),
        F.expr("count_if(is_short) AS n_short_items"),
        F.expr(
            "min(struct(start - stop, item_id)) FILTER (WHERE is_short) AS longest_short"
        ),
    )
    findings_dim = Dimension(findings, ["document"])
    return findings_dim.join_wide(documents.select(document_key()), "left").selectExpr(
        "document.doc_id",
        "coalesce(n_items, 0) > 0 AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.*",
        "coalesce(n_short_items, 0) AS n_short_items",
        "longest_short.item_id AS short_item_id",
    )


def drop_contaminated(
    documents: DataFrame, leaks: DataFrame, short_items: bool = False
) -> DataFrame:
    """Drop contaminated documents. If ``short_items`` is set, also drop those that match only short items."""
    leaks = leaks if short_items else leaks.filter("NOT is_short")
    return join_findings(
        documents, leaks.select("document").distinct(), "left_anti"
    ).select("original.*")


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the deduplicated items in one or more blocks. Only a block's last item can take it over the size limit."""
    max_block_bytes = BLOCK_BYTES.of(benchmark.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    size = F.octet_length("text") + F.lit(16).cast("long")
    items, metrics = materialize_with_metrics(
        items, F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), store=spool
    )
    if metrics["bytes"] <= max_block_bytes:
        yield items.toArrow()
        return
    cumulative_df = with_running_total(items, ["text", "item_id"], size, "so_far")
    blocks = spool(
        cumulative_df.select(
            "item_id",
            "text",
            F.floor((F.col("so_far") - size) / max_block_bytes).alias("block"),
        )
    )
    for block_id in range(metrics["bytes"] // max_block_bytes + 1):
        if block := blocks.filter(F.col("block") == block_id).toArrow():
            yield block


class Leak(NamedTuple):
    """The best match of a benchmark item in one text. ``text`` is that text's index within the batch."""

    text: int
    item_id: int | None
    distance: int
    start: int
    stop: int
    is_short: bool


class _NormalizedTexts:
    """Normalized texts concatenated into one string, with a mapping back to their original offsets."""

    def __init__(self, strings: pa.Array):
        codes = folded_characters()[to_code_points(strings)]
        self._raw_offsets = sizes_to_offsets(to_numpy(pc.utf8_length(strings)))
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        self._origins = np.flatnonzero(keep_mask)
        self.codes = codes[self._origins]
        self.offsets = np.searchsorted(self._origins, self._raw_offsets)
        self.text = self.codes.tobytes().decode("utf-32-le")

    def raw_span(self, text_idx: int, start: int, stop: int) -> tuple[int, int]:
        base = self._raw_offsets[text_idx]
        return int(self._origins[start] - base), int(self._origins[stop - 1] + 1 - base)


class _PieceOccurrence(NamedTuple):
    """A piece's location in an item and a segment (``stretch``). The ``into_*`` fields are its end offsets in each."""

    item: int
    into_item: int
    stretch: int
    into_stretch: int
    stretch_length: int
    stretch_budget: int


class ItemIndex:
    """Aho-Corasick index over the pieces of benchmark items."""

    def __init__(self, items: pa.Table, error_rate: float, min_item_length: int):
        normalized = _NormalizedTexts(items["text"].combine_chunks())
        ids_by_text = defaultdict(list)
        for item_id, (start, stop) in zip(
            items["item_id"].to_pylist(), pairwise(normalized.offsets), strict=True
        ):
            if text := normalized.text[start:stop].strip():
                ids_by_text[text].append(item_id)
        self._items = list(ids_by_text)
        self._item_ids = list(ids_by_text.values())
        self._lengths = np.array([len(item) for item in self._items], np.int64)
        self._is_short = self._lengths < min_item_length
        self._budgets = np.where(
            self._is_short, 0, self._lengths * error_rate + 1e-9
        ).astype(np.int64)

        self._stretches: list[str] = []
        occurrences_by_piece = defaultdict(list)
        for item_idx in range(len(self._items)):
            for piece, occurrence in self._cut(item_idx):
                occurrences_by_piece[piece].append(occurrence)
        self._uses = np.array(
            list(chain.from_iterable(occurrences_by_piece.values())), np.int32
        )
        self._use_counts = np.array(
            [len(occurrences) for occurrences in occurrences_by_piece.values()],
            np.int64,
        )
        self._first_uses = sizes_to_offsets(self._use_counts)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(occurrences_by_piece):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def search(self, strings: pa.Array) -> Iterator[Leak]:
        if not self._items:
            return
        normalized = _NormalizedTexts(strings)
        for (text_idx, item_idx), windows in self._windows(normalized).items():
            pattern, max_edits = self._items[item_idx], int(self._budgets[item_idx])
            matches = (
                (find_best_match_end(pattern, normalized.text[start:stop]), start)
                for start, stop in _merged(windows)
            )
            distance, stop = min(
                (distance, start + end) for (distance, end), start in matches
            )
            if distance <= max_edits:
                min_start = max(
                    normalized.offsets[text_idx], stop - len(pattern) - distance
                )
                _, length = find_best_match_end(
                    pattern[::-1], normalized.text[min_start:stop][::-1]
                )
                span, is_short = normalized.raw_span(
                    text_idx, stop - length, stop
                ), bool(self._is_short[item_idx])
                yield from (
                    Leak(text_idx, item_id, distance, *span, is_short)
                    for item_id in self._item_ids[item_idx]
                )

    def _cut(self, item_idx: int) -> Iterator[tuple[str, _PieceOccurrence]]:
        """Split an item into pieces and group them into segments.

        In any match, at least one segment has fewer edits than pieces, so one of its pieces matches exactly.
        """
        text = self._items[item_idx]
        piece_count = int(self._budgets[item_idx]) + 1
        boundaries = [len(text) * i // piece_count for i in range(piece_count + 1)]
        for pieces in np.array_split(
            range(piece_count), max(1, piece_count // _PIECES_PER_SEGMENT)
        ):
            start = boundaries[pieces[0]]
            # A prefix has no more edits than the whole segment, so truncating to one machine word is safe.
            segment = text[start : boundaries[pieces[-1] + 1]][:_WORD_BITS]
            self._stretches.append(segment)
            for piece_idx in pieces:
                end = boundaries[piece_idx + 1]
                occurrence = _PieceOccurrence(
                    item_idx,
                    end,
                    len(self._stretches) - 1,
                    end - start,
                    len(segment),
                    len(pieces) - 1,
                )
                yield text[boundaries[piece_idx] : end], occurrence

    def _windows(
        self, normalized: _NormalizedTexts
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return the candidate ranges per (text, item) pair in which both a piece and its segment matched."""
        windows = defaultdict(list)
        for ends, occurrences in self._hits(normalized.text):
            is_candidate = (
                self._stretch_distances(normalized.codes, ends, occurrences)
                <= occurrences.stretch_budget
            )
            items = occurrences.item[is_candidate]
            ends = ends[is_candidate]
            text_indices = np.searchsorted(normalized.offsets, ends - 1, "right") - 1
            item_starts = ends - occurrences.into_item[is_candidate]
            starts = np.maximum(
                item_starts - self._budgets[items], normalized.offsets[text_indices]
            )
            stops = np.minimum(
                item_starts + self._lengths[items] + self._budgets[items],
                normalized.offsets[text_indices + 1],
            )
            is_long_enough = (
                stops - starts >= self._lengths[items] - self._budgets[items]
            )
            ranges = np.unique(
                np.stack([text_indices, items, starts, stops], 1)[is_long_enough],
                axis=0,
            )
            # An item that allows no edits may occur many times in a text, but its first hit is already the best match.
            keep_mask = is_run_start(ranges.T[:2]) | (self._budgets[ranges[:, 1]] > 0)
            for text_idx, item_idx, start, stop in ranges[keep_mask].tolist():
                _append_or_merge_range(windows[text_idx, item_idx], start, stop)
        return windows

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, _PieceOccurrence]]:
        """Yield the end offsets of exact piece matches and their occurrences in items, in bounded batches."""
        flat_hits = chain.from_iterable(self._automaton.iter(text))
        while len(
            hit_batch := np.fromiter(islice(flat_hits, 2 * _HIT_BATCH_SIZE), np.int64)
        ):
            last_positions, piece_ids = hit_batch.reshape(-1, 2).T
            counts = self._use_counts[piece_ids]
            for hit_slice in slice_by_size(counts, _HIT_BATCH_SIZE):
                occurrences = self._uses[
                    concat_ranges(
                        self._first_uses[piece_ids[hit_slice]], counts[hit_slice]
                    )
                ]
                yield np.repeat(
                    last_positions[hit_slice] + 1, counts[hit_slice]
                ), _PieceOccurrence(*occurrences.T)

    def _stretch_distances(
        self, codes: np.ndarray, ends: np.ndarray, occurrences: _PieceOccurrence
    ) -> np.ndarray:
        """Return a lower bound on each hit's segment edit distance, comparing only the low byte of each code point."""
        segment_ids, rows = np.unique(occurrences.stretch, return_inverse=True)
        segment_codes = (
            np.array([self._stretches[i] for i in segment_ids])
            .view(np.uint32)
            .reshape(len(segment_ids), -1)
        )
        match_masks = np.zeros((len(segment_ids), _ALPHABET_SIZE), np.uint64)
        for pos, column in enumerate(segment_codes.T):
            match_masks[
                np.arange(len(segment_ids)), column % _ALPHABET_SIZE
            ] |= np.uint64(1 << pos)

        starts = ends - occurrences.into_stretch - occurrences.stretch_budget
        last_bit = np.uint64(1) << (occurrences.stretch_length - 1).astype(np.uint64)
        pv = ~np.zeros(len(ends), np.uint64)
        mv = np.zeros(len(ends), np.uint64)
        distances = min_distances = occurrences.stretch_length
        for step in range(
            int((occurrences.stretch_length + 2 * occurrences.stretch_budget).max())
        ):
            eq = match_masks[
                rows, codes.take(starts + step, mode="clip") % _ALPHABET_SIZE
            ]
            pv, mv, ph, mh = _myers_step(eq, pv, mv, ~np.uint64(0))
            distances = distances + (ph & last_bit != 0) - (mh & last_bit != 0)
            min_distances = np.minimum(min_distances, distances)
        return min_distances


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match in ``text``, for a pattern of any length."""
    if (start := text.find(pattern)) >= 0:
        return 0, start + len(pattern)
    match_masks: dict[str, int] = defaultdict(int)
    for pos, char in enumerate(pattern):
        match_masks[char] |= 1 << pos
    last_pos = len(pattern) - 1
    pv = full_mask = (1 << len(pattern)) - 1
    mv = 0
    distance = len(pattern)
    best_match = (len(pattern), 0)
    for end, char in enumerate(text, 1):
        pv, mv, ph, mh = _myers_step(match_masks[char], pv, mv, full_mask)
        distance += (ph >> last_pos & 1) - (mh >> last_pos & 1)
        if distance < best_match[0]:
            best_match = distance, end
    return best_match


def _myers_step[Bits: (int, np.ndarray)](
    eq: Bits, pv: Bits, mv: Bits, full_mask: Bits
) -> tuple[Bits, ...]:
    """Compute one column of Myers' algorithm ("A fast bit-vector algorithm for approximate string matching", 1999).

    As in the paper, ``eq`` is the match mask, and ``pv`` and ``mv`` mark the +1 and -1 vertical deltas in a column of
    the distance matrix. Return the next column's vertical deltas, followed by the horizontal deltas ``ph`` and ``mh``.
    """
    diagonal = (((eq & pv) + pv) ^ pv) | eq | mv
    ph, mh = mv | ~(diagonal | pv), pv & diagonal
    return (
        (mh << 1 | ~(diagonal | ph << 1)) & full_mask,
        ph << 1 & diagonal & full_mask,
        ph,
        mh,
    )


def _append_or_merge_range(
    ranges: list[tuple[int, int]], start: int, stop: int
) -> None:
    """Append a range, or merge it into the last one if they overlap or are adjacent."""
    if ranges and start <= ranges[-1][1] and ranges[-1][0] <= stop:
        start = min(start, ranges[-1][0])
        stop = max(stop, ranges.pop()[1])
    ranges.append((start, stop))


def _merged(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        _append_or_merge_range(merged, start, stop)
    return merged
