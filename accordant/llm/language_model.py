"""A corpus-level n-gram language model, stored as Elias-Fano tries and used to score documents.

The model uses interpolated absolute discounting, backing off to the vocabulary's unigrams. Nothing is pruned.

An n-gram's key is its context (nearest word first, padded to full length) followed by its word. Keys are
range-partitioned into *shards* with similar occurrence counts, each with its own trie. The n-grams needed to score
a token are therefore mostly in one shard, while a frequent word or phrase spans shards in proportion to its count.

The model itself is never shuffled. For both counting and scoring, each block of documents sorts its n-grams and
sends them to the matching shards as packed binary *payloads*.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.limits import Limit, get_shuffle_partitions
from accordant.dataflow.numbering import with_running_total
from accordant.dataflow.storage import (
    new_temp_path,
    new_id,
    releasing_shuffles,
    spool,
    write_table,
)
from accordant.errors import ConfigError
from accordant.llm.arrays import (
    Columns,
    distinct_rows,
    is_run_start,
    downcast_ints,
    sizes_to_offsets,
    list_parent_indices,
    slice_by_size,
    searchsorted_rows,
    sort_rows,
    to_numpy,
)
from accordant.llm.documents import NamedColumns, map_batches, map_groups
from accordant.llm.ngram_trie import QUANTISATION_LEVELS, Trie, quantise, write_trie
from accordant.llm.parcels import PAYLOAD_SCHEMA, pack_payloads, unpack_payloads
from accordant.llm.vocabulary import (
    BEGINNING,
    NOTHING,
    UNKNOWN,
    Unigrams,
    Vocabulary,
    unpack_tokens,
)
from accordant.sources import files

ORDER = 3
DISCOUNT = 0.8
# Target number of n-gram occurrences per shard. A task needs about 150 bytes per occurrence.
NGRAMS_PER_SHARD = Limit("spark.accordant.llm.shardNgrams", 750_000)

_SAMPLES_PER_SHARD = 100
_MIN_SHARD_SIZE = 100_000
_SCORE_BATCH_SIZE = 400_000
# Costs (negative log10 probabilities) are summed as integer multiples of this unit, so sums are order-independent.
_COST_UNIT = 2.0**-16
_TOKEN_COLUMNS = ("block", "for_training", "n_tokens", "ids", "tokens")
_MAX_SENTINEL = np.iinfo(np.int64).max


def score_corpus(
    documents: DataFrame, for_training: Column, order: int = ORDER
) -> DataFrame:
    """Train on the documents matching ``for_training``, then score all documents; see :meth:`NgramModel.score`."""
    vocabulary = Vocabulary.count(documents.filter(for_training))
    blocks = vocabulary.encode(documents, for_training)
    return NgramModel.train(blocks, vocabulary.unigrams, order).score(blocks)


@dataclass(frozen=True)
class NgramModel:
    """Metadata for a sharded n-gram model. Like any range partitioner, it holds only a few values per shard."""

    unigrams: Unigrams
    # Range bounds, one row of token ids each: shard i holds the keys in [bounds[i], bounds[i + 1]).
    bounds: np.ndarray
    # Trie file path for each non-empty shard.
    paths: dict[int, str]
    # Back-off weights for contexts that span a shard boundary, since each trie sees only part of such a context.
    cut_backoffs: dict[tuple[int, ...], float]
    ngram_count: int
    byte_count: int

    @classmethod
    def train(
        cls,
        blocks: DataFrame,
        unigrams: Unigrams,
        order: int = ORDER,
        discount: float = DISCOUNT,
        output_dir: str | None = None,
    ) -> "NgramModel":
        """Count the n-grams in the encoded training documents and write their tries to a shared ``output_dir``."""
        if order < 2 or not 0 < discount < 1:
            raise ConfigError(
                "The order must be at least 2, and the discount between 0 and 1"
            )
        spark = blocks.sparkSession
        output_dir = output_dir or new_temp_path(spark, "ngrams")
        files.make_folder(spark, output_dir)
        blocks = blocks.select(*_TOKEN_COLUMNS)
        bounds = _compute_shard_bounds(blocks, unigrams.token_count, order)
        bounds_bc = spark.sparkContext.broadcast(bounds)
        shard_metadata = map_groups(
            map_batches(
                blocks,
                lambda batches: _build_count_payloads(batches, bounds_bc.value),
                f"shard long, {PAYLOAD_SCHEMA}",
            ),
            "shard",
            lambda group: _build_shard(group, bounds_bc.value, discount, output_dir),
            "shard long, path string, ngrams long, bytes long, successors array<long>, occurrences array<long>",
        )
        with releasing_shuffles(spark):
            shards = write_table(shard_metadata, f"{output_dir}/shards").collect()

        successors, occurrences = defaultdict(int), {}
        for shard in shards:
            boundary_contexts = {
                tuple(bounds[shard.shard + side, :-1]): side
                for side in (0, 1)
                if shard.successors[side]
            }
            for context, side in boundary_contexts.items():
                successors[context] += shard.successors[side]
                occurrences[context] = shard.occurrences[side]
        backoffs = {
            context: discount * count / occurrences[context]
            for context, count in successors.items()
        }
        return cls(
            unigrams,
            bounds,
            {shard.shard: shard.path for shard in shards if shard.ngrams},
            {
                context: QUANTISATION_LEVELS[quantise(backoff)]
                for context, backoff in backoffs.items()
            },
            sum(shard.ngrams for shard in shards),
            sum(shard.bytes for shard in shards),
        )

    def score(self, blocks: DataFrame) -> DataFrame:
        """Return one row per document: its block array fields, ``train_tokens`` and ``score`` (log10 probability).

        A null or empty text has only an end token. Without training documents, every token is unseen and scores 0.
        """
        spark = blocks.sparkSession
        model_bc = spark.sparkContext.broadcast(self)
        lookups = map_batches(
            blocks.select(*_TOKEN_COLUMNS),
            lambda batches: _build_lookup_payloads(batches, model_bc.value.bounds),
            f"shard long, block long, {PAYLOAD_SCHEMA}",
        )
        # Payloads are scored independently, so Spark can split a skewed shard across tasks.
        by_shard = lookups.hint("rebalance", "shard").sortWithinPartitions("shard")
        partial_costs = map_batches(
            by_shard,
            lambda batches: _score_payloads(batches, model_bc.value),
            f"block long, {PAYLOAD_SCHEMA}",
        )
        with releasing_shuffles(spark):
            costs = spool(
                map_groups(
                    partial_costs,
                    "block",
                    _sum_partial_costs,
                    "block long, cost array<long>",
                )
            )
        array_columns = "doc_id, for_training, n_tokens, n_known, base_score, cost"
        scored = blocks.join(costs.hint("merge"), "block").selectExpr(
            f"inline(arrays_zip({array_columns}))"
        )
        score_columns = {
            "train_tokens": F.lit(self.unigrams.token_count).cast("long"),
            "score": -F.col("cost") * _COST_UNIT,
        }
        return scored.withColumns(score_columns).drop("cost")

    def probabilities(self, keys: Columns) -> np.ndarray:
        """Return P(word | context) for each full-order key."""
        levels = []
        for context_length in range(len(keys) - 1, 0, -1):
            keys, inverse = distinct_rows(_truncate_contexts(keys, context_length))
            levels.append((*self._look_up(keys), inverse))
        probabilities = self.unigrams.probability(keys[-1])
        for discounted, backoffs, inverse in reversed(levels):
            probabilities = (discounted + backoffs * probabilities)[inverse]
        return probabilities

    def _look_up(self, keys: Columns) -> tuple[np.ndarray, np.ndarray]:
        discounted = np.zeros(len(keys[0]))
        backoffs = np.ones(len(keys[0]))
        shards, sizes = _count_keys_by_shard(keys, self.bounds)
        for shard, start, size in zip(
            shards.tolist(), sizes_to_offsets(sizes), sizes, strict=False
        ):
            rows = slice(start, start + size)
            shard_keys = [column[rows] for column in keys]
            if shard in self.paths:
                discounted[rows], backoffs[rows] = _open_trie(
                    self.paths[shard]
                ).look_up(shard_keys)
            for context in map(tuple, self.bounds[shard : shard + 2, :-1]):
                if context in self.cut_backoffs:
                    backoffs[rows][_has_context(shard_keys, context)] = (
                        self.cut_backoffs[context]
                    )
        return discounted, backoffs


@lru_cache(maxsize=4)
def _open_trie(path: str) -> Trie:
    return Trie(path)


class _Block(NamedTuple):
    """The n-gram key and document index of each token in a block. Keys are compact indices into the sorted ``ids``."""

    number: int
    ids: np.ndarray
    keys: Columns
    documents: np.ndarray

    @classmethod
    def read(
        cls, batch: pa.RecordBatch, row: int, order: int, training: bool
    ) -> "_Block":
        ids, tokens = unpack_tokens(batch, row)
        # These reserved ids sort before all token ids, so each equals its own index.
        ids = np.append([NOTHING, BEGINNING], ids)
        columns = [tokens.astype(np.int32) + UNKNOWN]
        sizes = to_numpy(batch["n_tokens"][row].values)
        for _ in range(order - 1):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][sizes_to_offsets(sizes)[:-1]] = BEGINNING
        selection = (
            np.repeat(to_numpy(batch["for_training"][row].values), sizes)
            if training
            else slice(None)
        )
        keys = [column[selection] for column in (*columns[1:], columns[0])]
        return cls(
            batch["block"][row].as_py(),
            downcast_ints(ids),
            keys,
            downcast_ints(list_parent_indices(sizes))[selection],
        )

    def named(self, keys: Columns) -> list[np.ndarray]:
        return [self.ids[column] for column in keys]

    def tally(self, context_length: int) -> tuple[Columns, np.ndarray]:
        """Return the distinct keys for ``context_length`` and their cumulative counts, from 0 to the token total."""
        sorted_keys = sort_rows(_truncate_contexts(self.keys, context_length))
        offsets = downcast_ints(
            np.append(np.flatnonzero(is_run_start(sorted_keys)), len(self.documents))
        )
        return self.named([column[offsets[:-1]] for column in sorted_keys]), offsets


def _read_blocks(
    batches: Iterator[pa.RecordBatch], order: int, training: bool
) -> Iterator[_Block]:
    return (
        _Block.read(batch, row, order, training)
        for batch in batches
        for row in range(len(batch))
    )


def _truncate_contexts(keys: Columns, length: int) -> Columns:
    """Keep the nearest ``length`` context words of each key and replace the rest with padding."""
    return [
        *keys[:length],
        *[np.full_like(keys[0], NOTHING)] * (len(keys) - 1 - length),
        keys[-1],
    ]


def _has_context(keys: Columns, context: tuple[int, ...]) -> np.ndarray:
    return np.logical_and.reduce(
        [column == word for column, word in zip(keys, context, strict=False)]
    )


def _count_keys_by_shard(
    sorted_keys: Columns, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shards the keys fall in and the count for each. Only bounds within the key range are searched."""
    first, last = searchsorted_rows(
        bounds.T, [column[[0, -1]] for column in sorted_keys]
    )
    splits = searchsorted_rows(sorted_keys, bounds[first : last + 1].T)
    sizes = np.diff(splits, prepend=0, append=len(sorted_keys[0]))
    return first - 1 + np.flatnonzero(sizes), sizes[sizes > 0]


def _compute_shard_bounds(
    blocks: DataFrame, token_count: int, order: int
) -> np.ndarray:
    """Compute shard bounds as quantiles of sampled keys. They affect only load balancing, not results."""
    spark = blocks.sparkSession
    occurrences = token_count * (order - 1)
    min_shards = min(get_shuffle_partitions(spark), occurrences // _MIN_SHARD_SIZE)
    shard_count = max(occurrences // NGRAMS_PER_SHARD.of(spark) + 1, min_shards)
    sample_fraction = min(1.0, _SAMPLES_PER_SHARD * shard_count / max(occurrences, 1))
    key_columns = [f"id{i}" for i in range(order)]

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[NamedColumns]:
        for block in _read_blocks(batches, order, training=True):
            rng = np.random.default_rng(block.number)
            size = len(block.documents)
            for context_length in range(1, order):
                indices = rng.choice(
                    size, rng.binomial(size, sample_fraction), replace=False
                )
                keys = block.named(
                    _truncate_contexts(
                        [column[indices] for column in block.keys], context_length
                    )
                )
                yield dict(zip(key_columns, keys, strict=True))

    inner_bounds = np.zeros((0, order), np.int64)
    if shard_count > 1:
        sampled = map_batches(
            blocks, sample_keys, ", ".join(f"{name} long" for name in key_columns)
        )
        ranked = with_running_total(
            spool(sampled.groupBy(key_columns).count()),
            key_columns,
            F.col("count"),
            "rank",
        )
        quantiles = ranked.filter(f"rank % {_SAMPLES_PER_SHARD} < count")
        inner_bounds = np.unique(
            np.column_stack(
                list(map(to_numpy, quantiles.select(key_columns).toArrow().columns))
            ),
            axis=0,
        )
    return np.vstack(
        [np.full(order, NOTHING), inner_bounds, np.full(order, _MAX_SENTINEL)]
    )


def _build_count_payloads(
    batches: Iterator[pa.RecordBatch], bounds: np.ndarray
) -> Iterator[NamedColumns]:
    """Pack each block's distinct n-grams and their counts into per-shard payloads.

    When a context spans a shard boundary, each side also receives the context's count from the other side,
    encoded as the count of a key with no word.
    """
    order = bounds.shape[1]
    context_starts = bounds.copy()
    context_ends = bounds.copy()
    context_starts[:, -1], context_ends[:, -1] = NOTHING, _MAX_SENTINEL
    search_keys = np.vstack([context_starts, bounds, context_ends]).T

    def build_block_payloads(
        block: _Block, context_length: int
    ) -> Iterator[NamedColumns]:
        keys, offsets = block.tally(context_length)
        starts, splits, ends = searchsorted_rows(keys, search_keys).reshape(3, -1)
        shards = np.flatnonzero(np.diff(splits))
        yield {
            "shard": shards,
            **pack_payloads([*keys, np.diff(offsets)], np.diff(splits)[shards]),
        }

        for side, other_side_counts in enumerate(
            [offsets[splits] - offsets[starts], offsets[ends] - offsets[splits]]
        ):
            bound_indices = np.flatnonzero(other_side_counts)
            count_rows = np.column_stack(
                [context_starts[bound_indices], other_side_counts[bound_indices]]
            )
            yield {
                "shard": bound_indices - side,
                **pack_payloads(count_rows.T, np.ones(len(count_rows), np.int64)),
            }

    for block in _read_blocks(batches, order, training=True):
        for context_length in range(1, order):
            yield from build_block_payloads(block, context_length)


def _build_shard(
    payloads: pa.Table, bounds: np.ndarray, discount: float, output_dir: str
) -> NamedColumns:
    """Merge a shard's counts and write its trie. Each task attempt writes to a unique file."""
    shard = payloads["shard"][0].as_py()
    *keys, counts = unpack_payloads(payloads, bounds.shape[1] + 1)
    keys, inverse = distinct_rows(keys)
    counts = np.bincount(inverse, counts)
    context_ids = np.cumsum(is_run_start(keys[:-1])) - 1
    occurrences = np.bincount(context_ids, counts)
    is_ngram = keys[-1] != NOTHING
    *keys, counts, context_ids = (
        column[is_ngram] for column in (*keys, counts, context_ids)
    )
    successors = np.bincount(context_ids, minlength=len(occurrences))

    path = f"{output_dir}/shard-{shard}-{new_id()}.trie"
    byte_count = 0
    if len(counts):
        backoffs = (discount * successors / occurrences)[successors > 0]
        byte_count = write_trie(
            path, keys, (counts - discount) / occurrences[context_ids], backoffs
        )
    boundary_context_ids = [
        context_ids[_has_context(keys, tuple(bound))]
        for bound in bounds[shard : shard + 2, :-1]
    ]
    return {
        "shard": [shard],
        "path": [path],
        "ngrams": [len(counts)],
        "bytes": [byte_count],
        "successors": [[len(ids) for ids in boundary_context_ids]],
        "occurrences": [
            [int(occurrences[ids[:1]].sum()) for ids in boundary_context_ids]
        ],
    }


def _build_lookup_payloads(
    batches: Iterator[pa.RecordBatch], bounds: np.ndarray
) -> Iterator[NamedColumns]:
    """Pack the keys and document indices of each block's tokens into per-shard payloads."""
    for block in _read_blocks(batches, bounds.shape[1], training=False):
        *keys, doc_indices = sort_rows([*block.keys, block.documents])
        keys = block.named(keys)
        shards, sizes = _count_keys_by_shard(keys, bounds)
        yield {
            "shard": shards,
            "block": np.full(len(shards), block.number),
            **pack_payloads([*keys, doc_indices], sizes),
        }


def _score_payloads(
    batches: Iterator[pa.RecordBatch], model: NgramModel
) -> Iterator[NamedColumns]:
    """Sum each payload's token costs by document. Lookups are batched across payloads."""
    for batch in batches:
        for rows in slice_by_size(to_numpy(batch["size"]), _SCORE_BATCH_SIZE):
            *keys, doc_indices = unpack_payloads(batch[rows], model.bounds.shape[1] + 1)
            costs = np.rint(
                -np.log10(np.minimum(model.probabilities(keys), 1)) / _COST_UNIT
            )
            (payload_indices, doc_indices), inverse = distinct_rows(
                [list_parent_indices(to_numpy(batch["size"][rows])), doc_indices]
            )
            totals = np.bincount(inverse, costs).astype(np.int64)
            yield {
                "block": batch["block"][rows],
                **pack_payloads([doc_indices, totals], np.bincount(payload_indices)),
            }


def _sum_partial_costs(answers: pa.Table) -> NamedColumns:
    """Sum a block's partial costs by document. A block receives at most one partial cost per token."""
    doc_indices, costs = unpack_payloads(answers, 2)
    return {
        "block": [answers["block"][0].as_py()],
        "cost": [np.bincount(doc_indices, costs).astype(np.int64)],
    }
