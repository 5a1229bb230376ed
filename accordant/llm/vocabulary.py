"""Corpus vocabulary with word counts, and encoding of documents as blocks of word ids.

A text's *tokens* are its ASCII-lowercased words followed by an end token. Every distinct token gets an id, with no
minimum frequency. Ids are assigned by descending count, so the counts fit in a small run-length encoded table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.limits import Limit
from accordant.dataflow.numbering import with_running_total
from accordant.dataflow.storage import releasing_shuffles, spool, write_table
from accordant.llm.arrays import (
    sizes_to_offsets,
    compress_table,
    reduce_lists,
    to_numpy,
    decompress_table,
)
from accordant.llm.documents import NamedColumns, map_batches, map_texts
from accordant.llm.texts import Texts
from accordant.sources.files import scratch_folder

# Reserved ids below FIRST_WORD: a masked context position, start-of-text padding, and an out-of-vocabulary word.
NOTHING, BEGINNING, UNKNOWN, FIRST_WORD = range(4)
SMOOTHING_PSEUDOCOUNT = 0.1
# Maximum number of frequent words to broadcast. The remaining words are looked up with a shuffle join.
MAX_FREQUENT_WORDS = Limit("spark.accordant.llm.frequentWords", 1 << 19)

_MAX_FREQUENT_WORD_BYTES = 48
_BLOCK_BYTES = 6 << 20
_BLOCK_COLUMNS = "doc_id array<long>, for_training array<boolean>, n_tokens array<long>, ids binary, tokens binary"
# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded unigram counts by id. N tokens give at most sqrt(2N) distinct counts, with one run each."""

    first_ids: np.ndarray
    counts: np.ndarray
    token_count: int
    word_count: int

    @classmethod
    def of(cls, counts: np.ndarray, words_per_count: np.ndarray) -> "Unigrams":
        first_ids = np.append(
            NOTHING, FIRST_WORD + sizes_to_offsets(words_per_count)[:-1]
        )
        return cls(
            first_ids,
            np.append(0, counts),
            int(counts @ words_per_count),
            int(words_per_count.sum()),
        )

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with additive smoothing, treating all unseen words as one extra word."""
        counts = self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]
        return (counts + SMOOTHING_PSEUDOCOUNT) / (
            self.token_count + SMOOTHING_PSEUDOCOUNT * (self.word_count + 1)
        )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized ``word`` to ``id`` table and its unigram counts."""

    words: DataFrame
    unigrams: Unigrams

    @classmethod
    def count(cls, documents: DataFrame) -> "Vocabulary":
        """Build the vocabulary from token counts, pre-aggregating per block so frequent words don't become hot keys."""

        def count_tokens(texts: Texts, _: pa.RecordBatch) -> NamedColumns:
            dictionary, tokens = _tokenize_texts(texts)
            return {"word": dictionary, "count": np.bincount(tokens)}

        partial_counts = map_texts(
            documents, count_tokens, "word string, count long", slice_bytes=_BLOCK_BYTES
        )
        counts = partial_counts.groupBy("word").agg(F.sum("count").alias("occurrences"))
        with releasing_shuffles(documents.sparkSession):
            ranked = with_running_total(
                counts, [F.desc("occurrences"), "word"], F.lit(1), "rank"
            )
            words = spool(
                ranked.selectExpr(
                    "word", f"rank - 1 + {FIRST_WORD} AS id", "occurrences"
                )
            )
        histogram = sorted(words.groupBy("occurrences").count().collect(), reverse=True)
        return cls(
            words.drop("occurrences"),
            Unigrams.of(*np.array(histogram, np.int64).reshape(-1, 2).T),
        )

    def encode(self, documents: DataFrame, for_training: Column) -> DataFrame:
        """Encode the documents as a materialized table of blocks.

        Each ``block`` holds the sorted ``ids`` of its distinct words and its ``tokens`` as indices into them, both
        compressed. It also has arrays with one entry per document: ``doc_id``, ``for_training``, ``n_tokens``,
        ``n_known`` and ``base_score`` (the log10 unigram probability). Each block's rare words are shuffled for the id
        lookup; the full text never is.
        """
        spark = documents.sparkSession
        unigrams = self.unigrams
        is_short = F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
        is_frequent = is_short & (
            F.col("id") < FIRST_WORD + MAX_FREQUENT_WORDS.of(spark)
        )
        frequent_words = spark.sparkContext.broadcast(
            self.words.filter(is_frequent).toArrow().sort_by("id")
        )
        partial_blocks = map_texts(
            documents,
            lambda texts, metadata: _build_partial_block(
                texts, metadata, frequent_words.value
            ),
            f"{_BLOCK_COLUMNS}, rare array<string>",
            F.col("doc_id").cast("long"),
            F.coalesce(for_training, F.lit(False)).alias("for_training"),
            slice_bytes=_BLOCK_BYTES,
        )
        with releasing_shuffles(spark), scratch_folder(spark) as temp_dir:
            partial_blocks = write_table(
                partial_blocks.withColumn("block", F.monotonically_increasing_id()),
                temp_dir,
            )
            rare_words = partial_blocks.selectExpr(
                "block", "posexplode(rare) AS (place, word)"
            )
            matched = rare_words.join(
                self.words.filter(~is_frequent).hint("merge"), "word"
            )
            rare_ids_by_block = matched.groupBy("block").agg(
                F.collect_list(F.struct("place", "id")).alias("found")
            )
            blocks = map_batches(
                partial_blocks.drop("rare").join(
                    rare_ids_by_block.hint("merge"), "block", "left"
                ),
                lambda batches: _finalize_blocks(batches, unigrams),
                f"{_BLOCK_COLUMNS}, block long, n_known array<long>, base_score array<double>",
            )
            return spool(blocks)


def unpack_tokens(blocks: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted word ids and its tokens as indices into those ids."""
    return (
        np.cumsum(decompress_table(blocks["ids"][row].as_py())),
        decompress_table(blocks["tokens"][row].as_py())[0],
    )


def _pack_tokens(ids: np.ndarray, tokens: np.ndarray) -> NamedColumns:
    return {
        "ids": [compress_table([np.diff(ids, prepend=0)])],
        "tokens": [compress_table([tokens])],
    }


def _tokenize_texts(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Return a dictionary of distinct tokens, and the tokens of all texts as indices into it."""
    words = texts.lower_ascii().words
    dictionary = pa.concat_arrays(
        [words.dictionary.cast(pa.string()), pa.array([_END_TOKEN])]
    )
    return dictionary, np.insert(
        to_numpy(words.indices),
        sizes_to_offsets(texts.n_words)[1:],
        len(words.dictionary),
    )


def _build_partial_block(
    texts: Texts, metadata: pa.RecordBatch, frequent_words: pa.Table
) -> NamedColumns:
    """Build a block with ``ids`` for frequent words only. Token indices past those refer to its ``rare`` words."""
    dictionary, tokens = _tokenize_texts(texts)
    matches = pc.index_in(frequent_words["word"], dictionary)
    frequent_indices = to_numpy(matches.drop_null())
    rare_indices = np.flatnonzero(
        np.bincount(frequent_indices, minlength=len(dictionary)) == 0
    )
    index_map = np.empty(len(dictionary), np.int64)
    index_map[np.concatenate([frequent_indices, rare_indices])] = np.arange(
        len(dictionary)
    )
    return {
        "doc_id": _to_list_array(metadata["doc_id"]),
        "for_training": _to_list_array(metadata["for_training"]),
        "n_tokens": _to_list_array(texts.n_words + 1),
        **_pack_tokens(
            to_numpy(frequent_words["id"].filter(matches.is_valid())), index_map[tokens]
        ),
        "rare": _to_list_array(dictionary.take(rare_indices)),
    }


def _finalize_blocks(
    batches: Iterator[pa.RecordBatch], unigrams: Unigrams
) -> Iterator[NamedColumns]:
    """Fill in each partial block's rare word ids from ``found`` and score it. Unmatched words map to ``UNKNOWN``."""
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        frequent_ids, tokens = unpack_tokens(block, 0)
        ids = np.append(
            frequent_ids, np.full(tokens.max() + 1 - len(frequent_ids), UNKNOWN)
        )
        rare_indices, rare_ids = map(to_numpy, block["found"].flatten().flatten())
        ids[len(frequent_ids) + rare_indices] = rare_ids
        ids, index_map = np.unique(ids, return_inverse=True)
        tokens = index_map[tokens]
        sizes = to_numpy(block["n_tokens"].flatten())
        yield {name: block[name] for name in block.column_names} | {
            **_pack_tokens(ids, tokens),
            "n_known": _to_list_array(
                reduce_lists(np.add, (ids != UNKNOWN)[tokens], sizes)
            ),
            "base_score": _to_list_array(
                reduce_lists(
                    np.add, np.log10(unigrams.probability(ids))[tokens], sizes, 0.0
                )
            ),
        }


def _to_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
