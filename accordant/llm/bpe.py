"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Merges are applied using a priority queue over a doubly linked list of symbols, which is O(n log n) in the word
length. Normalization and pre-tokenization are delegated to the ``tokenizers`` library, as configured by the tokenizer
file, because the token ids depend on that library's exact Unicode tables. No shuffle is required.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accordant.dataflow.limits import MEBIBYTE
from accordant.errors import ConfigError
from accordant.llm.arrays import (
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    reduce_lists,
    to_numpy,
)
from accordant.llm.documents import NamedColumns, map_batches, map_documents
from accordant.llm.texts import Texts, join_lists
from accordant.sources import files

_MAX_TOKENIZER_BYTES = 64 * MEBIBYTE
# Limits on entry count and key length for each Python worker's chunk and word caches.
_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHED_LENGTH = 64
_MISSES_PER_ENTRY = 10
_SLICE_BYTES = 1 << 20
_DECODE_BATCH_SIZE = 1 << 20
_MERGED_SENTINEL = -1
_EMPTY_MODEL = {"type": "BPE", "vocab": {}, "merges": []}


def encode(
    documents: DataFrame, tokenizer_path: str, *, decoded: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``token_ids`` and, optionally, the ``decoded`` text.

    No special tokens are added, but those that appear literally in the text are mapped to their ids. Null and blank
    texts produce no tokens and decode to an empty string.
    """
    tokenizer_broadcast = _broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize(texts: Texts) -> NamedColumns:
        codec = _get_codec(tokenizer_broadcast.value)
        ids, sizes = codec.encode(texts)
        columns = {"token_ids": pa.ListArray.from_arrays(sizes_to_offsets(sizes), ids)}
        return columns | {"decoded": codec.decode(ids, sizes)} if decoded else columns

    return map_documents(
        documents,
        tokenize,
        "token_ids array<int>" + ", decoded string" * decoded,
        _SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the text ``decoded`` from its ``token_ids``, skipping null and unknown ids."""
    tokenizer_broadcast = _broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[NamedColumns]:
        codec = _get_codec(tokenizer_broadcast.value)
        for batch in batches:
            sizes = to_numpy(pc.list_value_length(batch["token_ids"]).fill_null(0))
            for row_slice in slice_by_size(sizes, _DECODE_BATCH_SIZE):
                ids = to_numpy(batch["token_ids"][row_slice].flatten().fill_null(-1))
                yield {
                    "doc_id": batch["doc_id"][row_slice],
                    "decoded": codec.decode(ids, sizes[row_slice]),
                }

    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<long>")
    )
    return map_batches(tokens_df, decode_batches, "doc_id long, decoded string")


class Merges:
    """Ranked BPE merge rules, each mapping a pair of symbols to its merged symbol."""

    def __init__(
        self, ranked_merges: Iterable[tuple[int, int, int]], symbol_count: int
    ):
        # The extra entry stays empty and handles lookups of _MERGED_SENTINEL (index -1).
        self._ranks: list[dict[int, int]] = [{} for _ in range(symbol_count + 1)]
        self._results = [_MERGED_SENTINEL]
        for rank, (left, right, result) in enumerate(ranked_merges, start=1):
            self._ranks[left][right] = rank
            self._results.append(result)

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols until no rule applies, lowest rank first and leftmost first on ties.

        Each heap entry packs a rank and a position into one integer. Deletion is lazy: an entry whose symbols have
        changed since it was pushed is stale and is skipped when popped.
        """
        ranks, size = self._ranks, len(symbols)
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 1))
        pairs = enumerate(pairwise(symbols))
        heap = [
            rank * size + pos
            for pos, (left, right) in pairs
            if (rank := ranks[left].get(right))
        ]
        heapify(heap)
        # The trailing sentinel is also at index -1, so it is the neighbour of both ends. It never merges.
        symbols = [*symbols, _MERGED_SENTINEL]
        while heap:
            rank, left = divmod(heappop(heap), size)
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merged = symbols[left] = self._results[rank]
            symbols[right] = _MERGED_SENTINEL
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if rank := ranks[symbols[prev_pos]].get(merged):
                heappush(heap, rank * size + prev_pos)
            if rank := ranks[merged].get(symbols[next_pos]):
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]


class _EncodingCache(dict):
    """Bounded cache of encodings. It keeps the first texts seen, which tend to include the most frequent ones."""

    def __init__(self, encode_text: Callable[[str], bytes]):
        self._encode, self._misses = encode_text, 0

    def __missing__(self, text: str) -> bytes:
        encoded = self._encode(text)
        self._misses += 1
        # Clear the cache after many misses, since the language may change partway through a corpus.
        if self._misses % (_MISSES_PER_ENTRY * _MAX_CACHE_ENTRIES) == 0:
            self.clear()
        if len(self) < _MAX_CACHE_ENTRIES and len(text) <= _MAX_CACHED_LENGTH:
            self[text] = encoded
        return encoded


class Codec:
    """BPE encoder and decoder for a ``tokenizers`` file that uses an end-of-word suffix and discards whitespace."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = _validate_model(config)
        self._ids = model["vocab"]
        self._word_end = model["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        ranked_merges = (
            (self._ids[left], self._ids[right], self._ids[left + right])
            for left, right in pairs
        )
        self._merges = Merges(ranked_merges, max(self._ids.values()) + 1)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (self._ids | self._special_ids).items()
        }
        self._strings = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.large_string()
        )

        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": _EMPTY_MODEL, "added_tokens": []})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        if len(self._cut("a \n b")) != 2:
            raise ConfigError("The tokenizer must cut at white space and drop it")
        self._chunks, self._words = _EncodingCache(self._encode_chunk), _EncodingCache(
            self._encode_word
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text counts, encoding each distinct whitespace-delimited chunk once."""
        encoded = list(map(self._chunks.__getitem__, to_numpy(texts.words.dictionary)))
        ids = np.frombuffer(b"".join(encoded), np.intc)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ids.itemsize
        chunk_indices = to_numpy(texts.words.indices)
        token_indices = concat_ranges(
            sizes_to_offsets(sizes)[chunk_indices], sizes[chunk_indices]
        )
        return ids[token_indices], reduce_lists(
            np.add, sizes[chunk_indices], texts.n_words
        )

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join each text's tokens with spaces, matching a tokenizer that has no decoder."""
        tokens = self._strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._strings)))
        )
        return join_lists(
            tokens.drop_null(),
            reduce_lists(np.add, to_numpy(tokens.is_valid()), sizes),
            " ",
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = []
        for part in self._specials.split(chunk):
            if part in self._special_ids:
                ids.append(array("i", [self._special_ids[part]]).tobytes())
            else:
                ids += [
                    self._words[word] for word, _ in self._cut(self._normalize(part))
                ]
        return b"".join(ids)

    def _encode_word(self, word: str) -> bytes:
        symbols = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
        return array(
            "i",
            self._merges.apply([symbol for symbol in symbols if symbol is not None]),
        ).tobytes()


def _validate_model(config: dict) -> dict:
    model = config["model"]
    if (
        model["type"] != "BPE"
        or not model.get("end_of_word_suffix")
        or not config.get("pre_tokenizer")
    ):
        raise ConfigError(
            "The tokenizer must be a BPE model that marks the ends of words"
        )
    options = [
        (config, ["decoder"]),
        (
            model,
            [
                "dropout",
                "unk_token",
                "continuing_subword_prefix",
                "byte_fallback",
                "ignore_merges",
            ],
        ),
        *[(token, ["single_word", "normalized"]) for token in config["added_tokens"]],
    ]
    if unsupported := sorted(
        {name for section, names in options for name in names if section.get(name)}
    ):
        raise ConfigError(
            f"Tokenizer settings that are not supported: {', '.join(unsupported)}"
        )
    return model


def _broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast the tokenizer file's contents so executors do not need a local copy."""
    if files.get_total_bytes(spark, tokenizer_path) > _MAX_TOKENIZER_BYTES:
        raise ConfigError(f"{tokenizer_path} is too large to be a tokenizer file")
    definition = files.read_text(spark, tokenizer_path)
    _validate_model(json.loads(definition))
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """Return the worker's cached codec, so later tasks can reuse the encodings of frequent words."""
    return Codec(definition)
