from bisect import bisect_left

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from accordant.llm import elias_fano
from accordant.llm.arrays import (
    distinct_rows,
    compress_table,
    slice_by_size,
    searchsorted_rows,
    sort_rows,
    decompress_table,
)
from accordant.llm.ngram_trie import QUANTISATION_LEVELS, Trie, quantise, write_trie
from accordant.llm.parcels import pack_payloads, unpack_payloads
from accordant.llm.texts import Texts

NUMBERS = st.one_of(st.integers(0, 3), st.integers(0, 2**36))
TABLES = st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), max_size=60)
FAST_SETTINGS = settings(max_examples=60, deadline=None, database=None)


def rows_to_columns(rows):
    return list(np.array(rows, np.int64).reshape(-1, 3).T)


def columns_to_rows(columns):
    return list(zip(*[column.tolist() for column in columns], strict=True))


@FAST_SETTINGS
@given(TABLES)
def test_table_compression_round_trips(rows):
    assert (
        columns_to_rows(decompress_table(compress_table(rows_to_columns(rows)))) == rows
    )


@FAST_SETTINGS
@given(
    st.lists(st.tuples(TABLES.filter(len), st.sampled_from([1, 1, 300])), max_size=4)
)
def test_payloads_of_any_size_round_trip(tables):
    payloads = [sorted(rows * copies) for rows, copies in tables]
    rows = [row for payload in payloads for row in payload]
    packed = pack_payloads(
        rows_to_columns(rows),
        np.array([len(payload) for payload in payloads], np.int64),
    )
    assert columns_to_rows(unpack_payloads(pa.table(packed), 3)) == rows


@FAST_SETTINGS
@given(TABLES, TABLES)
def test_rows_wider_than_one_integer_sort_lexicographically(rows, probes):
    distinct, inverse_indices = distinct_rows(rows_to_columns(rows))
    assert columns_to_rows(sort_rows(rows_to_columns(rows))) == sorted(rows)
    assert columns_to_rows(distinct) == sorted(set(rows))
    assert columns_to_rows([column[inverse_indices] for column in distinct]) == rows
    assert searchsorted_rows(distinct, rows_to_columns(probes)).tolist() == [
        bisect_left(columns_to_rows(distinct), row) for row in probes
    ]


@FAST_SETTINGS
@given(st.lists(st.integers(0, 30)))
def test_slice_by_size_covers_all_items_and_splits_at_limit(sizes):
    slices = list(slice_by_size(np.array(sizes, np.int64), 10))
    assert [size for batch_slice in slices for size in sizes[batch_slice]] == sizes
    assert all(sum(sizes[batch_slice][:-1]) < 10 for batch_slice in slices)


@FAST_SETTINGS
@given(st.lists(NUMBERS, min_size=1, max_size=400), st.lists(NUMBERS))
def test_elias_fano_indexing_and_search_match_sorted_list(values, extra_targets):
    values, targets = sorted(values), [*values, *extra_targets, max(values) + 1]
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values)))
    indices, is_equal = encoded.successor(np.array(targets))
    assert encoded[np.arange(len(encoded))].tolist() == values
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_elias_fano_handles_sparse_lookups():
    values = np.cumsum(np.random.default_rng(0).integers(1, 99, 50_000))
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    indices = np.arange(0, len(values), 101)
    assert (encoded[indices] == values[indices]).all() and (
        encoded.successor(values[indices])[0] == indices
    ).all()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 50_000))
    assert 64 * len(elias_fano.encode(values)) / len(values) < 10 + 2.1


def test_trie_finds_only_stored_ngrams(tmp_path):
    rng = np.random.default_rng(0)
    ngrams, _ = distinct_rows(list(rng.integers(0, 30, (3, 700))))
    contexts, _ = distinct_rows(ngrams[:2])
    probabilities = rng.random(len(ngrams[0]))
    backoffs = rng.random(len(contexts[0]))
    write_trie(f"file:{tmp_path}/a b.trie", ngrams, probabilities, backoffs)

    probes = list(np.indices((32, 32, 32)).reshape(3, -1))
    actual = Trie(f"file:{tmp_path}/a b.trie").look_up(probes)
    stored = dict(
        zip(
            columns_to_rows(ngrams) + columns_to_rows(contexts),
            QUANTISATION_LEVELS[quantise([*probabilities, *backoffs])],
            strict=True,
        )
    )
    assert columns_to_rows(actual) == [
        (stored.get(row, 0), stored.get(row[:2], 1)) for row in columns_to_rows(probes)
    ]


def test_word_splitting_respects_arrow_slice_offset():
    texts = Texts(pa.array(["A B", "Cd E", "F", "G h"])[1:3]).lower_ascii()
    assert (texts.words.to_pylist(), texts.n_words.tolist()) == (
        ["cd", "e", "f"],
        [2, 1],
    )
