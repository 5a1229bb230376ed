import hashlib
import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from accordant.errors import ConfigError
from accordant.llm import bpe, queries
from accordant.llm.texts import Texts
from tests.llm.corpus import create_documents_df, generate_edge_case_rows, stored_rows
from tests.support import assert_same_rows, create_df

FRAGMENTS = st.one_of(
    st.text(max_size=6),
    st.sampled_from(["'s", "'RE", " ", "\n", "<|endoftext|>", "Σ", "́", "the"]),
)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    """Return a reference function that maps text to (token ids, decoded text) using the tokenizers library."""
    tokenizer = Tokenizer.from_file(path)

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


@pytest.fixture(scope="module")
def codec(path):
    with open(path, encoding="utf-8") as file:
        return bpe.Codec(file.read())


def test_queue_based_merging_matches_naive_rescan():
    rng = random.Random(0)
    for _ in range(300):
        merges = {}
        for rank in range(12):
            merges.setdefault(
                (rng.randrange(2 + rank), rng.randrange(2 + rank)), (rank, 2 + rank)
            )
        symbols = expected = [rng.randrange(2) for _ in range(rng.randrange(30))]
        while candidates := [
            (merges[pair], i)
            for i, pair in enumerate(pairwise(expected))
            if pair in merges
        ]:
            (_, merged), i = min(candidates)
            expected = [*expected[:i], merged, *expected[i + 2 :]]
        assert (
            bpe.Merges(
                [(*pair, merged) for pair, (_, merged) in merges.items()], 14
            ).apply(symbols)
            == expected
        )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(FRAGMENTS).map("".join))
def test_codec_matches_reference_tokenizer(codec, library, text):
    ids, sizes = codec.encode(Texts(pa.array([text])))
    assert (ids.tolist(), codec.decode(ids, sizes)[0].as_py()) == library(text)


def test_encodes_and_decodes_edge_case_documents(either_spark, path, library):
    rows = [*generate_edge_case_rows(), (7, "ab" * 40_000)]
    encoded_df = bpe.encode(create_documents_df(either_spark, rows), path).checkpoint()
    assert_same_rows(encoded_df, [(doc_id, library(text)[0]) for doc_id, text in rows])
    assert_same_rows(
        bpe.decode(encoded_df, path),
        [(doc_id, library(text)[1]) for doc_id, text in rows],
    )


def test_decoding_skips_null_and_unknown_ids(spark, path):
    encoded_df = create_df(
        spark,
        "doc_id long, token_ids array<int>",
        [(1, None), (2, [None, -5, 0, 10**6, 1]), (3, [])],
    )
    assert_same_rows(bpe.decode(encoded_df, path), [(1, ""), (2, '! "'), (3, "")])


def test_token_digests_match_reference_tokenizer(spark, sample_folder, library):
    def compute_digests(text):
        ids, decoded = library(text)
        return len(ids), *[
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        ]

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in stored_rows(sample_folder, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.token_digests(spark, sample_folder), expected)


def test_unsupported_tokenizer_raises_config_error(spark):
    with pytest.raises(ConfigError):
        bpe.encode(
            create_documents_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        )
