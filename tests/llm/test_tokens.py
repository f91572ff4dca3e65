import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import split_by_weight
from tallyhouse.llm.queries import END_ID, WORD_VOCABULARY
from tallyhouse.llm.tokens import (
    PieceCache,
    WordEncoder,
    resolve_vocabulary_path,
    broadcast_word_encoder,
)
from tests.llm.corpus import EDGE_CASE_TEXTS

FRAGMENTS = [
    *"aJhİßé1'.,!<|> \n\u030c\u0331\u0338\u00a0漢",
    "'s",
    "'LL",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def words():
    return WordEncoder(
        resolve_vocabulary_path(WORD_VOCABULARY).read_text(encoding="utf-8"), END_ID
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def test_edge_case_texts_match_reference_tokenizer(words, library_ids):
    for _ in ("cold", "cached"):
        assert encode_texts(words, EDGE_CASE_TEXTS) == [
            library_ids(text) for text in EDGE_CASE_TEXTS
        ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_arbitrary_texts_match_reference_tokenizer(words, library_ids, texts):
    assert encode_texts(words, texts) == [library_ids(text) for text in texts]


def test_rejects_whitespace_preserving_vocabulary(spark):
    with pytest.raises(ValueError, match="word ends"):
        broadcast_word_encoder(
            spark, resolve_vocabulary_path("byte_bpe_50k.json"), END_ID
        )


@pytest.mark.parametrize("size", [0, 10**6])
def test_cache_handles_hash_collisions_with_and_without_overflow(size):
    def encode_middle_digit(pieces):
        return pa.array(
            [int(piece[8]).to_bytes(4, "little") for piece in pieces.to_pylist()]
        )

    cache = PieceCache(size)
    for digits in ("121", "2123", "31"):
        pieces = [f"abcdefgh{digit}abcdefgh" for digit in digits]
        ids, _ = cache.encode(pa.array([pieces]), encode_middle_digit)
        assert ids.tolist() == [int(digit) for digit in digits]


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_split_by_weight_covers_all_rows_within_budget(weights, budget):
    batches = [
        weights[row_slice]
        for row_slice in split_by_weight(np.array(weights, int), budget)
    ]
    assert sum(batches, []) == weights
    assert all(batch and sum(batch[:-1]) < budget for batch in batches)
