import hashlib
import random
from itertools import batched
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import byte_bpe, queries
from tallyhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairEncoding,
    BpeCodec,
    read_ranks,
)
from tallyhouse.llm.tokens import resolve_vocabulary_path
from tests.llm.corpus import (
    make_documents_df,
    unpack_token_ids,
    edge_case_rows,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
CHARACTERS = st.characters(exclude_categories=["Cs"])


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=[queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def rivals(request):
    ranks = read_ranks(resolve_vocabulary_path(request.param))
    return BpeCodec(ranks, SPLIT_PATTERN), make_tiktoken_encoding(ranks)


@pytest.fixture(scope="module", params=[0, float("inf")], ids=["together", "alone"])
def either_way(request):
    """Provide an encode function that forces either batched or per-piece BPE merging."""

    def encode(codec, texts):
        with patch.object(byte_bpe, "MIN_TREES_PER_STEP", request.param):
            return [
                unpack_token_ids(ids)
                for ids in codec.encode(pa.array(texts)).to_pylist()
            ]

    return encode


@pytest.fixture(scope="module")
def expected():
    return make_tiktoken_encoding(
        read_ranks(resolve_vocabulary_path(queries.BYTE_RANKS))
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoding(spark):
    return BytePairEncoding(spark, resolve_vocabulary_path(queries.BYTE_RANKS))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text(CHARACTERS) | st.text("the an's\n1é.", max_size=200), min_size=1)
)
def test_token_ids_match_tiktoken_for_arbitrary_text(rivals, either_way, texts):
    codec, reference = rivals
    assert either_way(codec, texts) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions():
    # Only letters merge with a preceding "a", and only numbers with a preceding "1".
    merged_tokens = [
        prefix + bytes([byte]) for prefix in (b"a", b"1") for byte in range(256)
    ]
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(merged_tokens)}
    characters = (
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        "".join(f"\na{char}\n1{char}" for char in batch)
        for batch in batched(characters, 16)
    ]
    actual = BpeCodec(ranks, SPLIT_PATTERN).encode(pa.array(texts)).to_pylist()
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert not [
        text
        for text, ids in zip(texts, actual, strict=True)
        if unpack_token_ids(ids) != reference_encode(text)
    ]


def test_long_unsplittable_pieces_match_tiktoken(rivals):
    codec, reference = rivals
    texts = [
        "".join(random.Random(1).choices("acgt", k=100_001)),
        "=" * 70_000,
        "語" * 30_000,
    ]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [unpack_token_ids(ids) for ids in actual] == [
        reference.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("tokens", "text", "ids"),
    [
        ([b"aa"], "aaa", [256, 97]),
        ([b"bc", b"ab"], "abc", [97, 256]),
        ([b"bc", b"abc", b"bcd"], "abcd", [257, 100]),
        ([b"xyz"], "xyz", [256]),
        ([b"xyz"], "xyzw", [120, 121, 122, 119]),
    ],
)
def test_merges_lowest_rank_first_then_leftmost(either_way, tokens, text, ids):
    codec = BpeCodec(
        BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}, SPLIT_PATTERN
    )
    assert either_way(codec, [text]) == [ids]


def test_edge_case_rows_round_trip_losslessly(spark, encoding, expected):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*edge_case_rows(), (99, "xy" * 3000)])
    )
    encoded_df = docs_df.withColumn("ids", encoding.encode(F.col("text")))
    rows = encoded_df.withColumn("back", encoding.decode(F.col("ids"))).collect()
    assert len(rows) == len(edge_case_rows()) + 1
    for row in rows:
        assert unpack_token_ids(row.ids) == expected(row.text or "")
        assert row.back == (row.text or "").encode()


def test_decode_handles_null_and_unknown_ids(spark, encoding):
    ids_df = spark.createDataFrame(
        [(None,), (b"\x40\0\0\0\xff\xff\xff\xff",)], "ids binary"
    )
    decoded = ids_df.select(encoding.decode(F.col("ids"))).collect()
    assert [row[0] for row in decoded] == [b"", "a\ufffd".encode()]


def test_empty_input_returns_no_rows(spark, encoding):
    assert (
        not make_documents_df(spark, [])
        .select(encoding.round_trip(F.col("text")))
        .collect()
    )


def test_rejects_ranks_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        read_ranks(tmp_path / "ranks")


def test_shared_corpus_digests_match_reference(spark, data_dir, expected):
    def build_expected_row(doc_id, text):
        ids = expected(text or "")
        packed = b"".join(token.to_bytes(4, "little") for token in ids)
        hashes = (
            hashlib.sha256(data).hexdigest() for data in (packed, (text or "").encode())
        )
        return doc_id, len(ids), *hashes

    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    actual = queries.byte_pair_round_trip(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        map(build_expected_row, table["doc_id"], table["text"])
    )
