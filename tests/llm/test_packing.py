from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.batches import rebatch_by_size
from tallyhouse.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.llm.corpus import (
    make_documents_df,
    unpack_token_ids,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def sequence_sizes(pieces) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    return sizes


@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_packer_matches_linear_best_fit_search(case):
    capacity, lengths = case[0], [1, *case[1]]
    window_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            i for i, used in enumerate(window_sizes) if used + length <= capacity
        ]
        if candidates:
            window_sizes[max(candidates, key=window_sizes.__getitem__)] += length
        else:
            window_sizes.append(length)
    windows, _ = BestFitPacker(capacity).place_decreasing(np.array(lengths))
    assert sorted(np.bincount(windows, lengths)) == sorted(window_sizes)


def test_packer_uses_best_fit_rather_than_first_fit():
    windows, offsets = BestFitPacker(10).place_decreasing(np.array([1, 7, 5, 4]))
    assert (windows.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 0, 5])


def test_every_token_of_edge_case_rows_is_packed_exactly_once(
    spark, encoder, library_ids
):
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    pieces = pack_documents(docs, encoder, capacity=64, pool_bytes=300).collect()
    assert Counter(
        (p.doc_id, p.start, p.doc_tokens, *unpack_token_ids(p.ids)) for p in pieces
    ) == Counter(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, text, _ in edge_case_rows()
        for ids in [library_ids(text)]
        for start in range(0, len(ids), 64)
    )
    assert max(sequence_sizes(pieces).values()) == 64


def test_packing_is_independent_of_input_order(spark, encoder):
    rows = [(i, random_text(i, 1 + i % 9)) for i in range(60)]
    forward_pieces, reversed_pieces = (
        sorted(
            pack_documents(make_documents_df(spark, input_rows), encoder, 50).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_pieces == reversed_pieces


def test_sequences_are_assembled_in_order_and_padded(spark, encoder, library_ids):
    pieces = pack_documents(
        make_documents_df(spark, [(1, "one"), (2, "two more words")]), encoder, 8
    )
    [sequence] = assemble_sequences(pieces, 8, pad_id=70_000).collect()
    assert (sequence.doc_ids, sequence.lengths) == ([2, 1], [4, 2])
    assert (
        unpack_token_ids(sequence.ids)
        == library_ids("two more words") + library_ids("one") + [70_000] * 2
    )


def test_empty_input_returns_no_pieces(spark, encoder):
    pieces = pack_documents(make_documents_df(spark, []), encoder)
    assert pieces.isEmpty() and assemble_sequences(pieces).isEmpty()


def test_null_document_is_assembled_as_eos_token(spark, encoder):
    pieces = pack_documents(make_documents_df(spark, [(None, None)]), encoder, 2)
    [sequence] = assemble_sequences(pieces, 2).collect()
    assert (sequence.doc_ids, unpack_token_ids(sequence.ids)) == ([None], [1, 0])


@given(st.lists(st.none() | st.text(max_size=40)), st.integers(1, 9))
def test_rebatching_is_independent_of_input_batch_size(texts, batch_size):
    table = pa.table({"text": pa.array(texts, pa.string())})
    from_small_batches, from_single_batch = (
        [
            batch["text"].to_pylist()
            for batch in rebatch_by_size(table.to_batches(max_rows), "text", 100)
        ]
        for max_rows in (batch_size, None)
    )
    assert (
        from_small_batches == from_single_batch
        and [text for batch in from_single_batch for text in batch] == texts
    )


def test_shared_corpus_packs_with_little_padding(spark, data_dir, library_ids):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    texts = pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()
    total_tokens = sum(len(library_ids(text)) for text in texts)
    sizes = sequence_sizes(pieces)
    assert sum(sizes.values()) == total_tokens
    assert total_tokens / (2048 * len(sizes)) > 0.97
