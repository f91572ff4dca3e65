import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallyhouse.llm import queries
from tallyhouse.llm.grammar import Grammar
from tallyhouse.llm.token_shards import (
    pack_numbers,
    read_documents,
    read_range,
    unpack_numbers,
    write_token_shards,
)
from tests.llm.corpus import (
    make_documents_df,
    unpack_token_ids,
    edge_case_rows,
    with_conflicting_columns,
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=120), st.integers(2, 5), st.data())
def test_grammar_round_trips_any_range_and_replaces_all_frequent_pairs(
    ids, min_count, data
):
    ids = ids * data.draw(st.integers(1, 4))
    grammar = Grammar.of(np.array(ids, np.uint32), min_count)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]
    pair_counts = Counter(
        (a, b) for a, b in pairwise(grammar.symbols.tolist()) if a != b
    )
    assert max(pair_counts.values(), default=0) < min_count


def test_most_frequent_pair_is_replaced_first():
    grammar = Grammar.of(np.array([1, 2, 3, 1, 2, 3, 2, 3]), min_count=2)
    assert grammar.first_rule == 4
    assert (grammar.rules.tolist(), grammar.lengths.tolist()) == (
        [[2, 3], [1, 4]],
        [2, 3],
    )
    assert grammar.symbols.tolist() == [5, 5, 4]


def test_long_run_compresses_to_few_rules():
    grammar = Grammar.of(np.full(100_000, 9), min_count=4)
    assert len(grammar.rules) + len(grammar.symbols) < 40


@given(st.lists(st.integers(0, 2**31 - 1)))
def test_packing_round_trips_numbers_of_any_width(numbers):
    assert unpack_numbers(pack_numbers(np.array(numbers, np.int64))).tolist() == numbers


@pytest.fixture(scope="module")
def odd_folder(spark, encoder, tmp_path_factory):
    """Write the edge-case rows as several partitions of several shards and return the path."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    write_token_shards(
        with_conflicting_columns(make_documents_df(session, edge_case_rows())),
        output_dir,
        encoder,
        50,
    )
    return output_dir


@pytest.fixture(scope="module")
def odd_stream(library_ids):
    def sort_key(row):
        return row[0] is not None, row[0] or 0, row[1] or ""

    return [
        (doc_id, library_ids(text))
        for doc_id, text, _ in sorted(edge_case_rows(), key=sort_key)
    ]


def test_edge_case_rows_round_trip_in_order(spark, odd_folder, odd_stream):
    rows = read_documents(spark, odd_folder).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == odd_stream
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows]),
    ][:-1]


@pytest.mark.parametrize(("start", "stop"), [(-5, 3), (777, 790), (150, 10**9), (9, 9)])
def test_reads_range_across_shards(spark, odd_folder, odd_stream, start, stop):
    all_ids = [token for _, ids in odd_stream for token in ids]
    rows = sorted(read_range(spark, odd_folder, start, stop).collect())
    assert (
        unpack_token_ids(b"".join(row.ids for row in rows))
        == all_ids[max(start, 0) : stop]
    )


def test_refuses_to_overwrite_existing_shards(spark, encoder, odd_folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(make_documents_df(spark, [(1, "new")]), odd_folder, encoder)


def test_empty_input_reads_back_empty(spark, encoder, tmp_path):
    write_token_shards(make_documents_df(spark, []), str(tmp_path), encoder)
    assert read_documents(spark, str(tmp_path)).isEmpty()
    assert read_range(spark, str(tmp_path), 0, 10).isEmpty()


def test_shared_corpus_checksums_match_reference_tokenizer(
    spark, data_dir, library_ids
):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    start = 0
    expected = []
    for doc_id, text in sorted(zip(table["doc_id"], table["text"])):
        ids = library_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_shard_round_trip(spark, data_dir).collect()))
        == expected
    )


def test_grammar_size_is_close_to_sequential_pair_replacement():
    rng = np.random.default_rng(0)
    phrases = [rng.integers(0, 60, rng.integers(1, 9)).tolist() for _ in range(40)]
    ids = [token for i in rng.zipf(1.3, 700) % 40 for token in phrases[i]]

    symbols, rule_count = "".join(map(chr, ids)), 0
    while True:
        pair = max(sorted(set(map("".join, pairwise(symbols)))), key=symbols.count)
        if symbols.count(pair) < 4:
            break
        symbols = symbols.replace(pair, chr(100 + rule_count))
        rule_count = rule_count + 1

    grammar = Grammar.of(np.array(ids), min_count=4)
    assert 2 * len(grammar.rules) + len(grammar.symbols) <= 1.15 * (
        2 * rule_count + len(symbols)
    )
