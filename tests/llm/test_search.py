import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from tallyhouse.llm.search import ColumnarVectorIndex, quantize, top_inner_products
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def collect_top_k(spark, queries, candidates, **options):
    dfs = (
        with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, top_inner_products(*dfs, **options).collect()))


@settings(max_examples=200, deadline=None)
@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=2, max_side=14),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 5),
    st.integers(1, 5),
)
def test_pruned_search_matches_brute_force_with_ties(vectors, k, block_size):
    ids, scores = ColumnarVectorIndex(
        np.arange(len(vectors)), vectors, block_size
    ).best(vectors[0], k, 0)
    rows = list(enumerate(vectors.tolist()))
    assert list(zip(ids, scores)) == [
        hit[2:] for hit in brute_force_top_k(rows[:1], rows, k)
    ]


def test_tiled_search_matches_brute_force(spark):
    vectors = np.random.default_rng(0).integers(-9, 10, (150, 40))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    actual = collect_top_k(spark, rows[::7], rows, k=5, tile_components=1500)
    assert actual == sorted(brute_force_top_k(rows[::7], rows, 5))


def test_handles_nulls_duplicates_ragged_vectors_and_overflow(spark):
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None])]
    candidates = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [-1, 0, 5]),
        (5, [2**62, 2**62]),
    ]
    actual = collect_top_k(
        spark, [(1, [1, 2]), (1, [5, 5]), *invalid_rows], [*candidates, *invalid_rows]
    )
    assert [hit[2:] for hit in actual] == [
        (5, 2**63 - 1),
        (2, 3),
        (2, 3),
        (3, 0),
        (4, -1),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert (
        collect_top_k(spark, [], [(1, [1])])
        == collect_top_k(spark, [(1, [1])], [])
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    embeddings = spark.createDataFrame(
        [(row,) for row in rows], "embedding array<float>"
    )
    actual = [
        row[0] for row in embeddings.select(quantize(F.col("embedding"))).collect()
    ]
    assert actual == [[512, -1], [], None, None, None, None]
