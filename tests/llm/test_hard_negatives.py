import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bit_planes import SubsetSums, to_bit_planes, to_padded_matrix
from tallyhouse.llm.hard_negatives import mine_hard_negatives
from tallyhouse.llm.queries import training_triples

VECTOR_SCHEMA = "vec_id long, label int, vector array<long>"
MAX_LONG = 2**63 - 1


def clamped_dot_product(a: list[int], b: list[int]) -> int:
    return max(-MAX_LONG, min(sum(x * y for x, y in zip(a, b)), MAX_LONG))


def brute_force_triples(anchors: list[tuple], candidates: list[tuple]) -> list[tuple]:
    triples = []
    for anchor_id, anchor_label, anchor_vector in anchors:
        scored = sorted(
            (-clamped_dot_product(anchor_vector, vector), vec_id, label)
            for vec_id, label, vector in candidates
        )
        positives = [
            (i, -score)
            for score, i, label in scored
            if label == anchor_label and i != anchor_id
        ]
        negatives = [(i, -score) for score, i, label in scored if label != anchor_label]
        for positive_rank, (positive_id, positive_score) in enumerate(positives[:5], 1):
            hard_negatives = [
                (i, score)
                for i, score in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for negative_rank, (negative_id, score) in enumerate(hard_negatives[:3], 1):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        negative_rank,
                        negative_id,
                        positive_score,
                        score,
                        positive_rank,
                    )
                )
    return sorted(triples)


def collect_hard_negatives(
    spark, anchors: list[tuple], candidates: list[tuple], **options
) -> list[tuple]:
    conflicting_columns = [
        f"7 AS {name}"
        for name in ("anchor_id", "band", "score", "rank", "ids", "limits")
    ]
    dfs = (
        spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr("*", *conflicting_columns)
        for rows in (anchors, candidates)
    )
    return sorted(map(tuple, mine_hard_negatives(*dfs, **options).collect()))


def vectors_of(bits: int):
    return st.lists(
        st.lists(st.integers(-(2**bits), 2**bits - 1), max_size=20), min_size=1
    )


@given(
    st.sampled_from([0, 3, 9, 28, 63]).flatmap(vectors_of),
    vectors_of(9) | vectors_of(63),
)
@settings(deadline=None)
def test_subset_sum_scores_match_dot_product(anchors, candidates):
    anchor_matrix, candidate_matrix = (
        to_padded_matrix(pa.array(v, pa.list_(pa.int64())))
        for v in (anchors, candidates)
    )
    planes = to_bit_planes(candidate_matrix)
    scores = SubsetSums(anchor_matrix, len(planes)).scores(planes)
    assert scores.tolist() == [
        [clamped_dot_product(a, c) for c in candidates] for a in anchors
    ]


def test_bit_planes_pack_eight_dimensions_per_byte():
    assert to_bit_planes(np.array([[-256, 255] * 32] * 10)).shape == (9, 8, 10)


@pytest.mark.parametrize("tile_components", [1 << 20, 200])
def test_matches_brute_force_with_ties_and_skewed_vectors_and_labels(
    spark, tile_components
):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-4, 5, (400, 13)).tolist()
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    labels = np.maximum(rng.integers(-3, 6, 400), 0).tolist()
    rows = [*zip(range(400), labels, vectors), (400, 77, vectors[1])]
    actual = collect_hard_negatives(
        spark, rows[::10], rows, tile_components=tile_components
    )
    assert actual and actual == brute_force_triples(rows[::10], rows)


def test_matches_brute_force_when_most_blocks_lack_anchor_label(spark):
    vectors = np.random.default_rng(6).integers(-9, 10, (600, 5)).tolist()
    rows = [(i, 200 - i // 3, vector) for i, vector in enumerate(vectors)]
    anchors = [*rows[::4], (900, -1, vectors[0])]
    actual = collect_hard_negatives(spark, anchors, rows, tile_components=2000)
    assert actual and actual == brute_force_triples(anchors, rows)


def test_score_band_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    scores = {1: 96, 2: 95, 3: 50, 4: 49, 5: -60, 6: 0}
    rows = [(0, 0, [1]), (10, 0, [100]), (11, 0, [0]), (12, 0, [-100])]
    rows += [(vec_id, 1, [score]) for vec_id, score in scores.items()]
    actual = [triple[:4] for triple in collect_hard_negatives(spark, rows[:1], rows)]
    assert actual == [(0, 10, 1, 2), (0, 10, 2, 3), (0, 11, 1, 6)]


def test_handles_nulls_duplicates_ragged_vectors_and_overflow(spark):
    duplicate_row = (3, 1, [3, 1])
    valid_rows = [
        (0, 0, [2, 1]),
        (1, 0, [5]),
        (2, 0, [4, 1, 9]),
        duplicate_row,
        duplicate_row,
        (4, 1, []),
        (5, 0, []),
    ]
    valid_rows += [(6, 2, [2**62, 0]), (7, 2, [2**62]), (8, 3, [1]), (9, 2, [1, 7])]
    invalid_rows = [(None, 1, [3]), (20, None, [3]), (21, 1, None), (22, 1, [3, None])]
    anchors = [*valid_rows, *invalid_rows, (0, 0, [9, 9])]
    assert collect_hard_negatives(
        spark, anchors, valid_rows + invalid_rows
    ) == brute_force_triples(valid_rows[:4] + valid_rows[5:], valid_rows)


def test_empty_anchors_or_candidates_return_no_rows(spark):
    rows = [(0, 0, [1]), (1, 0, [2]), (2, 1, [1])]
    assert (
        collect_hard_negatives(spark, [], rows)
        == collect_hard_negatives(spark, rows, [])
        == []
    )


def test_non_finite_embeddings_are_excluded(spark):
    values = [1.0, 1.0, 0.75, float("nan"), float("inf"), None]
    rows = [(i, [value], int(i > 1)) for i, value in enumerate(values)]
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    assert list(map(tuple, training_triples(embeddings).collect())) == [
        (0, 1, 1, 2, 65536, 49152)
    ]
