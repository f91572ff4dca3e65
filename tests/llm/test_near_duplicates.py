import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.batches import from_binary
from tallyhouse.llm.minhash import JaccardSimilarity, compute_signatures
from tallyhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.llm.prefix_filter import build_prefix_buckets
from tests.llm.corpus import (
    make_documents_df,
    preserves_conflicting_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def shingles(text: str | None, size: int = 5) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def merge_linked_groups(groups: list, links) -> list:
    for a, b in links:
        source, target = max(groups[a], groups[b]), min(groups[a], groups[b])
        groups = [target if group == source else group for group in groups]
    return groups


def find_similar_pairs(sets: list[set], threshold_percent: int):
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            yield a, b


def brute_force_clusters(rows, threshold_percent: int) -> Counter:
    sets = [shingles(row[1]) for row in rows]
    groups = merge_linked_groups(
        list(range(len(rows))), find_similar_pairs(sets, threshold_percent)
    )
    min_doc_ids = {}
    for group, (doc_id, *_) in zip(groups, rows):
        if doc_id is not None:
            min_doc_ids[group] = min(doc_id, min_doc_ids.get(group, doc_id))
    return Counter(
        (
            row[0],
            len(shingle_set),
            min_doc_ids.get(group),
            min_doc_ids.get(group) == row[0],
        )
        for row, shingle_set, group in zip(rows, sets, groups)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return a copy of the text with `num_edits` random words replaced by typos."""
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"typo{seed}"
    return " ".join(words)


def near_duplicate_rows() -> list[tuple]:
    """Build duplicates, near-threshold variants, a transitive chain and texts sharing only a passage."""
    base = random_text(10, 120)
    chain_words = random_text(11, 400).split()
    texts = [
        *[base, base.upper(), base.replace(" ", "\n ")] * 20,
        *(edited(base, seed, 1 + seed % 3) for seed in range(50)),
        *(edited(edited(base, seed, 2), seed + 100, 1) for seed in range(1, 50, 3)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 120, 6)),
        *(f"{random_text(12, 80)} {random_text(200 + seed, 14)}" for seed in range(30)),
    ]
    ids = random.Random(0).sample(range(100, 1000), len(texts))
    return [*zip(ids, texts), *edge_case_rows()]


def test_groups_match_brute_force(spark, any_join):
    docs = with_conflicting_columns(make_documents_df(spark, near_duplicate_rows()))
    actual = find_near_duplicate_groups(
        docs, JaccardSimilarity(85), chunk=600
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(
        near_duplicate_rows(), 85
    )


def test_tiles_find_near_duplicates_sharing_every_bucket_with_dissimilar_centre(spark):
    # Nearly every single-bin band comes from the shared passage. The passage itself has the most copies, so it is the bucket centre.
    passage = random_text(1, 4000, 10**9)
    similarity = JaccardSimilarity(99, bins_per_band=1, miss_chance=1e-3)
    endings = [random_text(seed, 60, 10**9) for seed in range(2, 8)]
    texts = [passage] * 3 + [
        f"{passage} {ending}{suffix}" for ending in endings for suffix in ("", " x")
    ]
    rows = list(enumerate(texts))
    bands = similarity.sketches(pa.array(texts)).field("bands").to_pylist()
    assert bands.count(bands[0]) > 10
    actual = find_near_duplicate_groups(
        make_documents_df(spark, rows), similarity, chunk=9000
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(rows, 99)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    rows = [
        (5, text),
        (3, edited(text, 0, 1)),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, other_text),
    ]
    singletons = [(3, random_text(3, 9)), (10, None), (11, ""), (11, "")]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows + singletons))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        [rows[1], rows[3], *singletons]
    )
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("group", "leads"), [("if(id < 5, id, 5)", "true"), ("id", "id < 5")]
)
def test_tiling_is_linear_for_large_group_with_few_outliers(spark, group, leads):
    bucket_members = spark.range(3000).selectExpr(
        "1L AS bucket",
        "id AS node",
        f"{group} AS group",
        "10L AS n_shingles",
        f"{leads} AS leads",
    )
    tiles = near_duplicates._tiles(
        bucket_members, near_duplicates._plan_bucket_chunks(bucket_members, chunk=1000)
    )
    sizes = tiles.groupBy("low", "high").count().collect()
    assert len(sizes) == 30 and max(row["count"] for row in sizes) < 150


def test_texts_sharing_only_a_passage_are_not_compared_pairwise(spark, monkeypatch):
    tiled_row_counts = []
    original_tiles = near_duplicates._tiles

    def spy_tiles(*dfs):
        tiled_row_counts.append(original_tiles(*dfs).filter("high > 1").count())
        return original_tiles(*dfs)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    rows = [
        (i, f"{random_text(0, 80)} {random_text(i, 20, 10**9)}") for i in range(1, 600)
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), JaccardSimilarity(85), chunk=1000
    )
    assert groups_df.filter("kept").count() == len(rows) and tiled_row_counts == [0]


def collect_prefix_buckets(
    spark, texts: list[str], similarity: JaccardSimilarity
) -> dict[int, dict[int, bool]]:
    """Return `{bucket: {node: leads}}` from the prefix filter, with each text in its own group."""
    sets = similarity.shingle_sets(pa.array(texts)).to_pylist()
    rows = [
        (i, i, len(shingle_set) // 8, shingle_set) for i, shingle_set in enumerate(sets)
    ]
    df = spark.createDataFrame(
        rows, "node long, group long, n_shingles long, set binary"
    )
    buckets = {}
    for row in build_prefix_buckets(df, similarity.percent).collect():
        buckets.setdefault(row.bucket, {})[row.node] = row.leads
    return buckets


def test_prefix_filter_has_no_false_negatives(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(16)]
    texts = [" ".join(rng.sample(words, rng.randint(1, 15))) for _ in range(300)]
    buckets = collect_prefix_buckets(
        spark, texts, JaccardSimilarity(75, words=1)
    ).values()
    pairs = list(find_similar_pairs([shingles(text, 1) for text in texts], 75))
    assert len(pairs) > 500
    for a, b in pairs:
        assert any(
            a in leads and b in leads and (leads[a] or leads[b]) for leads in buckets
        )


def test_prefix_filter_keeps_only_near_duplicates_among_templated_pages(spark):
    texts = [
        f"{random_text(0, 400, 10**9)} {random_text(i, 45, 10**9)}"
        for i in range(1, 1001)
    ]
    edited_texts = [edited(texts[i], i, 2) for i in range(0, 1000, 100)]
    buckets = collect_prefix_buckets(
        spark, texts + edited_texts, JaccardSimilarity(85)
    ).values()
    assert sorted(map(sorted, buckets)) == [[100 * i, 1000 + i] for i in range(10)]


@pytest.mark.parametrize(("extra", "alike"), [(3, True), (4, False)])
def test_similarity_threshold_is_inclusive(extra, alike):
    words = [f"w{i}" for i in range(21 + extra)]
    sets = JaccardSimilarity(85).shingle_sets(
        pa.array([" ".join(words[:21]), " ".join(words)])
    )
    assert JaccardSimilarity(85).are_alike(*sets.to_pylist()) == alike


@pytest.mark.parametrize("size", [6, 3000])
def test_signatures_estimate_jaccard_even_when_most_bins_are_empty(size):
    words = [f"w{i}" for i in range(size)]
    texts = pa.array([" ".join(words[: size * 2 // 3]), " ".join(words[size // 3 :])])
    sets = from_binary(JaccardSimilarity(words=1).shingle_sets(texts), np.uint64)
    left, right = compute_signatures(*sets, bins=1024)
    assert left.all() and (left == right).mean() == pytest.approx(1 / 3, abs=0.06)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.sampled_from("abcdef"), min_size=1), st.integers(0, 9))
    )
)
def test_spanning_links_give_same_connected_components_as_all_pairs(members):
    sets, groups = map(list, zip(({"a"}, 0), *members))
    similarity = JaccardSimilarity(60, words=1)
    hashed_sets = similarity.shingle_sets(pa.array([" ".join(words) for words in sets]))
    all_links = [(groups[a], groups[b]) for a, b in find_similar_pairs(sets, 60)]
    links = similarity.spanning_links(hashed_sets, np.array(groups))
    assert merge_linked_groups(list(range(10)), links) == merge_linked_groups(
        list(range(10)), all_links
    )
