import copy
import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    assign_shards,
    build_uniform_layout,
    shard_placement,
    write_shards,
)
from tests.llm.corpus import (
    make_documents_df,
    preserves_conflicting_columns,
    edge_case_rows,
    with_conflicting_columns,
)

NUM_KEYS = 20_000


def collect_placements(spark, *layouts):
    return (
        spark.range(NUM_KEYS)
        .select(*(shard_placement(F.col("id"), layout) for layout in layouts))
        .collect()
    )


def has_contiguous_slots(rows) -> bool:
    sizes = Counter(row.shard for row in rows)
    expected = [(shard, slot) for shard, size in sizes.items() for slot in range(size)]
    return sorted((row.shard, row.slot) for row in rows) == sorted(expected)


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = {0: {0: {0: 1, 1: 3}, 1: {2: 0, 3: 2}}, 1: {2: {4: 4}}, 2: {3: {5: 0}}}
    counts = Counter(
        tuple(placement) for (placement,) in collect_placements(spark, layout)
    )
    expected = {(0, 0, 0): 0.1, (0, 0, 1): 0.3, (0, 1, 3): 0.2, (1, 2, 4): 0.4}
    assert {
        placement: n / NUM_KEYS for placement, n in counts.items()
    } == pytest.approx(expected, abs=0.012)


def test_rows_move_only_into_subtrees_that_gained_weight(spark):
    before = build_uniform_layout(24)
    after = copy.deepcopy(before)
    after[1][2][9] = 3.0
    moves = [
        (old, new)
        for old, new in collect_placements(spark, before, after)
        if old != new
    ]
    assert 0.05 * NUM_KEYS < len(moves) < 0.2 * NUM_KEYS
    for old, new in moves:
        level = next(level for level in range(3) if old[level] != new[level])
        assert new[: level + 1] == (1, 2, 9)[: level + 1]


@pytest.mark.parametrize(
    "layout", [{}, {0: {0: {0: -1, 1: 2}}}, {0: {0: {0: 1}, 1: {0: 1}}}]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_placement(F.lit(1), layout)


def test_edge_case_rows_get_contiguous_slots_and_preserve_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_rows())
    ).withColumn("slot", F.lit("old"))
    rows = assign_shards(docs, build_uniform_layout(3)).collect()
    assert Counter(row[:3] for row in rows) == Counter(edge_case_rows())
    assert has_contiguous_slots(rows) and preserves_conflicting_columns(rows)
    assert len({row.shard for row in rows if row.doc_id == 50}) == 1


def test_slots_are_independent_of_run_count_and_row_order(spark):
    rows = [(i, "text") for i in range(300)]
    single_run_df = assign_shards(
        make_documents_df(spark, rows), build_uniform_layout(4), runs=1
    )
    multi_run_df = assign_shards(
        make_documents_df(spark, rows[::-1], 5), build_uniform_layout(4), runs=37
    )
    assert sorted(single_run_df.collect()) == sorted(multi_run_df.collect())


def test_each_shard_is_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, [(i, "text") for i in range(50)]),
        build_uniform_layout(2),
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    slots_by_shard = [
        pq.read_table(tmp_path / f"out/shard={shard}")["slot"].to_pylist()
        for shard in range(2)
    ]
    assert (
        all(slots == list(range(len(slots))) for slots in slots_by_shard)
        and sum(map(len, slots_by_shard)) == 50
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(
        make_documents_df(spark, []), build_uniform_layout(4)
    ).isEmpty()


def test_adding_41st_shard_moves_rows_only_to_new_shard(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in zip(table["doc_id"], table["text"])
    }
    rows = queries.shard_assignments(spark, data_dir).collect()
    digests = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == digests
    assert has_contiguous_slots(rows) and {row.shard for row in rows} <= set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_placement_matches_reference_tree_traversal(spark):
    def spark_xxhash64(*fields: tuple[int, int]) -> int:
        """Compute Spark's xxhash64 over (value, width in bytes) pairs."""
        seed = 42
        for value, width in fields:
            seed = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), seed)
        return seed

    def subtree_weight(node) -> float:
        return (
            sum(map(subtree_weight, node.values())) if isinstance(node, dict) else node
        )

    def compute_placement(key: int, node, level: int = 0) -> tuple:
        def rendezvous_score(child_id: int) -> float:
            bits = (
                spark_xxhash64((spark_xxhash64((key, 8)), 8), (level, 4), (child_id, 4))
                >> 11
            )
            return math.log((bits + 1) / 2**53) / subtree_weight(node[child_id])

        best_child = max(
            (child_id for child_id in node if subtree_weight(node[child_id])),
            key=rendezvous_score,
        )
        return (
            (best_child, *compute_placement(key, node[best_child], level + 1))
            if level < 2
            else (best_child,)
        )

    layout = {0: {0: {0: 1, 1: 3}, 1: {2: 0, 3: 2}}, 1: {2: {4: 4, 5: 0.5}}}
    actual = [tuple(placement) for (placement,) in collect_placements(spark, layout)]
    assert actual == [compute_placement(key, layout) for key in range(NUM_KEYS)]


@pytest.mark.parametrize("rows", [[], [(None, None)] * 2])
def test_write_shards_round_trips_null_rows_and_empty_input(spark, tmp_path, rows):
    write_shards(
        assign_shards(make_documents_df(spark, rows), build_uniform_layout(4)),
        str(tmp_path / "shards"),
    )
    written_tables = [
        pq.read_table(file) for file in tmp_path.glob("shards/*/*.parquet")
    ]
    assert [
        (r["doc_id"], r["text"]) for table in written_tables for r in table.to_pylist()
    ] == rows
