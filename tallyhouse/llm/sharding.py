"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

Based on Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement of Replicated Data"
(2006). At each level, every child gets a score from a hash of the row's key and its own name,
scaled so that it is selected in proportion to its weight. Scores are independent of other children,
so rows only move into a child that is added or gains weight, and only out of one that loses weight.
Rows that move into an expanded region are spread over all of its racks; a shard added in a new
region of its own receives every row that moves.
"""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import evaluate_once
from tallyhouse.llm.annotations import (
    join_annotations,
    materialize_with_broadcast_hint,
    temp_column_name,
)

# Maps region -> rack -> shard -> weight. Shard ids are unique across the whole tree.
type Layout = Mapping[int, Mapping[int, Mapping[int, float]]]

RUNS_PER_SHARD = 256


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> Layout:
    """Build equally weighted shards 0 to `num_shards` - 1, filling racks and regions in order."""
    racks = (
        dict.fromkeys(rack, 1.0) for rack in batched(range(num_shards), shards_per_rack)
    )
    return dict(enumerate(map(dict, batched(enumerate(racks), racks_per_region))))


def shard_placement(key: Column, layout: Layout) -> Column:
    """Return a struct of the `region`, `rack` and `shard` for a key, with no lookup or shuffle."""
    racks = [rack for region in layout.values() for rack in region.values()]
    shard_weights = [entry for rack in racks for entry in rack.items()]
    if len(dict(shard_weights)) < len(shard_weights):
        raise ValueError("a shard is listed twice")
    if _total_weight(layout) <= 0 or any(weight < 0 for _, weight in shard_weights):
        raise ValueError("weights must not be negative, nor all zero")

    def select_placement(seed: Column) -> Column:
        def place_in_region(region: Column) -> Column:
            return evaluate_once(
                _rendezvous_select(region["children"], seed, 1),
                lambda rack: place_in_rack(region, rack),
            )

        def place_in_rack(region: Column, rack: Column) -> Column:
            nodes = {
                "region": region,
                "rack": rack,
                "shard": _rendezvous_select(rack["children"], seed, 2),
            }
            return F.struct(
                *(node["name"].alias(level) for level, node in nodes.items())
            )

        return evaluate_once(
            _rendezvous_select(F.expr(_children_to_sql(layout)), seed, 0),
            place_in_region,
        )

    return evaluate_once(F.xxhash64(key), select_placement)


def assign_shards(
    docs: DataFrame, layout: Layout, runs: int = RUNS_PER_SHARD
) -> DataFrame:
    """Add a `shard` based on `doc_id`, and a contiguous, zero-based `slot` within that shard.

    No task processes a whole shard. Each shard is split into `runs` ranges of the id's hash, and
    rows are numbered within their run. Run offsets are prefix sums of the run sizes, which are
    computed from the ids alone. Choose `runs` so that one run fits in a task; it does not affect
    the slots. Slots follow hash order, which randomizes the document order for training.

    Rows with the same id, including null, get the same shard and adjacent slots in an unspecified
    order. Text does not affect placement. Empty input produces empty output. Existing `shard` and
    `slot` columns are replaced, and other columns are preserved.
    """
    shard_col, hash_col, run_col, rank_col = (temp_column_name() for _ in range(4))
    hashed = docs.withColumns(
        {
            shard_col: shard_placement(F.col("doc_id"), layout)["shard"],
            hash_col: F.shiftrightunsigned(F.xxhash64(F.lit("slot"), "doc_id"), 2),
        }
    ).withColumn(run_col, F.expr(f"{hash_col} div {-(-(2**62) // runs)}"))
    run_key = F.struct(F.col(shard_col).alias("shard"), F.col(run_col).alias("run"))

    run_sizes = hashed.groupBy(run_key.alias("key")).count()
    end_offset = F.sum("count").over(Window.partitionBy("key.shard").orderBy("key.run"))
    run_offsets = materialize_with_broadcast_hint(
        run_sizes.select("key", (end_offset - F.col("count")).alias("note"))
    )

    run_window = Window.partitionBy(shard_col, run_col).orderBy(hash_col)
    ranked = hashed.withColumn(rank_col, F.row_number().over(run_window))
    assigned = join_annotations(
        ranked,
        run_key,
        run_offsets,
        lambda offset: {
            "shard": F.col(shard_col),
            "slot": offset + F.col(rank_col) - 1,
        },
    )
    return assigned.drop(shard_col, hash_col, run_col, rank_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard and sorted by slot.

    All rows and columns are written unchanged, including nulls and duplicates. Empty input writes
    no shards.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _rendezvous_select(children: Column, seed: Column, level: int) -> Column:
    """Select the child with the highest log(uniform) / weight (weighted rendezvous hashing)."""

    def score_child(child: Column, index: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(seed, F.lit(level), child["name"]), 11
        )
        return F.struct(
            F.log((hash_bits + 1) / 2.0**53) / child["weight"], index.alias("at")
        )

    return F.get(children, F.array_max(F.transform(children, score_child))["at"])


def _total_weight(node: Mapping | float) -> float:
    return sum(map(_total_weight, node.values())) if isinstance(node, Mapping) else node


def _children_to_sql(children: Mapping) -> str:
    """Render children with positive weight as a SQL array of (name, weight, children) structs."""
    struct_exprs = (
        f"struct({name:d} AS name, {float(_total_weight(node))}D AS weight, "
        f"{_children_to_sql(node) if isinstance(node, Mapping) else 'NULL'} AS children)"
        for name, node in children.items()
        if _total_weight(node) > 0
    )
    return f"array({', '.join(struct_exprs)})"
