"""Exact, linear-time prefix filtering of sets that cannot be similar to a set in another group.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). With
shingles ordered rarest first, the overlap of two sets is bounded by the number each has remaining
from their first shared shingle. For similar sets, that shingle must fall in both prefixes. A page's
unique shingles sort before its template's, so a page with many of them is pruned: too few shingles
remain once the template starts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import from_binary, map_batches, run_positions, slices
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

_NODE_COLUMNS = ["node", "group", "n_shingles"]


def build_prefix_buckets(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Bucket sets so that every cross-group pair at least `threshold_percent` similar shares one.

    The input has `node`, `group`, `n_shingles` and `set` columns. The output has one row per
    `bucket` and node. In any similar pair the smaller set has `leads` set, so pairs in which
    neither does can be skipped.

    All nodes containing a shingle go to the bucket of the group with the largest total set size
    among them. Texts with many shingles in common therefore produce one bucket, not one per shingle.
    """
    prefixes = materialize(
        _extract_prefixes(shingle_sets, threshold_percent), "prefixes"
    )
    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("n_shingles").alias("least_size"), F.max("room").alias("most_room")
    )
    candidates = lookup_join(prefixes, size_bounds, "shingle", "inner")
    candidates = candidates.filter("least_size <= room AND n_shingles <= most_room")
    shingle_buckets = (
        candidates.groupBy("shingle", "group")
        .agg(F.sum("n_shingles").alias("weight"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("weight", "group"))["group"].alias("bucket"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    members = lookup_join(candidates, shingle_buckets, "shingle", "inner").groupBy(
        "bucket", *_NODE_COLUMNS
    )
    return members.agg(F.bool_or(F.col("room") >= F.col("n_shingles")).alias("leads"))


def _extract_prefixes(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return each node's prefix shingles, with the maximum matching set size (`room`) for each.

    `room` assumes that the shingle is the first one the two sets share. Shingles found in no other
    group sort first; they count toward the set size but are not returned.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "set"):
            shingles, offsets = from_binary(batch["set"], np.int64)
            node_rows = batch.select(_NODE_COLUMNS).take(
                run_positions(np.diff(offsets))[0]
            )
            yield node_rows.append_column("shingle", pa.array(shingles))

    exploded = map_batches(
        shingle_sets,
        explode_shingles,
        "node long, group long, n_shingles long, shingle long",
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        (F.min("group") < F.max("group")).alias("is_shared"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    return (
        lookup_join(
            exploded,
            shingle_stats.filter("is_shared").drop("is_shared"),
            "shingle",
            "inner",
        )
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .filter(f"100 * rest >= {threshold_percent} * n_shingles")
        .selectExpr(
            *_NODE_COLUMNS,
            "shingle",
            f"rest * {100 + threshold_percent} div {threshold_percent} - n_shingles AS room",
        )
    )
