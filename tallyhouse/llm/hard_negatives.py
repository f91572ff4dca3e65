"""Mine hard negatives: candidates with a different label that score nearly as high as a positive.

Candidates are packed once into blocks of bit planes, using about one byte per component. Anchors
and blocks are hash-partitioned into groups, and each tile computes exact scores for one pair of
groups. Tiles emit only the top k per anchor, so neither input has to fit in memory, and frequent
labels or vectors cause no skew.

The first pass finds positives: anchors are sorted by label, and only candidates with matching labels
are scored. The second pass scores all candidates to find negatives in the band below each positive.
"""

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches, split_by_weight
from tallyhouse.llm.bit_planes import (
    INT64_INFO,
    SubsetSums,
    to_bit_planes,
    to_padded_matrix,
)
from tallyhouse.session import materialize

# Anchor vector components per tile. A tile holds 16 times as many packed candidate components.
TILE_COMPONENTS = 1 << 20
BLOCKS_PER_TILE = 128
# Anchor batch size, chosen so that the lookup tables and scores fit in the CPU cache.
ANCHORS_PER_TABLE = 64

_HIT_COLUMNS = ["anchor_id", "band", "vec_id", "score"]


class Block(NamedTuple):
    """A block of packed candidates, sorted by id."""

    ids: np.ndarray
    labels: np.ndarray
    planes: np.ndarray

    def of_labels(self, labels: np.ndarray) -> "Block":
        indices = np.flatnonzero(np.isin(self.labels, labels))
        return self._make(column.take(indices, axis=-1) for column in self)


# Takes an anchor batch, a block and their scores; yields a mask of eligible candidates per band.
BandMaskFn = Callable[[pa.RecordBatch, Block, np.ndarray], Iterator[np.ndarray]]


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return training triplets: `anchor_id`, `positive_id`, `rank`, `negative_id` and both scores.

    Both inputs need integer `vec_id` and `label` columns and a `vector` of longs. A candidate's
    score is its inner product with the anchor. Positives are the top-scoring candidates with the
    anchor's label, excluding the anchor itself, and are ranked by `positive_rank`. Each positive is
    paired with the top-scoring candidates of other labels within `band`, an inclusive percentage
    range of the positive's score. Positives with no such candidate produce no rows.

    Ties are broken by the smaller `vec_id`. Rows with a null id, label, vector or component are
    dropped. Shorter vectors are zero-padded, and scores are clamped to the range of a long.
    Duplicate candidates are retained; anchors are deduplicated by id, keeping the smallest (label,
    vector). The result is empty if either input is empty. Other columns are ignored.
    """
    if min(num_positives, num_negatives) < 1 or not 0 <= band[0] <= band[1] <= 100:
        raise ValueError("counts must be at least 1, and the band within 0 to 100")
    block_components = max(16 * tile_components // BLOCKS_PER_TILE, 1)
    blocks = materialize(
        _pack_blocks(_filter_valid_vectors(candidates), block_components), "planes"
    )
    min_record = F.min(F.struct("label", "vector")).alias("least")
    anchors = (
        _filter_valid_vectors(anchors)
        .groupBy(F.col("vec_id").alias("anchor_id"))
        .agg(min_record)
    )
    anchors = materialize(anchors.select("anchor_id", "least.*"), "anchors")
    tiled_join = _TiledCrossJoin(anchors, blocks, tile_components)

    positives_df = tiled_join.best(
        anchors, _same_label_masks, num_positives, by_label=True
    ).selectExpr(
        "anchor_id",
        "rank AS positive_rank",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    positives_df = materialize(positives_df, "positives")
    with_bounds_df = anchors.join(
        _negative_score_bounds(positives_df, num_positives, band), "anchor_id"
    )
    negatives_df = tiled_join.best(
        with_bounds_df, _negative_band_masks, num_negatives
    ).selectExpr("*", "CAST(band + 1 AS int) AS positive_rank")
    return positives_df.join(negatives_df, ["anchor_id", "positive_rank"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
        "positive_rank",
    )


class _TiledCrossJoin:
    """Cross joins anchor groups with candidate block groups, forming one tile per pair."""

    def __init__(self, anchors: DataFrame, blocks: DataFrame, tile_components: int):
        total_components = anchors.select(F.sum(F.size("vector") + 1)).first()[0] or 1
        num_anchor_groups = ceil(total_components / tile_components)
        num_blocks = blocks.count()
        # Scoring costs far more than shuffling, so aim for at least as many tiles as cores.
        num_cores = blocks.sparkSession.sparkContext.defaultParallelism
        min_block_groups = min(num_blocks, ceil(2 * num_cores / num_anchor_groups))
        self._blocks = blocks
        self._groups = {
            "anchor_group": num_anchor_groups,
            "block_group": max(ceil(num_blocks / BLOCKS_PER_TILE), min_block_groups, 1),
        }

    def best(
        self, anchors: DataFrame, mask_fn: BandMaskFn, k: int, by_label: bool = False
    ) -> DataFrame:
        """Return the top `k` candidates per anchor and band, with their `rank`.

        Set `by_label` to prefilter candidates by label. This is valid only if `mask_fn` never
        selects a candidate whose label differs from the anchor's.
        """

        def filter_blocks(batch: pa.RecordBatch, blocks: list[Block]) -> list[Block]:
            labels = np.unique(batch["label"].to_numpy())
            return [block.of_labels(labels) for block in blocks] if by_label else blocks

        def search_tile(anchor_table: pa.Table, block_table: pa.Table) -> pa.Table:
            blocks = [
                _unpack_block(**block)
                for block in block_table.select(Block._fields).to_pylist()
            ]
            anchor_table = anchor_table.sort_by("label")
            batches = (
                anchor_table.to_batches(ANCHORS_PER_TABLE)
                if blocks and len(anchor_table)
                else ()
            )
            hits = [
                _top_k_in_tile(batch, filter_blocks(batch, blocks), mask_fn, k)
                for batch in batches
            ]
            return pa.table(
                list(np.hstack([np.empty((len(_HIT_COLUMNS), 0), np.int64), *hits])),
                _HIT_COLUMNS,
            )

        rank_window = Window.partitionBy("anchor_id", "band").orderBy(
            F.desc("score"), "vec_id"
        )
        return (
            self._dealt(anchors, "anchor_id", "anchor_group", "block_group")
            .cogroup(self._dealt(self._blocks, "ids", "block_group", "anchor_group"))
            .applyInArrow(
                search_tile, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
            )
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= k)
        )

    def _dealt(
        self, df: DataFrame, key_col: str, bucket_col: str, replica_col: str
    ) -> GroupedData:
        group_counts = self._groups
        return (
            df.withColumn(
                bucket_col,
                F.pmod(F.xxhash64(key_col), F.lit(group_counts[bucket_col])).cast(
                    "int"
                ),
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(group_counts[replica_col] - 1))),
            )
            .repartition(
                min(group_counts[bucket_col] * group_counts[replica_col], 2**16),
                *group_counts,
            )
            .groupBy(*group_counts)
        )


def _top_k_in_tile(
    anchors: pa.RecordBatch, blocks: list[Block], mask_fn: BandMaskFn, k: int
) -> np.ndarray:
    """Return the top `k` hits per anchor and band: a column per hit, a row per `_HIT_COLUMNS` field."""
    subset_sums = SubsetSums(
        to_padded_matrix(anchors["vector"]), max(len(block.planes) for block in blocks)
    )
    anchor_ids = anchors["anchor_id"].to_numpy()
    row_idx = np.arange(len(anchors))
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    for block in (block for block in blocks if len(block.ids)):
        scores = subset_sums.scores(block.planes)
        for band, is_eligible in enumerate(mask_fn(anchors, block, scores)):
            masked_scores = np.where(is_eligible, scores, INT64_INFO.min)
            for _ in range(k):
                best_idx = masked_scores.argmax(axis=1)
                new_hits = np.stack(
                    [
                        anchor_ids,
                        0 * row_idx + band,
                        block.ids[best_idx],
                        masked_scores[row_idx, best_idx],
                    ]
                )
                hits.append(new_hits[:, new_hits[-1] > INT64_INFO.min])
                masked_scores[row_idx, best_idx] = INT64_INFO.min

    anchor_id, band, vec_id, score = hits = np.hstack(hits)
    hits = hits[:, np.lexsort((vec_id, -score, band, anchor_id))]
    is_outside_top_k = np.zeros(hits.shape[1], bool)
    is_outside_top_k[k:] = (hits[:2, k:] == hits[:2, :-k]).all(axis=0)
    return hits[:, ~is_outside_top_k]


def _same_label_masks(
    anchors: pa.RecordBatch, block: Block, _: np.ndarray
) -> Iterator[np.ndarray]:
    anchor_ids, anchor_labels = (
        anchors[name].to_numpy()[:, None] for name in ("anchor_id", "label")
    )
    yield (block.labels == anchor_labels) & (block.ids != anchor_ids)


def _negative_band_masks(
    anchors: pa.RecordBatch, block: Block, scores: np.ndarray
) -> Iterator[np.ndarray]:
    is_negative = block.labels != anchors["label"].to_numpy()[:, None]
    bounds = (
        anchors["limits"].flatten().flatten().to_numpy().reshape(len(anchors), -1, 2, 1)
    )
    for low, high in bounds.transpose(1, 2, 0, 3):
        yield is_negative & (low <= scores) & (scores <= high)


def _negative_score_bounds(
    positives_df: DataFrame, num_positives: int, band: tuple[int, int]
) -> DataFrame:
    """Return the minimum and maximum allowed negative score for each anchor and positive rank."""

    def get_bounds_for_rank(rank: int) -> Column:
        bounds = F.max(F.when(F.col("positive_rank") == rank, F.col("limit")))
        return F.coalesce(bounds, F.lit([1, 0]).cast("array<long>"))

    low, high = (
        F.col("positive_score").cast("decimal(19)") * percent / 100 for percent in band
    )
    return (
        positives_df.withColumn(
            "limit", F.array(F.ceil(low), F.floor(high)).cast("array<long>")
        )
        .groupBy("anchor_id")
        .agg(
            F.array(
                *(get_bounds_for_rank(rank + 1) for rank in range(num_positives))
            ).alias("limits")
        )
    )


def _pack_blocks(candidates: DataFrame, block_components: int) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy() + 1
            for row_slice in split_by_weight(sizes, block_components):
                block = batch[row_slice].sort_by("vec_id")
                planes = [
                    plane.tobytes()
                    for plane in to_bit_planes(to_padded_matrix(block["vector"]))
                ]
                ids, labels = (
                    block[name].to_numpy().tobytes() for name in ("vec_id", "label")
                )
                yield pa.record_batch(
                    {"ids": [ids], "labels": [labels], "planes": [planes]}
                )

    return map_batches(
        candidates, pack_batches, "ids binary, labels binary, planes array<binary>"
    )


def _unpack_block(ids: bytes, labels: bytes, planes: list[bytes]) -> Block:
    ids = np.frombuffer(ids, np.int64)
    labels = np.frombuffer(labels, np.int64)
    shape = (len(planes), -1, len(ids))
    return Block(ids, labels, np.frombuffer(b"".join(planes), np.uint8).reshape(shape))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    integer_cols = (F.col(name).cast("long") for name in ("vec_id", "label"))
    typed_df = df.select(*integer_cols, F.col("vector").cast("array<long>"))
    return typed_df.dropna(subset=["vec_id", "label"]).filter(
        F.forall("vector", F.isnotnull)
    )
