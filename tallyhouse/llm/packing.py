"""Pack documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Only documents
longer than a sequence are split, into full context windows plus a remainder. The pieces are then
placed longest first, each in the open window with the least remaining space that fits it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    WorkerSingleton,
    map_batches,
    rebatch_by_size,
    run_positions,
    counts_to_offsets,
    to_binary,
)
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, WordEncoder

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
POOL_BYTES = 8 * 1024**2
# A sequence id holds the window index in this many low bits, and the partition id above them.
WINDOW_BITS = 33


class BestFitPacker:
    """Best-fit packer for fixed-capacity windows, using a segment tree over their free space.

    Leaf `r` represents the windows with space for exactly `r` more tokens. Each node stores the
    maximum free space in its subtree, so a single descent finds the tightest fit.
    """

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(capacity)]

    def place_decreasing(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place pieces longest first and return their windows and offsets. Ties keep input order."""
        order = np.argsort(-lengths, kind="stable")
        placements = np.empty((len(lengths), 2), np.int64)
        placements[order] = [self._place(length) for length in lengths[order].tolist()]
        return placements[:, 0], placements[:, 1]

    def _place(self, length: int) -> tuple[int, int]:
        if self._most_room[1] >= length:
            free_space = self._tightest(length)
            window = self._with_room[free_space].pop()
            self._update(free_space)
        else:
            window, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(window)
            self._update(free_space - length)
        return window, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _update(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        tree[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    encoder: WorkerSingleton[WordEncoder],
    capacity: int = 2048,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a sequence.

    `start` is the piece's token offset in the document, and `offset` is its token offset in the
    sequence. `doc_tokens` is the document's total token count, including the end-of-document token.
    Sequence ids are unique but not consecutive.

    Documents are first hash-partitioned by id, so every task gets the same mix of lengths and
    sources regardless of input order. A task buffers the tokens of up to `pool_bytes` of text at a
    time, and its windows stay open across batches. Rows are sorted within each partition, so a
    retried task produces the same sequences.

    Null or empty text encodes to just the end-of-document token. Texts are never truncated. Every
    row is packed, including duplicates and rows with null ids. Empty input gives empty output, and
    other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity)
        for batch in rebatch_by_size(batches, "text", pool_bytes):
            token_ids, doc_offsets = encoder.get().encode(batch["text"])
            doc_tokens = np.diff(doc_offsets)
            doc_index, piece_index = run_positions(-(-doc_tokens // capacity))
            lengths = np.minimum(
                doc_tokens[doc_index] - piece_index * capacity, capacity
            )
            window, offset = packer.place_decreasing(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": piece_index * capacity,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_index],
                    "sequence_id": (batch["part"][0].as_py() << WINDOW_BITS) + window,
                    "offset": offset,
                    "ids": to_binary(token_ids, counts_to_offsets(lengths)),
                }
            )

    partitioned = (
        docs.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id").alias("lot")
        )
        .hint("rebalance", "lot")
        .sortWithinPartitions("lot", "doc_id", "text")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    return map_batches(partitioned, pack_partition, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `ids` padded to `capacity`, `doc_ids` and `lengths`.

    Pieces are ordered by offset, and null document ids are preserved in `doc_ids`. Empty input
    gives empty output, and other columns are ignored.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padding = F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(token_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        )
    )
