"""Store a corpus as a single stream of token ids in grammar-compressed shards.

The folder holds two Parquet tables, so Spark's commit protocol discards the output of failed tasks.

- `shards` has one row per shard: its `part`, its `offset` in that part and its `n_tokens`; its
  documents' `doc_ids` and `doc_tokens`; and its `Grammar` as `first_rule`, `rules`, `lengths` and
  `symbols`, the last three serialized with `pack_numbers`.
- `parts` has one row per write task, with `part_start`, the offset of its ids in the stream. It is
  written last, so a folder without it is incomplete and can't be read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    WorkerSingleton,
    map_batches,
    split_by_weight,
    slices,
    counts_to_offsets,
    to_binary,
)
from tallyhouse.llm.grammar import Grammar
from tallyhouse.llm.tokens import WordEncoder

SHARDS_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "first_rule long, rules binary, lengths binary, symbols binary"
)
PARTS = "part int, part_start long"
SHARD_TOKENS = 1 << 18
# A rule takes the space of three symbols, and half of a pair's occurrences may be lost to overlaps.
MIN_PAIR_COUNT = 8
# Rows are megabytes wide, so check the page size after every row instead of every 100 rows.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 1024**2),
    "parquet.page.size.row.check.min": "1",
}


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoder: WorkerSingleton[WordEncoder],
    shard_tokens: int = SHARD_TOKENS,
    min_pair_count: int = MIN_PAIR_COUNT,
) -> None:
    """Tokenize documents and write them in `doc_id` order to a folder with no existing shards.

    Each shard holds whole documents, up to about `shard_tokens` tokens, and has its own grammar.

    A null or empty text is encoded as just the end id, and a very long text produces an oversized
    shard. Null `doc_id`s sort first. Rows with a duplicate `doc_id` are all written, ordered by
    text. Empty input produces a folder that reads as empty. Other columns are ignored.
    """
    if min_pair_count < 2:
        raise ValueError("a pair must occur at least twice to become a rule")

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in slices(batches, "text"):
            ids, doc_offsets = encoder.get().encode(batch["text"])
            doc_tokens = np.diff(doc_offsets)
            for rows in split_by_weight(doc_tokens, shard_tokens):
                start = doc_offsets[rows.start]
                stop = doc_offsets[rows.stop]
                grammar = Grammar.of(ids[start:stop], min_pair_count)
                yield pa.record_batch(
                    {
                        "part": batch["part"][:1],
                        "offset": [offset + start],
                        "n_tokens": [stop - start],
                        "doc_ids": pa.array(
                            [batch["doc_id"][rows]], pa.list_(pa.int64())
                        ),
                        "doc_tokens": [doc_tokens[rows]],
                        "first_rule": [grammar.first_rule],
                        "rules": [pack_numbers(grammar.rules.ravel())],
                        "lengths": [pack_numbers(grammar.lengths)],
                        "symbols": [pack_numbers(grammar.symbols)],
                    }
                )
            offset += len(ids)

    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    shards = map_batches(sorted_docs, compress_partition, SHARDS_SCHEMA)
    shards.write.options(**PARQUET_OPTIONS).parquet(f"{folder}/shards")

    written_shards = docs.sparkSession.read.schema(SHARDS_SCHEMA).parquet(
        f"{folder}/shards"
    )
    part_sizes = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its `doc_id`, `start` offset, `n_tokens` and `ids`."""

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _decode_grammars(batches):
            doc_offsets = counts_to_offsets(shard["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + doc_offsets[:-1],
                    "n_tokens": shard["doc_tokens"],
                    "ids": to_binary(
                        grammar.extract(0, shard["n_tokens"]), doc_offsets
                    ),
                }
            )

    output_schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(_read_shards(spark, folder), decompress_partition, output_schema)


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Return the token `ids` in [start, stop) as one row per shard, each with its `start` offset.

    Only the requested range is decompressed. The range is clipped to the bounds of the stream.
    """

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _decode_grammars(batches):
            ids = grammar.extract(
                shard["low"] - shard["start"], shard["high"] - shard["start"]
            )
            yield pa.record_batch({"start": [shard["low"]], "ids": [ids.tobytes()]})

    clipped_bounds = {
        "low": F.greatest("start", F.lit(start)),
        "high": F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)),
    }
    # Collect the part range before the scan so that predicate pushdown can skip other parts' files.
    first_part, last_part = (
        _read_parts(spark, folder)
        .select(
            F.max(F.when(F.col("part_start") <= start, F.col("part"))),
            F.max(F.when(F.col("part_start") < stop, F.col("part"))),
        )
        .first()
    )
    overlapping_shards = (
        _read_shards(spark, folder)
        .filter(F.col("part").between(first_part or 0, last_part or 0))
        .withColumns(clipped_bounds)
        .filter("low < high")
    )
    return map_batches(
        overlapping_shards, decompress_partition, "start long, ids binary"
    )


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Serialize as a 32-bit count, each number's low 16 bits, then a bitmap per high bit in use."""
    high_bits = range(16, int(numbers.max(initial=0)).bit_length())
    bitmaps = (np.packbits(numbers & (1 << bit) != 0).tobytes() for bit in high_bits)
    return b"".join(
        [len(numbers).to_bytes(4, "little"), numbers.astype("<u2").tobytes(), *bitmaps]
    )


def unpack_numbers(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:4], "little")
    numbers = np.frombuffer(packed, "<u2", count, 4).astype(np.int32)
    bitmaps = np.frombuffer(packed, np.uint8, offset=4 + 2 * count)
    for bit, bitmap in enumerate(bitmaps.reshape(-1, (count + 7) // 8 or 1), 16):
        numbers |= np.unpackbits(bitmap, count=count).astype(np.int32) << bit
    return numbers


def _read_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PARTS).parquet(f"{folder}/parts")


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/shards")
    # The parts table is safe to broadcast: it holds only two numbers per write task.
    joined = shards.join(F.broadcast(_read_parts(spark, folder)), "part")
    return joined.withColumn("start", F.col("part_start") + F.col("offset"))


def _decode_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            [shard] = batch.slice(row_index, 1).to_pylist()
            rules, lengths, symbols = (
                unpack_numbers(shard[name]) for name in ("rules", "lengths", "symbols")
            )
            yield shard, Grammar(
                shard["first_rule"], rules.reshape(-1, 2), lengths, symbols
            )
