"""Arrow and NumPy helpers for batch processing within a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024**2
SLICE_BYTES = 4 * 1024**2
# Per-row overhead, so that rows with empty text still count toward the batch size.
ROW_BYTES = 16


class WorkerSingleton[T]:
    """An object built lazily from a broadcast, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        worker_state = self._shared.value
        if "built" not in worker_state:
            worker_state["built"] = self._build(*worker_state["arguments"])
        return worker_state["built"]


def map_values(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply an Arrow array function to a string or binary column, a few megabytes at a time."""
    _set_default_batch_limit(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in split_by_weight(byte_lengths(batch), SLICE_BYTES):
                yield func(batch[row_slice])
        _release_memory()

    # Marked nondeterministic only to stop Catalyst from re-evaluating it for each filter on its result.
    return apply_in_slices.asNondeterministic()(values)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` on wide rows, using small batches and releasing unused memory afterwards."""
    _set_default_batch_limit(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `target_bytes` of `column` each."""
    for batch in batches:
        for row_slice in split_by_weight(byte_lengths(batch[column]), target_bytes):
            yield batch[row_slice]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like `slices`, but the output boundaries don't depend on how the input was batched."""

    def assign_batch_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + counts_to_offsets(
                byte_lengths(batch[column]) + ROW_BYTES
            )
            batch_ids, start_rows = np.unique(
                offsets[:-1] // target_bytes, return_index=True
            )
            for batch_id, (start, stop) in zip(
                batch_ids, pairwise([*start_rows, len(batch)])
            ):
                yield batch_id, batch[start:stop]
            bytes_seen = offsets[-1]

    for _, chunks in groupby(assign_batch_ids(), itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in chunks])


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Return contiguous slices of similar weight, each under `max_weight` excluding its last row."""
    total_weight = int(weights.sum()) + 1
    slice_ids = (
        counts_to_offsets(weights)[:-1] * -(-total_weight // max_weight) // total_weight
    )
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def to_binary(numbers: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack `numbers` into a binary array, with one value per pair of consecutive `offsets`."""
    byte_offsets = pa.array(offsets.astype(np.int64) * numbers.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(numbers)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    values: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat numbers and offsets. The zero-copy inverse of `to_binary`."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    numbers = np.frombuffer(
        memoryview(data_buffer or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return numbers, (byte_offsets - byte_offsets[0]) // numbers.itemsize


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    encoded = strings.cast(pa.binary()).dictionary_encode()
    unique_values = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_values), np.uint64, len(unique_values)
    )
    return hashes[encoded.indices.to_numpy()]


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = numbers.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Several times faster than `np.unique` on hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, since several copies of a batch are held off-heap."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers outlive tasks, and their allocators would retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
