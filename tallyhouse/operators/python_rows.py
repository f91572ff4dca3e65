"""Arrow-based Python execution for logic with no Spark built-in: binary, tree and stack parsing."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.text import ColumnOrName, to_column

ROWS_PER_BATCH = 10_000


def pickle_by_value(func: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[ColumnOrName],
    output_schema: pa.Schema,
    keep: Sequence[str],
    is_costly: bool = True,
) -> DataFrame:
    """Flat-map each row through `func(*input_cols)`, passing the `keep` columns through.

    Results are streamed in small batches, so a task holds at most one input row's expansion in
    memory. Set `is_costly` if `func` is expensive per byte relative to a shuffle. The input is
    then rebalanced first, because a filter may have left all matching rows in a few partitions.
    """
    func, keep, batch_size = pickle_by_value(func), list(keep), ROWS_PER_BATCH
    input_names = [f"_input{index}" for index in range(len(input_cols))]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (index, *row)
                for index, args in enumerate(zip(*batch.select(input_names).columns))
                for row in func(*(arg.as_py() for arg in args))
            )
            for chunk in batched(rows, batch_size):
                source_indices, *columns = zip(*chunk)
                passthrough_arrays = (
                    batch.select(keep).take(pa.array(source_indices)).columns
                )
                output_arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, output_schema)
                ]
                yield pa.record_batch(
                    passthrough_arrays + output_arrays, names=keep + output_schema.names
                )

    schema = StructType(
        [df.schema[name] for name in keep] + from_arrow_schema(output_schema).fields
    )
    input_df = df.select(
        *keep,
        *(to_column(col).alias(name) for col, name in zip(input_cols, input_names)),
    )
    return (input_df.hint("rebalance") if is_costly else input_df).mapInArrow(
        process_batches, schema
    )
