"""Compute each row's enclosing sections in long documents with a parallel prefix scan.

Matching nested sections requires a stack, which window functions cannot express. Each document is
split into chunks, and each chunk is reduced to the few open/close steps that don't cancel within
it. Only those steps are replayed sequentially to get each chunk's initial stack, after which all
chunks are processed in parallel.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.python_rows import pickle_by_value

CHUNK_ROWS = 4096
SECTION_PATH_COLUMN = "section_path"

Path = tuple[str, ...]


def with_section_path(
    df: DataFrame,
    document_col: str,
    order_col: str,
    opens: Column,
    closes: Column,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add `section_path`: each row's enclosing sections, outermost first, excluding its own.

    `order_col` is the row number within a document. `opens` and `closes` give the name of the
    section that a row opens or closes; both are null for other rows. A close ends the innermost
    section with that name (case-insensitive) and any sections nested in it, and is a no-op if no
    such section is open. `df` is evaluated twice.
    """
    chunk_index = F.floor(F.col(order_col) / chunk_rows)
    chunk_key = F.struct(
        F.col(document_col).alias("document"), chunk_index.alias("number")
    )
    annotated_df = df.withColumns(
        {"_chunk": chunk_key, "_opens": opens, "_closes": closes}
    )

    is_step = F.isnotnull("_opens") | F.isnotnull("_closes")
    steps = F.sort_array(
        F.collect_list(F.when(is_step, F.struct(order_col, "_opens", "_closes")))
    )
    chunks_df = annotated_df.groupBy("_chunk").agg(steps.alias("steps"))
    reduced_df = chunks_df.mapInArrow(
        pickle_by_value(_reduce_chunk_steps), chunks_df.schema
    )
    reduced_df = reduced_df.withColumn(
        SECTION_PATH_COLUMN, F.lit(None).cast("array<string>")
    )
    sorted_chunks_df = reduced_df.repartition("_chunk.document").sortWithinPartitions(
        "_chunk"
    )
    start_paths_df = sorted_chunks_df.mapInArrow(
        pickle_by_value(_compute_chunk_start_paths), reduced_df.schema
    ).drop("steps")

    # A chunk's start-path row has a null `order_col`, so it sorts before the chunk's data rows.
    sorted_df = (
        union_by_name([annotated_df, start_paths_df])
        .repartition("_chunk")
        .sortWithinPartitions("_chunk", order_col)
    )
    paths_df = sorted_df.mapInArrow(
        pickle_by_value(_compute_row_paths), sorted_df.schema
    )
    return paths_df.drop("_chunk", "_opens", "_closes")


def _reduce_chunk_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _replaced(
            batch,
            "steps",
            [_cancel_matched_steps(steps.as_py()) for steps in batch["steps"]],
        )


def _cancel_matched_steps(steps: list[dict]) -> list[dict]:
    """Remove sections that both open and close within `steps`, preserving the effect on any stack.

    Whether an unmatched close also ends the chunk's open sections depends on the stack before the
    chunk, so steps are never cancelled across one.
    """
    remaining_steps, stack = [], ()
    for step in steps:
        still_open = _close_section(stack, step["_closes"])
        if closed_count := len(stack) - len(still_open):
            del remaining_steps[-closed_count:]
            stack = still_open
        else:
            remaining_steps.append(step)
            stack = () if step["_opens"] is None else (*stack, step["_opens"])
    return remaining_steps


def _compute_chunk_start_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    document, path = None, ()
    for batch in batches:
        start_paths = []
        for chunk, steps in zip(batch["_chunk"].to_pylist(), batch["steps"]):
            if chunk["document"] != document:
                document, path = chunk["document"], ()
            start_paths.append(path)
            for step in steps.as_py():
                path = _opened(_close_section(path, step["_closes"]), step["_opens"])
        yield _replaced(batch, SECTION_PATH_COLUMN, start_paths)


def _compute_row_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path = ()
    for batch in batches:
        paths = []
        columns = (
            batch[name].to_pylist()
            for name in (SECTION_PATH_COLUMN, "_opens", "_closes")
        )
        for start_path, opens, closes in zip(*columns):
            paths.append(
                _close_section(path, closes)
                if start_path is None
                else tuple(start_path)
            )
            path = _opened(paths[-1], opens)
        yield _replaced(batch, SECTION_PATH_COLUMN, paths).filter(
            batch[SECTION_PATH_COLUMN].is_null()
        )


def _opened(path: Path, name: str | None) -> Path:
    return path if name is None else (*path, name)


def _close_section(path: Path, name: str | None) -> Path:
    if name is None:
        return path
    matching_depths = (
        depth for depth, section in enumerate(path) if section.lower() == name.lower()
    )
    return path[: max(matching_depths, default=len(path))]


def _replaced(batch: pa.RecordBatch, name: str, values: list) -> pa.RecordBatch:
    field = batch.schema.field(name)
    return batch.set_column(
        batch.schema.get_field_index(name), field, pa.array(values, field.type)
    )
