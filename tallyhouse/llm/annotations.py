"""Join per-document annotations back to the corpus, avoiding a text shuffle where possible.

Operators reduce texts to keys and hashes, shuffle only those, and produce a narrow annotation table
for the affected documents. That table is broadcast if its estimated size is within
`BROADCAST_BYTES`; otherwise both sides are shuffled. The result is the same either way.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import materialize

BROADCAST_BYTES = 64 * 1024**2
# Estimated hash table footprint of a row with a key and a few numeric columns.
ROW_BYTES = 96


def document_key(*content_cols: str) -> Column:
    """Build a join key that works even if `doc_id` is null or reused. Identical rows share a key."""
    return F.struct(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text", *content_cols).alias("content"),
    )


def materialize_with_broadcast_hint(
    df: DataFrame, array_bytes: Column | None = None
) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it is small enough.

    Rows must hold only a few numeric values, apart from arrays whose size is given by `array_bytes`.
    """
    return broadcast_if_small(materialize(df, "notes"), array_bytes)


def broadcast_if_small(
    materialized_df: DataFrame, array_bytes: Column | None = None
) -> DataFrame:
    """Like `materialize_with_broadcast_hint`, for a DataFrame that is already materialized."""
    row_bytes = (
        F.lit(ROW_BYTES)
        if array_bytes is None
        else array_bytes.cast("long") + ROW_BYTES
    )
    estimated_bytes = materialized_df.select(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if estimated_bytes <= BROADCAST_BYTES
        else materialized_df
    )


def join_annotations(
    docs: DataFrame,
    key: Column,
    notes: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `notes` to `docs`, then add or replace the columns returned by `columns(note)`.

    `notes` must have one row per `key`, with a `note` column. The note is null for unmatched
    documents. Temporary column names avoid collisions with the columns of `docs`.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    note_col = temp_column_name()
    aliased_notes = notes.select(
        F.col("key").alias(right_key), F.col("note").alias(note_col)
    )
    # Compute the key before the join so the text isn't shuffled unless it is used downstream.
    joined = docs.withColumn(left_key, key).join(
        aliased_notes, F.col(left_key) == F.col(right_key), "left"
    )
    return joined.withColumns(dict(columns(F.col(note_col)))).drop(
        left_key, right_key, note_col
    )


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
