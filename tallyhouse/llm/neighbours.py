"""Compare each document's fingerprint with those of the next document and an edited copy."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import or_empty
from tallyhouse.llm.columns import lower_bound
from tallyhouse.llm.fingerprints import OrderMinHash


def compare_with_neighbours(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Score each row's fingerprint similarity to the next row and to an edited copy of its text.

    `edit_fn` builds the edited copy from the row's text and the next row's. The output columns are
    `doc_id`, `text`, `edited`, `fingerprint`, `edited_fingerprint`, and the similarity scores
    `near_edited` and `near_next`, which range from 0 to 1.

    Null text is treated as empty, and texts are never truncated. Rows are ordered by id, nulls
    first, then by text. A duplicate row is compared with its copy, and a single-row input with
    itself. Empty input gives empty output, and other columns are ignored.
    """
    fingerprint = OrderMinHash().fingerprint
    similarity = OrderMinHash().likeness
    fingerprinted = docs.select(
        "doc_id",
        or_empty("text").alias("text"),
        fingerprint(F.col("text")).alias("fingerprint"),
    )
    return (
        with_next_row(fingerprinted)
        .withColumn("edited", edit_fn(F.col("text"), F.col("next.text")))
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "text",
            "edited",
            "fingerprint",
            "edited_fingerprint",
            similarity(F.col("fingerprint"), F.col("edited_fingerprint")).alias(
                "near_edited"
            ),
            similarity(F.col("fingerprint"), F.col("next.fingerprint")).alias(
                "near_next"
            ),
        )
    )


def with_next_row(df: DataFrame) -> DataFrame:
    """Add a `next` struct with the following row, ordered by id (nulls first) and then text.

    The last row wraps around to the first. Rows are range-partitioned on ids that occur in the
    data, and each range's first rows are replicated to the end of the previous range, flagged as
    `guest`. This takes a single shuffle and avoids an unpartitioned window.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    num_ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [i / num_ranges for i in range(num_ranges)]
    min_key, split_points = df.select(
        F.min(sort_key), F.percentile_approx(sort_key, quantiles)
    ).first()
    range_starts = F.lit(sorted({min_key or 0, *(split_points or ())})).cast(
        "array<long>"
    )

    insertion_index = lower_bound(range_starts, sort_key)
    is_range_start = F.get(range_starts, insertion_index).eqNullSafe(sort_key)
    replica_flags = F.when(is_range_start, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    range_id = insertion_index - 1 + is_range_start.cast("int")
    window = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    lead_cols = (F.lead(name).over(window).alias(name) for name in df.columns)
    return (
        df.withColumn("guest", F.explode(replica_flags))
        .withColumn("range", F.pmod(range_id - F.col("guest"), F.size(range_starts)))
        .withColumn("next", F.struct(*lead_cols))
        .filter("guest = 0")
        .drop("guest", "range")
    )
