"""Derive current state from append-only change logs, using each source's versioning rules."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, is_true
from tallyhouse.operators.joins import lookup_join, union_by_name

# The payload is the final tiebreaker, so the result never depends on row order.
ORDER_BY_MODIFIED = ("_modified_at", "_loaded_at", "payload")
ORDER_BY_LOADED = ("_loaded_at", "payload")


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` descending with nulls last.

    Spark plans this as a window group limit on both sides of the shuffle, so a skewed key
    shuffles one row per input task rather than all of its rows.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_latest_version(
    raw_df: DataFrame,
    order_by: Sequence[ColumnOrName] = ORDER_BY_MODIFIED,
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to the latest version of each record ID.

    Apply payload filters afterwards; filtering first can select an outdated version.
    """
    keyed_df = raw_df.filter(F.col("_source_id").isNotNull())
    return get_top_row_per_key(keyed_df, [*within, "_source_id"], order_by)


def with_version_as_of(df: DataFrame, raw_df: DataFrame, time_col: str) -> DataFrame:
    """Add the `payload` that was current for each row's `_source_id` as of `time_col`, or null.

    This as-of join avoids pairing every row with every version. Both inputs are aggregated to one
    row per record and timestamp, and a running maximum selects the version, so the size of a
    record's window partition is bounded by the number of runs.
    """
    requests_df = df.select("_source_id", time_col, F.lit(True).alias("is_asked"))
    versions_df = lookup_join(
        raw_df, requests_df.select("_source_id").distinct(), "_source_id", "left_semi"
    )
    loads_df = versions_df.select(
        "_source_id",
        F.col("_loaded_at").alias(time_col),
        F.struct(*ORDER_BY_MODIFIED).alias("version"),
    )
    running_window = Window.partitionBy("_source_id").orderBy(time_col)
    as_of_df = (
        union_by_name([loads_df, requests_df])
        .groupBy("_source_id", time_col)
        .agg(F.max("version").alias("version"), F.bool_or("is_asked").alias("is_asked"))
        .withColumn("payload", F.max("version").over(running_window)["payload"])
        .filter("is_asked")
    )
    return lookup_join(
        df, as_of_df.select("_source_id", time_col, "payload"), ["_source_id", time_col]
    )


def get_latest_listed_version(
    raw_df: DataFrame,
    order_by: Sequence[ColumnOrName] = ORDER_BY_MODIFIED,
    add_order_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the latest version of each record that is present in the most recent run.

    Use this for sources that send a full snapshot on each run, where a missing record means it
    was deleted. `add_order_columns` adds any columns that `order_by` needs. It is not applied to
    the scans that find the most recent run's record IDs.
    """
    keyed_df = raw_df.filter(F.col("_source_id").isNotNull())
    runs_df = keyed_df.groupBy("_run_id").agg(F.max("_loaded_at").alias("_loaded_at"))
    latest_run_id = runs_df.agg(
        F.max(F.struct("_loaded_at", "_run_id"))["_run_id"]
    ).scalar()
    current_ids_df = (
        keyed_df.filter(F.col("_run_id") == latest_run_id)
        .select("_source_id")
        .distinct()
    )
    return get_latest_version(add_order_columns(keyed_df), order_by).join(
        current_ids_df, "_source_id", "left_semi"
    )


def get_latest_load_times(raw_df: DataFrame, group_col: str) -> DataFrame:
    """Return the latest load timestamp for each group."""
    keyed_df = raw_df.filter(F.col(group_col).isNotNull())
    return keyed_df.groupBy(group_col).agg(F.max("_loaded_at").alias("_loaded_at"))


def get_latest_snapshot(
    raw_df: DataFrame, group_col: str, load_times_df: DataFrame
) -> DataFrame:
    """Return all rows from each group's latest load, as given by `get_latest_load_times`.

    Rows missing from that load are never backfilled from older loads.
    """
    # Most of the table is superseded loads, so filter them out at the scan instead of the join.
    recent_df = raw_df.filter(
        F.col("_loaded_at") >= load_times_df.agg(F.min("_loaded_at")).scalar()
    )
    return lookup_join(recent_df, load_times_df, [group_col, "_loaded_at"], "left_semi")


def get_latest_file_version(
    raw_df: DataFrame, file_col: str, version_col: str
) -> DataFrame:
    """Return all rows of each file's most recently loaded version, which may not be the highest."""
    loads_df = raw_df.groupBy(file_col, version_col).agg(
        F.max("_loaded_at").alias("_loaded_at")
    )
    latest_df = get_top_row_per_key(
        loads_df, [file_col], ["_loaded_at", version_col]
    ).dropna(subset=[version_col])
    return lookup_join(
        raw_df, latest_df, [file_col, version_col], "left_semi", match_nulls=True
    )


def get_latest_pull_markers(markers_df: DataFrame, partition_col: str) -> DataFrame:
    """Return the marker of the latest completed pull for each partition, such as a day."""
    return get_top_row_per_key(
        markers_df.dropna(subset=[partition_col]),
        [partition_col],
        ["_loaded_at", "_run_id"],
    )


def get_latest_pull_records(
    records_df: DataFrame, markers_df: DataFrame, partition_col: str
) -> DataFrame:
    """Return only the records from each partition's latest completed pull.

    An empty pull therefore clears the partition.
    """
    return lookup_join(
        records_df,
        get_latest_pull_markers(markers_df, partition_col),
        [partition_col, "_run_id"],
        "left_semi",
    )


def deduplicate_overlapping_exports(
    lines_df: DataFrame, exports_df: DataFrame, within: str, date_col: str
) -> DataFrame:
    """Drop each line whose date is also covered by a strictly shorter export.

    Both DataFrames have `period_start` and `period_end`; each line carries the period of its own
    export. Periods are exploded to one row per day, which turns a range join into an equi-join.
    """
    period_length = F.datediff("period_end", "period_start")
    period_dates = F.explode(F.sequence("period_start", "period_end"))
    shortest_period_df = (
        exports_df.select(within, "period_start", "period_end")
        .filter(period_length >= 0)
        .distinct()
        .select(within, period_length.alias("length"), period_dates.alias(date_col))
        .groupBy(within, date_col)
        .agg(F.min("length").alias("_shortest"))
    )
    joined_df = lookup_join(lines_df, shortest_period_df, [within, date_col])
    return joined_df.filter(~is_true(F.col("_shortest") < period_length)).drop(
        "_shortest"
    )


def flag_superseded(
    lines_df: DataFrame, group_cols: Sequence[str], is_revised_col: str
) -> DataFrame:
    """Add `is_superseded`, which is true for original lines whose group has a revised line."""
    revised_groups_df = (
        lines_df.filter(is_revised_col)
        .select(*group_cols, F.lit(True).alias("is_superseded"))
        .distinct()
    )
    flagged_df = lookup_join(lines_df, revised_groups_df, group_cols, match_nulls=True)
    return flagged_df.withColumn(
        "is_superseded", is_true("is_superseded") & ~is_true(is_revised_col)
    )
