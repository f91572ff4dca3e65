"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import or_zero


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    salt: str | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which must have one row per join key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    the skewed partitions of `df`. It can only split a join that reads directly from two shuffles,
    which is not the case when the lookup table was just grouped by the same key. Joining on a
    struct of the keys forces dedicated shuffles.

    Null is often the hottest key. Unless `match_nulls` is set, null-key rows are filtered before
    the shuffle if the join would drop them, and otherwise salted by the `salt` column, if given.
    """
    keys = [on] if isinstance(on, str) else list(on)
    keys_sql = ", ".join(keys)
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    salt_expr = "0"
    if not match_nulls:
        lookup_df = lookup_df.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            df = df.filter(keys_not_null)
        elif salt:
            salt_expr = f"if({keys_not_null}, 0, hash({salt}))"
    keyed_df = lookup_df.selectExpr(
        f"struct({keys_sql}, 0 AS salt) AS _key", f"* EXCEPT ({keys_sql})"
    )
    return df.join(
        keyed_df, F.expr(f"struct({keys_sql}, {salt_expr} AS salt) = _key"), how
    ).drop("_key")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(name: str, **dfs: DataFrame) -> DataFrame:
    """Apply `union_by_name`, labelling each DataFrame's rows with its keyword in column `name`."""
    return union_by_name(
        df.select(F.lit(label).alias(name), "*") for label, df in dfs.items()
    )


def explode_match_keys(
    df: DataFrame, keys: Iterable[tuple[str, Column]], *passthrough_cols: str
) -> DataFrame:
    """Explode each row into one row per non-null (kind, key); `rule` is its index in `keys`."""
    entries = (
        F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in keys
    )
    return (
        df.select(
            *passthrough_cols, F.posexplode(F.array(*entries)).alias("rule", "entry")
        )
        .select(*passthrough_cols, "rule", "entry.*")
        .filter(F.col("key").isNotNull())
    )


def build_unique_key_index(
    df: DataFrame, keys: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    """Map each (kind, key) to the `columns` of its only row. Ambiguous keys are excluded."""
    return (
        explode_match_keys(df, keys.items(), *columns)
        .groupBy("kind", "key")
        .agg(F.count("*").alias("holders"), F.min(F.struct(*columns)).alias("holder"))
        .filter(F.col("holders") == 1)
        .select("kind", "key", "holder.*")
    )


def find_waterfall_matches(
    df: DataFrame,
    rules: Sequence[tuple[str, Column]],
    index_df: DataFrame,
    *passthrough_cols: str,
) -> DataFrame:
    """Return the index matches for all (kind, key) rules; the lowest `rule` takes precedence.

    Uses a single join, because a chain of left joins would shuffle the rows once per rule.
    """
    return lookup_join(
        explode_match_keys(df, rules, *passthrough_cols),
        index_df,
        ["kind", "key"],
        "inner",
    )


def with_events_since(
    df: DataFrame, events_df: DataFrame, on: str, date_col: str, detail: Column
) -> DataFrame:
    """Add `event_count` and `first_event` for events with a row's key on or after its date.

    Both DataFrames must have the `on` and `date_col` columns. `first_event` holds the earliest
    date and the minimum `detail` on that date. To avoid a range join, both sides are aggregated
    to one row per key and date, and a running total is computed in descending date order. Each
    window partition therefore has at most one row per calendar day, however skewed the key is.
    """
    event_structs_df = events_df.select(
        on, date_col, F.struct(date_col, detail.alias("detail")).alias("event")
    )
    daily_df = (
        union_by_name([event_structs_df, df.select(on, date_col)])
        .dropna(subset=[on, date_col])
        .groupBy(on, date_col)
        .agg(
            F.count("event").alias("events"),
            F.min("event").alias("event"),
            F.count("*").alias("all"),
        )
    )
    window = Window.partitionBy(on).orderBy(F.desc(date_col))
    cumulative_df = daily_df.withColumns(
        {
            "event_count": F.sum("events").over(window),
            "first_event": F.min("event").over(window),
        }
    ).filter(F.col("all") > F.col("events"))
    joined_df = lookup_join(
        df,
        cumulative_df.select(on, date_col, "event_count", "first_event"),
        [on, date_col],
    )
    return joined_df.withColumn("event_count", or_zero("event_count"))
