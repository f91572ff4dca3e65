"""Detect staging columns that read a field the source has never sent or has stopped sending.

An unreadable field becomes null without raising an error, so a mistyped path or a renamed field
would otherwise show up only as understated metrics.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.models import Model
from tallyhouse.staging import STAGING_MODELS

_FEED_KEY = ["source_name", "entity"]
_COLUMN_KEY = ["table_name", "column_name", *_FEED_KEY]


def path_findings(
    profile_df: DataFrame,
    max_inactive_days: int,
    models: Iterable[Model] = STAGING_MODELS,
) -> DataFrame:
    """Validate the payload paths in `models` against a field profile, returning a row per column.

    `status` is the first that applies: 'no_records' if the entity has no fields at all;
    'never_sent' if none of the column's paths occurs; 'no_value' if they contain only objects,
    arrays or nulls; 'stopped' if they were last seen more than `max_inactive_days` before the
    entity's latest load; otherwise 'ok'. `profile_df` is scanned twice.
    """
    nodes = (node for model in models for node in (model, *model.inputs))
    model_nodes = (node for node in nodes if isinstance(node, Model))
    declared_paths = [
        (
            model.name,
            column,
            model.inputs[0].removeprefix("raw_"),
            model.first_step.entity,
            path,
        )
        for model in model_nodes
        for column, paths in model.paths.items()
        for path in paths
    ]
    schema = ", ".join(f"{name} string" for name in (*_COLUMN_KEY, "path"))
    scalar_count = F.expr("strings + numbers + booleans")
    column_stats_df = (
        profile_df.sparkSession.createDataFrame(declared_paths, schema)
        .join(profile_df, [*_FEED_KEY, "path"], "left")
        .groupBy(_COLUMN_KEY)
        .agg(
            F.array_join(F.sort_array(F.collect_set("path")), " | ").alias("paths"),
            sum_or_zero(scalar_count).alias("values_seen"),
            F.max("last_loaded_at").alias("last_seen_at"),
        )
    )
    last_load_df = profile_df.groupBy(_FEED_KEY).agg(
        F.max("last_loaded_at").alias("last_load")
    )
    inactive_interval = F.col("last_load") - F.col("last_seen_at")
    status = (
        F.when(F.isnull("last_load"), "no_records")
        .when(F.isnull("last_seen_at"), "never_sent")
        .when(F.col("values_seen") == 0, "no_value")
        .when(
            inactive_interval > F.make_dt_interval(F.lit(max_inactive_days)), "stopped"
        )
        .otherwise("ok")
    )
    joined_df = column_stats_df.join(last_load_df, _FEED_KEY, "left")
    return joined_df.select(
        *_COLUMN_KEY, "paths", "values_seen", "last_seen_at", status.alias("status")
    )
