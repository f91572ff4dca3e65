"""Daily transform job: publish the staging and mart layers, then run the data quality checks."""

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.checks.descriptions import (
    find_missing_descriptions,
    read_description_catalog,
)
from tallyhouse.checks.freshness import check_warehouse_freshness
from tallyhouse.checks.statements import statement_differences
from tallyhouse.marts import MARTS
from tallyhouse.models import Model, Tables
from tallyhouse.operators.joins import union_by_name, union_with_label
from tallyhouse.results import JobResult
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.descriptions import apply_descriptions
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging import STAGING_MODELS, updates

log = logging.getLogger(__name__)

LAYERS = {"staging": STAGING_MODELS, "marts": MARTS}


def transform(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    only: Collection[str] = (),
    *,
    incremental: bool = False,
    count_staging: bool = False,
) -> JobResult:
    """Rebuild all models, or those in `only`, and return one result row per mart and quality check.

    Quality checks run last and never roll back published tables: fresh data with a known issue is
    more useful than stale data, provided the run is reported as failed. Failing rows are stored in
    the `gates` layer.

    With `incremental`, all staging tables of ingested records are updated from new rows only.
    With `count_staging`, the result also includes one row per staging table.
    """
    spark = warehouse.spark
    tables = Tables(warehouse, settings)
    staging = publish_layer(
        tables, "staging", only, _incremental_models(warehouse) if incremental else ()
    )
    marts = publish_layer(tables, "marts", only)
    check_failures = _run_quality_checks(tables)
    status = (
        F.when(F.col("kind") != "gate", "published")
        .when(F.col("row_count") == 0, "passed")
        .otherwise("failed")
    )
    dfs_by_kind = {"mart": marts, "gate": check_failures} | (
        {"staging": staging} if count_staging else {}
    )
    counts_df = union_with_label(
        "kind",
        **{kind: count_table_rows(spark, dfs) for kind, dfs in dfs_by_kind.items()},
    )
    name_col = F.col("table_name").alias("object_name")
    summary_df = materialize(
        counts_df.select(name_col, "kind", status.alias("status"), "row_count"),
        "summary",
    )
    return JobResult(
        "transform", summary_df, summary_df.filter(F.col("status") == "failed")
    )


def publish_layer(
    tables: Tables,
    layer: str,
    only: Collection[str] = (),
    up_to_date: Collection[Model] = (),
) -> dict[str, DataFrame]:
    """Overwrite a layer's selected tables, except those in `up_to_date`, and read them all back.

    Unselected models are read from their last published version.
    """
    selected = _buildable_models(tables.warehouse, layer, only)
    stale = [model for model in selected if model not in up_to_date]
    for model in set(LAYERS[layer]) - set(stale):
        tables.use_published(model, layer)
    tables.share_inputs(stale)
    run_concurrently(
        tables.warehouse.spark, partial(tables.publish, layer=layer), stale
    )
    return {model.name: tables.read(model) for model in selected}


def count_table_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (`table_name`, `row_count`) for every table, including empty ones, in a single job."""
    name_col = F.explode(F.lit(list(tables)).cast("array<string>")).alias("table_name")
    zero_counts_df = spark.range(1, numPartitions=1).select(
        name_col, F.lit(0).alias("rows")
    )
    row_marker_dfs = (
        df.select(F.lit(name).alias("table_name"), F.lit(1).alias("rows"))
        for name, df in tables.items()
    )
    return (
        union_by_name([zero_counts_df, *row_marker_dfs])
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )


def validate(
    warehouse: Warehouse, settings: Settings = DEFAULTS, only: Collection[str] = ()
) -> list[str]:
    """Analyze the models and their descriptions without computing or writing anything."""
    tables = Tables(warehouse, settings, lazy=True)
    models = [
        model for layer in LAYERS for model in _buildable_models(warehouse, layer, only)
    ]
    for model in models:
        apply_descriptions(tables.read(model).schema, model.descriptions)
    return [model.name for model in models]


def _incremental_models(warehouse: Warehouse) -> list[Model]:
    updates.update_tables(warehouse)
    return [table.model for table in updates.get_maintained_tables(warehouse)]


def _buildable_models(
    warehouse: Warehouse, layer: str, only: Collection[str]
) -> list[Model]:
    """Return a layer's selected models, skipping any that depend on a missing source table."""
    if unknown := set(only) - {
        model.name for models in LAYERS.values() for model in models
    }:
        raise ValueError(f"no such models: {sorted(unknown)}")
    selected = [model for model in LAYERS[layer] if not only or model.name in only]
    required_tables = set().union(*(model.raw_tables for model in selected))
    missing_tables = {name for name in required_tables if not warehouse.has(name)}
    if skipped := [
        model.name for model in selected if model.raw_tables & missing_tables
    ]:
        log.warning(
            "skipping %s: there is no %s",
            ", ".join(skipped),
            " or ".join(sorted(missing_tables)),
        )
    return [model for model in selected if model.name not in skipped]


def _run_quality_checks(tables: Tables) -> dict[str, DataFrame]:
    """Write the failing rows of each quality check and return them keyed by check name."""
    warehouse = tables.warehouse
    published = [table for layer in LAYERS for table in warehouse.tables(layer)]
    checks = {
        "check_descriptions": find_missing_descriptions(
            read_description_catalog(warehouse.spark, published)
        ),
        "check_freshness": check_warehouse_freshness(warehouse, tables.settings).filter(
            "is_stale"
        ),
    }
    if all(map(warehouse.has, statement_differences.raw_tables)):
        checks["check_statements_tie"] = tables.build(statement_differences)

    def write_failures(check_name: str) -> DataFrame:
        return warehouse.table("gates", check_name).replace(
            checks[check_name], "What failed the gate last run."
        )

    return dict(zip(checks, run_concurrently(warehouse.spark, write_failures, checks)))
