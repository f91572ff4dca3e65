"""Ingest the invoices and change orders fetched for the projects on the billing worklist."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    build_json_object,
    json_text,
    to_json_value,
    parse_payload,
)
from tallyhouse.functions.text import is_true
from tallyhouse.ingest.pulls import PullLoad
from tallyhouse.ingest.sweep import billing_worklist
from tallyhouse.models import Tables
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.versions import with_version_as_of
from tallyhouse.results import JobResult
from tallyhouse.session import materialize
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.api_pages import (
    REQUEST_KEY_COLUMNS,
    first_json_array,
    is_successful_response,
    is_resource_gone,
    get_latest_responses,
    json_array_at,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.records import filter_by_entity

ENTITY = "v2_project_billing"
# Maps each list field in a billing record to the sweep pull that populates it.
PULL_ENTITIES = {
    "invoices": "project_invoices",
    "change_orders": "project_change_orders",
}


def filter_sweep_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(
        (F.col("source_name") == "projects")
        & F.col("entity").isin(*PULL_ENTITIES.values())
    )


def land_project_billing(
    warehouse: Warehouse, pages: DataFrame, settings: Settings = DEFAULTS
) -> JobResult:
    """Land one record per due project whose invoices and change orders have both been fetched.

    Empty lists are landed too, so that invoice deletions propagate. For that reason, a malformed
    response is reported rather than treated as an empty list. Projects that were not found or not
    fetched remain due.
    """
    return _land_billing_pages(
        warehouse, pages, Tables(warehouse, settings).build(billing_worklist)
    )


def land_billing_backlog(warehouse: Warehouse, pages: DataFrame) -> JobResult:
    """Like `land_project_billing`, but land every fetch, due or not, as of its fetch time.

    A project's latest fetch therefore becomes its current record, regardless of load order.
    """
    return _land_billing_pages(warehouse, pages, None)


def find_missing_projects(pages: DataFrame) -> DataFrame:
    """Return the `project_id` of each project that the source reported as not found."""
    return (
        filter_sweep_pages(pages)
        .filter(is_resource_gone())
        .selectExpr("request_key AS project_id")
        .distinct()
    )


def _land_billing_pages(
    warehouse: Warehouse, pages: DataFrame, worklist: DataFrame | None
) -> JobResult:
    load = PullLoad(
        warehouse,
        "projects",
        filter_sweep_pages(pages),
        feed=F.lit(ENTITY),
        paired=True,
    )
    invoices, change_orders = (_get_latest_lists(load, name) for name in PULL_ENTITIES)
    fetched = invoices.join(
        change_orders, [*REQUEST_KEY_COLUMNS, "_batch", "_loaded_at"], "full"
    )
    fetched = materialize(
        fetched.withColumnRenamed("request_key", "_source_id"), "fetched"
    )

    fetched_at_columns = [f"{name}_fetched_at" for name in PULL_ENTITIES]
    complete = fetched.dropna(subset=list(PULL_ENTITIES)).withColumn(
        "fetched_at", F.least(*fetched_at_columns)
    )
    if worklist is None:
        complete = complete.withColumn("_loaded_at", F.greatest(*fetched_at_columns))
    else:
        complete = complete.join(
            worklist, F.col("_source_id") == F.col("project_id"), "left_semi"
        )
    load.land(
        _build_versioned_records(
            complete, warehouse.raw("raw_projects", missing_ok=True)
        )
    )

    result = load.finish()
    key_columns = ("_run_id", "_source_id")
    malformed_dfs = (
        fetched.filter(f"{name}_is_misshapen").select(
            F.lit(entity).alias("entity"), *key_columns
        )
        for name, entity in PULL_ENTITIES.items()
    )
    return replace(result, problems=union_by_name([result.problems, *malformed_dfs]))


def _build_versioned_records(fetches: DataFrame, landed: DataFrame) -> DataFrame:
    """Build records with the project version as of fetch time, so a later change leaves it due."""
    versioned = with_version_as_of(
        fetches, filter_by_entity(landed, "v2_projects"), "fetched_at"
    )
    project_fields = [
        json_text("project_id", "id"),
        json_text("modified", "modifiedDate"),
    ]
    payload = build_json_object(
        project_id=F.coalesce("project_id", to_json_value("_source_id")),
        project_modified_date="modified",
        **{name: name for name in PULL_ENTITIES},
    )
    envelope = {
        "entity": F.lit(ENTITY),
        "_position": F.col("_source_id"),
        "payload": payload,
    }
    return parse_payload(versioned, project_fields).withColumns(envelope)


def _get_latest_lists(load: PullLoad, list_name: str) -> DataFrame:
    """Return each project's latest response as a JSON array.

    The array is read from the top level or from `items`. A null `items` is treated as empty.
    """
    is_empty = is_successful_response() & F.is_variant_null(
        F.try_variant_get("body", "$.items", "variant")
    )
    items_json = F.when(is_empty, "[]").otherwise(
        F.to_json(json_array_at(first_json_array("$", "$.items")))
    )
    return get_latest_responses(load.pages(PULL_ENTITIES[list_name])).select(
        *REQUEST_KEY_COLUMNS,
        "_batch",
        "_loaded_at",
        items_json.alias(list_name),
        F.col("fetched_at").alias(f"{list_name}_fetched_at"),
        (is_true(F.col("http_status") == 200) & items_json.isNull()).alias(
            f"{list_name}_is_misshapen"
        ),
    )
