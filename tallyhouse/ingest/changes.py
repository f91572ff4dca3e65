"""Incrementally ingest the CRM and ledger records that changed since the last pull."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.budgets import BUDGETS_ENTITY
from tallyhouse.ingest.pulls import PullLoad
from tallyhouse.results import JobResult
from tallyhouse.sources.api_pages import extract_listed_records
from tallyhouse.sources.warehouse import Warehouse

# Paths of the record ID and modified time fields for each source.
RECORD_FIELDS = {
    "crm": ("id", "Modified_Time"),
    "ledger": ("Id", "MetaData.LastUpdatedTime"),
}


def land_crm(
    warehouse: Warehouse, pages: DataFrame, full_refresh: bool = False
) -> JobResult:
    """Ingest changed CRM records. A full refresh ignores the cursors."""
    return _land_changes(warehouse, "crm", pages, F.lit("$.data"), full_refresh)


def land_ledger(
    warehouse: Warehouse, pages: DataFrame, full_refresh: bool = False
) -> JobResult:
    """Ingest changed accounting records other than budgets. A full refresh ignores the cursors."""
    pages = pages.filter(F.col("entity") != BUDGETS_ENTITY)
    return _land_changes(warehouse, "ledger", pages, _ledger_list_path(), full_refresh)


def _land_changes(
    warehouse: Warehouse,
    source: str,
    pages: DataFrame,
    records_path: Column,
    full_refresh: bool,
) -> JobResult:
    id_field, modified_field = RECORD_FIELDS[source]
    timestamp_spec = (records_path, modified_field)
    load = PullLoad(
        warehouse, source, pages, timed_by=timestamp_spec, full_refresh=full_refresh
    )
    records_df = extract_listed_records(
        load.pages(), records_path, id_field, modified_field
    )
    load.land(
        records_df.filter(
            F.isnull("cursor") | (F.col("_modified_at") > F.col("cursor"))
        )
    )
    return load.finish()


def _ledger_list_path() -> Column:
    """Return the JSON path of a page's record array, keyed by entity name in the API's casing."""

    def matches_entity(key: Column) -> Column:
        return (F.lower(key) == F.lower("entity")) & key.rlike(r"^[\w -]+\z")

    keys = F.map_keys(
        F.try_variant_get("body", "$.QueryResponse", "map<string,boolean>")
    )
    return F.concat(F.lit("$.QueryResponse."), F.get(F.filter(keys, matches_entity), 0))
