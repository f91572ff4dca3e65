"""Define the state that each staging table retains to support incremental updates.

Tables that read the same entities form a family. A family's raw rows are split into logical
partitions, such as a record, a day or a workbook, and a new row affects only its own partition.
Each partition retains the rows that can still affect the output, so building the models from this
state gives the same result as a full refresh from the raw history.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import parse_payload, text
from tallyhouse.models import Model
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.versions import (
    ORDER_BY_LOADED,
    get_latest_version,
    get_latest_load_times,
)
from tallyhouse.staging import (
    STAGING_MODELS,
    billing,
    books,
    ledger,
    projects,
    timecards,
    vendors,
)
from tallyhouse.staging.records import get_version_order

PARTITION_COLUMN = "_part"
# Models whose output for one record depends on other records.
_RECORD_COMPARISON_MODELS = (
    projects.invoices,
    projects.change_orders,
    vendors.station_statement_lines,
)

type Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FamilyMember:
    """A staging model, its source entities and its partition key column.

    `part_column` is None for models with cross-partition dependencies, which are rebuilt from the
    full retained state. `record_id` is set for models with one row per current record.
    """

    model: Model
    entities: tuple[str, ...]
    part_column: str | None = None
    record_id: str | None = None


@dataclass(frozen=True)
class Family:
    """A group of staging tables that share incremental state.

    `part_field` is the payload field used as the partition key; if unset, the source id is used.
    `kept` selects the rows to retain. It defaults to all rows, because a later row can make any
    earlier one current again. `keeps_one_row` marks families that retain a single row per
    partition, selected by timestamp with the payload used only as a tiebreaker.
    """

    name: str
    members: tuple[FamilyMember, ...]
    kept: Step = lambda rows: rows
    part_field: str | None = None
    keeps_one_row: bool = False

    @property
    def entities(self) -> list[str]:
        return sorted({entity for member in self.members for entity in member.entities})

    def rows_of(self, raw_df: DataFrame) -> DataFrame:
        """Filter raw rows to this family's entities and add `PARTITION_COLUMN`."""
        rows = raw_df.filter(F.col("entity").isin(self.entities))
        key_expr = "_source_id"
        if self.part_field:
            rows = parse_payload(rows, [text(PARTITION_COLUMN, self.part_field)])
            key_expr = f"if(entity = 'timecard_days', {key_expr}, {PARTITION_COLUMN})"
        return rows.withColumn(PARTITION_COLUMN, F.expr(self.part("entity", key_expr)))

    def part(self, entity_expr: str, key_expr: str) -> str:
        """Build the partition key SQL, prefixed with the entity if the family has several tables."""
        return f"concat_ws('/', {entity_expr if len(self.members) > 1 else 'NULL'}, {key_expr})"


def _build_record_family(source: str) -> Family:
    """Build the family of tables that read and retain only the latest version of each record."""

    def iter_members() -> Iterator[FamilyMember]:
        for model in STAGING_MODELS:
            candidate_models = (
                node for node in (model, *model.inputs) if isinstance(node, Model)
            )
            entity = next(
                (
                    node.first_step.entity
                    for node in candidate_models
                    if node.first_step
                ),
                None,
            )
            if entity and model.raw_tables == {f"raw_{source}"}:
                record_id = model.headline[0]
                yield FamilyMember(
                    model,
                    (entity,),
                    None if model in _RECORD_COMPARISON_MODELS else record_id,
                    record_id if model.name == f"{source}_{entity}" else None,
                )

    def get_latest_records(rows: DataFrame) -> DataFrame:
        modified_at_entities = [
            entity
            for entity in family.entities
            if get_version_order(source, entity) != ORDER_BY_LOADED
        ]
        order_by = [
            F.when(F.col("entity").isin(modified_at_entities), F.col("_modified_at")),
            *ORDER_BY_LOADED,
        ]
        return get_latest_version(rows, order_by, within=["entity"])

    family = Family(
        "records", tuple(iter_members()), get_latest_records, keeps_one_row=True
    )
    return family


def _get_best_versions_and_listings(rows: DataFrame) -> DataFrame:
    """Return each customer's top-ranked version, plus a null-payload row per run that listed it.

    The top-ranked version is retained even if the customer is no longer listed.
    """
    best_versions = get_latest_version(
        billing.rankable(rows), billing.CUSTOMER_VERSION_ORDER
    ).select(rows.columns)
    listings = rows.dropna(subset=["_source_id"]).groupBy(
        "entity", "_source_id", "_run_id", PARTITION_COLUMN
    )
    # Listing rows have no modified time or address, so they never outrank the full version.
    return union_by_name(
        [best_versions, listings.agg(F.max("_loaded_at").alias("_loaded_at"))]
    )


def _filter_to_latest_load(rows: DataFrame) -> DataFrame:
    return lookup_join(
        rows,
        get_latest_load_times(rows, PARTITION_COLUMN),
        [PARTITION_COLUMN, "_loaded_at"],
        "left_semi",
    )


_CUSTOMERS_MEMBER = FamilyMember(
    billing.customers, ("customers",), record_id="customer_id"
)
_REPORT_LINES_MEMBER = FamilyMember(ledger.report_lines, ("report_lines",), "report")
_TIMECARD_HOURS_MEMBER = FamilyMember(
    timecards.timecard_hours, ("timecards", "timecard_days"), "work_date"
)
_LEGACY_SALES_MEMBER = FamilyMember(
    books.legacy_sales_lines, ("legacy_files", *books.SALES_TABLES)
)
_WORKBOOK_MEMBERS = (
    FamilyMember(books.inventory_deferrals, ("deferral_lines",), "file_id"),
    FamilyMember(books.deferral_checks, ("deferral_checks",), "file_id"),
    FamilyMember(books.discount_schedule, ("discount_schedule",), "file_id"),
)
FAMILIES = {
    "crm": [_build_record_family("crm")],
    "billing": [
        _build_record_family("billing"),
        Family("customers", (_CUSTOMERS_MEMBER,), _get_best_versions_and_listings),
    ],
    "ledger": [
        _build_record_family("ledger"),
        Family("statements", (_REPORT_LINES_MEMBER,), _filter_to_latest_load, "report"),
    ],
    "projects": [_build_record_family("projects")],
    "timecards": [Family("days", (_TIMECARD_HOURS_MEMBER,), part_field="work_date")],
    "vendor": [
        _build_record_family("vendor"),
        Family("old_sales", (_LEGACY_SALES_MEMBER,)),
        Family("workbooks", _WORKBOOK_MEMBERS, part_field="file_id"),
    ],
}
