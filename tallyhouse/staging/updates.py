"""Keeping the staging tables current from newly landed rows, with the results of a full rebuild.

An update takes a source's new rows, adds them to what their family keeps, and runs the models on
just the parts that they touch. Only the table's patch is rewritten for those, until it is full, and
a table whose entities have nothing new isn't written at all. Of a record's earlier version only the
times are read, and a new one that loses to it isn't parsed.

Each table is changed in one step that also records the update's number. So readers never see half
an update, and after a stop only the tables that lack it are brought up to date.
"""

import zlib
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.arrivals import (
    FAR_FUTURE_TIMESTAMP,
    IncrementalReader,
    MicroBatch,
)
from tallyhouse.models import Model
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.tuning import cluster_by_date
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.sources.tables import MergeOnReadTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.families import FAMILIES, PARTITION_COLUMN, Family, FamilyMember

LAYER = "staging"


def get_maintained_tables(warehouse: Warehouse) -> list[FamilyMember]:
    """The tables that `update_tables` keeps: those of the landing tables that the warehouse has."""
    families = (
        family
        for source in _get_available_sources(warehouse)
        for family in FAMILIES[source]
    )
    return [member for family in families for member in family.members]


def update_tables(warehouse: Warehouse, until: datetime = FAR_FUTURE_TIMESTAMP) -> None:
    """Apply the rows loaded up to `until` that haven't been applied. The first run takes all."""

    def update(source: str) -> None:
        families = FAMILIES[source]
        # Nothing was kept for an entity that no table read before, so with one all starts afresh.
        entities = zlib.crc32(repr([family.entities for family in families]).encode())
        folder = f"{warehouse.root}/upkeep/{source}-{entities:08x}"

        def apply(delivery: MicroBatch, adopt: bool) -> None:
            steps = [
                _IncrementalUpdate(warehouse, folder, family, delivery)
                for family in families
            ]
            run_concurrently(warehouse.spark, lambda step: step.run(adopt), steps)

        arrivals = IncrementalReader(warehouse, f"raw_{source}", folder)
        if unfinished := arrivals.last():
            apply(unfinished, adopt=False)
        apply(arrivals.next(until) or unfinished, adopt=True)

    run_concurrently(warehouse.spark, update, _get_available_sources(warehouse))


def update_with_report(
    warehouse: Warehouse, until: datetime = FAR_FUTURE_TIMESTAMP
) -> DataFrame:
    """`update_tables`, and each table's `row_count` afterwards.

    Tables with a row per current record also say how many were `inserted`, `replaced` by a version
    with another load time, and `deleted`.
    """
    members = get_maintained_tables(warehouse)

    def sighted(column: str) -> list[DataFrame]:
        def records(member: FamilyMember) -> DataFrame | None:
            table = warehouse.table(LAYER, member.model.name)
            if not table.exists() or (column == "before" and not member.record_id):
                return None
            record = f"string({member.record_id or 'NULL'}) AS record"
            seen = f"struct(loaded_at) AS {column}"
            return table.read().selectExpr(
                f"'{table.name}' AS table_name", record, seen
            )

        return list(filter(None, run_concurrently(warehouse.spark, records, members)))

    before = sighted("before")
    update_tables(warehouse, until)
    names = warehouse.spark.createDataFrame(
        [
            (member.model.name, bool(member.record_id), None, None, None)
            for member in members
        ],
        "table_name string, has_records boolean, record string,"
        " before struct<loaded_at timestamp>, after struct<loaded_at timestamp>",
    )
    records = union_by_name([names, *before, *sighted("after")]).groupBy(
        "table_name", "record"
    )
    changes = {
        "inserted": "rows > 0 AND rows_before = 0",
        "replaced": "loaded_before <> loaded_after",
        "deleted": "rows = 0 AND rows_before > 0",
    }
    return (
        records.agg(
            F.bool_or("has_records").alias("has_records"),
            F.count("before").alias("rows_before"),
            F.count("after").alias("rows"),
            F.max("before.loaded_at").alias("loaded_before"),
            F.max("after.loaded_at").alias("loaded_after"),
        )
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                F.when(F.bool_or("has_records"), F.count_if(F.expr(test))).alias(name)
                for name, test in changes.items()
            ),
        )
    )


def _get_available_sources(warehouse: Warehouse) -> list[str]:
    return [source for source in FAMILIES if warehouse.has(f"raw_{source}")]


class _IncrementalUpdate:
    """One delivery, applied to one family. Whatever has it already is left alone."""

    def __init__(
        self, warehouse: Warehouse, folder: str, family: Family, delivery: MicroBatch
    ):
        self._warehouse = warehouse
        self._family = family
        self._delivery = delivery
        self._kept = MergeOnReadTable(
            warehouse.spark, f"{folder}/{family.name}", family.kept
        )

    def run(self, adopt: bool) -> None:
        """With `adopt`, tables that are missing or were written by another job are built too."""
        batch, _, entities = self._delivery
        is_touched = batch.number == 0 or not entities.isdisjoint(self._family.entities)
        if is_touched and not self._kept.has_batch(batch):
            self._kept.upsert(self._arrived, batch)

        rebuilt, patched = [], []
        for member in self._family.members:
            table = self._warehouse.table(LAYER, member.model.name)
            last = table.last_batch()
            if (
                not last
                or last.stream != batch.stream
                or table.schema.names != member.model.names
            ):
                rebuilt += [member] * adopt
            elif last.number < batch.number and not entities.isdisjoint(
                member.entities
            ):
                (patched if member.part_column else rebuilt).append(member)
        touched = (
            materialize(self._kept.read(self._to_build), "parts") if patched else None
        )

        def write(member: FamilyMember) -> None:
            model = member.model
            rows = _build_model(
                model, touched if member in patched else self._kept.read()
            )
            rows = cluster_by_date(rows, model.dated_by) if model.dated_by else rows
            content = (rows, model.description, model.descriptions, batch)
            if member in patched:
                part = self._family.part(f"'{member.entities[0]}'", member.part_column)
                parts = self._new_parts.filter(
                    F.col("entity").isin(*member.entities)
                ).select(PARTITION_COLUMN)
                self._warehouse.table(LAYER, model.name, [part]).replace_keys(
                    parts, *content
                )
            else:
                self._warehouse.table(LAYER, model.name).replace(*content)

        run_concurrently(self._warehouse.spark, write, rebuilt + patched)

    @cached_property
    def _arrived(self) -> DataFrame:
        return self._family.rows_of(self._delivery.rows)

    @cached_property
    def _new_parts(self) -> DataFrame:
        """The parts whose typed rows the delivery may have changed."""
        parts = materialize(
            self._arrived.select("entity", PARTITION_COLUMN).distinct(), "part-names"
        )
        if not self._family.keeps_one_row:
            return parts
        times = self._kept.read(
            lambda kept: _filter_to_partitions(kept, parts).withColumn(
                "payload", F.lit("")
            )
        )
        return materialize(
            times.filter(self._is_recent).select("entity", PARTITION_COLUMN),
            "part-names",
        )

    @property
    def _is_recent(self) -> Column:
        return (
            F.col("_loaded_at") >= self._delivery.rows.agg(F.min("_loaded_at")).scalar()
        )

    def _to_build(self, kept: DataFrame) -> DataFrame:
        rows = kept.filter(self._is_recent) if self._family.keeps_one_row else kept
        return _filter_to_partitions(rows, self._new_parts)


def _filter_to_partitions(kept: DataFrame, parts: DataFrame) -> DataFrame:
    # Where parts are days, this lets the scan skip all the older files.
    later = kept.filter(
        F.col(PARTITION_COLUMN) >= parts.agg(F.min(PARTITION_COLUMN)).scalar()
    )
    return lookup_join(
        later, parts.select(PARTITION_COLUMN), PARTITION_COLUMN, "left_semi"
    )


def _build_model(model: Model, landed: DataFrame) -> DataFrame:
    inputs = (
        landed if isinstance(each, str) else _build_model(each, landed)
        for each in model.inputs
    )
    return model(*inputs)
