"""Tests that incremental staging updates produce the same tables as a full rebuild."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse import Tables, Warehouse
from tallyhouse.plans.builds import STAGING_CUTOFFS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Table
from tallyhouse.staging import STAGING_MODELS, crm
from tallyhouse.staging.updates import (
    get_maintained_tables,
    update_tables,
    update_with_report,
)
from tests.helpers import Stopped, october_time, make_df, landed, rows


def land(warehouse, source, *records):
    raw_df = make_df(records, f"raw_{source}").withColumn(
        "load_date", F.lit(records[0][4].date())
    )
    warehouse.append(f"raw_{source}", raw_df.coalesce(1), "entity", "load_date")


def find_mismatched_tables(warehouse):
    rebuilt_tables = Tables(warehouse, lazy=True)

    def get_name_if_mismatched(maintained):
        table = warehouse.table("staging", maintained.model.name)
        assert table.description == maintained.model.description
        return (
            rows(table.read()) != rows(rebuilt_tables.build(maintained.model))
            and table.name
        )

    return list(
        filter(
            None,
            run_concurrently(
                warehouse.spark,
                get_name_if_mismatched,
                get_maintained_tables(warehouse),
            ),
        )
    )


def list_versions(table):
    return sorted(Path(table.path).glob("_version=*"))


def get_change_counts(warehouse, *until):
    report = rows(update_with_report(warehouse, *until))
    return {name: tuple(counts) for name, *counts in report if any(counts)}


def test_incremental_updates_match_full_rebuild_on_sample_data(spark, data_root):
    warehouse = Warehouse.over(spark, str(data_root / "sf0.001"))
    for cutoff in (STAGING_CUTOFFS[0], october_time(31)):
        update_tables(warehouse, cutoff)
    maintained_tables = get_maintained_tables(warehouse)
    excluded_models = {model.name for model in STAGING_MODELS} - {
        table.model.name for table in maintained_tables
    }
    assert excluded_models == {"web_sessions", "ad_campaign_daily", "ad_campaigns"}
    assert sum(table.record_id is not None for table in maintained_tables) == 29
    assert find_mismatched_tables(warehouse) == []


def test_update_skips_processed_partitions_and_includes_late_arriving_rows(warehouse):
    def make_deal(deal_id, modified, loaded):
        return landed("deals", deal_id, {"Amount": modified}, modified, loaded)

    land(
        warehouse,
        "crm",
        make_deal("kept", 5, 5),
        make_deal("changed", 5, 5),
        make_deal("same", 5, 5),
    )
    land(warehouse, "crm", make_deal("ahead", 9, 9))
    assert get_change_counts(warehouse, october_time(6)) == {"crm_deals": (3, 3, 0, 0)}
    for file in Path(warehouse.path("raw_crm")).glob(
        "*/load_date=2026-10-05/*.parquet"
    ):
        file.write_text("corrupted for the test, so that opening it fails")

    land(
        warehouse,
        "crm",
        make_deal("kept", 1, 7),
        make_deal("changed", 7, 7),
        make_deal("same", 5, 7),
    )
    land(warehouse, "crm", make_deal("backdated", 2, 2), make_deal(None, 2, 2))
    assert get_change_counts(warehouse) == {"crm_deals": (5, 2, 2, 0)}
    deals_table, leads_table = (
        warehouse.table("staging", name) for name in ("crm_deals", "crm_leads")
    )
    expected_amounts = {"kept": 5, "changed": 7, "same": 5, "ahead": 9, "backdated": 2}
    assert dict(rows(deals_table.read(), "deal_id", "amount")) == expected_amounts

    update_tables(warehouse)
    assert (len(list_versions(deals_table)), len(list_versions(leads_table))) == (2, 1)


def test_update_does_not_read_or_rewrite_unchanged_rows(warehouse):
    def make_invoice(invoice_id, day, *amounts):
        sale_fields = {"DetailType": "SalesItemLineDetail", "SalesItemLineDetail": {}}
        lines = [
            {"Id": line_id, "Amount": amount, **sale_fields}
            for line_id, amount in enumerate(amounts)
        ]
        return landed("invoice", invoice_id, {"Line": lines}, day, day)

    lines_table = warehouse.table("staging", "invoice_lines")
    land(
        warehouse,
        "ledger",
        make_invoice("kept", 1, 1, 2),
        make_invoice("cut", 1, 3, 4),
        make_invoice("x", 1, 5),
    )
    update_tables(warehouse)
    base_files = {
        file: file.read_bytes()
        for file in list_versions(lines_table)[0].glob("*.parquet")
    }
    for file in base_files:
        file.write_text("corrupted for the test, so that opening it fails")
    land(
        warehouse,
        "ledger",
        make_invoice("cut", 2, 6),
        make_invoice("x", 2),
        make_invoice("new", 2, 7),
    )
    update_tables(warehouse)
    land(warehouse, "ledger", make_invoice("new", 3, 8, 9))
    update_tables(warehouse)
    for file, content in base_files.items():
        file.write_bytes(content)

    expected = [("cut", 6), ("kept", 1), ("kept", 2), ("new", 8), ("new", 9)]
    assert rows(lines_table.read(), "document_id", "amount") == expected
    assert all(field.metadata["comment"] for field in lines_table.read().schema)


def test_update_ignores_stale_versions_and_breaks_ties_by_payload(warehouse):
    def make_deal(deal_id, amount, modified, loaded):
        return landed("deals", deal_id, {"Amount": amount}, modified, loaded)

    land(
        warehouse,
        "crm",
        make_deal("old", 1, 5, 5),
        make_deal("holds", 2, 6, 6),
        make_deal("yields", 2, 6, 6),
    )
    update_tables(warehouse)
    land(
        warehouse,
        "crm",
        make_deal("old", 9, 4, 7),
        make_deal("holds", 1, 6, 6),
        make_deal("yields", 3, 6, 6),
    )
    update_tables(warehouse)
    deals_table = warehouse.table("staging", "crm_deals")
    assert rows(deals_table.read(), "deal_id", "amount") == [
        ("holds", 2),
        ("old", 1),
        ("yields", 3),
    ]
    assert ("old",) not in rows(
        warehouse.spark.read.parquet(str(list_versions(deals_table)[-1])), "deal_id"
    )


def test_update_applies_deletes_and_restores_reappearing_records(warehouse):
    def make_customer(customer_id, day, **fields):
        return landed("customers", customer_id, fields, 1, day)

    def make_timecard(hours, day):
        record = {
            "timecardData": [
                {"payItems": [{"payItemName": "PTO", "payItemHours": hours}]}
            ]
        }
        return landed(
            "timecards",
            "card",
            {"work_date": "2026-10-01", "record": record},
            None,
            day,
        )

    def make_day_marker(day, run):
        return landed("timecard_days", "2026-10-01", {}, None, day, f"run-{run:02}")

    land(
        warehouse,
        "billing",
        make_customer("a", 1, billing_address={"address": "1 Elm"}),
    )
    land(warehouse, "billing", make_customer("b", 2))
    land(warehouse, "billing", make_customer("a", 3))
    land(
        warehouse,
        "timecards",
        make_timecard(8, 1),
        make_timecard(8, 1),
        make_day_marker(1, run=1),
    )
    land(warehouse, "timecards", make_day_marker(2, run=2))
    land(warehouse, "timecards", make_timecard(5, 3), make_day_marker(3, run=1))
    update_tables(warehouse, october_time(1))
    assert get_change_counts(warehouse, october_time(2)) == {
        "billing_customers": (1, 1, 0, 1)
    }
    assert get_change_counts(warehouse, october_time(3)) == {
        "billing_customers": (1, 1, 0, 1),
        "timecard_hours": (1, None, None, None),
    }
    assert rows(warehouse.table("staging", "billing_customers").read(), "street") == [
        ("1 Elm",)
    ]
    assert find_mismatched_tables(warehouse) == []


@pytest.mark.parametrize("before", ["files", "timecard_hours"])
def test_interrupted_update_resumes_without_duplicates(warehouse, monkeypatch, before):
    def land_timecard_day(day, hours):
        record = {
            "timecardData": [
                {"payItems": [{"payItemName": "PTO", "payItemHours": hours}]}
            ]
        }
        timecard = {"work_date": f"2026-10-0{day}", "record": record}
        marker = landed("timecard_days", timecard["work_date"], {}, None, day)
        land(
            warehouse,
            "timecards",
            landed("timecards", "card", timecard, None, day),
            marker,
        )

    def commit_or_fail(table, *args, commit=Table._commit, **kwargs):
        if table.name == before:
            raise Stopped
        return commit(table, *args, **kwargs)

    hours_table = warehouse.table("staging", "timecard_hours")
    land_timecard_day(1, 8)
    update_tables(warehouse)
    land_timecard_day(2, 6)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "_commit", commit_or_fail)
        update_tables(warehouse)
    assert rows(hours_table.read(), "hours") == [(8,)]
    land_timecard_day(3, 4)
    update_tables(warehouse)
    assert rows(hours_table.read(), "hours") == [(4,), (6,), (8,)]


def test_incremental_updates_resume_after_full_build_overwrites_table(warehouse):
    land(warehouse, "crm", landed("deals", "first", {}))
    update_tables(warehouse)
    land(warehouse, "crm", landed("deals", "second", {}, loaded=2))
    Tables(warehouse).publish(crm.deals, "staging")
    land(warehouse, "crm", landed("deals", "third", {}, loaded=3))
    assert get_change_counts(warehouse) == {"crm_deals": (3, 1, 0, 0)}
