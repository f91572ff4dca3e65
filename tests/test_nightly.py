"""End-to-end tests of the nightly run, on the shared test data and on synthetic API pages."""

from dataclasses import replace

import duckdb
import pytest

from tallyhouse import Warehouse, nightly
from tallyhouse.cli import EXIT_NEEDS_ATTENTION, main
from tallyhouse.marts import MARTS
from tallyhouse.plans.builds import NIGHTLY_SETTINGS
from tallyhouse.sources.schemas import RAW_TABLE_SCHEMAS
from tallyhouse.staging import STAGING_MODELS, sql
from tallyhouse.staging.updates import update_tables
from tests.helpers import (
    append_raw_rows,
    assert_same_rows,
    october_time,
    landed,
    make_api_page,
    rows,
)
from tests.test_against_sql import SQL_BY_JOB

# Reference SQL for each table that has its own query. Most tables share their entry point's name.
TABLE_SQL = {
    job.__name__.removeprefix("stg_"): query for job, query in SQL_BY_JOB.items()
} | {
    "ledger_account": sql.LEDGER_ACCOUNTS,
    "ledger_customer": sql.LEDGER_CUSTOMERS,
    "ledger_vendor": sql.LEDGER_VENDORS,
    "ledger_item": sql.LEDGER_ITEMS,
    "budget_lines": sql.BUDGET_LINES,
    "projects_v2_project_proposals": sql.PROJECT_PROPOSALS,
    "po_lines": sql.ORDER_LINES,
    "vendor_station_statement_lines": sql.STATION_STATEMENT,
    "deferral_checks": sql.DEFERRAL_CHECKS,
}


def test_incremental_run_matches_reference_sql_on_updated_raw_tables(spark, data_root):
    warehouse = Warehouse.over(spark, str(data_root / "sf0.001"))
    update_tables(warehouse)
    outcomes_df = nightly.run_nightly(
        warehouse, NIGHTLY_SETTINGS, incremental=True
    ).rows
    row_counts = dict(rows(outcomes_df, "object_name", "row_count"))
    models_with_sql = [
        model for model in (*STAGING_MODELS, *MARTS) if model.name in TABLE_SQL
    ]
    assert set(MARTS) < set(models_with_sql) and len(models_with_sql) == 41

    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in RAW_TABLE_SCHEMAS:
            conn.from_arrow(warehouse.raw(name).toArrow()).create(name)
        for model in models_with_sql:
            expected = conn.sql(TABLE_SQL[model.name]).to_arrow_table()
            table = warehouse.table(
                "marts" if model in MARTS else "staging", model.name
            )
            published = table.read().select(expected.column_names).toArrow()
            assert row_counts[model.name] == len(expected), model.name
            assert_same_rows(published.to_pylist(), expected.to_pylist())


def test_job_failure_is_isolated_and_next_run_recovers(warehouse, monkeypatch):
    def crash(*_):
        raise OSError

    append_raw_rows(
        warehouse,
        raw_ledger=[landed("invoice", "1", {})],
        ingest_log=[("ledger", "invoice", "long ago", 1, october_time(1), None)],
        raw_crm=[landed("deals", "old", {})],
        api_pages=[
            make_api_page("crm", "deals", 14, 1, {"data": [{"id": "new"}]}),
            make_api_page("crm", "leads", 14, 1, None, status=500),
            make_api_page(
                "ledger", "bill", 14, 1, {"QueryResponse": {"Bill": [{"Id": "1"}]}}
            ),
            make_api_page(
                "billing",
                "subscriptions",
                14,
                1,
                {"subscriptions": [{"subscription_id": "s"}]},
            ),
        ],
    )
    enabled_sources = ["crm", "billing", "projects"]
    with monkeypatch.context() as patch:
        [job] = nightly.INGEST_JOBS["billing"]
        patch.setitem(nightly.INGEST_JOBS, "billing", [replace(job, land=crash)])
        result = nightly.run_nightly(warehouse, sources=enabled_sources)

    outcomes = {name: (kind, *rest) for kind, name, *rest in rows(result.rows)}
    assert outcomes["ingest_crm"] == ("ingest", "failed", 1)
    assert outcomes["ingest_billing"] == ("ingest", "failed", None)
    assert outcomes["crm_deals"] == ("staging", "published", 2)
    assert outcomes["kpi_deal_attribution"] == ("mart", "published", 2)
    assert outcomes["check_descriptions"] == ("gate", "passed", None)
    assert not any(
        keyword in name
        for name in outcomes
        for keyword in ("ledger", "project", "cash")
    )
    assert rows(result.problems, "object_name") == [
        ("ingest_billing",),
        ("ingest_crm",),
    ]
    assert warehouse.own("raw_ledger").isEmpty()

    global_args = [
        "--root",
        warehouse.root,
        "--base",
        warehouse.base,
        "--as-of",
        "2026-10-14T09:15",
    ]
    argv = [*global_args, "nightly", "--incremental", "--sources", *enabled_sources]
    assert main(argv, warehouse.spark) == EXIT_NEEDS_ATTENTION
    assert warehouse.raw("raw_crm").count() == 2
    assert warehouse.table("marts", "kpi_deal_attribution").read().count() == 2
    assert warehouse.table("staging", "billing_subscriptions").read().count() == 1


def test_rejects_unknown_source(warehouse):
    with pytest.raises(ValueError, match="payroll"):
        nightly.run_nightly(warehouse, sources=["payroll"])
