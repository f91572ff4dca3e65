"""Tests for API ingestion across repeated runs, using synthetic API pages."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse import Settings, Tables, Warehouse, refresh
from tallyhouse.checks.expected_feeds import check_expected_feeds
from tallyhouse.ingest.billing import land_billing
from tallyhouse.ingest.changes import land_crm, land_ledger
from tallyhouse.ingest.devices import land_device_customers
from tallyhouse.ingest.projects import land_project_costs
from tallyhouse.ingest.pulls import read_run_log, get_stored_cursors
from tallyhouse.ingest.sweep import billing_worklist
from tallyhouse.ingest.timecards import land_timecards
from tallyhouse.staging import billing, crm
from tests.helpers import (
    append_raw_rows,
    october_time,
    normalized_rows,
    make_df,
    landed,
    make_api_page,
    make_landing_rows,
    rows,
    stopping_before_append,
)


def make_customers_page(run, **days):
    customers = [
        {"customer_id": customer_id, "last_modified_time": str(october_time(day))}
        for customer_id, day in days.items()
    ]
    return make_api_page("billing", "customers", run, 1, {"customers": customers})


def make_customer_detail_page(run, customer_id, status=200, body=None):
    address = {"address": "1 Elm", "zip": "23000"}
    default_body = {
        "customer": {"customer_id": customer_id, "billing_address": address}
    }
    return make_api_page(
        "billing",
        "customer_detail",
        run,
        ord(customer_id),
        body or default_body,
        status,
        customer_id,
    )


def make_project_list_page(entity, records_key, **days):
    records = [
        {"id": record_id, "modifiedDate": str(october_time(day))}
        for record_id, day in days.items()
    ]
    return make_api_page("projects", entity, 9, 1, {records_key: records})


def make_project_detail_page(entity, record_id, day=1, status=200):
    return make_api_page(
        "projects",
        entity,
        9,
        ord(record_id),
        {"modifiedDate": str(october_time(day))},
        status,
        record_id,
    )


def read_cursors(warehouse):
    return dict(
        rows(get_stored_cursors(read_run_log(warehouse)), "entity", "stored_cursor")
    )


SLOW_FETCHES = {
    land_billing: (
        "raw_billing",
        [
            [make_customers_page(9, a=2, b=3)],
            [make_customer_detail_page(9, "b")],
            [make_customer_detail_page(9, "a")],
        ],
    ),
    land_project_costs: (
        "raw_projects",
        [
            [
                make_project_list_page("v2_projects", "projects", a=2, b=3),
                make_project_list_page("v2_purchase_orders", "purchaseOrders", a=4),
            ],
            [
                make_project_detail_page("proposal", "b"),
                make_project_detail_page("proposal_info", "b"),
                make_project_detail_page("proposal", "a"),
            ],
            [
                make_project_detail_page("proposal_info", "a"),
                make_project_detail_page("purchase_order_detail", "a", 4),
            ],
        ],
    ),
    land_device_customers: (
        "raw_vendor",
        [
            [
                make_api_page(
                    "vendor", "device_ids", 9, 1, [{"customerId": 1}, {"customerId": 2}]
                )
            ],
            *(
                [make_api_page("vendor", "device_detail", 9, key, {}, key=str(key))]
                for key in (1, 2)
            ),
        ],
    ),
}


@pytest.mark.parametrize("land", SLOW_FETCHES)
def test_late_arriving_detail_pages_are_ingested(spark, tmp_path, land):
    table_name, page_batches = SLOW_FETCHES[land]
    single_load, incremental_load = (
        Warehouse(spark, str(tmp_path / name)) for name in ("once", "bits")
    )
    saved_pages = []
    for days, page_batch in enumerate(page_batches):
        saved_pages += [
            page | {"fetched_at": october_time(9 + days)} for page in page_batch
        ]
        land(incremental_load, make_df(saved_pages, "api_pages"))
    land(single_load, make_df(saved_pages, "api_pages"))

    def read_state(warehouse):
        latest_payload = F.max_by(
            "payload", F.struct("_loaded_at", F.length("payload"))
        )
        latest_df = (
            warehouse.raw(table_name)
            .groupBy("entity", "_source_id")
            .agg(latest_payload)
        )
        return rows(latest_df), read_cursors(warehouse)

    assert read_state(incremental_load) == read_state(single_load)
    assert rows(read_run_log(incremental_load), F.sum("rows_loaded")) == [
        (incremental_load.raw(table_name).count(),)
    ]


@pytest.mark.parametrize(
    ("status", "code", "cursor"),
    [(429, 3004, 2), (401, 57, 2), (400, 2, 2), (400, 3004, 5)],
)
def test_detail_cursor_advances_past_error_only_for_deleted_customer(
    warehouse, status, code, cursor
):
    pages = [
        make_customers_page(9, a=2, b=5),
        make_customer_detail_page(9, "a", status, {"code": code}),
        make_customer_detail_page(9, "b"),
    ]
    land_billing(warehouse, make_df(pages, "api_pages"))
    assert read_cursors(warehouse)["customer_detail"] == october_time(cursor)


def test_cursors_do_not_advance_on_cross_entity_id_match_or_rate_limit(warehouse):
    pages = [
        make_project_list_page("v2_projects", "projects", a=2, b=5),
        make_project_list_page("v2_purchase_orders", "purchaseOrders", a=6, b=3),
        make_project_detail_page("proposal", "b", status=404),
        make_project_detail_page("purchase_order_detail", "a", 6),
        make_project_detail_page("purchase_order_detail", "b", status=429),
    ]
    land_project_costs(warehouse, make_df(pages, "api_pages"))
    assert read_cursors(warehouse) == {
        "v2_projects": october_time(2),
        "v2_purchase_orders": october_time(3),
    }


def test_addresses_are_backfilled_over_two_runs_from_details_without_timestamps(
    warehouse,
):
    def run_nightly_refresh(*pages):
        append_raw_rows(warehouse, api_pages=pages)
        return rows(refresh.refresh_addresses(warehouse).or_raise().drop("run_id"))

    modified_days = {"a": 1, "b": 2, "c": 3}
    assert run_nightly_refresh(
        make_customers_page(8, **modified_days),
        make_customer_detail_page(8, "a"),
        make_customer_detail_page(8, "b"),
        make_customer_detail_page(8, "c", 429),
    ) == [
        ("a", "landed", october_time(1), october_time(2), "1 Elm", True),
        ("b", "landed", october_time(2), october_time(2), "1 Elm", False),
        ("c", "throttled", None, october_time(2), None, False),
    ]
    assert run_nightly_refresh(
        make_customers_page(9, **modified_days),
        make_customer_detail_page(9, "a"),
        make_customer_detail_page(9, "b", 404),
        make_customer_detail_page(9, "c"),
    ) == [
        ("a", "not_due", None, october_time(3), "1 Elm", True),
        ("b", "gone", None, october_time(3), "1 Elm", False),
        ("c", "landed", october_time(3), october_time(3), "1 Elm", False),
    ]


def test_large_customer_count_drop_is_reported_but_deletes_still_apply(warehouse):
    append_raw_rows(
        warehouse, raw_billing=make_landing_rows(customers=dict.fromkeys("abc", {}))
    )
    result = land_billing(
        warehouse, make_df([make_customers_page(9, a=1)], "api_pages")
    )
    assert rows(result.problems, "_run_id", "listed", "listed_before") == [
        ("run-09", 1, 3)
    ]
    assert rows(Tables(warehouse).build(billing.customers), "customer_id") == [("a",)]


def test_response_bodies_are_not_reread_and_failure_is_reported_until_next_success(
    warehouse,
):
    def ingest(*new_pages, processed_runs=()):
        append_raw_rows(warehouse, api_pages=new_pages)
        raise_on_reread = F.when(
            F.col("run_id").isin(*processed_runs), F.raise_error("an old body was read")
        )
        body = F.coalesce(raise_on_reread, "response_body")
        return land_crm(
            warehouse, warehouse.raw("api_pages").withColumn("response_body", body)
        )

    def make_deals_page(run):
        return make_api_page(
            "crm",
            "deals",
            run,
            1,
            {"data": [{"id": run, "Modified_Time": str(october_time(run))}]},
        )

    ingest(make_deals_page(1), make_api_page("crm", "deals", 2, 1, "<html>"))
    assert rows(ingest(processed_runs=["run-01", "run-02"]).problems) == [
        ("deals", "run-02")
    ]
    recovered_result = ingest(make_deals_page(3), processed_runs=["run-01", "run-02"])
    assert rows(recovered_result.or_raise(), "_source_id") == [("1",), ("3",)]


def test_duplicate_json_keys_use_last_value(warehouse):
    bodies = [
        '{"data": [{"id": "0", "id": "1", "Amount": 1, "Amount": 2, "Stage": "a", "Stage": "b"}]}',
        '{"data": [{"id": "0", "Amount": 3}], "data": [{"id": "2", "Amount": 4}]}',
    ]
    pages = [
        make_api_page("crm", "deals", 1, page_no, body)
        for page_no, body in enumerate(bodies)
    ]
    land_crm(warehouse, make_df(pages, "api_pages")).or_raise()
    staged_df = Tables(warehouse).build(crm.deals)
    assert rows(staged_df, "deal_id", "amount", "stage") == [
        ("1", 2, "b"),
        ("2", 4, None),
    ]


def test_empty_timecard_day_writes_marker_and_logs_zero_rows(warehouse):
    pages = [
        make_api_page("timecards", "timecards", 2, 1, {"results": []}, key="2026-10-01")
    ]
    result = land_timecards(warehouse, make_df(pages, "api_pages"))
    assert rows(result.rows, "entity") == [("timecard_days",)]
    assert rows(read_run_log(warehouse), "entity", "rows_loaded") == [("timecards", 0)]


def test_ingested_budget_replaces_previous_version_in_goal(warehouse):
    def make_budget(budget_id, amount):
        line = {
            "BudgetDate": "2026-08-01",
            "Amount": amount,
            "AccountRef": {"value": "1"},
        }
        return {
            "Id": budget_id,
            "Active": True,
            "BudgetType": "ProfitAndLoss",
            "BudgetDetail": [line],
        }

    def make_report_line(group, line_type):
        common_fields = {
            "report": "ProfitAndLoss",
            "period_start": "2026-08-01",
            "account_id": "1",
        }
        line_fields = {"group": group, "line_type": line_type, "amount": 50}
        return landed("report_lines", None, common_fields | line_fields)

    append_raw_rows(
        warehouse,
        raw_ledger=[
            make_report_line("Income", "account"),
            make_report_line("NetIncome", "total"),
            *make_landing_rows(
                budgets={"7": make_budget(7, 90), "8": make_budget(8, 5)}
            ),
        ],
        api_pages=[
            make_api_page("ledger", "budgets", 5, 1, {"QueryResponse": {}}),
            make_api_page(
                "ledger",
                "budgets",
                6,
                1,
                {"QueryResponse": {"Budget": [make_budget(7, 40)]}},
            ),
        ],
    )
    land_ledger(warehouse, warehouse.raw("api_pages"))
    assert normalized_rows(refresh.refresh_budgets(warehouse).or_raise()) == {
        ("before", "2026-08-01", 50, 95, -45, False, 95, 2, 0),
        ("after", "2026-08-01", 50, 45, 5, True, 45, 2, 0),
    }
    assert rows(read_run_log(warehouse), "run_id", "rows_loaded") == [
        ("run-05", 0),
        ("run-06", 1),
    ]
    assert len(warehouse.tables("marts")) == 3


def test_billing_sweep_updates_receivables_and_is_idempotent_on_restart(warehouse):
    def make_invoice(invoice_id, paid_amount):
        return {
            "id": invoice_id,
            "status": "Sent",
            "totalAmount": 100,
            "paidAmount": paid_amount,
        }

    responses = {
        "new": (200, [make_invoice("1", 40)], {"items": [{"id": "change"}]}),
        "emptied": (200, {"items": None}, []),
        "misshapen": (200, {"data": []}, []),
        "deleted": (404, {}, {}),
    }
    pages = [
        make_api_page("projects", entity, 14, page_no, body, status, project_id)
        for page_no, (project_id, (status, *bodies)) in enumerate(responses.items())
        for entity, body in zip(("project_invoices", "project_change_orders"), bodies)
    ]
    previously_fetched_ids = ("emptied", "misshapen")
    projects = make_landing_rows(
        v2_projects=dict.fromkeys(
            [*responses, "unreached"], {"completedDate": "2026-01-01"}
        ),
        v2_project_billing={
            project_id: {"invoices": [make_invoice(project_id, 0)]}
            for project_id in previously_fetched_ids
        },
    )
    append_raw_rows(warehouse, raw_projects=projects, raw_ledger=[], api_pages=pages)
    settings = Settings(recheck_days=10**6)
    with stopping_before_append(2):
        refresh.refresh_receivables(warehouse, settings)
    result = refresh.refresh_receivables(warehouse, settings)
    assert normalized_rows(result.rows) == {
        ("new", "new", "landed", 1, 1, 0, 60, 60, "unpaid"),
        ("emptied", "unpaid", "landed", 0, 0, 100, 0, 0, None),
        ("misshapen", "unpaid", "not_reached", 1, 0, 100, 100, 100, "unpaid"),
        ("deleted", "new", "not_found", 0, 0, 0, 0, 0, "new"),
        ("unreached", "new", "not_reached", 0, 0, 0, 0, 0, "new"),
    }
    assert rows(result.problems, "entity", "_source_id") == [
        ("project_invoices", "misshapen")
    ]
    assert rows(read_run_log(warehouse), "entity", "rows_loaded") == [
        ("v2_project_billing", 2)
    ]

    recheck_settings = replace(
        settings, now=settings.now + timedelta(days=1), recheck_days=1
    )
    assert ("emptied", "recheck") in rows(
        Tables(warehouse, recheck_settings).build(billing_worklist)
    )


def test_expected_feed_is_missing_until_it_has_run_or_landed_rows(warehouse):
    append_raw_rows(
        warehouse,
        raw_crm=[landed("deals", None, {}, loaded=day) for day in (5, 5, 7)],
        ingest_log=[
            ("crm", "leads", "run", 0, october_time(day), None) for day in (5, 6)
        ],
    )
    expected_feeds = {"crm": ["deals", "leads"], "web": ["events"]}
    result = check_expected_feeds(
        warehouse, [october_time(4), october_time(5), october_time(6)], expected_feeds
    )
    assert [row[2:] for row in rows(result.rows.filter("entity != 'events'"))] == [
        ("deals", 0, None, 0, "missing"),
        ("leads", 0, None, 0, "missing"),
        *[
            ("deals", 2, october_time(5), 0, "landed"),
            ("leads", 0, None, 1, "ran_empty"),
        ]
        * 2,
    ]
    assert rows(result.problems) == [("web", "events")]
