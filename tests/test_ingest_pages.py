"""Tests for the API ingest jobs on synthetic pages, including edge cases."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse import Settings, Tables
from tallyhouse.ingest import billing, changes, devices
from tallyhouse.ingest.financial_reports import land_financial_reports
from tallyhouse.ingest.projects import land_project_costs, land_project_lists
from tallyhouse.ingest.pulls import read_run_log
from tallyhouse.ingest.sweep import billing_worklist
from tallyhouse.ingest.timecards import land_timecards
from tallyhouse.results import JobFailed
from tallyhouse.staging import ledger, projects, timecards
from tests.helpers import (
    append_raw_rows,
    october_time,
    make_df,
    landed,
    make_api_page,
    rows,
    stopping_before_append,
)


def make_timestamp(day):
    return october_time(day).isoformat() if day else "soon"


def deals(run, page_no, *records, status=200):
    deal_records = [
        {"id": key, "Modified_Time": make_timestamp(day)} for key, day in records
    ]
    return make_api_page(
        "crm", "deals", run, page_no, {"data": [*deal_records, "stray", None]}, status
    )


@pytest.fixture
def crm_pages(warehouse):
    rewound_cursor_log = [
        (
            "crm",
            "deals",
            f"old-{day}",
            0,
            october_time(day),
            watermark_day and october_time(watermark_day),
        )
        for day, watermark_day in ((1, 9), (2, 2), (3, None))
    ]
    append_raw_rows(warehouse, ingest_log=rewound_cursor_log)
    pages = [
        *[deals(10, 1, ("old", 2), ("a", 3), ("a", 3), ("undated", None))] * 2,
        deals(11, 1, ("lost", 9)),
        deals(11, 2, status=503),
        deals(12, 1, ("seen", 3), (None, 4)),
        make_api_page("crm", "deals", 13, 1, None, status=304),
        make_api_page(
            "crm",
            "leads",
            10,
            1,
            {"data": [{"id": 51200009000000000421, "Modified_Time": ""}]},
        ),
        make_api_page("crm", "cases", 10, 1, '{"data": [{"id": "1"}]} trailing'),
    ]
    return make_df(pages, "api_pages")


EXPECTED_CRM_ROWS = [
    ("51200009000000000421", "run-10"),
    ("a", "run-10"),
    ("a", "run-10"),
    (None, "run-12"),
]


def test_ingests_pulls_in_order_from_stored_cursor(warehouse, crm_pages):
    result = changes.land_crm(warehouse, crm_pages)
    assert rows(result.rows, "_source_id", "_run_id") == EXPECTED_CRM_ROWS
    assert rows(
        read_run_log(warehouse),
        "entity",
        "run_id",
        "rows_loaded",
        "cursor_before",
        "watermark",
    ) == [
        ("deals", "run-10", 2, october_time(2), october_time(3)),
        ("deals", "run-12", 1, october_time(3), october_time(4)),
        ("deals", "run-13", 0, october_time(4), october_time(4)),
        ("leads", "run-10", 1, None, None),
    ]
    assert rows(result.problems) == [("cases", "run-10"), ("deals", "run-11")]
    with pytest.raises(JobFailed, match="2 problem"):
        result.or_raise()


def test_ingest_is_idempotent_after_crash_before_log_write_and_on_replay(
    warehouse, crm_pages
):
    with stopping_before_append(2):
        changes.land_crm(warehouse, crm_pages)
    assert read_run_log(warehouse).isEmpty()
    for _ in range(2):
        changes.land_crm(warehouse, crm_pages)
        assert (
            rows(warehouse.raw("raw_crm"), "_source_id", "_run_id") == EXPECTED_CRM_ROWS
        )
        assert read_run_log(warehouse).count() == 4


def test_full_refresh_adds_records_filtered_out_by_cursors(warehouse, crm_pages):
    changes.land_crm(warehouse, crm_pages)
    assert (
        changes.land_crm(warehouse, crm_pages, full_refresh=True).rows.count()
        == len(EXPECTED_CRM_ROWS) + 3
    )


def test_empty_pull_creates_table_and_is_logged(warehouse):
    changes.land_ledger(
        warehouse,
        make_df(
            [make_api_page("ledger", "vendor", 1, 1, {"QueryResponse": {}})],
            "api_pages",
        ),
    )
    assert warehouse.raw("raw_ledger").isEmpty()
    assert rows(read_run_log(warehouse), "entity", "rows_loaded") == [("vendor", 0)]


def test_ingest_preserves_amount_precision(warehouse):
    records = [
        '{"Id":"1","TotalAmt":32.0}',
        '{"Id":"2","TotalAmt":1234567890123456.78}',
    ]
    pages = [
        make_api_page(
            "ledger",
            "purchaseorder",
            1,
            page_no,
            f'{{"QueryResponse": {{"Bill": [{{}}], "PurchaseOrder": [{record}]}}}}',
        )
        for page_no, record in enumerate(records)
    ]
    result = changes.land_ledger(warehouse, make_df(pages, "api_pages"))
    assert [payload for (payload,) in rows(result.rows, "payload")] == records


def test_project_lists_support_multiple_response_envelopes(warehouse):
    bodies = [
        [{"id": 1}],
        {"quotes": [{"id": 2}], "items": [{"id": 9}]},
        {"quotes": 0, "items": [{"id": 3}]},
        {"id": 4},
    ]
    pages = [
        make_api_page("projects", "quotes", 1, page_no, body)
        for page_no, body in enumerate(bodies)
    ]
    result = land_project_lists(warehouse, make_df(pages, "api_pages"))
    assert rows(result.rows, "_source_id") == [("1",), ("2",), ("3",)]


def test_detail_cursor_does_not_advance_past_unfetched_customer(warehouse):
    append_raw_rows(
        warehouse,
        ingest_log=[
            ("billing", "customer_detail", "old", 0, october_time(1), october_time(3))
        ],
    )
    modified_days = {
        "unchanged": 2,
        "at cursor": 3,
        "deleted": 4,
        "unfetched": 5,
        "newest": 6,
    }
    customers = {
        key: {"customer_id": key, "last_modified_time": make_timestamp(day)}
        for key, day in modified_days.items()
    }
    pages = [
        make_api_page(
            "billing",
            "customer_detail",
            9,
            day,
            {"code": 3004} if key == "deleted" else {"customer": customers[key]},
            400 if key == "deleted" else 200,
            key,
        )
        for key, day in modified_days.items()
        if key != "unfetched"
    ]
    pages.append(
        make_api_page(
            "billing",
            "customers",
            9,
            1,
            {"customers": [*customers.values(), customers["newest"]]},
        )
    )
    result = billing.land_billing(warehouse, make_df(pages, "api_pages"))
    assert rows(result.rows.filter("_batch LIKE 'customer_detail%'"), "_source_id") == [
        ("at cursor",),
        ("newest",),
    ]
    assert rows(read_run_log(warehouse), "entity", "rows_loaded", "watermark") == [
        ("customer_detail", 2, october_time(5)),
        ("customers", 6, october_time(6)),
    ]
    assert result.problems.isEmpty()


def test_proposals_are_ingested_before_projects_and_staged(warehouse):
    project_records = [
        {"id": key, "modifiedDate": make_timestamp(5)} for key in ("sold", "unsold")
    ]
    pages_df = make_df(
        [
            make_api_page(
                "projects", "v2_projects", 9, 1, {"projects": project_records}
            ),
            make_api_page(
                "projects", "proposal", 9, 1, {"summary": {"price": 1}}, key="sold"
            ),
            make_api_page(
                "projects",
                "proposal",
                9,
                2,
                {"summary": {"price": 200, "cost": 150}},
                key="sold",
            ),
            make_api_page(
                "projects", "proposal", 9, 3, {"title": "Not Found"}, 404, "unsold"
            ),
            make_api_page(
                "projects",
                "v2_purchase_orders",
                9,
                1,
                {"purchaseOrders": [{"id": "po"}]},
            ),
            make_api_page(
                "projects",
                "purchase_order_detail",
                9,
                1,
                {"products": [{"quantity": 3, "unitCost": 0.335}]},
                key="po",
            ),
        ],
        "api_pages",
    )
    with stopping_before_append(2):
        land_project_costs(warehouse, pages_df)
    assert rows(warehouse.raw("raw_projects"), "entity") == [("v2_project_proposals",)]
    assert land_project_costs(warehouse, pages_df).rows.count() == 4
    tables = Tables(warehouse)
    assert rows(
        tables.build(projects.proposals),
        "project_id",
        "sold_margin_pct",
        "project_modified_at",
    ) == [("sold", 25.0, october_time(5))]
    assert rows(tables.build(projects.order_lines), "line_no", "line_cost") == [
        (1, Decimal("1.01"))
    ]


def test_terminated_devices_are_ingested_as_stubs_and_mostly_rejected_run_fails(
    warehouse,
):
    responses_by_run = {
        1: {
            "1": (200, {}),
            "2": (400, {"message": "TERMINATED"}),
            "3": (403, {}),
            "4": (404, {}),
            "9": (200, {}),
        },
        2: {"1": (200, {}), "2": (403, {}), "3": (403, {}), "4": (404, {})},
    }
    pages = [
        make_api_page("vendor", "device_detail", run, int(key), body, status, key)
        for run, responses in responses_by_run.items()
        for key, (status, body) in responses.items()
    ]
    ids_body = {"results": [{"customerId": key} for key in (1, 1, 2, 3, 4, 0, None)]}
    pages += [
        make_api_page("vendor", "device_ids", run, 1, ids_body)
        for run in responses_by_run
    ]
    result = devices.land_device_customers(warehouse, make_df(pages, "api_pages"))
    assert [json.loads(payload) for (payload,) in rows(result.rows, "payload")] == [
        {"customerId": 1},
        {"customerId": 2, "isTerminated": True},
    ]
    assert rows(read_run_log(warehouse), "run_id", "rows_loaded") == [("run-01", 2)]
    assert rows(result.problems, "_run_id", "refused", "ids") == [("run-02", 3, 4)]


def test_device_run_with_failed_detail_requests_is_not_logged(warehouse):
    pages = [
        make_api_page("vendor", "device_ids", 1, 1, [{"customerId": 1}]),
        make_api_page("vendor", "device_detail", 1, 1, None, 502, "1"),
    ]
    result = devices.land_device_customers(warehouse, make_df(pages, "api_pages"))
    assert rows(result.problems, "entity", "_run_id") == [("device_detail", "run-01")]
    assert read_run_log(warehouse).isEmpty()


def test_crash_before_marker_write_keeps_previous_timecard_pull(warehouse):
    def make_pull_pages(run, hours):
        timecard = {
            "employeeLastName": " Vane",
            "timecardData": [
                {"payItems": [{"payItemName": "PTO", "payItemHours": hours}]}
            ],
        }
        return [
            make_api_page(
                "timecards",
                "timecards",
                run,
                page_no,
                {"results": [timecard, timecard]},
                key="2026-10-01",
            )
            for page_no in (0, 1)
        ]

    def get_staged_hours():
        return rows(
            Tables(warehouse).build(timecards.timecard_hours), "last_name", "hours"
        )

    land_timecards(warehouse, make_df(make_pull_pages(2, 4), "api_pages"))
    both_pulls_df = make_df(make_pull_pages(2, 4) + make_pull_pages(3, 5), "api_pages")
    with stopping_before_append(2):
        land_timecards(warehouse, both_pulls_df)
    assert get_staged_hours() == [("Vane", 8)]
    land_timecards(warehouse, both_pulls_df)
    assert get_staged_hours() == [("Vane", 10)]


def test_statement_with_mismatched_totals_is_still_ingested_and_staged(
    warehouse, caplog
):
    def make_cells(*values):
        return {"ColData": [{"value": value} for value in values]}

    period_metadata = [
        {"Name": "StartDate", "Value": "2026-08-01"},
        {"Name": "EndDate", "Value": "2026-08-31"},
    ]
    sales_section = {
        "Header": make_cells("Sales", "4"),
        "Rows": {"Row": [make_cells("Parts", "6.005")]},
        "Summary": make_cells("Total Sales", 10),
    }
    income_section = {
        "group": "Income",
        "Header": make_cells("Income", ""),
        "Rows": {"Row": [sales_section, make_cells("Idle \ud800")]},
        "Summary": make_cells("Total", "12"),
    }
    report = {
        "Columns": {"Column": [{}, {"MetaData": period_metadata}, {}]},
        "Rows": {"Row": [income_section, {"Summary": make_cells("Net", "12")}]},
    }
    land_financial_reports(
        warehouse,
        make_df([make_api_page("reports", "ProfitAndLoss", 1, 1, report)], "api_pages"),
    )

    assert "don't add up" in caplog.text
    [(report_payload,)] = rows(
        warehouse.raw("raw_ledger").filter("entity = 'reports'"), "payload"
    )
    assert json.loads(report_payload) == {
        "report": "ProfitAndLoss",
        "section_mismatches": 1,
        "statement": report,
    }
    lines_df = Tables(warehouse).build(ledger.report_lines)
    assert rows(
        lines_df,
        "row_seq",
        "depth",
        "section_path",
        "report_group",
        "line_type",
        "amount",
    ) == [
        (1, 1, "Income", "Income", "account", 4),
        (2, 2, "Income > Sales", "Income", "account", Decimal("6.01")),
        (3, 1, "Income > Sales", "Income", "total", 10),
        (4, 1, "Income", "Income", "account", None),
        (5, 0, "Income", "Income", "total", 12),
        (6, 0, "", None, "total", 12),
    ]


def test_worklist_includes_unsettled_projects_daily_and_settled_projects_weekly(
    warehouse,
):
    completed_project = {
        "modifiedDate": make_timestamp(1),
        "completedDate": make_timestamp(1),
    }
    invoices_by_project = {
        "modified": [],
        "open": [],
        "unpaid": [{"totalAmount": 10, "paidAmount": 9.99}],
        "settled": [
            {"totalAmount": 10, "paidAmount": 9.995},
            {"totalAmount": 5, "archived": True},
        ],
    }
    overrides = {"modified": {"modifiedDate": None}, "open": {"completedDate": ""}}
    records = [
        landed("v2_projects", key, completed_project | overrides.get(key, {}))
        for key in ("new", *invoices_by_project)
    ]
    records += [
        landed(
            "v2_project_billing",
            key,
            {
                "project_modified_date": "2026-09-30T20:00:00-04:00",
                "invoices": invoices,
            },
        )
        for key, invoices in invoices_by_project.items()
    ]
    append_raw_rows(warehouse, raw_projects=records)
    inputs = [Tables(warehouse).read(source) for source in billing_worklist.inputs]
    week_rows = [
        row
        for day in range(7)
        for row in rows(
            billing_worklist(
                *inputs, settings=Settings(october_time(1) + timedelta(day))
            )
        )
    ]
    expected_daily_rows = [
        (reason, reason) for reason in ("new", "modified", "open", "unpaid")
    ]
    assert sorted(week_rows) == sorted(
        [*expected_daily_rows * 7, ("settled", "recheck")]
    )
