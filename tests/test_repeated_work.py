"""Tests that expensive per-row expressions run once, however often a query uses their results."""

import json

from tallyhouse import Tables
from tallyhouse.extract.close_workbooks import (
    DEFERRALS_FOLDER,
    extract_deferral_lines,
    extract_month_tab_rows,
)
from tallyhouse.functions.fields import number, parse_payload
from tallyhouse.marts.phone_index import kpi_crm_phone_index
from tallyhouse.session import materialize
from tallyhouse.staging import billing, vendors
from tests.helpers import append_raw_rows, make_df, landed, rows


def count_calls_in_plan(df, pattern):
    """Count occurrences of `pattern` in the optimized plan of `df`, including subqueries."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.treeString(False, False, 1000, False, False).count(pattern)


def test_numeric_field_is_extracted_from_variant_once(spark):
    payloads_df = spark.range(2).selectExpr("to_json(struct(id)) AS payload")
    parsed_df = parse_payload(payloads_df, [number("id", "id")])
    assert rows(parsed_df, "id") == [(0,), (1,)]
    assert count_calls_in_plan(parsed_df, "$, StringType") == 1


def test_billing_customers_are_listed_without_parsing_payloads(warehouse):
    detail = {"billing_address": {"address": "1 Main St"}}
    versions = [
        landed("customers", "kept", detail, modified=1, loaded=1),
        landed("customers", "kept", {}, modified=1, loaded=2),
        landed("customers", "deleted", detail, modified=1, loaded=1),
    ]
    append_raw_rows(warehouse, raw_billing=versions)
    customers_df = Tables(warehouse).build(billing.customers)
    assert rows(customers_df, "customer_id", "street") == [("kept", "1 Main St")]
    # One call ranks the versions and the other parses the top-ranked one.
    assert count_calls_in_plan(customers_df, "from_json") == 2


def test_parsed_statement_lines_are_materialized_before_comparison(warehouse):
    line = {
        "statement_date": "2026-09-25",
        "section": "recurring",
        "customer_name": "Ada",
    }
    raw_lines = [
        landed("station_statement_lines", "f:1", line | {"account_number": "A1234-5"}),
        landed("station_statement_lines", "f:2", line),
    ]
    append_raw_rows(warehouse, raw_vendor=raw_lines)
    lines_df = Tables(warehouse).build(vendors.station_statement_lines)
    assert (
        rows(lines_df, "account_number", "is_latest_statement")
        == [("A1234-5", True)] * 2
    )
    assert count_calls_in_plan(lines_df, "from_json") == 0


def test_phone_hashes_are_materialized_before_index_lookup(warehouse):
    # The phone number is fictitious.
    phone = {"Phone": "(202) 555-0142"}
    append_raw_rows(
        warehouse, raw_crm=[landed("leads", "l", phone), landed("accounts", "a", phone)]
    )
    index_df = Tables(warehouse).build(kpi_crm_phone_index)
    assert rows(index_df, "record_id", "records_sharing_phone") == [("a", 2), ("l", 2)]
    assert count_calls_in_plan(index_df, "sha2") == 0


def test_duplicate_column_names_are_numbered_per_header_not_per_cell(spark):
    sheet_rows = [
        ["Customer", "Original Month", "Note", "Note"],
        ["Ada", "March", "one", "two"],
    ]
    sheet_df = make_df(
        [
            ("f", DEFERRALS_FOLDER, "April 2024", 0, *row)
            for row in enumerate(sheet_rows, 1)
        ],
        "file_id string, folder string, tab string, tab_index int, row_no int, cells array<string>",
    )
    lines_df = extract_deferral_lines(extract_month_tab_rows(materialize(sheet_df)))
    [(notes,)] = rows(lines_df, "notes")
    assert json.loads(notes) == {"note": "one", "note (2)": "two"}
    assert count_calls_in_plan(lines_df, "format_string") == 1
