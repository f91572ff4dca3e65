"""Tests for extracting reports with irregular layouts. All names and figures are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.checks import old_books
from tallyhouse.extract import close_workbooks, legacy_exports
from tallyhouse.extract.vendor_reports import extract_report_records
from tallyhouse.session import materialize
from tallyhouse.sources.workbook import parse_workbook_rows
from tests.files import (
    make_workbook,
)
from tests.helpers import assert_same_rows, make_df, rows, make_drop_file

pytestmark = pytest.mark.usefixtures("spark")


def make_drop_files_df(contents_by_path):
    return make_df(
        [make_drop_file(path, path, data) for path, data in contents_by_path.items()],
        "drop_files",
    )


def test_tabular_extraction_skips_titles_separators_and_footers():
    roster = [
        ["Roster"],
        ["ACCOUNT", "STARTED", "NOTE", "NOTE"],
        ["A1", "2020-01-02T00:00", "x", "y"],
        ["-"],
        ["1", "all"],
    ]
    reports = {
        "station/allaccounts/a.xlsx": make_workbook(
            {"First": roster, "Second": roster}
        ),
        "station/customercount/a.csv": "sep=,\n51, Ada ,Active,3/14/2019\n"
        "52,,Active,3/14/2019\n0,1,520,67\n",
        "device/customerlist/a.csv": "List\nCustomer ID,CS Account Prefix,CS Account Number\n"
        '"=LINK(""x?id=7"",7)",A1,"=""009"""\n8,A1,"="""""\nTotal,2\n',
        "device/billing/a.csv": "Charge Amount\tCustomer ID\tCharge Date\n"
        "-8.27\t7\t2026-09-01\n$9\t7\t\n",
    }
    expected_charge = {
        "Charge Amount": "-8.27",
        "Customer ID": "7",
        "Charge Date": "2026-09-01",
        "CHARGE_KEY": "7--2026-09-01",
    }
    assert {
        key: dict(record)
        for key, record in rows(
            extract_report_records(make_drop_files_df(reports)), "record_id", "record"
        )
    } == {
        "A1": {"ACCOUNT": "A1", "STARTED": "2020-01-02T00:00", "NOTE": "y"},
        "51": {
            "CONTRACT": "51",
            "SUBSCRIBER": "Ada",
            "STATUS": "Active",
            "STARTED": "3/14/2019",
        },
        "7": {
            "Customer ID": "7",
            "CS Account Prefix": "A1",
            "CS Account Number": "009",
            "SC_ACCOUNT": "A1-009",
        },
        "8": {"Customer ID": "8", "CS Account Prefix": "A1"},
        "7--2026-09-01": expected_charge,
    }


def test_total_row_closes_innermost_matching_section():
    report = (
        ",2020,,\n,Debit,Debit,\nCover\nVans,,,9.50\n\nCover\n,1,2,,3\nTotal COVER\nTotal Ghost\n"
        "Fleet,7\nTotal Cover\nTOTAL\n"
    )
    exports_df = make_drop_files_df(
        {"legacy/a/qbd_journal.csv": report, "legacy/a/copy.csv": report}
    )
    report_rows_df = legacy_exports.with_section_paths(
        legacy_exports.extract_report_rows(exports_df)
    )
    assert sorted(
        rows(report_rows_df, "row_no", "kind", "section_path", "cells.name")
    ) == [
        (3, "section", [], []),
        (4, "section", ["Cover"], ["2020"]),
        (6, "section", ["Cover", "Vans"], []),
        (
            7,
            "data",
            ["Cover", "Vans", "Cover"],
            ["2020 | Debit", "2020 | Debit (2)", "2020 (2)"],
        ),
        (8, "total", ["Cover", "Vans"], []),
        (9, "total", ["Cover", "Vans"], []),
        (10, "data", ["Cover", "Vans"], ["2020 | Debit"]),
        (11, "total", [], []),
        (12, "grand_total", [], []),
    ]


def test_export_at_row_limit_is_flagged_truncated_despite_total_row():
    blank_lines = "\n" * (legacy_exports.EXPORT_ROW_LIMIT - 2)
    exports_df = make_drop_files_df(
        {
            "legacy/a/qbd_cut.csv": f"A\n\n{blank_lines}TOTAL\n",
            "legacy/a/qbd_whole.csv": f"A\n{blank_lines}TOTAL\n",
        }
    )
    assert [
        truncated
        for _, truncated in rows(
            legacy_exports.extract_report_rows(exports_df), "file_id", "truncated"
        )
    ] == [True, False]


def test_iif_rows_use_latest_header_for_their_list_type():
    iif_text = (
        'CUST\tearly\n!ACCNT\tNAME\t\n!CUST\tWHO\n\nACCNT\t"Cash\tx\ty\n'
        "!ACCNT\tTITLE\nACCNT\tBank\nCUST\tAda\n"
    )
    list_rows_df = legacy_exports.extract_list_rows(
        make_drop_files_df({"legacy/a/QBD_Lists.IIF": iif_text})
    )
    assert rows(list_rows_df, "row_no", "list_name", "cells.name", "cells.value") == [
        (1, "CUST", ["col1"], ["early"]),
        (5, "ACCNT", ["NAME", "col2", "col3"], ['"Cash', "x", "y"]),
        (7, "ACCNT", ["TITLE"], ["Bank"]),
        (8, "CUST", ["WHO"], ["Ada"]),
    ]


def test_legacy_ledger_is_reconciled_at_every_account_level_and_checked_for_gaps():
    ledger = (
        ",Type,Memo,Balance\nSavings\nTax\nTotal Tax,,,25.01\nTotal Savings,,,30\n"
        "Extra\nTotal Extra,,,9\n"
    )
    trial_balance = ',Dec 31\n,Debit,Credit\nSavings:Tax,99,\nSAVINGS:TAX,25,\nSales,,"$1,000"\nIdle,0,\n'
    periods = (
        "2012-03-01_2012-12-31",
        "2019-12-01_2020-06-30",
        "2020-02-01_2020-02-09",
        "2020-07-01_2020-08-31",
        "2020-09-02_2020-12-31",
    )
    exports_df = make_drop_files_df(
        {
            f"legacy/a/qbd_general-ledger_accrual_{period}.csv": ledger
            for period in periods
        }
        | {
            "legacy/a/qbd_trial-balance_2020-12-31.csv": trial_balance,
            "legacy/a/qbd_trial-balance_2013-12-31.csv": trial_balance,
        }
    )
    report_rows_df = materialize(
        legacy_exports.with_section_paths(
            legacy_exports.extract_report_rows(exports_df)
        )
    )
    years_df = old_books.get_book_years(
        legacy_exports.catalog_exports(exports_df), report_rows_df
    )
    differences_df = old_books.find_ledger_differences(years_df, report_rows_df)
    assert rows(differences_df.drop("folder")) == [
        (2020, "sales", -1000, None),
        (2020, "savings", 25, 30),
    ]
    assert rows(
        old_books.check_year_coverage(years_df, differences_df).drop("folder")
    ) == [
        (2012, False, None, 0, 0, False),
        (2013, True, None, 0, 0, True),
        (2019, False, None, 0, 0, False),
        (2020, True, date(2020, 8, 31), 0, 2, False),
    ]


def test_extracts_multiple_tables_and_totals_from_month_tab():
    tab = [
        ["Parts Deferral"],
        ["Original Month", "Customer", "Cost", "%", "$ to Defer ", "Notes"],
        [None, None, None, None, 7],
        ["December", " Ada ", "$1,000", "50%", 500, "call", "stray"],
        [None, "Only a name"],
        [None, None, "Total", None, 499],
        [None, "MERCH"],
        ["Original Month", "Customer", "$ to Defer"],
        [46098.0, "Bo", 80, 0.25, 20],
        [None, "Cy", "(5.00)"],
        [None, None, 15.01],
        [None, None, 3],
        [None, None, 515],
    ]
    workbook_df = make_drop_files_df(
        {
            "sheets/deferrals/a.xlsx": make_workbook(
                {"Revised Jan 2018": tab, "Notes": tab}
            )
        }
    )
    tab_rows_df = close_workbooks.extract_month_tab_rows(
        parse_workbook_rows(workbook_df)
    )
    lines_df = close_workbooks.extract_deferral_lines(tab_rows_df)
    expected_notes = json.dumps(
        {"notes": "call", "col6": "stray"}, separators=(",", ":")
    )
    assert rows(
        lines_df,
        "customer_name",
        "section",
        "original_month",
        "job_amount",
        "share_deferred",
        "amount_to_defer",
        "notes",
    ) == [
        ("Ada", "PARTS", date(2017, 12, 1), 1000, 0.5, 500, expected_notes),
        ("Bo", "MERCH", date(2026, 3, 1), 80, 0.25, 20, None),
        ("Cy", "MERCH", None, None, None, -5, None),
    ]
    totals_df = close_workbooks.extract_reported_totals(tab_rows_df)
    assert_same_rows(
        rows(totals_df, "row_no", "kind", "line_count", "difference", "ties"),
        [
            (6, "section", 1, 1, False),
            (11, "section", 2, Decimal("-0.01"), True),
            (13, "tab", 3, 0, True),
        ],
    )


def test_extracts_discount_schedule_without_recomputing_values():
    tab = [
        ["May 2020", 1],
        [None, "3 Year Agreements ", "Total (month)"],
        [46098, "$1,822.35", "#REF!", "ask", None, "Ada"],
        ["June", 1, 1],
        ["Total", 9, 9],
    ]
    workbook_df = make_drop_files_df(
        {
            "sheets/discounts/a.xlsx": make_workbook(
                {"monthly deferred ": tab, "Other": tab}
            )
        }
    )
    schedule_df = close_workbooks.extract_discount_schedule(
        parse_workbook_rows(workbook_df)
    )
    assert rows(
        schedule_df, "month", "discount_3yr", "discount_5yr", "discount_total", "note"
    ) == [(date(2026, 3, 1), Decimal("1822.35"), None, None, "ask Ada")]
