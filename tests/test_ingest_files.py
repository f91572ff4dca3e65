"""Tests for file ingestion and feed loads, using synthetic uploads."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse import Settings, Tables, Warehouse
from tallyhouse.ingest import feeds, legacy, statements, vendor_files, workbooks
from tallyhouse.ingest.files import FileLoad, read_manifest
from tallyhouse.sources.files import filter_files_by_id, read_drop_folder
from tallyhouse.staging import books, vendors
from tests.files import (
    ITEM_INVOICE,
    RECURRING_REPORT,
    STATEMENT,
    parse_grid,
    make_pdf,
    make_workbook,
)
from tests.helpers import (
    october_time,
    make_df,
    rows,
    stopping_before_append,
    make_drop_file,
)

NEXT_DAY_SETTINGS = Settings(now=october_time(15))


def make_status_report(file_id, status, **overrides):
    return make_drop_file(
        file_id,
        "station/customercount/a.csv",
        f"51,Ada [A1/2],{status},3/14/2019",
        **overrides,
    )


def test_invalid_uploads_are_quarantined_and_restart_is_idempotent(warehouse):
    files_df = make_df(
        [
            make_status_report("newer", "Active", modified_at=october_time(9)),
            make_status_report("older", "Pending"),
            make_status_report("huge", "Pending", size_bytes=10**9),
            make_status_report("under way", "Pending", size_bytes=None),
            make_drop_file("edited", "station/customercount/a.csv", " {\\rtf1 51,Ada}"),
            make_drop_file(
                "misfiled",
                "station/recurring/a.pdf",
                make_pdf(parse_grid(ITEM_INVOICE)),
            ),
            make_drop_file(
                "invoice", "support/invoice/a.pdf", make_pdf(parse_grid(ITEM_INVOICE))
            ),
            make_drop_file(
                "charges",
                "station/recurring/a.pdf",
                make_pdf(parse_grid(RECURRING_REPORT)),
            ),
        ],
        "drop_files",
    )
    with stopping_before_append(2):
        vendor_files.land_uploads(warehouse, files_df)
    for newly_rejected in (3, 0):
        result = vendor_files.land_uploads(warehouse, files_df, NEXT_DAY_SETTINGS)
        assert result.problems.count() == newly_rejected
        assert rows(result.rows, "file_id", "reason", "records") == [
            ("charges", None, 2),
            ("edited", "rich_text", 0),
            ("huge", "too_large", 0),
            ("invoice", None, 2),
            ("misfiled", "no_records", 0),
            ("newer", None, 1),
            ("older", None, 1),
        ]
    assert vendor_files.read_upload_log(warehouse).count() == 7
    assert len(list(Path(warehouse.path("raw_vendor")).glob("entity=*"))) == 6

    tables = Tables(warehouse)
    assert rows(
        tables.build(vendors.station_status), "station_account", "is_active"
    ) == [("A1-2", True)]
    assert ("40|demo|23000", Decimal("14.5")) in rows(
        tables.build(vendors.support_accounts), "address_key", "monthly_rate"
    )
    assert ("A1000-1", date(1998, 5, 12)) in rows(
        tables.build(vendors.station_recurring), "account_no", "activated_on"
    )


def test_loaded_at_is_not_before_modified_at_for_late_arriving_file(warehouse):
    files = [
        make_status_report("early", "Active"),
        make_status_report("late", "Active", modified_at=october_time(20)),
    ]
    load = FileLoad(
        warehouse,
        make_df(files, "drop_files"),
        read_manifest(warehouse),
        F.lit(""),
        NEXT_DAY_SETTINGS,
    )
    [(_, early_loaded_at), (_, late_loaded_at)] = rows(
        load.plan, "file_id", "_loaded_at"
    )
    assert october_time(
        14, 23
    ) < early_loaded_at <= NEXT_DAY_SETTINGS.now and late_loaded_at == october_time(20)


def test_shared_folders_skip_loaded_files_and_retry_failed_ones(warehouse):
    first_batch = [
        make_status_report("same", "Active"),
        make_status_report("edited", "Active"),
        make_status_report("late", "", file_bytes=None),
    ]
    result = vendor_files.land_shared_folders(
        warehouse, make_df(first_batch, "drop_files")
    )
    assert rows(result.problems, "file_id") == [("late",)]
    second_batch = [
        first_batch[0],
        make_status_report("edited", "Closed", modified_at=october_time(2)),
        make_status_report("late", "Active"),
    ]
    result = vendor_files.land_shared_folders(
        warehouse, make_df(second_batch, "drop_files"), NEXT_DAY_SETTINGS
    )
    assert rows(result.or_raise(), "file_id", "outcome", "rows_landed") == [
        ("edited", "loaded", 1),
        ("late", "loaded", 1),
        ("same", "already_loaded", 0),
    ]


def test_excluded_file_is_not_opened_when_many_files_are_selected(spark, tmp_path):
    for name in ("it's a+b ${x} 100%", *map(str, range(1200))):
        (tmp_path / f"{name}.csv").write_text("wanted")
    (tmp_path / "loaded.csv").write_text("x")
    listing_df = read_drop_folder(spark, str(tmp_path))
    # loaded.csv is the smallest and newest file. Replace it with a directory so any read fails.
    (tmp_path / "loaded.csv").unlink()
    (tmp_path / "loaded.csv").mkdir()
    is_loaded = F.col("file_id") == "loaded.csv"
    with pytest.raises(Exception, match="loaded.csv"):
        listing_df.filter(is_loaded).collect()
    assert (
        rows(
            filter_files_by_id(listing_df, listing_df.filter(~is_loaded)), "file_bytes"
        )
        == [(b"wanted",)] * 1201
    )


@pytest.mark.parametrize(
    ("land", "path"),
    [
        (vendor_files.land_shared_folders, "station/customercount/a.csv"),
        (statements.land_statements, "statements/a.pdf"),
        (legacy.land_legacy_exports, "legacy/a/qbd_items.csv"),
    ],
)
def test_oversized_file_is_reported_as_too_large(warehouse, land, path):
    files_df = make_df(
        [make_drop_file("huge", path, "x", size_bytes=10**9)], "drop_files"
    )
    [problem] = rows(land(warehouse, files_df).problems)
    assert "too_large" in problem


def test_oversized_upload_loads_after_size_limit_is_raised(warehouse):
    files_df = make_df(
        [make_status_report("huge", "Active", size_bytes=10**9)], "drop_files"
    )
    vendor_files.land_uploads(warehouse, files_df)
    vendor_files.land_uploads(
        warehouse, files_df, Settings(max_report_bytes=10**9)
    ).or_raise()
    assert rows(vendor_files.read_upload_log(warehouse), "status", "records") == [
        ("processed", 1)
    ]


def test_corrected_export_replaces_sales_rows_and_empty_export_loads_once(warehouse):
    def make_exports_df(amount, modified_day):
        sales_path = "legacy/a/qbd_sales-by-customer-detail_2020-01-01_2020-12-31.csv"
        sales_csv = f",Date,Name,Amount\n,03/04/2020,Ada,{amount}\n"
        files = [
            make_drop_file(
                "sales", sales_path, sales_csv, modified_at=october_time(modified_day)
            ),
            make_drop_file("empty", "legacy/a/qbd_items.csv", ",Item,Price,Cost\n"),
            make_drop_file("not downloaded", "legacy/a/qbd_terms.csv", None),
        ]
        return make_df(files, "drop_files")

    legacy.land_legacy_exports(warehouse, make_exports_df("10.00", 1))
    rerun_result = legacy.land_legacy_exports(
        warehouse, make_exports_df("12.00", 2), NEXT_DAY_SETTINGS
    )
    assert rows(rerun_result.rows, "file_id", "outcome") == [
        ("empty", "already_loaded"),
        ("not downloaded", "loaded"),
        ("sales", "loaded"),
    ]
    assert rows(Tables(warehouse).build(books.legacy_sales_lines), "amount") == [(12,)]


def test_statement_load_is_all_or_nothing(warehouse):
    statement_texts = {"sound": STATEMENT, "off": STATEMENT.replace("; 3.25", "; 3.26")}
    uploads = [
        make_drop_file(
            name, "statements/a.pdf", make_pdf(parse_grid(text), backwards=True)
        )
        for name, text in statement_texts.items()
    ]
    files_df = make_df(
        [*uploads, make_drop_file("mail", "statements/body.txt", "Hello")], "drop_files"
    )
    assert rows(statements.land_statements(warehouse, files_df).rows) == [
        ("mail", "not_pdf", None, None, 0, None),
        ("off", "failed", None, None, 0, None),
        (
            "sound",
            "loaded",
            date(2026, 9, 25),
            Decimal("1020.40"),
            4,
            Decimal("1003.92"),
        ),
    ]
    rerun_result = statements.land_statements(warehouse, files_df, NEXT_DAY_SETTINGS)
    assert rows(rerun_result.rows, "outcome") == [
        ("already_loaded",),
        ("failed",),
        ("not_pdf",),
    ]
    assert rows(rerun_result.problems, "problems.problem") == [(["sum:recurring"],)]
    lines_df = Tables(warehouse).build(vendors.station_statement_lines)
    assert rows(lines_df, "line_no", "account_number") == [
        (1, "A1000-1"),
        (2, "A1000-2"),
        (3, "A1000-3"),
        (4, None),
    ]


def test_incomplete_year_is_revalidated_when_missing_export_arrives(warehouse):
    exports = {
        "trial-balance_2020-12-31": ",Debit,Credit\nCash,5,\n",
        "sales-by-customer-detail_2020-01-01_2020-12-31": ",Date,Name,Amount\n"
        ',03/04/2020,Ada: Barn,"1,200.50"\n',
        "general-ledger_2020-01-01_2020-12-31": ",Type,Memo,Balance\nCash\nTotal Cash,,,5\n",
    }
    files = [
        make_drop_file(name, f"legacy/a/qbd_{name}.csv", text)
        for name, text in exports.items()
    ]
    first_result = legacy.land_legacy_exports(
        warehouse, make_df(files[:2], "drop_files")
    )
    assert rows(first_result.problems, "problem", "fiscal_year") == [
        ("incomplete", 2020)
    ]
    second_result = legacy.land_legacy_exports(
        warehouse, make_df(files, "drop_files"), NEXT_DAY_SETTINGS
    )
    assert rows(second_result.or_raise(), "outcome", "rows_landed") == [
        ("already_loaded", 0),
        ("already_loaded", 0),
        ("loaded", 2),
    ]
    assert rows(
        legacy.get_year_checks_table(warehouse).read(), "fiscal_year", "is_ok"
    ) == [(2020, True)]
    sales_df = Tables(warehouse).build(books.legacy_sales_lines)
    assert rows(sales_df, "customer_name", "job_name", "amount") == [
        ("Ada", "Barn", Decimal("1200.50"))
    ]


def test_workbook_version_is_committed_last_and_supersedes_previous_version(
    warehouse, caplog
):
    def make_workbooks_df(version, deferred_amount):
        tab = [
            ["Original Month", "Customer", "$ to Defer", "Notes"],
            ["May", "Ada", deferred_amount, "hi"],
            ["Total", None, 10],
        ]
        workbook_file = make_drop_file(
            "book",
            "sheets/deferrals/a.xlsx",
            make_workbook({"June 2026": tab}),
            file_version=version,
        )
        return make_df(
            [
                workbook_file,
                make_drop_file("page", "sheets/deferrals/b.xlsx", "<html>"),
            ],
            "drop_files",
        )

    with stopping_before_append(2):
        workbooks.land_close_workbooks(warehouse, make_workbooks_df(1, 10))
    for version, deferred_amount, settings in (
        (1, 10, Settings()),
        (2, 12, NEXT_DAY_SETTINGS),
    ):
        result = workbooks.land_close_workbooks(
            warehouse, make_workbooks_df(version, deferred_amount), settings
        )
        assert rows(result.rows.drop("file_key")) == [
            ("book", "loaded", 3, 1, 0, version - 1),
            ("page", "unreadable", 0, 0, 0, 0),
        ]
    assert "don't tie" in caplog.text
    tables = Tables(warehouse)
    lines_df = tables.build(books.inventory_deferrals)
    assert rows(lines_df, "original_month", "amount_to_defer", "notes") == [
        (date(2026, 5, 1), 12, '{"notes":"hi"}')
    ]
    assert rows(tables.build(books.deferral_checks), "difference", "ties") == [
        (2, False)
    ]


def test_reloading_event_shard_overwrites_only_its_own_rows(spark, warehouse, tmp_path):
    def write_shard(folder, suffix, *days):
        events_df = make_df(
            [{"event_date": date(2026, 10, day), "event_name": "view"} for day in days],
            "web_events",
        )
        events_df.drop("shard_suffix").write.parquet(
            str(tmp_path / folder / f"events_{suffix}")
        )

    write_shard("first", "20261001", 1, 1)
    write_shard("first", "20261002", 1, 2)
    write_shard("first", "intraday_20261003", 3)
    write_shard("again", "20261002", 2)
    for folder, expected_count in (("first", 4), ("again", 3), ("again", 3)):
        feeds.load_event_shards(
            warehouse, feeds.read_event_shards(spark, str(tmp_path / folder), "*")
        )
        assert warehouse.raw("web_events").count() == expected_count
    assert Warehouse.over(spark, warehouse.root).raw("web_events").count() == 3


def test_ad_account_with_missing_feed_is_skipped(spark, warehouse, tmp_path, caplog):
    def make_stats_df(account_id, day, clicks):
        return make_df(
            [
                {
                    "customer_id": account_id,
                    "partition_time": october_time(day),
                    "metrics_clicks": clicks,
                }
            ],
            "ad_stats",
        )

    make_stats_df(1, 1, 10).union(make_stats_df(1, 2, 20)).write.parquet(
        str(tmp_path / "stats_1")
    )
    make_stats_df(2, 2, 30).write.parquet(str(tmp_path / "stats_2"))
    feeds.load_ad_report(
        warehouse,
        "stats",
        feeds.read_account_feeds(spark, str(tmp_path), "stats", [1, 2, 3]),
    )
    assert "account 3" in caplog.text
    assert rows(
        feeds.load_ad_report(warehouse, "stats", make_stats_df(1, 2, 21)),
        "metrics_clicks",
    ) == [
        (10,),
        (21,),
        (30,),
    ]
