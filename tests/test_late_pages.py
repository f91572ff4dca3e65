"""Tests for pulls that are saved, streamed and ingested incrementally, using synthetic pages."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Tables, Warehouse, refresh
from tallyhouse.ingest.billing import land_billing
from tallyhouse.ingest.changes import land_crm, land_ledger
from tallyhouse.ingest.project_billing import land_project_billing
from tallyhouse.ingest.pulls import read_run_log, get_stored_cursors
from tallyhouse.ingest.sweep import billing_worklist
from tallyhouse.ingest.timecards import land_timecards
from tallyhouse.session import run_concurrently
from tallyhouse.sources.api_pages import is_failed_page, with_parsed_body
from tallyhouse.staging import billing
from tallyhouse.streaming import api_pages
from tests.helpers import (
    Stopped,
    append_raw_rows,
    october_time,
    make_df,
    landed,
    make_api_page,
    rows,
)


def deals(run, page_no, *days, status=200):
    records = [
        {"id": f"day {day}", "Modified_Time": str(october_time(day))} for day in days
    ]
    return make_api_page("crm", "deals", run, page_no, {"data": records}, status)


def make_bills_page(run, page_no, *days):
    records = [
        {"Id": f"day {day}", "MetaData": {"LastUpdatedTime": str(october_time(day))}}
        for day in days
    ]
    return make_api_page(
        "ledger", "bill", run, page_no, {"QueryResponse": {"Bill": records}}
    )


def make_timecards_page(run, page_no, *names):
    records = [{"employeeLastName": name} for name in names]
    page = make_api_page(
        "timecards", "timecards", run, page_no, {"results": records}, key="2026-10-01"
    )
    return page | {"fetched_at": october_time(run, page_no)}


def read_cursors(warehouse):
    return dict(
        rows(get_stored_cursors(warehouse.raw("ingest_log")), "entity", "stored_cursor")
    )


def seed_cursors(warehouse, day):
    feeds = (("crm", "deals"), ("ledger", "bill"))
    append_raw_rows(
        warehouse,
        ingest_log=[
            (*feed, "old", 0, october_time(day), october_time(day)) for feed in feeds
        ],
    )


PULLS = {
    land_crm: [deals(9, 1, 5), deals(9, 2, 3, 1), deals(9, 3, 4, 7)],
    land_ledger: [
        make_bills_page(9, 1, 5),
        make_bills_page(9, 2, 3, 1),
        make_bills_page(9, 3, 4, 7),
    ],
    land_timecards: [
        make_timecards_page(9, 1, "Ash", "Elm"),
        make_timecards_page(9, 2, "Oak"),
        make_timecards_page(9, 3, "Ash", "Elm"),
    ],
}


@pytest.mark.parametrize("land", PULLS)
def test_pull_split_across_batches_matches_single_batch(spark, tmp_path, land):
    def ingest_in_batches(batch_spec):
        warehouse = Warehouse(
            spark, f"{tmp_path}/{batch_spec}/root", f"{tmp_path}/{batch_spec}/base"
        )
        seed_cursors(warehouse, 2)
        for page_indices in batch_spec.split("-"):
            append_raw_rows(
                warehouse, api_pages=[PULLS[land][int(index)] for index in page_indices]
            )
            result = land(warehouse, warehouse.raw("api_pages"))
        log_rows = rows(read_run_log(warehouse), "rows_loaded", "cursor_before")
        row_counts, start_cursors = zip(*log_rows)
        records = rows(result.or_raise(), "entity", "_source_id", "payload")
        return records, sum(row_counts), set(start_cursors), read_cursors(warehouse)

    baseline, *split_results = run_concurrently(
        spark, ingest_in_batches, ["012", "0-1-2", "2-10"]
    )
    assert len(baseline[0]) == 4 and split_results == [baseline, baseline]


def test_late_failed_page_rolls_back_cursor(warehouse):
    seed_cursors(warehouse, 2)
    for page, cursor_day in (
        (deals(9, 1, 5), 5),
        (deals(9, 2, status=503), 2),
        (deals(10, 1, 3), 3),
    ):
        append_raw_rows(warehouse, api_pages=[page])
        land_crm(warehouse, warehouse.raw("api_pages"))
        assert read_cursors(warehouse)["deals"] == october_time(cursor_day)
    assert rows(warehouse.raw("raw_crm"), "_source_id") == [("day 3",), ("day 5",)]


def test_entire_response_body_must_be_valid_json(warehouse):
    valid_bodies = ['{"data":[]}', " [1] \n", "null", '"text"', '{"a":1,"a":2}', None]
    malformed_bodies = [
        '{"data":[]}}] junk',
        '{"data":[]},"x":1',
        "{}] junk",
        "{},1",
        "{} {}",
        "1 2",
        "",
        " ",
    ]
    pages = [
        make_api_page("crm", "deals", 1, page_no, body)
        for page_no, body in enumerate(valid_bodies + malformed_bodies)
    ]
    failed_df = with_parsed_body(make_df(pages, "api_pages")).filter(is_failed_page())
    assert {body for (body,) in rows(failed_df, "response_body")} == set(
        malformed_bodies
    )


def test_stream_ingests_pull_only_after_it_ends(warehouse, monkeypatch):
    def stream_pages(*pages):
        append_raw_rows(warehouse, api_pages=pages)
        api_pages.start_warehouse_stream(warehouse).awaitTermination()

    def apply_then_crash(*args, original_apply=api_pages.apply_batch):
        original_apply(*args)
        raise Stopped

    seed_cursors(warehouse, 2)
    stream_pages(deals(9, 2, 5), make_timecards_page(9, 2, "Oak"))
    assert not warehouse.has("raw_crm") and read_run_log(warehouse).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(api_pages, "apply_batch", apply_then_crash)
        stream_pages(deals(9, 1, 3, 3, 1), deals(10, 1, 8))
    stream_pages(deals(10, 2, status=500), make_timecards_page(9, 1, "Ash"))
    assert read_cursors(warehouse)["deals"] == october_time(5)

    problems = [
        rows(result.problems) for result in api_pages.ingest_pending_runs(warehouse)
    ]
    assert sorted(problems) == [[], [("deals", "run-10")]]
    assert api_pages.ingest_pending_runs(warehouse) == []
    assert rows(api_pages.summarize_pulls(warehouse)) == [
        ("crm", "deals", "run-09", 2, False, 3, 2, 0, october_time(2), october_time(5)),
        ("crm", "deals", "run-10", 2, True, 0, 0, 0, None, None),
        ("timecards", "timecards", "run-09", 2, False, 3, 3, 2, None, None),
    ]


def test_batch_prunes_partitions_of_completed_runs_without_new_pages(warehouse):
    def apply_pages(*pages):
        api_pages.apply_batch(warehouse, make_df(pages, "api_pages"), None)
        return [key for (key,) in rows(warehouse.raw("raw_crm"), "_source_id")]

    assert apply_pages(deals(8, 1, 1), deals(9, 1, 2), deals(10, 1, 4)) == [
        "day 1",
        "day 2",
    ]
    oldest_partition = min(
        Path(warehouse.path(api_pages.NAME)).glob("source_name=crm/run=*")
    )
    for file in oldest_partition.glob("*.parquet"):
        file.write_text("corrupted for the test, so that opening it fails")
    assert apply_pages(deals(9, 2, 3)) == ["day 1", "day 2", "day 3"]
    assert apply_pages(deals(11, 1, 5)) == ["day 1", "day 2", "day 3", "day 4"]


def test_listing_timestamp_takes_precedence_over_detail_timestamp(warehouse):
    detail_times = {
        "null": None,
        "empty": "",
        "older": str(october_time(1)),
        "newer": str(october_time(8)),
        "alone": str(october_time(2)),
    }
    listing_times = [
        (key, None if key == "alone" else str(october_time(5))) for key in detail_times
    ] + [("older", "soon")]
    customers = [
        {"customer_id": key, "last_modified_time": modified_at}
        for key, modified_at in listing_times
    ]
    pages = [make_api_page("billing", "customers", 9, 1, {"customers": customers})]
    for page_no, (key, modified_at) in enumerate(detail_times.items()):
        address = {"address": key}
        detail = {
            "customer_id": key,
            "last_modified_time": modified_at,
            "billing_address": address,
        }
        pages.append(
            make_api_page(
                "billing", "customer_detail", 9, page_no, {"customer": detail}, key=key
            )
        )
    land_billing(warehouse, make_df(pages, "api_pages"))
    staged_rows = rows(
        Tables(warehouse).build(billing.customers), "street", "modified_at"
    )
    assert dict(staged_rows) == {
        key: october_time(2 if key == "alone" else 5) for key in detail_times
    }


def make_project_pages(run, project_id, invoices=()):
    bodies = {
        "project_invoices": {"items": list(invoices)},
        "project_change_orders": [],
    }
    return [
        make_api_page("projects", entity, run, ord(project_id), body, key=project_id)
        for entity, body in bodies.items()
    ]


def make_project_version(project_id, modified_day, loaded_day):
    payload = {
        "id": project_id,
        "modifiedDate": str(october_time(modified_day)),
        "completedDate": str(october_time(1)),
    }
    return landed("v2_projects", project_id, payload, modified_day, loaded_day)


def test_project_modified_after_fetch_stays_on_worklist(warehouse):
    append_raw_rows(
        warehouse,
        raw_projects=[make_project_version("a", 2, 3), make_project_version("a", 8, 9)],
    )
    result = land_project_billing(
        warehouse, make_df(make_project_pages(5, "a"), "api_pages")
    )
    [(payload,)] = rows(result.rows, "payload")
    assert json.loads(payload)["project_modified_date"] == str(october_time(2))
    assert rows(Tables(warehouse).build(billing_worklist)) == [("a", "modified")]


def test_backfill_uses_project_version_as_of_each_fetch_regardless_of_ingest_order(
    warehouse,
):
    versions = [
        make_project_version("a", 3, 3),
        make_project_version("a", 1, 4),
        make_project_version("a", 6, 7),
        make_project_version("b", 9, 9),
    ]
    append_raw_rows(warehouse, raw_projects=versions)
    earlier_pages = (
        make_project_pages(2, "a")
        + make_project_pages(5, "a")
        + make_project_pages(5, "b")
    )
    for pages in (make_project_pages(8, "a", [{"totalAmount": 5}]), earlier_pages):
        append_raw_rows(warehouse, api_pages=pages)
        result = refresh.backfill_billing(warehouse)
    assert rows(result.rows) == [
        ("a", october_time(2, 6), None, 0, 0, False, None),
        ("a", october_time(5, 6), october_time(3), 0, 0, False, None),
        ("a", october_time(8, 6), october_time(6), 1, 0, True, "unpaid"),
        ("b", october_time(5, 6), None, 0, 0, True, "modified"),
    ]
