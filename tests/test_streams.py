"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Tables
from tallyhouse.ingest import changes, feeds
from tallyhouse.operators.versions import get_latest_version
from tallyhouse.staging import timecards, web
from tallyhouse.streaming import (
    batches,
    file_drop,
    latest_state,
    timecard_hours,
    web_sessions,
)
from tests.helpers import (
    Stopped,
    append_raw_rows,
    assert_same_rows,
    make_df,
    landed,
    make_api_page,
    rows,
    make_drop_file,
)


def feed(warehouse, stream, table_name, *micro_batches):
    """Stream each list of rows as a micro-batch. The first is applied but fails before commit."""
    original_start = batches.start

    def start_with_failure(warehouse, name, source, apply, every):
        def apply_then_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            raise Stopped

        return original_start(warehouse, name, source, apply_then_fail, every)

    append_raw_rows(warehouse, **{table_name: micro_batches[0]})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(batches, "start", start_with_failure)
        stream.start(warehouse, warehouse.stream(table_name)).awaitTermination()
    for batch_rows in micro_batches[1:]:
        append_raw_rows(warehouse, **{table_name: batch_rows})
        stream.start(
            warehouse, warehouse.stream(table_name, files_per_batch=1)
        ).awaitTermination()


def split_shuffled_thirds(data_root, table_name):
    records = pq.read_table(data_root / "sf0.001" / f"{table_name}.parquet").to_pylist()
    random.Random(3).shuffle(records)
    return records[::3], records[1::3], records[2::3]


def assert_sessions_are_current(warehouse):
    sessions_df = web_sessions.sessions(warehouse)
    assert_same_rows(
        rows(sessions_df),
        rows(Tables(warehouse).build(web.web_sessions), *sessions_df.columns),
    )


def test_latest_state_matches_batch_deduplication(warehouse, data_root):
    feed(
        warehouse, latest_state, "raw_crm", *split_shuffled_thirds(data_root, "raw_crm")
    )
    state_df = latest_state.table(warehouse).read()
    assert_same_rows(
        rows(state_df),
        rows(
            get_latest_version(warehouse.raw("raw_crm"), within=["entity"]),
            *state_df.columns,
        ),
    )


def test_sessions_are_merged_across_micro_batches(warehouse, data_root):
    feed(
        warehouse,
        web_sessions,
        "web_events",
        *split_shuffled_thirds(data_root, "web_events"),
    )
    assert_sessions_are_current(warehouse)


def test_stream_over_base_data_resumes_after_first_write_to_warehouse_root(warehouse):
    append_raw_rows(warehouse, raw_crm=[landed("deals", "old", {})])
    latest_state.follow(warehouse).awaitTermination()
    page = make_api_page("crm", "leads", 2, 1, {"data": [{"id": "new"}]})
    changes.land_crm(warehouse, make_df([page], "api_pages"))
    latest_state.follow(warehouse).awaitTermination()
    state_df = latest_state.table(warehouse).read()
    assert rows(state_df, "entity", "_source_id") == [
        ("deals", "old"),
        ("leads", "new"),
    ]


def test_running_stream_picks_up_first_write_to_warehouse_root(warehouse):
    append_raw_rows(warehouse, raw_crm=[landed("deals", "old", {})])
    query = latest_state.follow(warehouse, every="1 second")
    try:
        page = make_api_page("crm", "leads", 2, 1, {"data": [{"id": "new"}]})
        changes.land_crm(warehouse, make_df([page], "api_pages"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(latest_state.table(warehouse).read(), "entity") == [
        ("deals",),
        ("leads",),
    ]


def test_new_checkpoint_does_not_skip_or_duplicate_rows(
    warehouse, data_root, monkeypatch
):
    first, second, _ = split_shuffled_thirds(data_root, "web_events")
    append_raw_rows(warehouse, web_events=first)
    web_sessions.follow(warehouse).awaitTermination()
    append_raw_rows(warehouse, web_events=second)
    original_start = batches.start
    monkeypatch.setattr(
        batches, "start", lambda wh, _, *args: original_start(wh, "afresh", *args)
    )
    web_sessions.follow(warehouse).awaitTermination()
    assert_sessions_are_current(warehouse)


def test_sessions_stay_current_when_shards_are_loaded_and_reloaded(
    warehouse, data_root
):
    first, second, third = split_shuffled_thirds(data_root, "web_events")
    append_raw_rows(warehouse, web_events=third)
    web_sessions.follow(warehouse).awaitTermination()
    for events in (
        first,
        [event for event in second if event["shard_suffix"] > "20260901"],
    ):
        feeds.load_event_shards(warehouse, make_df(events, "web_events"))
        web_sessions.follow(warehouse).awaitTermination()
        assert_sessions_are_current(warehouse)


def test_latest_completed_pull_overwrites_work_date_regardless_of_arrival_order(
    warehouse,
):
    def make_timecard(day, run, hours):
        record = {
            "timecardData": [
                {"payItems": [{"payItemName": "Overtime", "payItemHours": hours}]}
            ]
        }
        return landed(
            "timecards",
            None,
            {"work_date": f"2026-10-0{day}", "record": record},
            loaded=run,
        )

    def make_day_marker(day, run):
        return landed("timecard_days", f"2026-10-0{day}", {}, loaded=run)

    feed(
        warehouse,
        timecard_hours,
        "raw_timecards",
        [
            make_timecard(1, 5, 1),
            make_day_marker(1, 5),
            make_timecard(2, 5, 2),
            make_day_marker(2, 5),
            make_day_marker(3, 6),
            make_timecard(4, 5, 4),
            make_day_marker(4, 5),
        ],
        [
            make_timecard(1, 5, 1),
            make_day_marker(2, 6),
            make_timecard(3, 6, 3),
            make_timecard(4, 7, 99),
        ],
        [make_timecard(3, 5, 99), make_day_marker(3, 5)],
    )
    actual = rows(timecard_hours.table(warehouse).read(), "work_date", "hours")
    assert [(work_date.day, hours) for work_date, hours in actual] == [
        (1, 2),
        (3, 3),
        (4, 4),
    ]
    assert actual == rows(
        Tables(warehouse).build(timecards.timecard_hours), "work_date", "hours"
    )


def test_uploads_are_ingested_once_and_rejected_file_does_not_block_others(warehouse):
    def make_report_file(file_id, text):
        return make_drop_file(file_id, "station/customercount/a.csv", text)

    line = "51,Ada,Active,3/14/2019\n"
    feed(
        warehouse,
        file_drop,
        "drop_files",
        [make_report_file("a", line * 2), make_report_file("bad", "junk")],
        [make_report_file("b", line)],
    )
    assert rows(file_drop.outcomes(warehouse), "file_id", "status", "records") == [
        ("a", "processed", 2),
        ("b", "processed", 1),
        ("bad", "rejected", 0),
    ]
