"""Tests that retrying a task that failed after emitting its rows causes no loss or duplicates."""

from pyspark import TaskContext

from tallyhouse.ingest.changes import land_crm
from tests.helpers import append_raw_rows, make_api_page, rows


def with_failing_first_attempts(df, marker_dir):
    """Make each task reading `df` fail once after its last row, leaving a file in `marker_dir`."""

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (marker_dir / f"lost-{task_context.taskAttemptId()}").touch()
            raise RuntimeError("this task is lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_records_are_ingested_exactly_once_despite_task_retries(warehouse, tmp_path):
    deal_ids = [f"deal-{i:02}" for i in range(30)]
    deals = [
        {"id": deal_id, "Modified_Time": "2026-10-01T08:00:00+00:00"}
        for deal_id in deal_ids
    ]
    for page_no in range(3):
        page = make_api_page(
            "crm", "Deals", 2, page_no + 1, {"data": deals[page_no::3]}
        )
        append_raw_rows(warehouse, api_pages=[page])

    land_crm(
        warehouse, with_failing_first_attempts(warehouse.raw("api_pages"), tmp_path)
    )

    assert list(tmp_path.glob("lost-*"))
    assert rows(warehouse.raw("raw_crm"), "_source_id") == [
        (deal_id,) for deal_id in deal_ids
    ]
    assert rows(warehouse.raw("ingest_log"), "rows_loaded") == [(len(deal_ids),)]
