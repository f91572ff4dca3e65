"""End-to-end tests for builds, refreshes and the CLI."""

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse import Tables, Warehouse
from tallyhouse.cli import EXIT_NEEDS_ATTENTION, main
from tallyhouse.marts import MARTS
from tallyhouse.marts.audit import kpi_subscription_audit
from tallyhouse.marts.cash import kpi_cash
from tallyhouse.marts.sql import CASH, SUBSCRIPTION_AUDIT
from tallyhouse.plans import builds, checks, ingest, marts, staging
from tallyhouse.refresh import refresh_audit, refresh_cash
from tallyhouse.streaming import web_sessions
from tests.helpers import (
    append_raw_rows,
    assert_same_rows,
    october_time,
    make_df,
    landed,
    make_api_page,
    rows,
    stopping_before_append,
)


@pytest.mark.parametrize("job", [builds.build_staging])
def test_staging_publishes_all_tables_with_expected_row_counts(result_of, job):
    counts = {row["table_name"]: row["row_count"] for row in result_of(job).to_pylist()}
    records = result_of(staging.current_records).to_pylist()
    record_counts = Counter(f"{row['source_name']}_{row['entity']}" for row in records)
    one_to_one_tables = (counts.keys() & record_counts.keys()) - {"billing_customers"}
    assert (len(counts), len(one_to_one_tables)) == (45, 28)
    assert {name: counts[name] for name in one_to_one_tables} == {
        name: record_counts[name] for name in one_to_one_tables
    }


@pytest.mark.parametrize("job", [builds.transform_warehouse])
def test_transform_publishes_all_marts_and_reports_quality_checks(result_of, job):
    expected = {
        mart.name: result_of(getattr(marts, mart.name)).num_rows for mart in MARTS
    } | {
        "check_descriptions": 0,
        "check_freshness": sum(
            result_of(checks.check_freshness)["is_stale"].to_pylist()
        ),
        "check_statements_tie": result_of(checks.check_statements_tie).num_rows,
    }
    actual = result_of(job).to_pylist()
    assert {row["object_name"]: row["row_count"] for row in actual} == expected
    for row in actual:
        assert row["status"] == (
            "published"
            if row["kind"] == "mart"
            else "failed" if row["row_count"] else "passed"
        )


def test_audit_refresh_matches_full_build_after_ingestion(spark, data_dir, result_of):
    warehouse = Warehouse.over(spark, data_dir)
    refreshed = rows(refresh_audit(warehouse).rows)
    assert_same_rows(refreshed, rows(Tables(warehouse).build(kpi_subscription_audit)))
    baseline = result_of(marts.kpi_subscription_audit).to_pydict()
    assert {row[:2] for row in refreshed} - set(
        zip(baseline["vendor"], baseline["account_no"])
    )


@pytest.mark.parametrize("job", [marts.subscription_leak_movement])
def test_leak_movement_compares_against_audit_as_of_last_report(
    result_of, data_dir, job
):
    def get_leak_accounts(as_of):
        with duckdb.connect() as database:
            for name in kpi_subscription_audit.raw_tables:
                table = database.read_parquet(f"{data_dir}/{name}.parquet")
                as_of_filter = f"epoch(_loaded_at) <= epoch(TIMESTAMP '{as_of}')"
                table.filter(as_of_filter).create_view(name)
            audit = database.sql(SUBSCRIPTION_AUDIT).fetchall()
        return {row[:2] for row in audit if row[-1] == "BILLED_NO_SUBSCRIPTION"}

    before = get_leak_accounts("2026-10-12 09:15:00")
    after = get_leak_accounts("9999-01-01")
    movements = {
        "left": before - after,
        "entered": after - before,
        "stayed": before & after,
    }
    actual = result_of(job).select(["vendor", "account_no", "movement"]).to_pylist()
    assert_same_rows(
        [tuple(row.values()) for row in actual],
        [
            (*account, movement)
            for movement, accounts in movements.items()
            for account in accounts
        ],
    )


@pytest.mark.parametrize("job", [builds.refresh_cash_end_to_end])
def test_cash_refresh_includes_existing_and_new_rows(result_of, data_dir, job):
    input_tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("raw_ledger", "api_pages")
    }
    load_metadata_sql = """SELECT entity, run_id AS _run_id, max(fetched_at) AS _loaded_at FROM api_pages
        WHERE source_name = 'ledger' GROUP BY ALL"""
    ledger_queries = {
        "before": "FROM earlier",
        "after": f"FROM earlier UNION ALL BY NAME FROM fresh NATURAL JOIN ({load_metadata_sql})",
    }
    with duckdb.connect() as database:
        database.register("earlier", input_tables["raw_ledger"])
        database.register("api_pages", input_tables["api_pages"])
        database.register("fresh", result_of(ingest.ingest_ledger))
        metric_columns = ", ".join(result_of(job).column_names[1:])
        snapshot_queries = (
            f"(WITH raw_ledger AS ({ledger_sql}) SELECT '{name}', {metric_columns} FROM ({CASH}))"
            for name, ledger_sql in ledger_queries.items()
        )
        expected = database.sql(" UNION ALL ".join(snapshot_queries)).fetchall()
    assert_same_rows(
        [tuple(row.values()) for row in result_of(job).to_pylist()], expected
    )


def test_cash_refresh_recovers_from_interruption_and_is_idempotent(warehouse):
    def make_invoice(key, balance, day):
        return {
            "Id": key,
            "Balance": balance,
            "MetaData": {"LastUpdatedTime": october_time(day).isoformat()},
        }

    api_invoices = [
        make_invoice("paid", 0, 5),
        make_invoice("new", 7, 5),
        make_invoice(None, 1000, 5),
    ]
    append_raw_rows(
        warehouse,
        raw_ledger=[
            landed("invoice", key, make_invoice(key, 10, 1), modified=1)
            for key in ("paid", "open")
        ],
        api_pages=[
            make_api_page(
                "ledger", "invoice", 6, 1, {"QueryResponse": {"Invoice": api_invoices}}
            )
        ],
    )
    with stopping_before_append(2):
        refresh_cash(warehouse)
    for _ in range(2):
        assert rows(
            refresh_cash(warehouse).or_raise(), "ar_open_invoices", "ar_total"
        ) == [(2, 17)]
    staging_tables = [table.name for table in warehouse.tables("staging")]
    assert staging_tables == ["ledger_bill", "ledger_invoice", "ledger_payment"]


@pytest.fixture
def run(spark, warehouse):
    def run_cli(*args, as_of="2026-10-14T09:15"):
        return main(
            [
                "--root",
                warehouse.root,
                "--base",
                warehouse.base,
                "--as-of",
                as_of,
                *args,
            ],
            spark,
        )

    return run_cli


def test_transform_builds_single_source_models_and_fails_on_stale_feed(warehouse, run):
    ad_stats_row = {
        "partition_time": october_time(13),
        "segments_date": october_time(13).date(),
        "campaign_id": 7,
        "metrics_cost_micros": 5_000_000,
    }
    append_raw_rows(
        warehouse,
        ad_stats=[ad_stats_row],
        ad_campaigns=[{"partition_time": october_time(13), "campaign_id": 8}],
    )
    assert run("transform") == 0
    assert (
        run("transform", "kpi_paid_media", as_of="2026-10-20") == EXIT_NEEDS_ATTENTION
    )
    assert [len(table.expired()) for table in warehouse.tables("staging")] == [0, 0]
    assert rows(warehouse.table("gates", "check_freshness").read(), "age_days") == [
        (7,),
        (7,),
    ]
    [mart] = warehouse.tables("marts")
    assert (rows(mart.read(), "campaign_name", "cost"), len(mart.expired())) == (
        [("campaign 7", 5)],
        1,
    )


def test_validate_flag_writes_nothing(warehouse, run, monkeypatch):
    append_raw_rows(
        warehouse,
        **dict.fromkeys(("raw_vendor", "raw_billing", "raw_crm", "raw_ledger"), ()),
    )
    monkeypatch.delattr("tallyhouse.models.materialize")
    assert run("transform", "--validate", "kpi_subscription_audit") == 0
    assert not Path(warehouse.root).exists()
    with pytest.raises(ValueError, match="kpi_typo"):
        run("transform", "kpi_typo")


def test_rejected_upload_fails_command_after_valid_files_are_ingested(
    warehouse, run, tmp_path
):
    folder = tmp_path / "drop" / "station" / "customercount"
    folder.mkdir(parents=True)
    (folder / "good.csv").write_text("51,Ada,Active,3/14/2019")
    (folder / "bad.csv").write_text("junk")
    assert (
        run("land-files", "uploads", "--folder", str(tmp_path / "drop"))
        == EXIT_NEEDS_ATTENTION
    )
    [(payload,)] = rows(warehouse.raw("raw_vendor"), "payload")
    assert json.loads(payload)["SUBSCRIBER"] == "Ada"


def test_watch_ingests_each_new_file_once(warehouse, run, tmp_path):
    folder = tmp_path / "drop" / "station" / "customercount"
    folder.mkdir(parents=True)
    for account_no in ("51", "52"):
        (folder / f"{account_no}.csv").write_text(f"{account_no},Ada,Active,3/14/2019")
        assert run("watch", "--folder", str(tmp_path / "drop")) == 0
    assert rows(warehouse.raw("raw_vendor"), "_source_id") == [("51",), ("52",)]


def test_loaded_events_can_be_streamed(warehouse, run, tmp_path):
    event = {
        "user_pseudo_id": "ann",
        "event_date": october_time(1).date(),
        "event_params": [{"key": "ga_session_id", "value": {"int_value": 1}}],
    }
    shard_df = make_df([event] * 2, "web_events").drop("shard_suffix")
    shard_df.write.parquet(str(tmp_path / "web" / "events_20261001"))
    assert (
        run("load-events", str(tmp_path / "web")) == run("stream", "web-sessions") == 0
    )
    assert rows(web_sessions.sessions(warehouse), "user_pseudo_id", "event_count") == [
        ("ann", 2)
    ]


def test_check_feeds_fails_on_missing_feed(run):
    assert run("check-feeds") == EXIT_NEEDS_ATTENTION


def test_report_reads_published_mart_and_ignores_newer_raw_rows(warehouse, run):
    append_raw_rows(warehouse, raw_ledger=[landed("invoice", "1", {"Balance": 10})])
    Tables(warehouse).publish(kpi_cash, "marts")
    append_raw_rows(warehouse, raw_ledger=[landed("invoice", "2", {"Balance": 5})])
    assert run("report", "goal_receivables") == 0
    assert rows(warehouse.table("reports", "goal_receivables").read(), "ar_total") == [
        (10,)
    ]


def test_loads_settings_from_file(warehouse, run, tmp_path):
    completed_payload = {"completedDate": "2026-01-01T00:00:00Z"}
    append_raw_rows(
        warehouse,
        raw_projects=[
            landed(entity, key, completed_payload)
            for entity in ("v2_projects", "v2_project_billing")
            for key in "ab"
        ],
    )
    (tmp_path / "settings.toml").write_text(
        "recheck_days = 1\ntotals_only_years = [2012]\n"
    )
    assert run("--settings", str(tmp_path / "settings.toml"), "sweep") == 0
    assert rows(warehouse.table("worklists", "billing_worklist").read()) == [
        ("a", "recheck"),
        ("b", "recheck"),
    ]
