"""Tests for physical plan properties that jobs need in order to scale on a large cluster."""

import re

import pyarrow.parquet as pq
import pytest

from tallyhouse import Tables, Warehouse
from tallyhouse.dashboard.scorecard import operating_scorecard
from tallyhouse.marts import MARTS
from tallyhouse.plans.checks import check_freshness
from tallyhouse.sources.files import filter_files_by_id, read_drop_folder
from tallyhouse.staging import books, crm, ledger, timecards, web
from tests.helpers import assert_same_rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    """Return models in a session with automatic broadcast joins disabled to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return Tables(Warehouse.over(session, data_dir), lazy=True)


@pytest.mark.parametrize(
    "model",
    [*MARTS, operating_scorecard, books.legacy_sales_lines],
    ids=lambda model: model.name,
)
def test_plan_has_no_cartesian_product_broadcast_or_python_udf(tables, model):
    assert not re.findall(
        r"Cartesian\w*|Broadcast\w*|\w*EvalPython", plan(tables.build(model))
    )


def test_versions_are_partially_deduplicated_before_shuffle_and_parsed_after(tables):
    operators = re.findall(
        r"from_json|Exchange|Partial|EqualTo\(entity,deals\)",
        plan(tables.build(crm.deals)),
    )
    assert operators == ["from_json", "Exchange", "Partial", "EqualTo(entity,deals)"]


def test_superseded_timecards_are_filtered_before_explode(tables):
    operators = re.findall(
        r"posexplode|LeftSemi", plan(tables.build(timecards.timecard_hours))
    )
    assert operators == ["posexplode", "posexplode", "LeftSemi"]


def test_invoices_and_invoice_lines_share_deduplicated_input(spark, data_dir):
    shared_tables = Tables.over(spark, data_dir)
    models = [ledger.invoices, ledger.invoice_lines]
    shared_tables.share_inputs([*models, ledger.bills])
    headers_df, lines_df = map(shared_tables.build, models)
    assert set(headers_df.inputFiles()) == set(lines_df.inputFiles())
    assert "Exchange" not in plan(headers_df) + plan(lines_df)
    assert all(
        "raw_ledger" in path for path in shared_tables.build(ledger.bills).inputFiles()
    )


def test_published_history_files_are_sorted_by_date(spark, data_dir, tmp_path):
    isolated_tables = Tables(Warehouse(spark, str(tmp_path), base=data_dir))
    published_df = isolated_tables.publish(web.web_sessions, "staging")
    for path in published_df.inputFiles():
        dates = pq.read_table(path)["session_date"].drop_null().to_pylist()
        assert dates and dates == sorted(dates)
    assert_same_rows(
        published_df.collect(), isolated_tables.build(web.web_sessions).collect()
    )


def test_freshness_check_prunes_payload_column(spark, data_dir):
    assert "payload" not in plan(check_freshness(spark, data_dir))


def test_file_listing_is_semi_joined_before_content_is_read(spark, tmp_path):
    for name in ("wanted", "skipped"):
        (tmp_path / f"{name}.csv").write_text(name)
    listing_df = read_drop_folder(spark, str(tmp_path))
    files_df = filter_files_by_id(listing_df, listing_df.filter("size_bytes != 7"))
    assert not re.findall(r"wanted\.csv|content", plan(files_df))
    assert re.findall(r"ArrowEvalPython|LeftSemi", plan(files_df)) == [
        "ArrowEvalPython",
        "LeftSemi",
    ]
