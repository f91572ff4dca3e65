from tallyhouse.checks.payload_fields import profile_warehouse
from tallyhouse.cli import main
from tallyhouse.functions.fields import parse_payload, text
from tests.helpers import append_raw_rows, october_time, make_df, landed, rows


def test_profile_matches_hand_computed_values(warehouse):
    payloads_by_day = {
        2: '{"a": {"b": 1}, "a.b": "2", "Line": [{"n": null}, {"n": 0}, [false]], "a b": ""}',
        5: '{"a": 7, "a": {"b": ""}, "Line": [], "\\ud800": %s}' % ("9" * 5000),
        6: '["not an object"]',
        7: '{"a": NaN}',
        8: '{"a": 1} trailing',
        9: "{}",
    }
    crm_records = [
        landed("deals", None, payload, loaded=day)
        for day, payload in payloads_by_day.items()
    ]
    append_raw_rows(
        warehouse,
        raw_crm=crm_records,
        raw_ledger=[landed("deals", "1", {"a": True})] * 2,
    )
    profile = {(row[0], row[2]): row[3:] for row in rows(profile_warehouse(warehouse))}
    assert profile == {
        ("crm", "$.a"): (
            0,
            0,
            0,
            2,
            0,
            0,
            2,
            2,
            33.3,
            october_time(2),
            october_time(5),
        ),
        ("crm", "$.a.b"): (
            2,
            1,
            0,
            0,
            0,
            0,
            2,
            1,
            16.7,
            october_time(2),
            october_time(5),
        ),
        ("crm", "$.a b"): (
            1,
            0,
            0,
            0,
            0,
            0,
            1,
            0,
            0.0,
            october_time(2),
            october_time(2),
        ),
        ("crm", "$.?"): (
            0,
            1,
            0,
            0,
            0,
            0,
            1,
            1,
            16.7,
            october_time(5),
            october_time(5),
        ),
        ("crm", "$.Line"): (
            0,
            0,
            0,
            0,
            2,
            0,
            2,
            2,
            33.3,
            october_time(2),
            october_time(5),
        ),
        ("crm", "$.Line[]"): (
            0,
            0,
            0,
            2,
            1,
            0,
            1,
            1,
            16.7,
            october_time(2),
            october_time(2),
        ),
        ("crm", "$.Line[].n"): (
            0,
            1,
            0,
            0,
            0,
            1,
            1,
            1,
            16.7,
            october_time(2),
            october_time(2),
        ),
        ("crm", "$.Line[][]"): (
            0,
            0,
            1,
            0,
            0,
            0,
            1,
            1,
            16.7,
            october_time(2),
            october_time(2),
        ),
        ("ledger", "$.a"): (
            0,
            0,
            2,
            0,
            0,
            0,
            2,
            2,
            100.0,
            october_time(1),
            october_time(1),
        ),
    }


def test_detects_columns_with_missing_source_fields(warehouse, tmp_path):
    deals = [
        landed(
            "deals", "1", {"Amount": 5, "Stage": "Won", "Deal_Name": {"text": "Roof"}}
        ),
        landed("deals", "2", {"Total": 7, "Stage": "Won"}, loaded=9),
    ]
    invoices = [landed("invoice", "1", {"Line": [{"Amount": 1}]})]
    append_raw_rows(warehouse, raw_crm=deals, raw_ledger=invoices)
    (tmp_path / "own.toml").write_text("field_quiet_days = 7")
    path_args = ["--root", warehouse.root, "--base", warehouse.base]
    options = ["--as-of", "2026-10-14", "--settings", str(tmp_path / "own.toml")]
    assert main([*path_args, *options, "profile-fields"], warehouse.spark) == 0

    findings = rows(warehouse.table("reports", "staging_paths").read())
    status_by_column = {
        f"{table}.{column}": finding for table, column, *_, finding in findings
    }
    assert (
        status_by_column.items()
        >= {
            "crm_deals.stage": "ok",
            "crm_deals.amount": "stopped",
            "crm_deals.deal_name": "no_value",
            "crm_deals.probability": "never_sent",
            "crm_leads.email": "no_records",
            "invoice_lines.amount": "ok",
        }.items()
    )


def test_empty_warehouse_has_empty_profile(warehouse):
    assert rows(profile_warehouse(warehouse)) == []


def test_payload_with_trailing_content_parses_to_null_fields(spark):
    suffixes = [',"x":1', ',{"a":"b"}', '],"x":[1', "]} junk", ""]
    payloads_df = make_df(
        [(suffix, '{"a":"b"}' + suffix) for suffix in suffixes],
        "tail string, payload string",
    )
    assert rows(parse_payload(payloads_df, [text("a", "a")]).dropna(), "tail") == [
        ("",)
    ]
