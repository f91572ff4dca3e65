"""Reference implementations of the API ingest jobs. Payloads are returned as parsed JSON."""

import json
import re
import zlib
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal


def get_path(node, *path):
    for key in path:
        node = node.get(key) if isinstance(node, dict) else None
    return node


def text(node, *path):
    value = get_path(node, *path)
    if value is None or isinstance(value, dict | list):
        return None
    return value if isinstance(value, str) else json.dumps(value)


def get_timestamp(node, *path):
    raw_value = text(node, *path) or ""
    try:
        parsed = datetime.fromisoformat(raw_value if "T" in raw_value else "")
    except ValueError:
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def number(node, *path):
    raw_value = text(node, *path) or ""
    return Decimal(raw_value) if re.fullmatch(r"-?\d+(\.\d+)?", raw_value) else None


def round_to_cents(amount):
    return (
        None
        if amount is None
        else Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def filter_dicts(*candidates):
    first_list = next((value for value in candidates if isinstance(value, list)), [])
    return [element for element in first_list if isinstance(element, dict)]


def successful_pulls(tables, source):
    """Return {(entity, run ID): sorted, deduplicated pages} for successful pulls; `body` is parsed."""
    pages_by_pull = defaultdict(dict)
    failed_pulls = set()
    for page in tables["api_pages"]:
        if page["source_name"] != source:
            continue
        pull_key = page["entity"], page["run_id"]
        try:
            response = (
                None
                if page["response_body"] is None
                else json.loads(page["response_body"])
            )
        except ValueError:
            failed_pulls.add(pull_key)
            continue
        if page["http_status"] >= 500:
            failed_pulls.add(pull_key)
        body = response if page["http_status"] == 200 else None
        pages_by_pull[pull_key][page["page_no"]] = page | {
            "answer": response,
            "body": body,
        }
    return {
        pull_key: [pages[page_no] for page_no in sorted(pages)]
        for pull_key, pages in sorted(pages_by_pull.items())
        if pull_key not in failed_pulls
    }


def stored_cursor(tables, source, entity):
    watermarks = [
        (row["ran_at"], row["watermark"])
        for row in tables["ingest_log"]
        if (row["source_name"], row["entity"]) == (source, entity) and row["watermark"]
    ]
    return max(watermarks)[1] if watermarks else None


def _replay_pulls(tables, source):
    """Replay the pulls in order, yielding (log row, ingested rows) for each."""
    id_key, timestamp_path = (
        ("id", ["Modified_Time"])
        if source == "crm"
        else ("Id", ["MetaData", "LastUpdatedTime"])
    )
    cursors = {}
    for (entity, run_id), pages in successful_pulls(tables, source).items():
        prev_cursor = cursors.get(entity) or stored_cursor(tables, source, entity)
        rows = []
        for page in pages:
            records_by_entity = {
                key.lower(): value
                for key, value in (
                    get_path(page["body"], "QueryResponse") or {}
                ).items()
            }
            for record in filter_dicts(
                get_path(page["body"], "data")
                if source == "crm"
                else records_by_entity.get(entity)
            ):
                modified_at = get_timestamp(record, *timestamp_path)
                if prev_cursor is None or (modified_at and modified_at > prev_cursor):
                    rows.append(
                        (entity, text(record, id_key), modified_at, run_id, record)
                    )
        cursors[entity] = max((row[2] for row in rows if row[2]), default=prev_cursor)
        ran_at = max(page["fetched_at"] for page in pages)
        yield (
            source,
            entity,
            run_id,
            len(rows),
            ran_at,
            prev_cursor,
            cursors[entity],
        ), rows


def ingest_crm(tables):
    return [row for _, rows in _replay_pulls(tables, "crm") for row in rows]


def ingest_ledger(tables):
    return [row for _, rows in _replay_pulls(tables, "ledger") for row in rows]


def ingest_run_log(tables):
    return [
        log_row
        for source in ("crm", "ledger")
        for log_row, _ in _replay_pulls(tables, source)
    ]


def ingest_billing(tables):
    pulls = successful_pulls(tables, "billing")
    cursor = stored_cursor(tables, "billing", "customer_detail")
    for (entity, run_id), pages in pulls.items():
        if entity not in ("customers", "subscriptions"):
            continue
        pending_details = {}
        for record in (
            record
            for page in pages
            for record in filter_dicts(get_path(page["body"], entity))
        ):
            record_id = text(record, f"{entity[:-1]}_id")
            modified_at = get_timestamp(record, "last_modified_time")
            yield entity, record_id, modified_at, run_id, record, False
            if (
                entity == "customers"
                and record_id
                and (not modified_at or not cursor or modified_at >= cursor)
            ):
                raw_timestamp = text(record, "last_modified_time")
                version = (
                    [modified_at] if modified_at else [],
                    [] if raw_timestamp is None else [raw_timestamp],
                )
                pending_details[record_id] = max(
                    pending_details.get(record_id, version), version
                )
        for page in pulls.get(("customer_detail", run_id), []):
            detail = get_path(page["body"], "customer")
            if page["request_key"] in pending_details and isinstance(detail, dict):
                for raw_timestamp in pending_details[page["request_key"]][1]:
                    detail = {**detail, "last_modified_time": raw_timestamp}
                yield (
                    entity,
                    text(detail, "customer_id"),
                    get_timestamp(detail, "last_modified_time"),
                    run_id,
                    detail,
                    True,
                )


def ingest_project_lists(tables):
    for (entity, run_id), pages in successful_pulls(tables, "projects").items():
        if entity in ("opportunities", "projects", "quotes"):
            for body in (page["body"] for page in pages):
                for record in filter_dicts(
                    body, get_path(body, entity), get_path(body, "items")
                ):
                    yield entity, text(record, "id"), get_timestamp(
                        record, "modifiedDate"
                    ), run_id, record


def ingest_project_costs(tables):
    pulls = successful_pulls(tables, "projects")
    details = {
        (entity, run_id, page["request_key"]): page["body"]
        for (entity, run_id), pages in pulls.items()
        for page in pages
        if page["request_key"] is not None and page["body"] is not None
    }
    list_keys = {"v2_projects": "projects", "v2_purchase_orders": "purchaseOrders"}
    for (entity, run_id), pages in pulls.items():
        cursor = stored_cursor(tables, "projects", entity)
        for record in (
            record
            for page in pages
            for record in filter_dicts(get_path(page["body"], list_keys.get(entity)))
        ):
            record_id, modified_at = text(record, "id"), get_timestamp(
                record, "modifiedDate"
            )
            if modified_at and cursor and modified_at < cursor:
                continue
            if entity == "v2_purchase_orders":
                if (
                    order := details.get(("purchase_order_detail", run_id, record_id))
                ) is not None:
                    yield entity, record_id, get_timestamp(
                        order, "modifiedDate"
                    ), run_id, order
                continue
            yield entity, record_id, modified_at, run_id, record
            if ("proposal", run_id, record_id) in details:
                payload = {
                    "project_id": record_id,
                    "project_modified_date": record.get("modifiedDate"),
                }
                payload |= {
                    kind: details.get((kind, run_id, record_id))
                    for kind in ("proposal", "proposal_info")
                }
                yield "v2_project_proposals", record_id, modified_at, run_id, payload


def ingest_device_customers(tables):
    pulls = successful_pulls(tables, "vendor")
    for run_id in {run_id for entity, run_id in pulls if entity == "device_ids"}:
        customer_ids = {
            text(record, "customerId"): record["customerId"]
            for body in (page["body"] for page in pulls["device_ids", run_id])
            for record in filter_dicts(
                body,
                *(
                    get_path(body, key)
                    for key in ("data", "items", "results", "customers")
                ),
            )
            if text(record, "customerId") not in (None, "0")
        }
        pages = pulls.get(("device_detail", run_id), [])
        responses = {
            page["request_key"]: page
            for page in pages
            if page["request_key"] in customer_ids
        }
        if (
            sum(page["http_status"] in (403, 404) for page in responses.values())
            > len(customer_ids) / 2
        ):
            continue
        for key, page in responses.items():
            if isinstance(body := page["body"], dict):
                is_terminated = {"true": True, "false": False}.get(
                    text(body, "isTerminated")
                )
                yield run_id, key, False, is_terminated, {
                    "customerId": customer_ids[key]
                } | body
            elif (
                page["http_status"] == 400
                and "terminated" in (text(page["answer"], "message") or "").lower()
            ):
                yield run_id, key, True, True, {
                    "customerId": customer_ids[key],
                    "isTerminated": True,
                }


def ingest_timecards(tables):
    for (_, run_id), pages in successful_pulls(tables, "timecards").items():
        for day in {page["request_key"] for page in pages}:
            if not re.fullmatch(r"\d{4}-\d\d-\d\d", day or ""):
                continue
            day_pages = [page for page in pages if page["request_key"] == day]
            distinct_results = {
                json.dumps(get_path(page["body"], "results"), sort_keys=True)
                for page in day_pages
            }
            cards = [
                card
                for results_json in distinct_results
                for card in filter_dicts(json.loads(results_json))
            ]
            for card in cards:
                name_parts = (
                    (text(card, f"employee{part}Name") or "").strip()
                    for part in ("First", "Last")
                )
                key = f"{day}|{' '.join(filter(None, name_parts))}"
                payload = {"key": key, "work_date": day, "record": card}
                yield "timecards", key, run_id, date.fromisoformat(day), None, payload
            marker = {
                "work_date": day,
                "employees": len(cards),
                "pages": len(day_pages),
            }
            yield "timecard_days", day, run_id, date.fromisoformat(day), len(
                cards
            ), marker


def _parse_statements(tables):
    """Yield (page key, period columns, lines) per statement. Total lines include their components."""

    def flatten_rows(node, path, parent_group):
        for row in get_path(node, "Rows", "Row") or []:
            row_group = row.get("group", parent_group)
            header, children = (
                get_path(row, "Header", "ColData"),
                get_path(row, "Rows", "Row") or [],
            )
            section_path = [*path, text(header[0], "value") if header else None]
            if "ColData" in row:
                yield len(path), path, row_group, "account", row["ColData"], None
            if header and any(number(cell, "value") is not None for cell in header[1:]):
                yield len(path), path, row_group, "account", header, None
            yield from flatten_rows(row, section_path, row_group)
            if summary := get_path(row, "Summary", "ColData"):
                components = [
                    child.get("ColData") or get_path(child, "Summary", "ColData")
                    for child in children
                ]
                yield len(
                    path
                ), section_path, row_group, "total", summary, components and [
                    header,
                    *components,
                ]

    for (report, run_id), pages in successful_pulls(tables, "reports").items():
        for page in pages:
            columns = get_path(page["body"], "Columns", "Column") or []
            column_metadata = [
                {entry["Name"]: entry["Value"] for entry in column.get("MetaData", [])}
                for column in columns
            ]
            periods = {
                index: (
                    date.fromisoformat(metadata["StartDate"]),
                    date.fromisoformat(metadata["EndDate"]),
                )
                for index, metadata in enumerate(column_metadata)
                if index and {"StartDate", "EndDate"} <= metadata.keys()
            }
            yield (
                (run_id, report, page["page_no"]),
                periods,
                enumerate(flatten_rows(page["body"], [], None), 1),
            )


def _cell_amount(cells, index):
    return number(cells[index], "value") if cells and index < len(cells) else None


def ingest_financial_reports(tables):
    for page_key, periods, lines in _parse_statements(tables):
        for row_seq, (depth, path, group, kind, cells, _) in lines:
            line = (
                depth,
                " > ".join(filter(None, path)),
                group,
                text(cells[0], "value"),
                text(cells[0], "id"),
                kind,
            )
            for index, period in periods.items():
                yield *page_key, row_seq, *period, *line, round_to_cents(
                    _cell_amount(cells, index)
                )


def check_section_totals(tables):
    for page_key, periods, lines in _parse_statements(tables):
        for row_seq, (_, path, _, _, cells, components) in lines:
            for index, (start, _) in periods.items() if components else ():
                computed = sum(
                    _cell_amount(component, index) or 0 for component in components
                )
                reported = _cell_amount(cells, index) or 0
                if abs(computed - reported) > Decimal("0.01"):
                    yield (
                        *page_key,
                        row_seq,
                        " > ".join(filter(None, path)),
                        start,
                        round_to_cents(computed),
                        round_to_cents(reported),
                    )


def project_billing_sweep(tables):
    def get_latest_payloads(entity, *order_cols):
        rows = [
            row
            for row in tables["raw_projects"]
            if row["entity"] == entity and row["_source_id"]
        ]
        min_timestamp = datetime.min.replace(tzinfo=UTC)
        rows.sort(
            key=lambda row: (
                *(row[col] or min_timestamp for col in order_cols),
                row["payload"],
            )
        )
        return {row["_source_id"]: json.loads(row["payload"]) for row in rows}

    billing_by_project = get_latest_payloads("v2_project_billing", "_loaded_at")
    for project_id, project in get_latest_payloads(
        "v2_projects", "_modified_at", "_loaded_at"
    ).items():
        reasons = {
            "new": project_id not in billing_by_project,
            "modified": get_timestamp(project, "modifiedDate")
            != get_timestamp(billing_by_project, project_id, "project_modified_date"),
            "open": not text(project, "completedDate"),
            "unpaid": any(
                (number(invoice, "totalAmount") or 0)
                - (number(invoice, "paidAmount") or 0)
                > Decimal("0.005")
                for invoice in filter_dicts(
                    get_path(billing_by_project, project_id, "invoices")
                )
                if text(invoice, "archived") != "true"
            ),
            "recheck": (
                zlib.crc32(project_id.encode()) - date(2026, 10, 14).toordinal()
            )
            % 7
            == 0,
        }
        if any(reasons.values()):
            yield project_id, next(
                reason for reason, applies in reasons.items() if applies
            )
