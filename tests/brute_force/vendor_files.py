"""Reference implementations for parsing and ingesting vendor reports, invoices and statements."""

import json
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import takewhile

from tests.brute_force.decoding import (
    csv_rows,
    filter_files,
    pdf_rows,
    pdf_runs,
    read_workbook_tabs,
)

TABULAR_FOLDERS = (
    "station/allaccounts",
    "station/customercount",
    "device/customerlist",
    "device/billing",
)
REPORT_FOLDERS = (*TABULAR_FOLDERS, "station/recurring", "support/invoice")
DATE_PATTERN = r"\d\d/\d\d/\d\d"


def matching_cells(pattern, cells):
    return [cell for cell in cells if re.fullmatch(pattern, cell)]


def parse_amount(text):
    return Decimal(re.sub("[$,]", "", text))


def shape_vendor_records(tables):
    for file in filter_files(tables, TABULAR_FOLDERS, (".csv", ".xlsx")):
        is_csv = file["file_name"].lower().endswith(".csv")
        raw_rows = (
            csv_rows(file) if is_csv else (read_workbook_tabs(file) or [("", [])])[0][1]
        )
        rows = [
            (row_no, [(cell or "").strip() for cell in cells])
            for row_no, cells in raw_rows
        ]
        rows = [row for row in rows if sum(map(bool, row[1])) > 1]
        report = file["folder"].partition("/")[2]
        if report == "customercount":
            rows.insert(0, (0, ["CONTRACT", "SUBSCRIBER", "STATUS", "STARTED"]))
        for row_no, cells in rows[1:]:
            row = dict.fromkeys(("STARTED", "Customer ID", "Charge Amount"), "") | dict(
                zip(rows[0][1], cells)
            )
            if report == "allaccounts":
                key_column = "ACCOUNT"
                is_valid = re.match(r"\d{4}-\d\d-\d\d", row["STARTED"])
            elif report == "customercount":
                key_column = "CONTRACT"
                is_valid = all(cells[:4]) and matching_cells(
                    r"\d\d?/\d\d?/\d{4}", [row["STARTED"]]
                )
            elif report == "customerlist":
                row["Customer ID"] = re.sub(r".*?(\d+)\)$", r"\1", row["Customer ID"])
                row["CS Account Number"] = re.sub(
                    r'^="(.*)"$', r"\1", row.get("CS Account Number", "")
                )
                parts = row.get("CS Account Prefix"), row["CS Account Number"]
                row["SC_ACCOUNT"] = "-".join(parts) if all(parts) else ""
                key_column = "Customer ID"
                is_valid = row["Customer ID"].isdigit()
            else:
                row["CHARGE_KEY"] = "-".join(
                    row.get(name, "")
                    for name in ("Customer ID", "Charge Description", "Charge Date")
                )
                key_column = "CHARGE_KEY"
                is_valid = matching_cells(r"-?\d+(\.\d+)?", [row["Charge Amount"]])
            if is_valid:
                fields = [
                    {"name": name, "value": value}
                    for name, value in sorted(row.items())
                    if value
                ]
                yield file["file_id"], row_no, row.get(key_column) or None, fields


def _split_on_pipe(name):
    return [part.strip() for part in name.partition("|")[::2]]


def extract_invoice_items(tables):
    for file in filter_files(tables, "support/invoice"):
        runs = [run[3] for run in pdf_runs(file)]
        items = re.split("(?m)^Remote Support Service -- ", "\n".join(runs))[1:]
        for item_no, item in enumerate([] if "SERVICE DETAIL" in runs else items, 1):
            tier, *item_runs = item.splitlines()[
                : 12 if item_no == len(items) else None
            ]
            numbers = matching_cells(r"\d+(\.\d\d)?", item_runs)
            text_runs = [run for run in item_runs if run not in numbers]
            if len(numbers) > 2 and text_runs:
                name, *address = text_runs[
                    min(
                        (i for i, run in enumerate(text_runs) if "|" in run), default=0
                    ) :
                ]
                zip_indices = [
                    i for i, run in enumerate(address) if re.search(r"\b\d{5}\b", run)
                ]
                city_line = address.pop(zip_indices[-1]) if zip_indices else ""
                yield (
                    file["file_id"],
                    item_no,
                    tier,
                    *_split_on_pipe(name),
                    " ".join(address),
                    city_line,
                    parse_amount(numbers[1]),
                )


def _parse_tiered_invoice(file):
    """Parse the invoice text into (accounts, stated counts by tier, subtotals by tier)."""
    runs = [run[3] for run in pdf_runs(file)]
    detail_runs = takewhile(
        "PLATFORM AND INCLUDED SERVICES".__ne__, runs[runs.index("SERVICE DETAIL") :]
    )
    text = "".join(f"{run}\n" for run in detail_runs)
    subtotals = {
        tier: parse_amount(value)
        for tier, value in re.findall(r"(?m)^(.+) subtotal\n(.+)$", text)
    }
    text = re.sub(
        r"(?m)^(.+ subtotal\n.+|IN\d+|Page \d+ of \d+|SERVICE DETAIL"
        r"|CLIENT, LOC.*|ACCOUNT|AMOUNT)\n",
        "",
        text,
    )
    parts = [
        None,
        None,
        *re.split(
            r"(?m)^(.+?)(?: +CONTINUED)?\n(\d+) services *\|.*each *\|.*\n", text
        ),
    ]
    accounts, stated_counts = [], {}
    for tier, count, body in zip(parts[::3], parts[1::3], parts[2::3]):
        if tier:
            stated_counts.setdefault(tier, int(count))
        for preceding_text, name, rate in re.findall(
            r"((?:[^|\n]*\n)*)(.*\|.*\n(?:.*\n)*?)(-?\$?[\d,]+\.\d\d)\n", body
        ):
            match = re.search(
                r"(?m)^(.+), ([^,\n]+, [A-Z]{2})(?:,( \d{5})(?:-\d{4})?)?$",
                preceding_text,
            )
            address = (match[1], match[2] + (match[3] or "")) if match else ("", "")
            accounts.append(
                (
                    tier,
                    *_split_on_pipe(" ".join(name.splitlines()).replace("*", "")),
                    *address,
                    parse_amount(rate),
                )
            )
    return accounts, stated_counts, subtotals


def _tiered_invoice_files(tables):
    invoices = filter_files(tables, "support/invoice")
    return [
        file
        for file in invoices
        if any(run[3] == "SERVICE DETAIL" for run in pdf_runs(file))
    ]


def extract_tiered_invoices(tables):
    for file in _tiered_invoice_files(tables):
        yield from (
            (file["file_id"], item_no, *account)
            for item_no, account in enumerate(_parse_tiered_invoice(file)[0], 1)
        )


def _street_and_key(subscriber, label, street, city_line):
    number_offsets = [
        match.start() for match in re.finditer(r"\b\d+(?=\s+[A-Za-z])", street)
    ]
    if not re.match(r"\d+\s", street):
        street = (
            street[number_offsets[-1] :]
            if number_offsets
            else re.sub(r"(.*?)[ ,]+(\d+)$", r"\2 \1", street)
        )
    zip_code = "".join(re.findall(r"\b\d{5}\b", city_line)[:1])
    field_widths = ((subscriber, 16), (street, 16), (zip_code, 5), (label, 8))
    key_parts = (
        "".join(filter(str.isalnum, text.lower()))[:width]
        for text, width in field_widths
    )
    return street, "-".join(filter(None, key_parts)) or "unkeyed"


def check_invoice_tiers(tables):
    for file in _tiered_invoice_files(tables):
        (accounts, stated_counts, subtotals), file_id = (
            _parse_tiered_invoice(file),
            file["file_id"],
        )
        if not stated_counts:
            yield file_id, "no_tiers", None, None, None
        for tier, count in stated_counts.items():
            rates = [account[-1] for account in accounts if account[0] == tier]
            if len(rates) != count:
                yield file_id, "count", tier, len(rates), count
            if subtotals.get(tier, sum(rates)) != sum(rates):
                yield file_id, "subtotal", tier, sum(rates), subtotals[tier]
        key_counts = Counter(_street_and_key(*account[1:5])[1] for account in accounts)
        yield from (
            (file_id, "duplicate_key", key, key_count, None)
            for key, key_count in key_counts.items()
            if key_count > 1
        )


def assign_account_keys(tables):
    invalid_file_ids = {row[0] for row in check_invoice_tiers(tables)}
    for file_id, item_no, _, *account, rate in (
        *extract_invoice_items(tables),
        *extract_tiered_invoices(tables),
    ):
        if file_id not in invalid_file_ids:
            yield file_id, item_no, *_street_and_key(*account), rate


def _value_after_label(label, *rows):
    return next(
        (right for row in rows for left, right in zip(row, row[1:]) if left == label),
        None,
    )


def extract_recurring_charges(tables):
    for file in filter_files(tables, "station/recurring"):
        rows = pdf_rows(file)
        header_indices = [
            index for index, row in enumerate(rows) if "Customer No.:" in row
        ]
        for start, end in zip(header_indices, [*header_indices[1:], len(rows)]):
            customer_no, name = matching_cells(r"\S+  .+", rows[start])[0].split(
                "  ", 1
            )
            payment_method = _value_after_label("Pmt Mthd:", rows[start]) or ""
            payment_method = (
                rows[start][0] if payment_method.endswith(":") else payment_method
            )
            for [continuation] in (
                row for row in rows[start + 1 : start + 2] if len(row) == 1
            ):
                name, payment_method = (
                    (name, payment_method + continuation)
                    if payment_method.endswith("-")
                    else (f"{name} {continuation}", payment_method)
                )
            for row_no, row in enumerate(rows[start + 1 : end], start + 2):
                price_match = re.search(
                    r"\t(\d+[A-Z])\t(?:.*?\t)??([\d,]+\.\d+)\t",
                    "\t".join(["", *row, ""]),
                )
                if price_match and len(matching_cells(DATE_PATTERN, row)) > 2:
                    account = "".join(matching_cells(r"A\d+ \d+", row)[:1]).replace(
                        " ", "-"
                    )
                    service = (
                        *row[:2],
                        matching_cells(DATE_PATTERN, row)[0],
                        price_match[1],
                        parse_amount(price_match[2]),
                        account,
                    )
                    yield file[
                        "file_id"
                    ], row_no, customer_no, name.strip(), payment_method, *service


def _parse_date(text):
    return text and date(2000 + int(text[6:]), int(text[:2]), int(text[3:5]))


_NEXT_SECTION = {
    "Customer Activations": "activation",
    "Total Activations:": "disconnect",
    "Total Disconnects": None,
    "Current Recurring Charges": "recurring",
    "Total Recurring Charges": None,
}


def _parse_statement_lines(rows):
    for index, row in enumerate(rows):
        section_markers = [
            cell
            for prev_row in rows[:index]
            for cell in prev_row
            if cell in _NEXT_SECTION
        ]
        section = _NEXT_SECTION[section_markers[-1]] if section_markers else None
        if not (
            section
            and len(row) in (4, 5)
            and matching_cells(f"{DATE_PATTERN} - {DATE_PATTERN}", row[-2:-1])
        ):
            continue
        *name_parts, street, service, period, amount = row
        continuations = [
            next_row[0]
            for next_row in takewhile(
                lambda next_row: len(next_row) == 1, rows[index + 1 :]
            )
        ]
        name_parts = (name_parts or list(filter(str.isupper, rows[index - 1]))) + list(
            filter(str.isupper, continuations)
        )
        account, service = re.fullmatch(r"(?:([A-Z]\d{5,}) )?(.*)", service).groups()
        service = " ".join(
            [service, *(line for line in continuations if not line.isupper())]
        )
        yield (
            section,
            " ".join(name_parts) or None,
            street,
            account,
            service,
            *map(_parse_date, period.split(" - ")),
            parse_amount(amount),
        )


def extract_statement_lines(tables):
    for file in filter_files(tables, "statements"):
        rows = pdf_rows(file)
        for line_no, line in enumerate(_parse_statement_lines(rows), 1):
            yield file["file_id"], line_no, _parse_date(
                _value_after_label("Stmt Date:", *rows)
            ), *line


def check_statement_totals(tables):
    total_labels = {
        "activation": "Total Activations:",
        "disconnect": "Total Disconnects",
        "recurring": "Total Recurring Charges",
    }
    for file in filter(pdf_rows, filter_files(tables, "statements")):
        rows = pdf_rows(file)
        lines, amount_due = list(_parse_statement_lines(rows)), _value_after_label(
            "Total Amount Due =", *rows
        )
        summary = next(
            (row for row in rows if len(row) == 8 and row[0] == "Totals"), None
        )
        missing = {
            "no_summary": not summary,
            "no_amount_due": not amount_due,
            "no_date": not _value_after_label("Stmt Date:", *rows),
        }
        comparisons = (
            {"amount_due": (parse_amount(summary[7]), parse_amount(amount_due))}
            if summary and amount_due
            else {}
        )
        for count_index, (section, label) in zip((1, 3, 5), total_labels.items()):
            amounts = [line[-1] for line in lines if line[0] == section]
            stated_totals = [parse_amount(row[-1]) for row in rows if row[0] == label]
            missing[f"no_total:{section}"] = amounts and not stated_totals
            comparisons |= (
                {f"sum:{section}": (sum(amounts), stated_totals[0])}
                if stated_totals
                else {}
            )
            comparisons |= (
                {f"count:{section}": (len(amounts), parse_amount(summary[count_index]))}
                if summary
                else {}
            )
        yield from (
            (file["file_id"], name, None, None)
            for name, is_missing in missing.items()
            if is_missing
        )
        yield from (
            (file["file_id"], name, *pair)
            for name, pair in comparisons.items()
            if pair[0] != pair[1]
        )


def file_key(file):
    fingerprint = file["md5_checksum"] or f"{file['modified_at']:%Y-%m-%dT%H:%M:%SZ}"
    version = (
        file["file_version"] if file["folder"].startswith("sheets/") else fingerprint
    )
    return f"{file['file_id']}:{version}"


def attempted_file_keys(tables, only_ok):
    manifest_rows = (
        row for row in tables["raw_vendor"] if row["entity"] == "file_manifest"
    )
    return {
        row["_source_id"]
        for row in manifest_rows
        if not only_ok or json.loads(row["payload"])["ok"] is True
    }


def first_true_key(**conditions):
    return next(key for key, condition in conditions.items() if condition)


def _record_counts(tables):
    parsers = (shape_vendor_records, extract_recurring_charges, assign_account_keys)
    return Counter(row[0] for parse in parsers for row in parse(tables))


def ingest_vendor_drop(tables):
    counts = _record_counts(tables)
    for file in filter_files(tables, REPORT_FOLDERS):
        if size := file["size_bytes"]:
            reason = first_true_key(
                too_large=size > 26_214_400,
                fine=counts[file["file_id"]],
                rich_text=(file["file_bytes"] or b"").lstrip().startswith(b"{\\rtf"),
                no_records=True,
            )
            outcome = (
                ("processed", None, counts[file["file_id"]])
                if reason == "fine"
                else ("rejected", reason, 0)
            )
            yield file["file_id"], file["folder"], *outcome


stream_file_drop = ingest_vendor_drop


def ingest_folder_drops(tables):
    counts = _record_counts(tables)
    loaded_keys = attempted_file_keys(tables, only_ok=True)
    for file in filter_files(tables, REPORT_FOLDERS):
        outcome = first_true_key(
            too_large=(file["size_bytes"] or 0) > 26_214_400,
            already_loaded=file_key(file) in loaded_keys,
            loaded=counts[file["file_id"]],
            failed=True,
        )
        yield (
            file["file_id"],
            file_key(file),
            outcome,
            counts[file["file_id"]] if outcome == "loaded" else 0,
        )


def ingest_station_statements(tables):
    invalid_file_ids = {row[0] for row in check_statement_totals(tables)}
    loaded_keys = attempted_file_keys(tables, only_ok=True)
    for file in filter_files(tables, "statements"):
        rows = pdf_rows(file)
        outcome = first_true_key(
            not_pdf=not file["file_name"].lower().endswith(".pdf"),
            too_large=(file["size_bytes"] or 0) > 20_971_520,
            already_loaded=file_key(file) in loaded_keys,
            failed=not rows or file["file_id"] in invalid_file_ids,
            loaded=True,
        )
        summary = None, None, 0, None
        if outcome == "loaded":
            amounts = [line[-1] for line in _parse_statement_lines(rows)]
            summary = (
                _parse_date(_value_after_label("Stmt Date:", *rows)),
                parse_amount(_value_after_label("Total Amount Due =", *rows)),
                len(amounts),
                sum(amounts),
            )
        yield file["file_id"], outcome, *summary
