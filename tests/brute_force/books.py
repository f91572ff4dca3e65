"""Reference implementations for parsing legacy accounting exports and month-end workbooks."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, zip_longest

from tests.brute_force.decoding import (
    csv_records,
    decode_file_text,
    filter_files,
    read_workbook_tabs,
)
from tests.brute_force.pages import round_to_cents
from tests.brute_force.vendor_files import attempted_file_keys, file_key, first_true_key

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def number(cell):
    match = re.fullmatch(
        r"(\()?(-?\d*\.?\d+)(%)?(?(1)\))", re.sub("[,$ ]", "", cell or "")
    )
    return match and Decimal(match[2]) * (-1 if match[1] else 1) / (
        100 if match[3] else 1
    )


def parse_file_name(file):
    """Parse a file name into (report, basis, start, end, as-of), or return None if it is invalid."""
    stem = re.fullmatch(
        r"qbd_([a-z0-9]+(?:[-_][a-z0-9]+)*)\.(?:csv|iif)(?:\.csv)?",
        file["file_name"].lower(),
    )
    if not stem:
        return None
    tokens, dates = stem[1].split("_"), []
    if tokens[-3:-2] == ["by-year"]:
        tokens[-3:] = f"{tokens[-2]}-01-01", f"{tokens[-1]}-12-31"
    while re.fullmatch(r"\d{4}-\d\d-\d\d", tokens[-1]):
        dates.insert(0, date.fromisoformat(tokens.pop()))
    basis = tokens.pop() if tokens[-1] in ("accrual", "cash") else None
    return (
        "_".join(tokens),
        basis,
        *{0: [None] * 3, 1: [None, None, *dates], 2: [*dates, None]}[len(dates)],
    )


def _named_cells(column_names, cells, start_index):
    pairs = enumerate(zip_longest(column_names, cells))
    return [
        {"name": name or f"col{index}", "value": cell}
        for index, (name, cell) in pairs
        if cell and index >= start_index
    ]


def parse_report_rows(file):
    if not (parse_file_name(file) and file["file_name"].lower().endswith(".csv")):
        return
    rows = [[cell.strip() for cell in cells] or [""] for cells in csv_records(file)] + [
        [""],
        [""],
    ]
    has_labels, names, header_count = not rows[0][0], rows[0], 1
    if (
        has_labels
        and not rows[1][0]
        and any(rows[1])
        and all(number(cell) is None for cell in rows[1])
    ):
        forward_filled = accumulate(
            names + [""] * max(map(len, rows)), lambda prev, cell: cell or prev
        )
        names, header_count = [
            " | ".join(filter(None, pair))
            for pair in zip_longest(forward_filled, rows[1])
        ], 2
    occurrences = (names[: index + 1].count(name) for index, name in enumerate(names))
    names = [
        f"{name} ({occurrence})" if name and occurrence > 1 else name
        for name, occurrence in zip(names, list(occurrences))
    ]
    path = []
    for row_no, (first, *rest) in enumerate(rows[header_count:], header_count + 1):
        if not (first or any(rest)):
            continue
        kind = first_true_key(
            grand_total=first == "TOTAL",
            total=has_labels and first.startswith("Total "),
            section=has_labels
            and first
            and not any(
                rest[:-1] if rest[2:] and number(rest[-1]) is not None else rest
            ),
            data=True,
        )
        if kind == "total" and first[6:].lower() in map(str.lower, path):
            while path.pop().lower() != first[6:].lower():
                continue
        yield (
            row_no,
            kind,
            first if has_labels and first else None,
            path[:],
            _named_cells(names, [first, *rest], has_labels),
        )
        path += [first] * (kind == "section")


def parse_list_rows(file):
    if not (parse_file_name(file) and file["file_name"].lower().endswith(".iif")):
        return
    rows = [
        [cell.strip() for cell in line.split("\t")]
        for line in re.split(r"\r\n|\r|\n", decode_file_text(file))
    ]
    for row_no, cells in enumerate(rows, 1):
        if any(cells) and not cells[0].startswith("!"):
            headers = [[], *(row for row in rows[:row_no] if row[0] == f"!{cells[0]}")]
            yield row_no, cells[0], _named_cells(headers[-1], cells, 1)


def extract_sectioned_reports(tables):
    return [
        (file["file_id"], *row)
        for file in filter_files(tables, "legacy/")
        for row in parse_report_rows(file)
    ]


def extract_tagged_lists(tables):
    return [
        (file["file_id"], *row)
        for file in filter_files(tables, "legacy/")
        for row in parse_list_rows(file)
    ]


def _is_truncated(file):
    return (
        file["file_name"].lower().endswith(".csv")
        and len(csv_records(file)) - 1 >= 32_768
    )


def check_truncated_exports(tables):
    for file in filter_files(tables, "legacy/"):
        if parse_file_name(file) and _is_truncated(file):
            report, _, start, end, _ = parse_file_name(file)
            yield (
                file["file_id"],
                file["folder"],
                file["file_name"],
                report,
                start,
                end,
                len(list(parse_report_rows(file))),
            )


def ingest_legacy_exports(tables):
    attempted_keys = attempted_file_keys(tables, only_ok=False)
    for file in filter_files(tables, "legacy/"):
        name_parts = parse_file_name(file)
        outcome = first_true_key(
            archive=not file["file_name"].lower().endswith((".csv", ".iif")),
            bad_name=not name_parts,
            too_large=(file["size_bytes"] or 0) > 52_428_800,
            already_loaded=file_key(file) in attempted_keys,
            loaded=True,
        )
        catalog_fields = (
            (*name_parts, "qbd_" + name_parts[0].replace("-", "_"))
            if name_parts
            else [None] * 6
        )
        load_stats = (
            (
                len([*parse_report_rows(file), *parse_list_rows(file)]),
                _is_truncated(file),
            )
            if outcome == "loaded"
            else (0, False)
        )
        yield file["file_id"], outcome, *catalog_fields, *load_stats


def _group_files_by_year(tables):
    """Return {(folder, year): {report: [(file, covered dates)]}}, with files sorted by ID."""
    files_by_year = defaultdict(lambda: defaultdict(list))
    for file in sorted(
        filter_files(tables, "legacy/"), key=lambda file: file["file_id"]
    ):
        if any(parse_report_rows(file)):
            report, _, start, end, as_of = parse_file_name(file)
            start, end = {
                "trial-balance": (as_of, as_of),
                "general-ledger": (start, end),
            }.get(report, (None, None))
            days = (
                [start + timedelta(offset) for offset in range((end - start).days + 1)]
                if start
                else []
            )
            for year in {day.year for day in days}:
                kind = (
                    "truncated"
                    if report == "general-ledger" and _is_truncated(file)
                    else report
                )
                files_by_year[file["folder"], year][kind].append((file, days))
    return files_by_year


def reconcile_legacy_ledger(tables):
    def sum_columns(cells, suffix):
        return sum(
            number(cell["value"]) or 0
            for cell in cells
            if cell["name"].endswith(suffix)
        )

    for (folder, year), files_by_report in _group_files_by_year(tables).items():
        trial_balances, ledgers = (
            [
                file
                for file, days in files_by_report[report]
                if days[-1] == date(year, 12, 31)
            ]
            for report in ("trial-balance", "general-ledger")
        )
        if not (trial_balances and ledgers):
            continue
        leaf_balances = {
            label.lower(): sum_columns(cells, "Debit") - sum_columns(cells, "Credit")
            for _, kind, label, _, cells in parse_report_rows(trial_balances[-1])
            if kind == "data" and label
        }
        ledger_totals = {
            ":".join([*path, label[6:]]).lower(): sum_columns(cells, "Balance")
            for _, kind, label, path, cells in parse_report_rows(ledgers[-1])
            if kind == "total"
        }
        for account in {
            parent
            for leaf in leaf_balances
            for parent in accumulate(leaf.split(":"), "{}:{}".format)
        }:
            rolled_up = sum(
                value
                for leaf, value in leaf_balances.items()
                if f"{leaf}:".startswith(f"{account}:")
            )
            if abs(rolled_up - ledger_totals.get(account, 0)) > Decimal("0.01"):
                yield folder, year, account, rolled_up, ledger_totals.get(account)


def check_year_coverage(tables):
    mismatch_counts = Counter(row[:2] for row in reconcile_legacy_ledger(tables))
    for (folder, year), files_by_report in _group_files_by_year(tables).items():
        covered_days = {
            day
            for _, days in files_by_report["general-ledger"]
            for day in days
            if day.year == year
        }
        covered_through, day = None, date(year, 1, 1)
        while day in covered_days:
            covered_through, day = day, day + timedelta(1)
        has_trial_balance = any(
            days == [date(year, 12, 31)] for _, days in files_by_report["trial-balance"]
        )
        is_ok = (
            has_trial_balance
            and not mismatch_counts[folder, year]
            and (day.year > year or 2011 <= year <= 2014)
        )
        yield (
            folder,
            year,
            has_trial_balance,
            covered_through,
            len(files_by_report["truncated"]),
            mismatch_counts[folder, year],
            is_ok,
        )


def _parse_serial_date(cell):
    value = number(cell)
    return (
        date(1899, 12, 30) + timedelta(int(value))
        if value and 20_000 < value < 80_000
        else None
    )


def _find_month_names(text):
    """Return (month number, remaining text) for each month name in the text."""
    words = re.finditer(r"(?<![^\W\d_])[a-z]+(?![^\W\d_])", (text or "").lower())
    return [
        (MONTHS.index(word[0][:3]) + 1, text[word.end() :])
        for word in words
        if word[0][:3] in MONTHS
    ]


def _parse_month(cell, tab_month=None):
    if day := _parse_serial_date(cell):
        return day.replace(day=1)
    for month, rest in _find_month_names(cell)[:1]:
        if year := re.match(r"\.? *(\d{4})(?!\d)", rest):
            return date(int(year[1]), month, 1)
        if tab_month:
            return max(
                day
                for years_back in (0, 1)
                if (day := date(tab_month.year - years_back, month, 1)) <= tab_month
            )
    return None


def _iter_tabs(tables, folder):
    for file in filter_files(tables, folder):
        for tab_index, (name, rows) in enumerate(read_workbook_tabs(file) or []):
            year_matches = (
                (month, re.match(r"\d*\s+(\d{4})", rest))
                for month, rest in _find_month_names(name)
            )
            tab_month = next(
                (date(int(year[1]), month, 1) for month, year in year_matches if year),
                None,
            )
            yield (
                (file["file_id"], tab_index),
                name,
                tab_month,
                bool(tab_month) and "revised" in name.lower(),
                rows,
            )


def type_sheet_cells(tables):
    for tab_key, _, tab_month, is_revised, rows in _iter_tabs(tables, "sheets/"):
        for row_no, cells in rows:
            for index, cell in enumerate(cells):
                if cell:
                    value = None if number(cell) is None else float(number(cell))
                    yield (
                        *tab_key,
                        row_no,
                        index,
                        value,
                        _parse_serial_date(cell),
                        _parse_month(cell, tab_month),
                        tab_month,
                        is_revised,
                    )


def _normalize_labels(cells):
    return [(cell or "").strip().lower() for cell in cells]


def _is_header(cells):
    return {"customer", "original month"} <= set(_normalize_labels(cells))


def _rows_with_headers(rows):
    """Yield (row number, cells, nearest header, preceding rows) for each row below a header."""
    for index, (row_no, cells) in enumerate(rows):
        preceding_rows = [prev_cells for _, prev_cells in rows[:index]]
        headers = list(filter(_is_header, preceding_rows))
        if headers and not _is_header(cells):
            yield row_no, cells, _normalize_labels(headers[-1]), preceding_rows


def _parse_deferral_jobs(rows, tab_month):
    for row_no, cells, header, preceding_rows in _rows_with_headers(rows):
        row = dict(zip(header, cells))
        if not row.get("customer") or sum(map(bool, cells)) < 2:
            continue
        title_candidates = [
            prev_cells[-1].strip()
            for prev_cells in preceding_rows
            if len(prev_cells) < 3 and sum(map(bool, prev_cells)) == 1
        ]
        titles = [
            text.upper().removesuffix(" DEFERRAL")
            for text in title_candidates
            if (
                text.isupper()
                or text.lower().removesuffix(" deferral") in ("parts", "merch")
            )
            and not _parse_month(text)
        ]
        values = [
            number(cell)
            for cell in (
                row.get("total") or row.get("cost"),
                row.get("%"),
                row.get("$ to defer"),
            )
        ]
        if "%" not in header and "$ to defer" in header:
            shifted = [
                number(cell)
                for cell in (cells + [None] * 30)[header.index("$ to defer") :][:3]
            ]
            values = (
                shifted if None not in shifted[1:] and 0 < shifted[1] <= 1 else values
            )
        measures = (
            round_to_cents(values[0]),
            None if values[1] is None else float(values[1]),
            round_to_cents(values[2]),
        )
        yield (
            row_no,
            (titles or [None])[-1],
            row["customer"].strip(),
            _parse_month(row.get("original month"), tab_month),
            *measures,
        )


def extract_deferral_lines(tables):
    for tab_key, _, tab_month, is_revised, rows in _iter_tabs(
        tables, "sheets/deferrals"
    ):
        for row_no, *job in _parse_deferral_jobs(rows, tab_month) if tab_month else ():
            yield *tab_key, row_no, tab_month, is_revised, *job


def check_sheet_totals(tables):
    for tab_key, _, tab_month, _, rows in _iter_tabs(tables, "sheets/deferrals"):
        deferred_by_row = {
            job[0]: job[-1] or 0 for job in _parse_deferral_jobs(rows, tab_month)
        }
        boundaries = [row_no for row_no, cells in rows if _is_header(cells)]
        for row_no, cells, header, _ in _rows_with_headers(rows) if tab_month else ():
            has_total_label = "total" in _normalize_labels(cells)
            tab_amounts = [
                value for line_no, value in deferred_by_row.items() if line_no < row_no
            ]
            is_unlabeled_total = (
                sum(map(bool, cells)) == 1
                and number(cells[-1]) is not None
                and tab_amounts
            )
            if dict(zip(header, cells)).get("customer") or not (
                has_total_label or is_unlabeled_total
            ):
                continue
            section_start = max(line_no for line_no in boundaries if line_no < row_no)
            boundaries.append(row_no)
            section_amounts = [
                value
                for line_no, value in deferred_by_row.items()
                if section_start < line_no < row_no
            ]
            parsed_values = (
                number(cell)
                for cell in cells[
                    _normalize_labels(cells).index("total") if has_total_label else 0 :
                ]
            )
            total = next((value for value in parsed_values if value is not None), None)
            matches_section, matches_tab = (
                total is not None and abs(sum(amounts) - total) < 0.015
                for amounts in (section_amounts, tab_amounts)
            )
            kind, amounts = (
                ("tab", tab_amounts)
                if matches_tab and not matches_section
                else ("section", section_amounts)
            )
            if has_total_label or section_amounts or matches_tab:
                difference = None if total is None else sum(amounts) - total
                yield (
                    *tab_key,
                    row_no,
                    kind,
                    len(amounts),
                    round_to_cents(total),
                    sum(amounts),
                    round_to_cents(difference),
                    matches_section or matches_tab,
                )


def extract_discount_schedule(tables):
    amount_labels = (
        "3 year agreements, 5 year agreements, total (month), deferred sec disc 3 year, "
        "deferred sec disc 5 year, monthly total deferred disc, total deferred sec disc, "
        "total amortized 3 yr, total amortized 5 yr, total monthly amortization, total amortized, "
        "checks & balances column"
    ).split(", ")
    for tab_key, name, _, _, rows in _iter_tabs(tables, "sheets/discounts"):
        header_rows = [
            (row_no, _normalize_labels(cells))
            for row_no, cells in rows
            if amount_labels[0] in _normalize_labels(cells)
        ]
        for row_no, cells in (
            rows if header_rows and name.strip().lower() == "monthly deferred" else ()
        ):
            (header_row_no, header), month = header_rows[0], _parse_month(
                next(filter(None, cells))
            )
            if month and row_no > header_row_no:
                amounts = (
                    round_to_cents(number(dict(zip(header, cells)).get(label)))
                    for label in amount_labels
                )
                yield (
                    *tab_key,
                    row_no,
                    month,
                    *amounts,
                    " ".join(filter(None, cells[len(header) :])) or None,
                )


def ingest_close_workbooks(tables):
    attempted_keys = attempted_file_keys(tables, only_ok=False)
    mismatched_totals = (row for row in check_sheet_totals(tables) if not row[-1])
    row_sets = (
        extract_deferral_lines(tables),
        extract_discount_schedule(tables),
        mismatched_totals,
    )
    counters = [Counter(row[0] for row in rows) for rows in row_sets]
    for file in filter_files(tables, "sheets/"):
        outcome = first_true_key(
            unchanged=file_key(file) in attempted_keys,
            unreadable=read_workbook_tabs(file) is None,
            loaded=True,
        )
        load_stats = 0, 0, 0, 0
        if outcome == "loaded":
            load_stats = (
                sum(len(rows) for _, rows in read_workbook_tabs(file)),
                *(counter[file["file_id"]] for counter in counters),
            )
        yield file["file_id"], file_key(file), outcome, *load_stats
