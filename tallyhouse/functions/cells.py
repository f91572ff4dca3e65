"""Column helpers for report rows (string arrays) and manually entered amounts and months."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import EXACT_DECIMAL, MONEY
from tallyhouse.functions.text import (
    ASCII_WHITE_SPACE,
    ColumnOrName,
    regexp_extract_or_null,
    to_column,
    evaluate_once,
    or_empty,
    strip,
)

MONTH_ABBREVIATIONS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
# Spreadsheet date epoch, and the range of numbers treated as date serials (1954 to 2119).
SERIAL_EPOCH = date(1899, 12, 30)
SERIAL_RANGE = (20_000, 80_000)

_MONTH_PATTERN = rf"(?<!\pL)({MONTH_ABBREVIATIONS})[a-z]*+(?!\pL)"
_YEAR_PATTERN = r"((?!0000)\d{4})(?!\d)"
_CELL_MONTH_PATTERN = rf"{_MONTH_PATTERN}(?:\.?\s*{_YEAR_PATTERN})?"
_TAB_MONTH_PATTERN = rf"{_MONTH_PATTERN}\d*\s+{_YEAR_PATTERN}"
_DECIMAL_PATTERN = r"^(?:--)?([+-]?(?:\d+(\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,2})?)\z"


def trim_cells(cells: ColumnOrName) -> Column:
    """Trim every cell and replace nulls with ''."""
    return F.transform(cells, lambda cell: or_empty(strip(cell)))


def filter_matching(cells: ColumnOrName, pattern: str) -> Column:
    return F.filter(cells, lambda cell: cell.rlike(pattern))


def find_first_match(cells: ColumnOrName, pattern: str) -> Column:
    return F.get(filter_matching(cells, pattern), 0)


def find_position(cells: ColumnOrName, label: Column | str | bool) -> Column:
    """Return the 1-based position of the first cell equal to `label`, or null if not found."""
    return F.nullifzero(F.array_position(cells, label).cast("int"))


def find_last_position(
    cells: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Return the 1-based position of the last cell matching `predicate`, or null if not found."""
    return F.array_max(
        F.transform(cells, lambda cell, index: F.when(predicate(cell), index + 1))
    )


def cell_after(cells: ColumnOrName, label: str) -> Column:
    return F.get(cells, find_position(cells, label))


def cells_after(cells: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the cells after a 1-based position."""
    return F.slice(cells, to_column(position) + 1, F.size(cells))


def cell_by_header(
    header: ColumnOrName, label: str, cells: ColumnOrName = "cells"
) -> Column:
    """Return the cell in the column whose header is `label`."""
    return F.try_element_at(cells, find_position(header, label))


def zip_with_headers(
    names: ColumnOrName, cells: ColumnOrName, skip: Column | int = 0
) -> Column:
    """Return (name, value) structs for non-empty cells, ignoring the first `skip` columns.

    Unnamed columns default to colN.
    """

    def build_entry(cell: Column, index: Column) -> Column:
        name = F.get(names, index)
        name = F.when(name != "", name).otherwise(F.concat(F.lit("col"), index))
        return F.when(
            (cell != "") & (index >= skip),
            F.struct(name.alias("name"), cell.alias("value")),
        )

    return F.array_compact(F.transform(cells, build_entry))


def deduplicate_column_names(names: Column) -> Column:
    """Add a suffix to duplicate column names, so that a second 'Amount' becomes 'Amount (2)'."""

    def add_suffix(all_names: Column, name: Column, index: Column) -> Column:
        occurrence = F.size(
            F.filter(all_names, lambda other, i: (i <= index) & (other == name))
        )
        return F.when(
            occurrence > 1, F.format_string("%s (%d)", name, occurrence)
        ).otherwise(name)

    return evaluate_once(
        names,
        lambda all_names: F.transform(
            all_names, lambda name, i: add_suffix(all_names, name, i)
        ),
    )


def entries_to_map(entries: ColumnOrName) -> Column:
    """Convert `zip_with_headers` entries to a map, keeping the last value for duplicate keys."""

    def build_map(all_entries: Column) -> Column:
        reversed_names = F.reverse(all_entries)["name"]
        deduplicated_entries = F.filter(
            all_entries,
            lambda entry, i: F.array_position(reversed_names, entry["name"])
            == F.size(all_entries) - i,
        )
        has_unique_keys = F.size(F.array_distinct(all_entries["name"])) == F.size(
            all_entries
        )
        return F.map_from_entries(
            F.when(has_unique_keys, all_entries).otherwise(deduplicated_entries)
        )

    return evaluate_once(entries, build_map)


def build_discrepancy(
    condition: Column,
    name: str,
    computed: ColumnOrName | None = None,
    reported: ColumnOrName | None = None,
    **context: Column,
) -> Column:
    """Build a struct describing a computed vs. reported mismatch, or null unless `condition` holds."""
    amounts = {"computed": computed, "printed": reported}
    return F.when(
        condition,
        F.struct(
            F.lit(name).alias("problem"),
            *(value.cast("string").alias(field) for field, value in context.items()),
            *(
                F.lit(to_column(value)).try_cast(MONEY).alias(field)
                for field, value in amounts.items()
            ),
        ),
    )


def parse_cell_number(cell: ColumnOrName, data_type: str = EXACT_DECIMAL) -> Column:
    """Parse a formatted number such as '$1,822.35', '(12.00)' (negative) or '37%' (0.37)."""
    cleaned = F.translate(cell, f",${ASCII_WHITE_SPACE}", "")
    signed = F.regexp_replace(cleaned, r"^\((.*)\)\z", "-$1")
    scaled = F.regexp_replace(signed, r"%\z", "E-2")
    return regexp_extract_or_null(scaled, _DECIMAL_PATTERN).try_cast(data_type)


def serial_to_date(serial: ColumnOrName) -> Column:
    """Convert a spreadsheet date serial to a date, or null if it is outside `SERIAL_RANGE`."""
    serial = to_column(serial)
    lower_bound, upper_bound = SERIAL_RANGE
    day = F.date_add(F.lit(SERIAL_EPOCH), F.floor(serial).cast("int"))
    return F.when((serial > lower_bound) & (serial < upper_bound), day)


def parse_tab_month(tab: ColumnOrName) -> Column:
    """The month that a tab such as 'Revised April 2024' or 'Dec31 2017' is named after."""
    name = F.lower(tab)
    year = regexp_extract_or_null(name, _TAB_MONTH_PATTERN, 2).cast("int")
    return F.make_date(
        year, _month_number(regexp_extract_or_null(name, _TAB_MONTH_PATTERN)), F.lit(1)
    )


def is_revised_tab(tab: ColumnOrName) -> Column:
    return F.lower(tab).rlike(_TAB_MONTH_PATTERN) & F.lower(tab).contains("revised")


def parse_cell_month(
    cell: ColumnOrName, not_after: ColumnOrName | None = None
) -> Column:
    """Parse the month from a date serial or month name.

    A name without a year resolves to its latest occurrence on or before `not_after`, or to null if
    `not_after` is not given.
    """
    text = F.lower(cell)
    month = _month_number(regexp_extract_or_null(text, _CELL_MONTH_PATTERN))
    year = regexp_extract_or_null(text, _CELL_MONTH_PATTERN, 2).cast("int")
    if not_after is not None:
        year = F.coalesce(
            year, F.year(not_after) - (month > F.month(not_after)).cast("int")
        )
    serial_month = F.trunc(serial_to_date(parse_cell_number(cell, "double")), "month")
    return F.coalesce(serial_month, F.make_date(year, month, F.lit(1)))


def _month_number(abbreviation: Column) -> Column:
    return F.find_in_set(abbreviation, F.lit(MONTH_ABBREVIATIONS.replace("|", ",")))
