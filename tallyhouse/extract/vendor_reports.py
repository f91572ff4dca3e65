"""Parse tabular vendor reports into keyed records, dropping titles, separators and footers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import entries_to_map, zip_with_headers, trim_cells
from tallyhouse.functions.text import regexp_extract_or_null, non_blank, or_empty
from tallyhouse.operators.documents import DocumentWindows
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.tuning import computed_once
from tallyhouse.sources.delimited import parse_csv_rows
from tallyhouse.sources.files import in_folder
from tallyhouse.sources.workbook import parse_workbook_rows


@dataclass(frozen=True)
class ReportFormat:
    """A report's layout. `amend` and `is_record` receive a row as a map of column name to cell."""

    entity: str
    id_field: str
    is_record: Callable[[Column], Column]
    amend: Callable[[Column], Mapping[str, Column]] | None = None
    # Column names for reports without a header row.
    columns: tuple[str, ...] = ()


def _strip_formulas(row: Column) -> dict[str, Column]:
    """Extract IDs from the formulas that the export uses to add links and keep leading zeros."""
    account_number = non_blank(
        F.regexp_replace(row["CS Account Number"], r'^="(.*)"\z', "$1")
    )
    linked_id = regexp_extract_or_null(row["Customer ID"], r"(\d+)\s*\)\z")
    return {
        "Customer ID": F.coalesce(linked_id, row["Customer ID"]),
        "CS Account Number": account_number,
        "SC_ACCOUNT": F.concat(row["CS Account Prefix"], F.lit("-"), account_number),
    }


def _with_charge_key(row: Column) -> dict[str, Column]:
    key_parts = (
        or_empty(row[name])
        for name in ("Customer ID", "Charge Description", "Charge Date")
    )
    return {"CHARGE_KEY": F.concat_ws("-", *key_parts)}


# Expected report format for each drop folder.
REPORT_FORMATS = {
    "station/allaccounts": ReportFormat(
        "station_accounts",
        "ACCOUNT",
        lambda row: row["STARTED"].rlike(r"^\d{4}-\d\d-\d\d"),
    ),
    "station/customercount": ReportFormat(
        "station_status",
        "CONTRACT",
        lambda row: (F.size(row) == 4) & row["STARTED"].rlike(r"^\d\d?/\d\d?/\d{4}\z"),
        columns=("CONTRACT", "SUBSCRIBER", "STATUS", "STARTED"),
    ),
    "device/customerlist": ReportFormat(
        "device_accounts",
        "Customer ID",
        lambda row: row["Customer ID"].rlike(r"^\d+\z"),
        _strip_formulas,
    ),
    "device/billing": ReportFormat(
        "device_charges",
        "CHARGE_KEY",
        lambda row: row["Charge Amount"].rlike(r"^-?\d+(\.\d+)?\z"),
        _with_charge_key,
    ),
}


def extract_report_records(
    files: DataFrame, formats: Mapping[str, ReportFormat] = REPORT_FORMATS
) -> DataFrame:
    """Apply `convert_rows_to_records` to CSVs and first workbook tabs in the configured folders."""
    files = files.filter(in_folder(*formats))
    first_tab_rows = parse_workbook_rows(files).filter(F.col("tab_index") == 0)
    return convert_rows_to_records(
        union_by_name([parse_csv_rows(files), first_tab_rows]), formats
    )


def convert_rows_to_records(
    rows: DataFrame, formats: Mapping[str, ReportFormat] = REPORT_FORMATS
) -> DataFrame:
    """Return one row per record with `entity`, `record_id` and a `record` map of non-empty cells."""

    def dispatch_by_format(build_expr: Callable[[ReportFormat], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(in_folder(folder), build_expr(fmt))
                for folder, fmt in formats.items()
            )
        )

    report_window = DocumentWindows("file_id", order="row_no")
    row = F.col("record")
    configured_header = dispatch_by_format(
        lambda fmt: F.lit(list(fmt.columns) or None).cast("array<string>")
    )
    return (
        rows.withColumn("cells", trim_cells("cells"))
        .filter(F.size(F.array_remove("cells", "")) >= 2)
        .withColumn(
            "header", F.coalesce(configured_header, report_window.first_above("cells"))
        )
        .filter(F.isnotnull("header"))
        .withColumn(
            "record",
            entries_to_map(
                zip_with_headers("header", F.slice("cells", 1, F.size("header")))
            ),
        )
        .transform(
            computed_once,
            record=dispatch_by_format(lambda fmt: _apply_amendments(row, fmt)),
        )
        .filter(dispatch_by_format(lambda fmt: fmt.is_record(row)))
        .select(
            "file_id",
            "row_no",
            dispatch_by_format(lambda fmt: F.lit(fmt.entity)).alias("entity"),
            dispatch_by_format(lambda fmt: row[fmt.id_field]).alias("record_id"),
            "record",
        )
    )


def _apply_amendments(row: Column, report_format: ReportFormat) -> Column:
    if report_format.amend is None:
        return row
    updates = report_format.amend(row)
    updates_map = F.create_map(
        *(part for name, cell in updates.items() for part in (F.lit(name), cell))
    )
    return F.map_concat(
        F.map_filter(row, lambda name, _: ~name.isin(*updates)),
        F.map_filter(updates_map, lambda _, cell: cell.isNotNull()),
    )
