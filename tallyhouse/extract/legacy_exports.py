"""Parse the legacy desktop accounting exports: nested reports (.csv) and tagged lists (.iif)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import (
    zip_with_headers,
    deduplicate_column_names,
    trim_cells,
)
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.text import (
    regexp_extract_or_null,
    is_true,
    non_empty,
    or_empty,
)
from tallyhouse.operators.documents import DocumentWindows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sections import with_section_path
from tallyhouse.session import materialize
from tallyhouse.settings import MEBIBYTE
from tallyhouse.sources.delimited import parse_delimited_records, has_nonblank_cell
from tallyhouse.sources.files import LEGACY_FOLDERS, has_extension, under

# The exporter silently truncates after this many rows, and may still print a total.
EXPORT_ROW_LIMIT = 32_768

# File naming convention: prefix, report, optional basis, optional period, date or year range.
FILE_PREFIX = "qbd_"
_DATE_PATTERN = r"(\d{4}-\d\d-\d\d)"
FILE_NAME_PATTERN = (
    rf"^{FILE_PREFIX}([a-z0-9]+(?:[-_][a-z0-9]+)*?)(?:_(accrual|cash))?"
    rf"(?:_{_DATE_PATTERN}_{_DATE_PATTERN}|_{_DATE_PATTERN}|_by-year_(\d{{4}})_(\d{{4}}))?\.(?:csv|iif)(?:\.csv)?\z"
)
NUMBER_PATTERN = r"^-?(\d[\d,]*(\.\d+)?|\.\d+)%?\z"
TOTAL = "Total "


def catalog_exports(files: DataFrame) -> DataFrame:
    """Return the legacy files with metadata parsed from their names (null for invalid names)."""

    def extract_group(group: int) -> Column:
        return regexp_extract_or_null(F.lower("file_name"), FILE_NAME_PATTERN, group)

    return files.filter(under(LEGACY_FOLDERS)).withColumns(
        {
            "report": extract_group(1),
            "basis": extract_group(2),
            "period_start": parse_iso_date(
                F.coalesce(
                    extract_group(3), F.concat(extract_group(6), F.lit("-01-01"))
                )
            ),
            "period_end": parse_iso_date(
                F.coalesce(
                    extract_group(4), F.concat(extract_group(7), F.lit("-12-31"))
                )
            ),
            "as_of_date": parse_iso_date(extract_group(5)),
            "target_table": F.concat(
                F.lit(FILE_PREFIX), F.translate(extract_group(1), "-", "_")
            ),
        }
    )


def extract_report_rows(files: DataFrame) -> DataFrame:
    """Return the non-blank rows below the header of each validly named .csv export.

    `kind` is section, total, grand_total or data, `cells` are paired with their column names, and
    `truncated` flags files that exceed the export row limit. Records are materialized in small row
    groups so that any task can read them, then joined to each file's layout.
    """
    first_cell = or_empty(F.get("cells", 0))
    records = materialize(
        _read_records(files, "csv"), "records", **{"parquet.block.size": MEBIBYTE}
    )
    body_rows = (
        lookup_join(
            records,
            materialize(_detect_layouts(records), "layouts"),
            "file_id",
            "inner",
        )
        .filter((F.col("row_no") > F.col("header_rows")) & has_nonblank_cell())
        .withColumn("label", F.when(F.col("is_labelled"), non_empty(first_cell)))
    )

    # Ledger reports put an account's opening balance in the last column of its section heading.
    non_empty_count = F.size(F.array_remove("cells", ""))
    has_opening_balance = (F.size("cells") >= 4) & F.element_at("cells", -1).rlike(
        NUMBER_PATTERN
    )
    kind = (
        F.when(first_cell == "TOTAL", "grand_total")
        .when(F.col("label").startswith(TOTAL), "total")
        .when(
            F.isnotnull("label")
            & (non_empty_count == 1 + has_opening_balance.cast("int")),
            "section",
        )
        .otherwise("data")
    )
    cells = zip_with_headers("names", "cells", skip=F.col("is_labelled").cast("int"))
    return body_rows.select(
        "file_id",
        "row_no",
        kind.alias("kind"),
        "label",
        cells.alias("cells"),
        "truncated",
    )


def filter_outline_rows(rows: DataFrame) -> DataFrame:
    """Filter `extract_report_rows` output to labelled rows and the first row of each file.

    This drops the plain transaction rows, which are the bulk of the data.
    """
    is_first = DocumentWindows("file_id", order="row_no").previous("row_no").isNull()
    return (
        rows.withColumn("is_first", is_first)
        .filter("is_first OR label IS NOT NULL")
        .drop("is_first")
    )


def with_section_paths(rows: DataFrame) -> DataFrame:
    """Add `section_path` (enclosing sections, outermost first) to `extract_report_rows` output.

    Sections nest to any depth and may reuse a name. 'Total X' closes the innermost X.
    """
    kind, label = F.col("kind"), F.col("label")
    opened_section = F.when(kind == "section", label)
    closed_section = F.when(kind == "total", F.substr(label, F.lit(len(TOTAL) + 1)))
    return with_section_path(rows, "file_id", "row_no", opened_section, closed_section)


def extract_list_rows(files: DataFrame) -> DataFrame:
    """Return the entries of validly named .iif exports, with column names from '!TAG' headers."""
    tag_window = DocumentWindows("file_id", "list_name", order="row_no")
    first_cell = F.get("cells", 0)
    is_header = first_cell.startswith("!")
    return (
        _read_records(files, "iif")
        .filter(has_nonblank_cell())
        .withColumn("list_name", F.regexp_replace(first_cell, "^!", ""))
        .withColumn("names", tag_window.carry("cells", is_header))
        .filter(~is_header)
        .select(
            "file_id",
            "row_no",
            "list_name",
            zip_with_headers("names", "cells", skip=1).alias("cells"),
        )
    )


def _read_records(files: DataFrame, extension: str) -> DataFrame:
    is_export = under(LEGACY_FOLDERS) & F.lower("file_name").rlike(FILE_NAME_PATTERN)
    records = parse_delimited_records(
        files.filter(is_export & has_extension(extension))
    )
    return records.select("file_id", "row_no", trim_cells("cells").alias("cells"))


def _detect_layouts(records: DataFrame) -> DataFrame:
    """Infer each file's layout. A blank first cell implies row labels and up to two header rows."""
    starts_blank = or_empty(F.get("cells", 0)) == ""
    has_number = F.exists("cells", lambda cell: cell.rlike(NUMBER_PATTERN))

    def value_at_row(row_no: int, value: Column) -> Column:
        return F.max(F.when(F.col("row_no") == row_no, value))

    is_labelled = value_at_row(1, starts_blank)
    second_header = value_at_row(
        2, F.when(starts_blank & has_nonblank_cell() & ~has_number, F.col("cells"))
    )
    pruned_records = records.selectExpr(
        "file_id",
        "row_no",
        "size(cells) AS width",
        "if(row_no <= 2, cells, NULL) AS cells",
    )
    layouts = pruned_records.groupBy("file_id").agg(
        is_labelled.alias("is_labelled"),
        value_at_row(1, F.col("cells")).alias("header"),
        F.when(is_labelled, second_header).alias("second_header"),
        F.max("width").alias("width"),
        (F.max("row_no") > EXPORT_ROW_LIMIT).alias("truncated"),
    )
    return layouts.select(
        "file_id",
        "is_labelled",
        "truncated",
        _build_column_names("header", "second_header", "width").alias("names"),
        F.when(F.isnull("second_header"), 1).otherwise(2).alias("header_rows"),
    )


def _build_column_names(upper_header: str, lower_header: str, width: str) -> Column:
    """Build unique column names. With two header rows, the upper row is forward-filled."""

    def build_name(index: Column) -> Column:
        parent_name = F.try_element_at(
            F.array_remove(F.slice(upper_header, 1, index + 1), ""), F.lit(-1)
        )
        combined_name = F.concat_ws(
            " | ", parent_name, non_empty(F.get(lower_header, index))
        )
        name = F.when(F.isnull(lower_header), F.get(upper_header, index)).otherwise(
            combined_name
        )
        return F.when(is_true(name != ""), name).otherwise(
            F.concat(F.lit("col"), index)
        )

    return deduplicate_column_names(
        F.transform(F.sequence(F.lit(0), width), build_name)
    )
