"""Ingest the export archive from the legacy accounting system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.checks import old_books
from tallyhouse.checks.old_books import BOOK_YEAR_KEY
from tallyhouse.extract import legacy_exports
from tallyhouse.functions.cells import entries_to_map
from tallyhouse.functions.fields import to_payload
from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.text import is_true
from tallyhouse.ingest.files import (
    FileLoad,
    to_landing_records,
    read_manifest,
    needs_attention,
)
from tallyhouse.operators.joins import union_by_name, union_with_label
from tallyhouse.results import JobResult
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.files import has_extension, is_larger_than, filter_files_by_id
from tallyhouse.sources.tables import PartitionOverwriteTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging import books

_FILE_NAME_COLUMNS = ("report", "basis", "period_start", "period_end", "as_of_date")


def land_legacy_exports(
    warehouse: Warehouse, files: DataFrame, settings: Settings = DEFAULTS
) -> JobResult:
    """Land each new export in its report's table and validate the affected fiscal years."""
    skip_reason = (
        F.when(~has_extension("csv", "iif"), "archive")
        .when(F.isnull("report"), "bad_name")
        .when(is_larger_than(settings.max_export_bytes), "too_large")
        .when(F.isnotnull("ok"), "already_loaded")
    )
    files = legacy_exports.catalog_exports(files)
    load = FileLoad(warehouse, files, read_manifest(warehouse), skip_reason, settings)
    years = _get_years_to_check(load)
    rows = materialize(
        _extract_export_rows(
            filter_files_by_id(files, _get_files_to_read(load, years))
        ),
        "export-rows",
    )

    def check_years() -> DataFrame:
        book_years = old_books.get_book_years(load.plan, rows).join(
            years, BOOK_YEAR_KEY, "left_semi"
        )
        return record_year_checks(
            warehouse, materialize(book_years, "years"), rows, settings
        )

    steps = [lambda: _land_rows(load, rows), check_years]
    outcomes, year_checks = run_concurrently(
        warehouse.spark, lambda step: step(), steps
    )
    _record_files(load, files, outcomes)

    problems = union_with_label(
        "problem",
        truncated=outcomes.filter("truncated").select("folder", "file_name"),
        too_large=outcomes.filter(needs_attention()).select("folder", "file_name"),
        incomplete=year_checks.filter("NOT is_ok"),
    )
    output_columns = (
        "file_id",
        "outcome",
        *_FILE_NAME_COLUMNS,
        "target_table",
        "rows_landed",
        "truncated",
    )
    return JobResult("legacy exports", outcomes.select(*output_columns), problems)


def get_year_checks_table(warehouse: Warehouse) -> PartitionOverwriteTable:
    """Return the table of the latest check results for each set of legacy books and fiscal year."""
    return PartitionOverwriteTable(
        warehouse.spark, f"{warehouse.root}/checks/year_coverage", BOOK_YEAR_KEY
    )


def record_year_checks(
    warehouse: Warehouse,
    years: DataFrame,
    rows: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check `years` (from `get_book_years`), store passes and failures, and return the full table."""
    table = get_year_checks_table(warehouse)
    differences = old_books.find_ledger_differences(years, rows)
    table.replace_slices(
        old_books.check_year_coverage(years, differences, settings), slices=years
    )
    return table.read()


def _get_years_to_check(load: FileLoad) -> DataFrame:
    """Return the fiscal years covered by new files, plus those that failed their last check."""
    year_dfs = [old_books.explode_fiscal_years(load.attempted)]
    checks_table = get_year_checks_table(load.warehouse)
    if checks_table.exists():
        year_dfs.append(checks_table.read().filter("NOT is_ok"))
    return union_by_name(df.select(*BOOK_YEAR_KEY) for df in year_dfs).distinct()


def _get_files_to_read(load: FileLoad, years: DataFrame) -> DataFrame:
    """Return the new files plus those already loaded for `years`, as each year is checked in full."""
    loaded_files = old_books.explode_fiscal_years(
        load.plan.filter(F.col("skipped") == "already_loaded")
    )
    return union_by_name(
        [load.attempted, loaded_files.join(years, BOOK_YEAR_KEY, "left_semi")]
    )


def _extract_export_rows(files: DataFrame) -> DataFrame:
    report_rows = legacy_exports.with_section_paths(
        legacy_exports.extract_report_rows(files)
    )
    return union_by_name([report_rows, legacy_exports.extract_list_rows(files)])


def _land_rows(load: FileLoad, rows: DataFrame) -> DataFrame:
    """Land the rows from new files and return the outcome for every file."""
    fields = (
        "file_id",
        "file_key",
        *_FILE_NAME_COLUMNS,
        "kind",
        "label",
        "section_path",
        "list_name",
    )
    payload = to_payload(*fields, row="row_no", cells=entries_to_map("cells"))
    row_key = F.concat_ws(":", "file_id", "row_no")
    new_rows = load.about(rows, "file_key", *_FILE_NAME_COLUMNS, "target_table")
    is_sales = F.col("report") == books.SALES_REPORT
    entity = F.when(is_sales, books.SALES_LINES_ENTITY).otherwise(F.col("target_table"))
    load.land(to_landing_records(new_rows, entity, row_key, "row_no", payload))

    counts = new_rows.groupBy("file_id").agg(
        F.count("*").alias("rows_landed"), F.bool_or("truncated").alias("truncated")
    )
    outcomes = load.plan.join(counts, "file_id", "left").withColumns(
        {
            "outcome": F.coalesce("skipped", F.lit("loaded")),
            "rows_landed": or_zero("rows_landed"),
            "truncated": is_true("truncated"),
        }
    )
    return materialize(outcomes, "outcomes")


def _record_files(load: FileLoad, files: DataFrame, outcomes: DataFrame) -> None:
    """Record the attempted files, including empty ones. Files not yet downloaded are retried."""
    attempted = outcomes.filter(F.isnull("skipped"))
    not_downloaded = filter_files_by_id(
        files, attempted.filter(F.col("rows_landed") == 0)
    ).filter(F.isnull("file_bytes"))
    processed = materialize(
        attempted.join(not_downloaded, "file_id", "left_anti"), "read-files"
    )
    payload = to_payload(
        "file_id",
        "file_key",
        "folder",
        *_FILE_NAME_COLUMNS,
        "truncated",
        file="file_name",
    )
    load.land(
        to_landing_records(processed, "legacy_files", "file_key", F.lit(0), payload)
    )
    load.record(processed, ~F.col("truncated"), "rows_landed")
