"""Ingest the station's monthly statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.extract import station_statements
from tallyhouse.functions.fields import to_payload
from tallyhouse.functions.text import is_true
from tallyhouse.ingest.files import (
    FileLoad,
    to_landing_records,
    load_outcome,
    read_manifest,
    needs_attention,
)
from tallyhouse.results import JobResult
from tallyhouse.session import materialize
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.files import has_extension, in_folder, is_larger_than
from tallyhouse.sources.pdf import STATEMENT_FOLDER, pdf_runs
from tallyhouse.sources.warehouse import Warehouse


def land_statements(
    warehouse: Warehouse, files: DataFrame, settings: Settings = DEFAULTS
) -> JobResult:
    """Land the lines of each new statement, provided they reconcile with its printed totals."""
    skip_reason = (
        F.when(~has_extension("pdf"), "not_pdf")
        .when(is_larger_than(settings.max_statement_bytes), "too_large")
        .when(F.col("ok"), "already_loaded")
    )
    files = files.filter(in_folder(STATEMENT_FOLDER))
    load = FileLoad(warehouse, files, read_manifest(warehouse), skip_reason, settings)
    statement_rows = materialize(
        station_statements.extract_statement_rows(pdf_runs(load.pending)), "statements"
    )

    is_valid = is_true(F.size("problems") == 0)
    summaries = load.plan.join(
        station_statements.summarize_statements(statement_rows), "file_id", "left"
    )
    outcomes = materialize(
        summaries.withColumn("outcome", load_outcome(is_valid)), "outcomes"
    )
    load.land(
        _build_line_records(
            load, statement_rows.join(outcomes.filter(is_valid), "file_id", "left_semi")
        )
    )
    load.record(outcomes, is_valid, "statement_date", "total_due", "problems")

    rows = outcomes.select(
        "file_id",
        "outcome",
        F.when(is_valid, F.col("statement_date")).alias("statement_date"),
        F.when(is_valid, F.col("total_due")).alias("total_due"),
        F.when(is_valid, F.col("line_count")).otherwise(0).alias("lines_landed"),
        F.when(is_valid, F.col("lines_amount")).alias("lines_amount"),
    )
    problem_columns = ("file_id", "file_name", "outcome", "problems")
    problems = outcomes.filter(needs_attention()).select(*problem_columns)
    return JobResult("station statements", rows, problems)


def _build_line_records(load: FileLoad, statement_rows: DataFrame) -> DataFrame:
    lines = station_statements.extract_statement_lines(
        statement_rows
    ).withColumnRenamed("line_no", "line")
    payload = to_payload(*lines.columns, file="file_name")
    line_key = F.concat_ws(":", "file_id", "line")
    lines_with_metadata = load.about(lines, "file_name")
    return to_landing_records(
        lines_with_metadata, "station_statement_lines", line_key, "line", payload
    )
