"""Nightly pipeline: ingest every source, publish staging and marts, and run the quality gates.

Every job is idempotent, so an interrupted run can be resumed by rerunning it.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest import (
    billing,
    budgets,
    changes,
    devices,
    financial_reports,
    legacy,
    project_billing,
    projects,
    statements,
    timecards,
    vendor_files,
    workbooks,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.results import JobResult
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.transform import transform

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "kind string, object_name string, status string, row_count bigint, note string"
)


@dataclass(frozen=True)
class IngestJob:
    """A job that ingests the saved API pages of source `pages_of`, or files if that is unset.

    Jobs that only some businesses need set `only_for`, and run only if that entity has pages.
    `is_failure` is a SQL predicate selecting the problems that fail the job; the rest are only
    reported.
    """

    name: str
    land: Callable[..., JobResult]
    pages_of: str | None = None
    only_for: str | None = None
    takes_settings: bool = False
    is_failure: str = "true"


def _files(
    name: str, land_func: Callable[..., JobResult], reason: str = "outcome"
) -> IngestJob:
    """Create a file ingest job. Oversized files are skipped on purpose and do not fail it."""
    return IngestJob(
        name, land_func, takes_settings=True, is_failure=f"{reason} <> 'too_large'"
    )


# Grouped by target landing table. Jobs that write the same table run sequentially, in this order.
INGEST_JOBS = {
    "crm": [IngestJob("ingest_crm", changes.land_crm, "crm")],
    "billing": [
        IngestJob(
            "ingest_billing",
            billing.land_billing,
            "billing",
            is_failure="listed IS NULL",
        )
    ],
    "ledger": [
        IngestJob("ingest_ledger", changes.land_ledger, "ledger"),
        IngestJob(
            "ingest_budgets",
            budgets.land_budgets,
            "ledger",
            only_for=budgets.BUDGETS_ENTITY,
        ),
        IngestJob(
            "ingest_financial_reports",
            financial_reports.land_financial_reports,
            "reports",
        ),
    ],
    "projects": [
        IngestJob("ingest_project_lists", projects.land_project_lists, "projects"),
        IngestJob("ingest_project_costs", projects.land_project_costs, "projects"),
        IngestJob(
            "ingest_project_billing",
            project_billing.land_project_billing,
            "projects",
            only_for=project_billing.PULL_ENTITIES["invoices"],
            takes_settings=True,
        ),
    ],
    "timecards": [IngestJob("ingest_timecards", timecards.land_timecards, "timecards")],
    "vendor": [
        IngestJob("ingest_device_customers", devices.land_device_customers, "vendor"),
        _files("ingest_folder_drops", vendor_files.land_shared_folders),
        _files("ingest_station_statements", statements.land_statements),
        _files("ingest_legacy_exports", legacy.land_legacy_exports, reason="problem"),
        _files("ingest_close_workbooks", workbooks.land_close_workbooks),
    ],
}
# Sources that can be disabled, mapped to their raw tables.
SOURCE_TABLES = {
    **{source: (f"raw_{source}",) for source in INGEST_JOBS},
    "web": ("web_events",),
    "ads": ("ad_stats", "ad_campaigns"),
}


def run_nightly(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    sources: Collection[str] = tuple(SOURCE_TABLES),
    files_df: DataFrame | None = None,
    incremental: bool = False,
) -> JobResult:
    """Run the nightly pipeline for the enabled `sources`.

    The result has one row per ingest job, staging table, mart and quality gate. Its problems are
    the jobs and gates that failed or have a `note`.

    Disabled or missing sources are skipped, along with the models that depend on them. A job that
    fails or raises does not stop other jobs or roll anything back. `files_df` overrides the
    warehouse's `drop_files` table.
    """
    if unknown_sources := set(sources) - set(SOURCE_TABLES):
        raise ValueError(f"no such sources: {sorted(unknown_sources)}")
    disabled_tables = [
        table
        for source in SOURCE_TABLES
        if source not in sources
        for table in SOURCE_TABLES[source]
    ]
    warehouse = Warehouse(
        warehouse.spark, warehouse.root, warehouse.base, disabled_tables
    )

    ingest_df = _run_ingest_jobs(warehouse, settings, sources, files_df)
    transform_df = transform(
        warehouse, settings, incremental=incremental, count_staging=True
    ).rows
    row_count = F.when(F.col("kind") != "gate", F.col("row_count"))
    outcomes_df = union_by_name(
        [ingest_df, transform_df.withColumn("row_count", row_count)]
    )
    problems_df = outcomes_df.filter("status = 'failed' OR note IS NOT NULL")
    return JobResult("nightly run", outcomes_df.drop("note"), problems_df)


def _run_ingest_jobs(
    warehouse: Warehouse,
    settings: Settings,
    sources: Collection[str],
    files_df: DataFrame | None,
) -> DataFrame:
    pages_df = warehouse.raw("api_pages", missing_ok=True)
    files_df = (
        warehouse.raw("drop_files", missing_ok=True) if files_df is None else files_df
    )
    feeds = set(
        map(tuple, pages_df.select("source_name", "entity").distinct().collect())
    )
    fetched_sources = {source for source, _ in feeds} | (
        set() if files_df.isEmpty() else {None}
    )

    def select_jobs(source: str) -> list[IngestJob]:
        jobs = [
            j
            for j in INGEST_JOBS[source]
            if not j.only_for or (j.pages_of, j.only_for) in feeds
        ]
        has_data = warehouse.has(f"raw_{source}") or any(
            j.pages_of in fetched_sources for j in jobs
        )
        return jobs if source in sources and has_data else []

    def run_jobs(jobs: list[IngestJob]) -> list[tuple]:
        return [
            _run_ingest_job(
                job, warehouse, pages_df if job.pages_of else files_df, settings
            )
            for job in jobs
        ]

    outcomes = run_concurrently(
        warehouse.spark, run_jobs, list(map(select_jobs, INGEST_JOBS))
    )
    rows = [
        ("ingest", *outcome)
        for source_outcomes in outcomes
        for outcome in source_outcomes
    ]
    return warehouse.spark.createDataFrame(rows, _OUTCOME_SCHEMA)


def _run_ingest_job(
    job: IngestJob, warehouse: Warehouse, input_df: DataFrame, settings: Settings
) -> tuple:
    """Run a job and return its name, status, record or loaded-file count, and problem summary."""
    try:
        result = job.land(warehouse, input_df, *[settings] * job.takes_settings)
        loaded_df = (
            result.rows if job.pages_of else result.rows.filter("outcome = 'loaded'")
        )
        note = result.summary()
        has_failed = note and not result.problems.filter(job.is_failure).isEmpty()
        return job.name, "failed" if has_failed else "passed", loaded_df.count(), note
    except Exception as error:
        log.exception("%s crashed; carrying on with the other jobs", job.name)
        return job.name, "failed", None, f"crashed: {type(error).__name__}"
