"""Streaming ingestion of saved CRM, ledger and payroll API pages.

Any page, even the last, can fail its pull, and landing tables are append-only. Pages are therefore
buffered in an inbox until their pull is complete, as signaled by the first page of the source's
next run. The batch jobs then ingest the pull. They deduplicate pages and never write a row twice,
so replays and restarts are idempotent.

The inbox is partitioned by run. A micro-batch reads only its own runs and the preceding one, so
its cost doesn't grow with the number of earlier pages.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.fields import integer, parse_payload
from tallyhouse.functions.numbers import or_zero
from tallyhouse.ingest import budgets, changes, timecards
from tallyhouse.ingest.landing import read_local_rows
from tallyhouse.ingest.pulls import read_examined_pulls, read_run_log
from tallyhouse.operators.joins import union_with_label
from tallyhouse.operators.versions import get_top_row_per_key
from tallyhouse.results import JobResult
from tallyhouse.session import run_concurrently
from tallyhouse.sources import storage
from tallyhouse.sources.schemas import RAW_TABLE_SCHEMAS
from tallyhouse.sources.tables import Batch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import batches

NAME = "page_inbox"
JOBS = {
    "crm": changes.land_crm,
    "ledger": changes.land_ledger,
    "timecards": timecards.land_timecards,
}
_PAGE_SCHEMA = RAW_TABLE_SCHEMAS["api_pages"]
_PULL_KEY = ["source_name", "entity", "_run_id"]
_BUDGETS_FEED = ("ledger", budgets.BUDGETS_ENTITY)


def start_warehouse_stream(
    warehouse: Warehouse, every: str | None = None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the stream on the warehouse's `api_pages` table."""
    return start(warehouse, warehouse.stream("api_pages", files_per_batch), every)


def start(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest each pull in a page stream once complete. A source's runs must arrive in order."""
    pages = pages.filter(F.col("source_name").isin(*JOBS))
    return batches.start(warehouse, NAME, pages, partial(apply_batch, warehouse), every)


def apply_batch(warehouse: Warehouse, pages: DataFrame, _: Batch) -> None:
    # Hex encoding makes any run id a valid folder name and preserves the sort order.
    pages = pages.withColumn("run", F.concat(F.lit("x"), F.hex("run_id")))
    warehouse.append(NAME, pages, "source_name", "run")
    runs_by_source = pages.groupBy("source_name").agg(F.collect_set("run")).collect()
    if completed_folders := [
        folder
        for row in runs_by_source
        for folder in _completed_run_folders(warehouse, *row)
    ]:
        for result in _run_ingest_jobs(
            warehouse, _read_inbox(warehouse, completed_folders)
        ):
            result.or_warn()


def ingest_pending_runs(warehouse: Warehouse) -> list[JobResult]:
    """Ingest each source's final run. Call after the input has ended and the stream has stopped."""
    return _run_ingest_jobs(warehouse, warehouse.own(NAME, _PAGE_SCHEMA).drop("run"))


def summarize_pulls(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed pull, with its page count, ingested row counts and cursors."""
    landed = union_with_label(
        "source_name", **{source: read_local_rows(warehouse, source) for source in JOBS}
    )
    marker = F.when(F.col("entity") == "timecard_days", F.col("payload"))
    landed = timecards.drop_superseded_markers(landed).withColumn("marker", marker)
    counts = (
        parse_payload(landed, [integer("employees", "employees")], "marker")
        .groupBy(
            "source_name",
            F.substring_index("_batch", "/", 1).alias("entity"),
            "_run_id",
        )
        .agg(
            F.count("*").alias("rows_landed"),
            F.count_distinct("_source_id").alias("ids_landed"),
            F.sum("employees").alias("marked_employees"),
        )
    )
    run_log = read_run_log(warehouse).withColumnRenamed("run_id", "_run_id")
    pulls = read_examined_pulls(warehouse).filter(F.col("source_name").isin(*JOBS))
    is_successful = ~F.col("failed")
    return (
        get_top_row_per_key(pulls, _PULL_KEY, ["pages"])
        .join(counts, _PULL_KEY, "left")
        .join(
            get_top_row_per_key(run_log, _PULL_KEY, ["ran_at", "watermark"]),
            _PULL_KEY,
            "left",
        )
        .select(
            "source_name",
            "entity",
            F.col("_run_id").alias("run_id"),
            "pages",
            F.col("failed").alias("is_failed"),
            *(or_zero(name).alias(name) for name in counts.drop(*_PULL_KEY).columns),
            F.when(is_successful, F.col("cursor_before")).alias("cursor_before"),
            F.when(is_successful, F.col("watermark")).alias("cursor_after"),
        )
    )


def _completed_run_folders(
    warehouse: Warehouse, source: str, batch_runs: list[str]
) -> list[str]:
    """Return folders for the batch's runs and the previously pending run, excluding the latest."""
    folders = storage.glob(f"{warehouse.path(NAME)}/source_name={source}/run=*")
    other_folders = [
        folder for folder in folders if folder.rpartition("=")[2] not in batch_runs
    ]
    return sorted(set(folders[:-1]) - set(other_folders[:-1]))


def _read_inbox(warehouse: Warehouse, folders: list[str]) -> DataFrame:
    reader = warehouse.spark.read.schema(_PAGE_SCHEMA).option(
        "basePath", warehouse.path(NAME)
    )
    return reader.parquet(*folders).drop("run")


def _run_ingest_jobs(warehouse: Warehouse, pages: DataFrame) -> list[JobResult]:
    """Run only the jobs with a new pull in `pages`, since most batches don't complete any."""
    pages_by_pull = pages.withColumnRenamed("run_id", "_run_id").groupBy(_PULL_KEY)
    pulls = pages_by_pull.agg(F.count_distinct("page_no").alias("pages"))
    new_pulls = pulls.join(
        read_examined_pulls(warehouse), [*_PULL_KEY, "pages"], "left_anti"
    )
    feeds = set(
        map(tuple, new_pulls.select("source_name", "entity").distinct().collect())
    )
    jobs = {JOBS[source] for source, _ in feeds - {_BUDGETS_FEED}}
    results = run_concurrently(warehouse.spark, lambda job: job(warehouse, pages), jobs)
    # Budgets run last because they share the ledger's tables, which allow only one writer at a time.
    return (
        [*results, budgets.land_budgets(warehouse, pages)]
        if _BUDGETS_FEED in feeds
        else results
    )
