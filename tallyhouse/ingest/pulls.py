"""Shared ingestion logic for API sources: new and failed pulls, cursors and the run log.

State is kept in two small tables. `ingest_log` holds the row counts and cursors of landed pulls.
`examined_pulls` holds every processed pull, with its page count at the time. A pull counts as new
until it is recorded there with all of its pages, so a slow fetch can be landed incrementally.

Each pull is pinned to its initial cursor, so its pages are evaluated the same way however they are
split across loads. If a late-arriving page shows that the pull failed, the landed rows are kept,
but the cursor is rewound to its initial value and the next pull backfills the rest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.text import ColumnOrName, to_column, is_true
from tallyhouse.ingest.landing import LandingWriter, read_landed_since
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.tuning import repartition_for_compute
from tallyhouse.results import JobResult
from tallyhouse.session import materialize, materialize_observed
from tallyhouse.sources.api_pages import (
    is_failed_page,
    max_record_timestamp,
    json_array_at,
    with_parsed_body,
)
from tallyhouse.sources.schemas import INGEST_LOG_SCHEMA
from tallyhouse.sources.warehouse import Warehouse

_LOG_SCHEMA = f"{INGEST_LOG_SCHEMA}, cursor_before timestamp"
_EXAMINED_TABLE = "examined_pulls"
_EXAMINED_SCHEMA = "entity string, _run_id string, pages bigint, failed boolean"
_PULL_KEY = ["entity", "_run_id"]
_SHEAF = 64


def get_stored_cursors(run_log: DataFrame) -> DataFrame:
    """Return each entity's most recently logged watermark, which may have been manually rewound."""
    return (
        run_log.dropna(subset=["watermark"])
        .groupBy("source_name", "entity")
        .agg(F.max(F.struct("ran_at", "watermark"))["watermark"].alias("stored_cursor"))
    )


def is_due(cursor: Column) -> Column:
    """Return whether a listed record needs its detail: true unless known to predate the cursor."""
    return ~is_true(F.col("_modified_at") < cursor)


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read the log of pulls landed under the warehouse root."""
    return warehouse.own("ingest_log", _LOG_SCHEMA)


def read_examined_pulls(warehouse: Warehouse) -> DataFrame:
    """Read each pull's `failed` status, with one row per `pages` count it was processed with."""
    return warehouse.own(
        _EXAMINED_TABLE, f"{_EXAMINED_SCHEMA}, source_name string"
    ).distinct()


def log_runs(warehouse: Warehouse, source: str, runs: DataFrame) -> None:
    """Append one row per finished pull to the run log."""
    _append(warehouse, "ingest_log", source, runs.to(StructType.fromDDL(_LOG_SCHEMA)))


class PullLoad:
    """An ingestion run over a source's saved API pages: `land` their records, then `finish`.

    `feed` is the entity a pull is logged under, which lets list and detail pulls share a log row
    and a cursor. If a run's pulls are `paired`, such as a list and its details, a new page in one
    reopens them all. `timed_by` gives the record array path and timestamp field for sources whose
    cursor advances with each pull. `full_refresh` ignores cursors and reprocesses all pulls.

    New pages are parsed once and materialized with their `body`. All other state has one row per
    pull, so it is bounded by the number of runs and kept in one partition to avoid shuffles. The
    open pulls and their earliest date are collected as observed metrics while those rows are
    materialized. Later scans use them as literal filters to prune the partitions and row groups of
    all other pulls.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: str,
        pages: DataFrame,
        *,
        lands_in: str | None = None,
        feed: ColumnOrName = "entity",
        paired: bool = False,
        timed_by: tuple[Column, str] | None = None,
        full_refresh: bool = False,
    ):
        self.warehouse = warehouse
        self.source = source
        self._lands_in = lands_in or source
        self._feed = to_column(feed)
        self._is_own = F.col("source_name") == source
        self._is_incremental = F.lit(not full_refresh)
        run_log = (
            warehouse.raw("ingest_log", missing_ok=True)
            .filter(self._is_own)
            .coalesce(1)
        )
        self._cursors = get_stored_cursors(run_log).selectExpr(
            "entity AS feed", "stored_cursor"
        )

        saved_pages = pages.filter(self._is_own).withColumnRenamed("run_id", "_run_id")
        first_day = F.min(utc_date("_not_before")).cast("string")
        is_new = F.isnull("failed")
        pull_id = F.concat_ws("/", *_PULL_KEY)
        self._saved_pulls, self._saved = materialize_observed(
            self._with_verdicts(self._pulls_of(saved_pages)),
            "saved",
            first_day=first_day,
            new_runs=F.collect_set(F.when(is_new, F.col("_run_id"))),
            new_pulls=F.collect_set(F.when(is_new, pull_id)),
        )
        open_pages = saved_pages.filter(F.col("_run_id").isin(self._saved["new_runs"]))
        if not paired:
            open_pages = open_pages.filter(pull_id.isin(self._saved["new_pulls"]))
        self._pages = _parse_pages(open_pages, timed_by)
        aggregations = F.bool_or("failed").alias("failed"), F.max("newest").alias(
            "newest"
        )
        examined_pulls = self._pulls_of(self._pages, *aggregations, pages=F.count("*"))
        pulls, self._open = materialize_observed(
            self._with_history(examined_pulls),
            "pulls",
            first_day=first_day,
            sound_batches=F.collect_set(F.when(~F.col("failed"), F.col("_batch"))),
            has_rewinds=F.bool_or(F.isnotnull("rewound")),
        )
        self._pulls = pulls.coalesce(1)
        self._sound = self._pulls.filter("NOT failed")
        self._landing = LandingWriter(warehouse, self._lands_in, self._sound)

    def pages(self, *entities: str) -> DataFrame:
        """Return deduplicated pages of open, successful pulls with `body`, `cursor` and load time."""
        pages = (
            self._pages.filter(F.col("entity").isin(*entities))
            if entities
            else self._pages
        )
        pull_metadata = self._sound.select(
            *_PULL_KEY, "feed", "_batch", "_loaded_at", "cursor"
        )
        return lookup_join(
            pages.drop("failed", "newest"), pull_metadata, _PULL_KEY, "inner"
        )

    def with_cursor_of(self, feed: str, df: DataFrame) -> DataFrame:
        """Set `cursor` to another feed's cursor for each row's run, even if that feed had no pull."""
        stored_cursors = self._cursors.filter(
            (F.col("feed") == feed) & self._is_incremental
        )
        pulls = self._pulls.filter(F.col("feed") == feed)
        start_cursors = pulls.select(
            "_run_id", F.struct("cursor").alias("start")
        ).distinct()
        cursor = F.when(
            F.isnull("start"), stored_cursors.agg(F.max("stored_cursor")).scalar()
        )
        joined = lookup_join(df, start_cursors, "_run_id")
        return joined.withColumn(
            "cursor", cursor.otherwise(F.col("start.cursor"))
        ).drop("start")

    def land(self, records: DataFrame) -> None:
        self._landing.append(records)

    def landed(self) -> DataFrame:
        """Return the landed rows of the open pulls, whether written by this run or an earlier one."""
        recent_rows = read_landed_since(
            self.warehouse, self._lands_in, self._open["first_day"]
        )
        return recent_rows.filter(F.col("_batch").isin(self._open["sound_batches"]))

    def finish(
        self,
        unresolved: DataFrame | None = None,
        refused: DataFrame | None = None,
        counted: Column | None = None,
    ) -> JobResult:
        """Log the open pulls and advance their cursors. The result contains the rows of all pulls.

        `unresolved` holds listed records (`feed`, `_modified_at`) whose detail has not been fetched
        yet; the cursor stops at the earliest so that they remain due. `refused` holds batches that
        the job itself rejected; they are reported instead of logged. `counted` is a predicate that
        distinguishes records from any other rows the job lands.
        """
        pulls = self._pulls
        if refused is not None:
            refused_flags = refused.select("_batch", F.lit(True).alias("is_refused"))
            pulls = pulls.join(refused_flags, "_batch", "left").withColumn(
                "batch_failed", F.col("batch_failed") | is_true("is_refused")
            )
        landed = self.landed() if counted is None else self.landed().filter(counted)
        log_rows = _build_log_rows(pulls.filter("NOT batch_failed"), landed, unresolved)
        if self._open["has_rewinds"]:
            log_rows = union_by_name([log_rows, _build_cursor_rewinds(self._pulls)])
        log_runs(self.warehouse, self.source, log_rows)

        # A refused pull stays open so that the next run validates and reports it again.
        examined_pulls = (
            pulls if refused is None else pulls.filter(~is_true("is_refused"))
        )
        _append(
            self.warehouse,
            _EXAMINED_TABLE,
            self.source,
            examined_pulls.select(*_PULL_KEY, "pages", "failed"),
        )
        failed_pulls = self._failures()
        recent_rows = read_landed_since(
            self.warehouse, self._lands_in, self._saved["first_day"]
        )
        return JobResult(
            f"{self.source} ingest",
            recent_rows.join(self._saved_pulls, "_batch", "left_semi"),
            (
                failed_pulls
                if refused is None
                else union_by_name([failed_pulls, refused.drop("_batch")])
            ),
        )

    def _pulls_of(
        self, df: DataFrame, *aggregations: Column, pages: Column | None = None
    ) -> DataFrame:
        """Aggregate pages to one row per pull without reading the response bodies."""
        return (
            df.groupBy(*_PULL_KEY)
            .agg(
                (F.count_distinct("page_no") if pages is None else pages).alias(
                    "pages"
                ),
                F.min("fetched_at").alias("_not_before"),
                F.max("fetched_at").alias("fetched_at"),
                *aggregations,
            )
            .withColumn("feed", self._feed)
            .withColumn("_batch", F.concat_ws("/", "feed", "_run_id"))
            .coalesce(1)
        )

    def _with_verdicts(self, pulls: DataFrame) -> DataFrame:
        """Add each pull's `failed` status, which is null unless all its pages were processed."""
        examined_pulls = read_examined_pulls(self.warehouse).filter(
            self._is_own & self._is_incremental
        )
        return pulls.join(
            examined_pulls.drop("source_name"), [*_PULL_KEY, "pages"], "left"
        )

    def _with_history(self, pulls: DataFrame) -> DataFrame:
        """Add each pull's run log history and starting cursor."""
        logged_batches = (
            read_run_log(self.warehouse)
            .filter(self._is_own)
            .coalesce(1)
            .groupBy(F.concat_ws("/", "entity", "run_id").alias("_batch"))
            .agg(
                F.sum("rows_loaded").alias("rows_logged"),
                F.min(F.struct("ran_at", "cursor_before"))["cursor_before"].alias(
                    "pinned"
                ),
            )
        )
        feed_window = Window.partitionBy("feed").orderBy("_run_id")
        preceding_window = feed_window.rowsBetween(Window.unboundedPreceding, -1)
        run_window = feed_window.rangeBetween(Window.currentRow, Window.currentRow)
        batch_failed = F.bool_or("failed").over(run_window)
        was_logged = F.isnotnull("rows_logged")
        # Null watermarks are ignored, so rewind to the epoch when there was no initial cursor.
        rewound_cursor = F.when(
            batch_failed & was_logged, F.expr("nvl(pinned, timestamp_seconds(0))")
        )
        # Records that a pull doesn't land are no newer than its cursor, so each pull's starting
        # cursor is a running maximum. Pulls therefore don't need to be processed sequentially.
        running_max = F.max(F.when(~F.col("failed"), F.col("newest"))).over(
            preceding_window
        )
        start_cursor = F.when(was_logged, F.col("pinned")).otherwise(
            F.greatest("stored_cursor", running_max)
        )
        return (
            pulls.join(self._cursors, "feed", "left")
            .join(logged_batches, "_batch", "left")
            .withColumns(
                {
                    "batch_failed": batch_failed,
                    "rewound": F.when(F.isnotnull("stored_cursor"), rewound_cursor),
                    "_loaded_at": F.max("fetched_at").over(run_window),
                }
            )
            .withColumn(
                "stored_cursor",
                F.least("stored_cursor", F.min("rewound").over(feed_window)),
            )
            .withColumn("cursor", F.when(self._is_incremental, start_cursor))
        )

    def _failures(self) -> DataFrame:
        """Return newly failed pulls, plus earlier failures not followed by a successful run."""
        outcomes = union_by_name(
            [self._saved_pulls, self._pulls.withColumn("is_new", F.lit(True))]
        )
        run_failed = F.bool_or("failed").over(Window.partitionBy("feed", "_run_id"))
        successful_run = F.when(~F.col("run_failed"), F.col("_run_id"))
        last_successful_run = F.max(successful_run).over(Window.partitionBy("feed"))
        return (
            outcomes.coalesce(1)
            .withColumn("run_failed", run_failed)
            .withColumn(
                "is_made_up_for", is_true(F.col("_run_id") < last_successful_run)
            )
            .filter("failed AND (is_new OR NOT is_made_up_for)")
            .select(*_PULL_KEY)
            .distinct()
        )


def _parse_pages(pages: DataFrame, timed_by: tuple[Column, str] | None) -> DataFrame:
    """Deduplicate and materialize pages with their `body`, `failed` flag and `newest` timestamp."""
    # Colocate consecutive pages, otherwise every task would write a small file for every entity.
    repartitioned = repartition_for_compute(
        pages.selectExpr("*", f"page_no div {_SHEAF} AS sheaf"), *_PULL_KEY, "sheaf"
    )
    pages = with_parsed_body(
        repartitioned.dropDuplicates([*_PULL_KEY, "sheaf", "page_no"]).drop("sheaf")
    )
    max_timestamp = F.lit(None).cast("timestamp")
    if timed_by:
        records_path, timestamp_field = timed_by
        pages = pages.withColumn("records", json_array_at(records_path))
        max_timestamp = max_record_timestamp("records", timestamp_field)
    # Wrap the VARIANT in an array so that it is written as is rather than shredded into columns.
    pages = pages.withColumns(
        {"failed": is_failed_page(), "newest": max_timestamp, "body": F.array("body")}
    )
    return materialize(pages.drop("records"), "pages").withColumn(
        "body", F.get("body", 0)
    )


def _build_cursor_rewinds(pulls: DataFrame) -> DataFrame:
    """Build a log row that rewinds the cursor for each batch that failed after being logged."""
    return (
        pulls.dropna(subset=["rewound"])
        .selectExpr(
            "feed AS entity",
            "_run_id AS run_id",
            "0L AS rows_loaded",
            "_loaded_at + INTERVAL 1 MICROSECOND AS ran_at",
            "rewound AS watermark",
            "pinned AS cursor_before",
        )
        .distinct()
    )


def _build_log_rows(
    pulls: DataFrame, landed: DataFrame, unresolved: DataFrame | None
) -> DataFrame:
    """Build one log row per batch, omitting batches that are already logged and unchanged."""
    pull_columns = (
        "feed",
        "_run_id",
        "_loaded_at",
        "stored_cursor",
        "rows_logged",
        "pinned",
    )
    batch_stats = landed.groupBy("_batch").agg(
        F.count("*").alias("rows_landed"), F.max("_modified_at").alias("newest")
    )
    runs = (
        union_by_name(
            [
                pulls.select("_batch", *pull_columns, F.lit(0).alias("rows_landed")),
                batch_stats,
            ]
        )
        .coalesce(1)
        .groupBy("_batch")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*pull_columns, "rows_landed", "newest")
            )
        )
        .filter(F.isnotnull("feed"))
    )

    feed_window = Window.partitionBy("feed").orderBy("_run_id")
    high_watermark = F.max("newest").over(feed_window)
    if unresolved is not None:
        earliest_unresolved = unresolved.groupBy("feed").agg(
            F.min("_modified_at").alias("waiting_since")
        )
        runs = runs.join(earliest_unresolved, "feed", "left")
        high_watermark = F.when(
            high_watermark.isNotNull(), F.least(high_watermark, "waiting_since")
        )
    return (
        runs.withColumn("watermark", F.greatest("stored_cursor", high_watermark))
        .withColumns(
            {
                "entity": F.col("feed"),
                "run_id": F.col("_run_id"),
                "rows_loaded": F.col("rows_landed") - or_zero("rows_logged"),
                "ran_at": F.col("_loaded_at"),
                "cursor_before": F.coalesce(
                    F.lag("watermark").over(feed_window), "stored_cursor"
                ),
            }
        )
        .filter(
            "rows_logged IS NULL OR rows_loaded > 0 OR NOT watermark <=> cursor_before"
        )
        .withColumn(
            "cursor_before", F.expr("if(rows_logged IS NULL, cursor_before, pinned)")
        )
    )


def _append(warehouse: Warehouse, table: str, source: str, df: DataFrame) -> None:
    """Append the rows (one per pull) as a single file so that they become visible atomically."""
    warehouse.append(
        table, df.drop("source_name").coalesce(1), within=f"source_name={source}"
    )
