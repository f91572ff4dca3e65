"""The command line. It exits with 3 if a job finished but left something for a person to fix."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from tallyhouse import nightly, refresh
from tallyhouse.checks.expected_feeds import check_expected_feeds
from tallyhouse.checks.payload_fields import profile_warehouse
from tallyhouse.checks.staging_paths import path_findings
from tallyhouse.ingest import (
    billing,
    budgets,
    changes,
    devices,
    feeds,
    financial_reports,
    legacy,
    project_billing,
    projects,
    statements,
    sweep,
    timecards,
    vendor_files,
    workbooks,
)
from tallyhouse.marts.leak_movement import compute_movement_since_last_report
from tallyhouse.models import Tables
from tallyhouse.reports import REPORTS, publish_reports
from tallyhouse.results import JobFailed, JobResult
from tallyhouse.session import build_session
from tallyhouse.settings import Settings, read_settings
from tallyhouse.sources.files import read_drop_folder, stream_drop_folder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import (
    api_pages,
    file_drop,
    latest_state,
    timecard_hours,
    web_sessions,
)
from tallyhouse.transform import transform, validate

log = logging.getLogger(__name__)

# Python itself exits with 1 on a crash, and argparse with 2 on bad usage.
EXIT_NEEDS_ATTENTION = 3

CURSOR_JOBS = {
    "crm": changes.land_crm,
    "ledger": changes.land_ledger,
    "billing": billing.land_billing,
    "project-costs": projects.land_project_costs,
}
FULL_LOAD_JOBS = {
    "project-lists": projects.land_project_lists,
    "budgets": budgets.land_budgets,
    "devices": devices.land_device_customers,
    "timecards": timecards.land_timecards,
    "reports": financial_reports.land_financial_reports,
}
SWEEP_JOBS = {"project-billing": project_billing.land_project_billing}
FILE_JOBS = {
    "uploads": vendor_files.land_uploads,
    "shared-folders": vendor_files.land_shared_folders,
    "statements": statements.land_statements,
    "legacy": legacy.land_legacy_exports,
    "workbooks": workbooks.land_close_workbooks,
}
REFRESH_JOBS = {
    "cash": refresh.refresh_cash,
    "audit": refresh.refresh_audit,
    "budgets": refresh.refresh_budgets,
    "receivables": refresh.refresh_receivables,
    "billing-backlog": refresh.backfill_billing,
    "addresses": refresh.refresh_addresses,
}
STREAMING_JOBS = {
    "crm-state": latest_state.follow,
    "timecard-hours": timecard_hours.follow,
    "web-sessions": web_sessions.follow,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    commands = Commands(spark or build_session(), options)
    options.run(commands)
    return commands.exit_code


class Commands:
    """CLI command handlers, one method per subcommand, sharing the configured warehouse."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        now = (
            options.as_of if options.as_of.tzinfo else options.as_of.replace(tzinfo=UTC)
        )
        self.spark = spark
        self.options = options
        self.settings = (
            read_settings(options.settings, now) if options.settings else Settings(now)
        )
        self.warehouse = Warehouse(spark, options.root, options.base)
        self.exit_code = 0

    def nightly(self) -> None:
        options = self.options
        files = read_drop_folder(self.spark, options.folder) if options.folder else None
        result = nightly.run_nightly(
            self.warehouse, self.settings, options.sources, files, options.incremental
        )
        self._note(result)

    def land_pages(self) -> None:
        pages = self.warehouse.raw("api_pages")
        for source in self.options.sources:
            if source in CURSOR_JOBS:
                self._note(
                    CURSOR_JOBS[source](
                        self.warehouse, pages, self.options.full_refresh
                    )
                )
            elif source in SWEEP_JOBS:
                self._note(SWEEP_JOBS[source](self.warehouse, pages, self.settings))
            else:
                self._note(FULL_LOAD_JOBS[source](self.warehouse, pages))

    def land_files(self) -> None:
        folder = self.options.folder
        files = (
            read_drop_folder(self.spark, folder)
            if folder
            else self.warehouse.raw("drop_files")
        )
        for kind in self.options.kinds:
            self._note(FILE_JOBS[kind](self.warehouse, files, self.settings))

    def load_events(self) -> None:
        events = feeds.read_event_shards(
            self.spark, self.options.folder, self.options.shards
        )
        feeds.load_event_shards(self.warehouse, events)

    def load_ads(self) -> None:
        folder = self.options.folder
        accounts = self.options.accounts
        for report in feeds.AD_REPORTS:
            report_df = feeds.read_account_feeds(self.spark, folder, report, accounts)
            if report_df is not None:
                feeds.load_ad_report(self.warehouse, report, report_df)

    def sweep(self) -> None:
        Tables(self.warehouse, self.settings).publish(
            sweep.billing_worklist, "worklists"
        )

    def transform(self) -> None:
        args = (self.warehouse, self.settings, self.options.models)
        if self.options.validate:
            log.info("%d models are valid", len(validate(*args)))
            return
        result = transform(*args, incremental=self.options.incremental)
        result.rows.show(truncate=False)
        self._note(result)

    def refresh(self) -> None:
        self._note(REFRESH_JOBS[self.options.mart](self.warehouse, self.settings))

    def report(self) -> None:
        for report_df in publish_reports(
            self.warehouse, self.options.names, self.settings
        ):
            report_df.show()

    def leak_movement(self) -> None:
        movement = compute_movement_since_last_report(self.warehouse, self.settings)
        self.warehouse.table("reports", "subscription_leak_movement").replace(
            movement
        ).show()

    def check_feeds(self) -> None:
        self._note(check_expected_feeds(self.warehouse, [self.settings.now]))

    def profile_fields(self) -> None:
        report_table = partial(self.warehouse.table, "reports")
        profile = report_table("payload_fields").replace(
            profile_warehouse(self.warehouse)
        )
        findings = path_findings(profile, self.settings.field_quiet_days)
        needs_review = "status NOT IN ('ok', 'no_records')"
        report_table("staging_paths").replace(findings).filter(needs_review).show(
            truncate=False
        )

    def stream_pages(self) -> None:
        api_pages.start_warehouse_stream(
            self.warehouse, self.options.every
        ).awaitTermination()
        for result in (
            api_pages.ingest_pending_runs(self.warehouse) if self.options.ended else ()
        ):
            self._note(result)

    def stream(self) -> None:
        start_stream = STREAMING_JOBS[self.options.name]
        start_stream(
            self.warehouse, self.options.every, self.options.files_per_batch
        ).awaitTermination()

    def watch(self) -> None:
        warehouse = self.warehouse
        folder = self.options.folder
        files = (
            stream_drop_folder(self.spark, folder)
            if folder
            else warehouse.stream("drop_files")
        )
        file_drop.start(
            warehouse, files, self.options.every, self.settings
        ).awaitTermination()

    def _note(self, result: JobResult) -> None:
        """Report a failed job's problems and set the exit code, without stopping later jobs."""
        try:
            result.or_raise()
        except JobFailed as exc:
            log.error("%s", exc)
            result.problems.show(truncate=False)
            self.exit_code = EXIT_NEEDS_ATTENTION


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    parser.add_argument("--root", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--base", help="a folder of raw tables to work on top of; it is only read"
    )
    parser.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="the time of the run; UTC if it has no zone",
    )
    parser.add_argument(
        "--settings", help="a TOML file with the business's own settings"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    folder_help = "read this folder tree instead of the drop_files table"
    interval_help = "such as '5 minutes'; without it, stop once caught up"
    incremental_help = "update staging from newly landed rows instead of rebuilding it"

    command = subparsers.add_parser(
        "nightly", help="land every source, then run the transform"
    )
    command.add_argument(
        "--sources",
        nargs="+",
        choices=nightly.SOURCE_TABLES,
        default=nightly.SOURCE_TABLES,
    )
    command.add_argument("--folder", help=folder_help)
    command.add_argument("--incremental", action="store_true", help=incremental_help)
    command.set_defaults(run=Commands.nightly)

    command = subparsers.add_parser("land-pages", help="land saved API responses")
    command.add_argument(
        "sources", nargs="+", choices=CURSOR_JOBS | FULL_LOAD_JOBS | SWEEP_JOBS
    )
    command.add_argument(
        "--full-refresh", action="store_true", help="ignore the cursors"
    )
    command.set_defaults(run=Commands.land_pages)

    command = subparsers.add_parser("land-files", help="land uploaded reports")
    command.add_argument("kinds", nargs="+", choices=FILE_JOBS)
    command.add_argument("--folder", help=folder_help)
    command.set_defaults(run=Commands.land_files)

    command = subparsers.add_parser(
        "load-events", help="load daily shards of web events"
    )
    command.add_argument("folder", help="holds a folder events_<suffix> per shard")
    command.add_argument(
        "--shards", default="[0-9]*", help="a glob for the suffixes to load"
    )
    command.set_defaults(run=Commands.load_events)

    command = subparsers.add_parser("load-ads", help="load the ad accounts' transfers")
    command.add_argument(
        "folder", help="holds folders stats_<account> and campaigns_<account>"
    )
    command.add_argument("accounts", nargs="+", type=int)
    command.set_defaults(run=Commands.load_ads)

    command = subparsers.add_parser(
        "sweep", help="list the projects whose billing should be fetched"
    )
    command.set_defaults(run=Commands.sweep)

    command = subparsers.add_parser(
        "transform", help="publish staging and marts, then run the gates"
    )
    command.add_argument("models", nargs="*", help="rebuild only these")
    command.add_argument(
        "--validate", action="store_true", help="analyze only; write nothing"
    )
    command.add_argument("--incremental", action="store_true", help=incremental_help)
    command.set_defaults(run=Commands.transform)

    command = subparsers.add_parser(
        "refresh", help="land one mart's new input and republish it"
    )
    command.add_argument("mart", choices=REFRESH_JOBS)
    command.set_defaults(run=Commands.refresh)

    command = subparsers.add_parser(
        "report", help="publish and show goals or dashboard measures"
    )
    command.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="name", help="%(choices)s"
    )
    command.set_defaults(run=Commands.report)

    command = subparsers.add_parser(
        "leak-movement", help="compare the leak with the last report's"
    )
    command.set_defaults(run=Commands.leak_movement)

    command = subparsers.add_parser(
        "check-feeds", help="find expected feeds that have never landed"
    )
    command.set_defaults(run=Commands.check_feeds)

    command = subparsers.add_parser(
        "profile-fields", help="list the fields that the sources send"
    )
    command.set_defaults(run=Commands.profile_fields)

    command = subparsers.add_parser(
        "stream-pages", help="land each pull once it has ended"
    )
    trigger_group = command.add_mutually_exclusive_group()
    trigger_group.add_argument("--every", help=interval_help)
    trigger_group.add_argument(
        "--ended", action="store_true", help="the last run is complete as well"
    )
    command.set_defaults(run=Commands.stream_pages)

    command = subparsers.add_parser("stream", help="keep a live table current")
    command.add_argument("name", choices=STREAMING_JOBS)
    command.add_argument("--every", help=interval_help)
    command.add_argument(
        "--files-per-batch", type=int, help="take a backlog in batches this big"
    )
    command.set_defaults(run=Commands.stream)

    command = subparsers.add_parser("watch", help="land vendor uploads as they arrive")
    command.add_argument("--folder", help=folder_help)
    command.add_argument("--every", help=interval_help)
    command.set_defaults(run=Commands.watch)
    return parser
