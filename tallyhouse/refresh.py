"""On-demand refreshes that propagate new input downstream without waiting for the daily transform.

Every stage is idempotent, so an interrupted refresh can be resumed by rerunning it. A refresh
publishes exactly what the transform would for the same landed rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import items, parse_payload, time
from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.text import is_true
from tallyhouse.ingest import (
    billing,
    budgets,
    changes,
    devices,
    project_billing,
    statements,
    sweep,
    vendor_files,
)
from tallyhouse.ingest.pulls import get_stored_cursors
from tallyhouse.marts import finance, goals
from tallyhouse.marts.audit import kpi_subscription_audit
from tallyhouse.marts.cash import kpi_cash
from tallyhouse.marts.projects import kpi_project_receivables
from tallyhouse.matching.customers import address_index
from tallyhouse.models import Model, Tables
from tallyhouse.operators.joins import union_by_name, union_with_label
from tallyhouse.results import JobResult
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging import STAGING_MODELS, projects
from tallyhouse.staging.billing import customers as billing_customers
from tallyhouse.transform import publish_layer

type Job = Callable[[], JobResult]

BUDGETED_MARTS = (
    finance.kpi_financial_statements,
    finance.kpi_financial_categories,
    finance.kpi_financial_monthly,
)


def refresh_cash(warehouse: Warehouse, settings: Settings = DEFAULTS) -> JobResult:
    """Ingest new accounting pages, then overwrite the cash mart and its upstream staging tables."""
    ingest_job = partial(changes.land_ledger, warehouse, warehouse.raw("api_pages"))
    return _refresh_models(Tables(warehouse, settings), [kpi_cash], [[ingest_job]])


def refresh_audit(warehouse: Warehouse, settings: Settings = DEFAULTS) -> JobResult:
    """Ingest new rosters, invoices, statements and API pages; overwrite the subscription audit."""
    pages, files = (
        warehouse.raw(name, missing_ok=True) for name in ("api_pages", "drop_files")
    )
    jobs_by_table = [
        [
            partial(vendor_files.land_shared_folders, warehouse, files, settings),
            partial(statements.land_statements, warehouse, files, settings),
            partial(devices.land_device_customers, warehouse, pages),
        ],
        [partial(billing.land_billing, warehouse, pages)],
        [partial(changes.land_crm, warehouse, pages)],
        [partial(changes.land_ledger, warehouse, pages)],
    ]
    return _refresh_models(
        Tables(warehouse, settings), [kpi_subscription_audit], jobs_by_table
    )


def refresh_budgets(warehouse: Warehouse, settings: Settings = DEFAULTS) -> JobResult:
    """Ingest pulled budgets, then overwrite the financial marts that depend on them.

    The result has one row per month of the net income goal and `snapshot` ('before' or 'after'
    the refresh).
    """
    before_df = materialize(
        Tables(warehouse, settings).build(goals.budget_coverage), "before"
    )
    tables = Tables(warehouse, settings)
    ingest_job = partial(budgets.land_budgets, warehouse, warehouse.raw("api_pages"))
    result = _refresh_models(tables, BUDGETED_MARTS, [[ingest_job]])
    after_df = tables.build(goals.budget_coverage)
    return replace(
        result, rows=union_with_label("snapshot", before=before_df, after=after_df)
    )


def refresh_receivables(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> JobResult:
    """Ingest the project billing sweep, then overwrite the project receivables mart.

    The result has the latest sweep's outcome and changes per project, and is stable across reruns.
    """
    pages = warehouse.raw("api_pages")
    tables = Tables(warehouse, settings)
    ingest_job = partial(
        project_billing.land_project_billing, warehouse, pages, settings
    )
    result = _refresh_models(
        tables, [projects.change_orders, kpi_project_receivables], [[ingest_job]]
    )
    return replace(
        result,
        rows=_compare_sweep_states(project_billing.filter_sweep_pages(pages), tables),
    )


def backfill_billing(warehouse: Warehouse, settings: Settings = DEFAULTS) -> JobResult:
    """Ingest a backlog of fetched project billing, then publish the fetcher's next worklist.

    The result has one row per fetch, with the project's modification timestamp. A project's latest
    fetch also has the reason it is due to be fetched again, if any.
    """
    result = project_billing.land_billing_backlog(warehouse, warehouse.raw("api_pages"))
    tables = Tables(warehouse, settings)
    worklist = tables.publish(sweep.billing_worklist, "worklists")
    current = tables.read(sweep.fetched_billing).join(worklist, "project_id", "left")
    latest = current.selectExpr(
        "project_id", "loaded_at AS fetched_at", "true AS latest", "reason"
    )
    count_fields = [
        items(name, name, then=F.size) for name in project_billing.PULL_ENTITIES
    ]
    report_df = (
        parse_payload(
            result.rows,
            [time("project_modified_at", "project_modified_date"), *count_fields],
        )
        .withColumnsRenamed({"_source_id": "project_id", "_loaded_at": "fetched_at"})
        .join(latest, ["project_id", "fetched_at"], "left")
        .select(
            "project_id",
            "fetched_at",
            "project_modified_at",
            *(F.col(name).cast("bigint") for name in project_billing.PULL_ENTITIES),
            is_true("latest").alias("is_current"),
            F.col("reason").alias("next_reason"),
        )
    )
    return replace(result, rows=report_df)


def refresh_addresses(warehouse: Warehouse, settings: Settings = DEFAULTS) -> JobResult:
    """Ingest billing list and detail pages, then overwrite the billing customer staging table.

    The result has one row per listed customer for each run with new pages: the detail fetch
    outcome, the current detail cursor, and whether the address is now indexed for matching.
    """
    result, outcomes = billing.land_with_outcomes(warehouse, warehouse.raw("api_pages"))
    tables = Tables(warehouse, settings, missing_ok=True)
    streets = tables.publish(billing_customers, "staging").select(
        "customer_id", "street"
    )
    indexed = (
        tables.build(address_index)
        .selectExpr("customer_id", "true AS is_indexed")
        .distinct()
    )
    landed_details = (
        result.rows.filter(billing.is_detail())
        .groupBy("_run_id", F.col("_source_id").alias("customer_id"))
        .agg(F.max("_modified_at").alias("modified_at"))
    )
    cursor_df = get_stored_cursors(warehouse.raw("ingest_log")).filter(
        (F.col("source_name") == "billing") & (F.col("entity") == billing.DETAIL_ENTITY)
    )
    report_df = (
        outcomes.withColumnRenamed("request_key", "customer_id")
        .join(landed_details, ["_run_id", "customer_id"], "left")
        .join(streets, "customer_id", "left")
        .join(indexed, "customer_id", "left")
        .select(
            F.col("_run_id").alias("run_id"),
            "customer_id",
            "outcome",
            "modified_at",
            cursor_df.agg(F.max("stored_cursor")).scalar().alias("detail_cursor"),
            "street",
            is_true("is_indexed").alias("is_indexed"),
        )
    )
    # Spark treats two scans of one path as identical, even if files were added in between. Without
    # materializing, the results of two runs would show the same cursor when queried together.
    return replace(result, rows=materialize(report_df, "addresses"))


def _refresh_models(
    tables: Tables, targets: Sequence[Model], jobs_by_table: Sequence[Sequence[Job]]
) -> JobResult:
    """Run the ingest jobs, then publish `targets` and their upstream staging models.

    Jobs that write to the same table run sequentially; the others run concurrently. The result
    holds the rows of the last target.
    """
    spark = tables.warehouse.spark
    results_by_table = run_concurrently(
        spark, lambda jobs: [job() for job in jobs], jobs_by_table
    )
    required = set(targets).union(*(model.upstream for model in targets))
    publish_layer(
        tables, "staging", [model.name for model in STAGING_MODELS if model in required]
    )
    published = publish_layer(tables, "marts", [model.name for model in targets])
    problems = union_by_name(
        result.problems.select(F.lit(result.job).alias("job"), "*")
        for results in results_by_table
        for result in results
    )
    return JobResult(
        f"{targets[-1].name} refresh", published[targets[-1].name], problems
    )


def _compare_sweep_states(pages: DataFrame, tables_after: Tables) -> DataFrame:
    """Compare each project after the latest sweep with its prior state, rebuilt from older rows."""
    warehouse = tables_after.warehouse
    settings = tables_after.settings
    latest_pages = pages.filter(F.col("run_id") == pages.agg(F.max("run_id")).scalar())
    [sweep_start_micros] = latest_pages.agg(F.min(F.unix_micros("fetched_at"))).first()
    cutoff = F.timestamp_micros(F.lit(sweep_start_micros).cast("bigint") - 1)
    tables_before = Tables(warehouse, settings, landed_by=cutoff)

    projects_df = tables_after.read(projects.projects)
    fetched_df = tables_after.read(sweep.fetched_billing)
    next_day_settings = replace(settings, now=settings.now + timedelta(days=1))
    facts = union_with_label(
        "fact",
        project=projects_df.select("project_id"),
        due=tables_before.build(sweep.billing_worklist),
        not_found=project_billing.find_missing_projects(latest_pages),
        landed=fetched_df.filter(F.col("loaded_at") > cutoff).select("project_id"),
        invoice=tables_after.read(projects.invoices).select("project_id"),
        change_order=tables_after.read(projects.change_orders).select("project_id"),
        owed_before=tables_before.build(kpi_project_receivables).select(
            "project_id", "open_balance"
        ),
        owed=tables_after.read(kpi_project_receivables).select(
            "project_id", "open_balance", "next_step"
        ),
        due_next=sweep.billing_worklist(
            projects_df, fetched_df, settings=next_day_settings
        ),
    )
    fact_type = F.col("fact")
    outcome = (
        F.when(~F.bool_or(fact_type == "due"), "not_due")
        .when(F.bool_or(fact_type == "not_found"), "not_found")
        .when(F.bool_or(fact_type == "landed"), "landed")
        .otherwise("not_reached")
    )
    return (
        facts.groupBy("project_id")
        .agg(
            F.bool_or(fact_type == "project").alias("is_project"),
            F.max(F.when(fact_type == "due", F.col("reason"))).alias("reason"),
            outcome.alias("outcome"),
            F.count_if(fact_type == "invoice").alias("invoices"),
            F.count_if(fact_type == "change_order").alias("change_orders"),
            sum_money("open_balance", fact_type == "owed_before").alias(
                "receivable_before"
            ),
            sum_money("open_balance", fact_type == "owed").alias("receivable_after"),
            sum_money("open_balance", F.col("next_step") == "collect").alias(
                "to_collect"
            ),
            F.max(F.when(fact_type == "due_next", F.col("reason"))).alias(
                "next_reason"
            ),
        )
        .filter("is_project")
        .drop("is_project")
    )
