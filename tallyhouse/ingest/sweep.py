"""Select the projects whose invoices and change orders are due in the nightly fetch.

Paying an invoice doesn't update the project's modified time, so an incremental cursor would miss it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import DerivedField, field_sql, items, time
from tallyhouse.models import model
from tallyhouse.settings import Settings
from tallyhouse.staging import projects
from tallyhouse.staging.records import record_id, record_model

_HAS_OUTSTANDING_INVOICE = f"""exists(_invoices, invoice ->
    NOT ({field_sql("flag", "invoice", "archived")})
    AND coalesce({field_sql("number", "invoice", "paidAmount")}, 0) + 0.005
        < coalesce({field_sql("number", "invoice", "totalAmount")}, 0))"""

fetched_billing = record_model(
    "projects",
    "v2_project_billing",
    "One row per project whose billing has been fetched, as of the last fetch.",
    (
        record_id("project_id", "The project's id."),
        time(
            "project_modified_at",
            "project_modified_date",
            "The project's version then.",
        ),
        items("_invoices", "invoices"),
        DerivedField(
            "has_unpaid_invoice",
            lambda: F.expr(_HAS_OUTSTANDING_INVOICE),
            "Whether money was still owed.",
        ),
    ),
)


@model(
    projects.projects,
    fetched_billing,
    columns={
        "project_id": "The project to fetch.",
        "reason": "new, modified, open, unpaid or, for a settled project's turn, recheck.",
    },
)
def billing_worklist(
    jobs: DataFrame, fetched: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per project due for a billing fetch, with the first matching reason.

    The worklist is based on landed data, so projects missed by an interrupted fetch stay due.
    Settled projects are bucketed by a hash of their id to spread rechecks evenly over the week.
    """
    recheck_days = settings.recheck_days
    is_recheck_due = (
        F.crc32(F.encode("project_id", "UTF-8")) % recheck_days
        == settings.today.toordinal() % recheck_days
    )
    reason = (
        F.when(F.isnull("fetched_at"), "new")
        .when(
            ~F.col("modified_at").eqNullSafe(F.col("project_modified_at")), "modified"
        )
        .when(~F.col("is_completed"), "open")
        .when(F.col("has_unpaid_invoice"), "unpaid")
        .when(is_recheck_due, "recheck")
    )
    joined = jobs.join(
        fetched.withColumnRenamed("loaded_at", "fetched_at"), "project_id", "left"
    )
    return joined.withColumn("reason", reason).dropna(subset=["reason"])
