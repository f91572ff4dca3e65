"""Changes in subscription leak findings since the last report, by account and cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_money
from tallyhouse.functions.text import is_true
from tallyhouse.marts.audit import DEACTIVATED, LEAK_FINDING, kpi_subscription_audit
from tallyhouse.matching.roster import ACCOUNT_KEY
from tallyhouse.models import Tables
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Warehouse


def compute_movement_since_last_report(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run `leak_movement` on the audit as of the last report and the current audit.

    The earlier audit is rebuilt from the rows ingested by `settings.last_report_at`.
    """
    previous_tables = Tables(
        warehouse, settings, landed_by=F.lit(settings.last_report_at)
    )
    snapshots = [previous_tables, Tables(warehouse, settings)]
    audits = run_concurrently(
        warehouse.spark, lambda tables: tables.build(kpi_subscription_audit), snapshots
    )
    return leak_movement(*audits)


def leak_movement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two audits and return one row per account flagged as a leak in either.

    For accounts that entered or left the leak, `cause` is the first that applies: 'roster' if the
    account is missing or deactivated at the vendor in either audit, 'match' if it now matches a
    different customer, otherwise 'evidence' (the payment evidence changed).
    """
    audit_state = F.struct(
        "finding", "customer_id", "ledger_customer_id", "monthly_cost"
    )
    old, new = F.col("before"), F.col("after")

    def is_leak(state: Column) -> Column:
        return is_true(state["finding"] == LEAK_FINDING)

    def leak_cost(state: Column) -> Column:
        return F.when(is_leak(state), state["monthly_cost"]).otherwise(0)

    def is_unchanged(field: str) -> Column:
        return old[field].eqNullSafe(new[field])

    movement = (
        F.when(~is_leak(old), "entered").when(~is_leak(new), "left").otherwise("stayed")
    )
    cause = (
        F.when(is_leak(old) & is_leak(new), None)
        .when(
            ~is_true((old["finding"] != DEACTIVATED) & (new["finding"] != DEACTIVATED)),
            "roster",
        )
        .when(
            ~(is_unchanged("customer_id") & is_unchanged("ledger_customer_id")), "match"
        )
        .otherwise("evidence")
    )
    return (
        before.select(*ACCOUNT_KEY, audit_state.alias("before"))
        .join(
            after.select(*ACCOUNT_KEY, audit_state.alias("after")), ACCOUNT_KEY, "full"
        )
        .filter(is_leak(old) | is_leak(new))
        .select(
            *ACCOUNT_KEY,
            old["finding"].alias("finding_before"),
            new["finding"].alias("finding_after"),
            old["customer_id"].alias("customer_before"),
            new["customer_id"].alias("customer_after"),
            movement.alias("movement"),
            cause.alias("cause"),
            to_money(leak_cost(new) - leak_cost(old)).alias("leak_cost_change"),
        )
    )
