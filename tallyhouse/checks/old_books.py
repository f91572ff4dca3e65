"""Completeness and reconciliation checks for legacy accounting exports."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.extract.legacy_exports import TOTAL
from tallyhouse.functions.cells import parse_cell_number
from tallyhouse.functions.numbers import to_money, or_zero, sum_or_zero
from tallyhouse.functions.text import is_true
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.versions import get_top_row_per_key
from tallyhouse.settings import DEFAULTS, Settings

TRIAL_BALANCE = "trial-balance"
GENERAL_LEDGER = "general-ledger"
BOOK_YEAR_KEY = ["folder", "fiscal_year"]
TOLERANCE = Decimal("0.01")


def explode_fiscal_years(exports_df: DataFrame) -> DataFrame:
    """Explode each trial balance or general ledger export into one row per fiscal year it spans."""
    is_ledger = F.col("report") == GENERAL_LEDGER
    start_date = F.when(is_ledger, F.col("period_start")).otherwise(F.col("as_of_date"))
    end_date = F.when(is_ledger, F.col("period_end")).otherwise(F.col("as_of_date"))
    return (
        exports_df.filter(
            F.col("report").isin(TRIAL_BALANCE, GENERAL_LEDGER)
            & (start_date <= end_date)
        )
        .withColumn(
            "fiscal_year", F.explode(F.sequence(F.year(start_date), F.year(end_date)))
        )
        .withColumns(
            {
                "is_ledger": is_ledger,
                "closes_year": end_date == _fiscal_year_date(12, 31),
            }
        )
    )


def get_book_years(exports_df: DataFrame, report_rows_df: DataFrame) -> DataFrame:
    """Apply `explode_fiscal_years` to exports that have report rows, and add `truncated`."""
    parsed_files_df = report_rows_df.select("file_id", "truncated").distinct()
    return explode_fiscal_years(exports_df).join(parsed_files_df, "file_id")


def find_ledger_differences(
    years_df: DataFrame, report_rows_df: DataFrame
) -> DataFrame:
    """Return accounts whose year-end ledger balance differs from the trial balance by over a cent.

    The ledger has a total for each parent account, while the trial balance lists 'Parent:Child'
    leaf accounts, so the trial balance is rolled up. It also omits zero balances, so only accounts
    present in the trial balance are checked.
    """
    year_end_df = years_df.filter(
        F.col("closes_year") & ~(F.col("is_ledger") & F.col("truncated"))
    )
    paired_files_df = (
        get_top_row_per_key(year_end_df, [*BOOK_YEAR_KEY, "is_ledger"], ["file_id"])
        .withColumn("sides", F.count("*").over(Window.partitionBy(*BOOK_YEAR_KEY)))
        .filter(F.col("sides") == 2)
        .select("file_id", *BOOK_YEAR_KEY, "is_ledger")
    )
    is_ledger = F.col("is_ledger")
    kind = F.col("kind")
    ledger_account = F.concat_ws(
        ":", "section_path", F.substr("label", F.lit(len(TOTAL) + 1))
    )
    account = F.lower(F.when(is_ledger, ledger_account).otherwise(F.col("label")))
    balance = F.when(is_ledger, _parse_amount("Balance")).otherwise(
        _parse_amount("Debit") - _parse_amount("Credit")
    )
    depths = F.sequence(F.lit(1), F.size(F.split("account", ":")))
    rollup_accounts = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", "account", F.lit(":"), depth),
    )
    abs_difference = F.abs(F.col("trial_balance") - or_zero("general_ledger"))
    return (
        lookup_join(
            report_rows_df.filter(F.isnotnull("label")),
            paired_files_df,
            "file_id",
            "inner",
        )
        .filter(kind == F.when(is_ledger, "total").otherwise("data"))
        .groupBy(*BOOK_YEAR_KEY, "is_ledger", account.alias("account"))
        .agg(F.max_by(balance, "row_no").alias("balance"))
        .withColumn(
            "account",
            F.explode(F.when(is_ledger, F.array("account")).otherwise(rollup_accounts)),
        )
        .groupBy(*BOOK_YEAR_KEY, "account")
        .agg(
            F.sum(F.when(~is_ledger, F.col("balance"))).alias("trial_balance"),
            F.sum(F.when(is_ledger, F.col("balance"))).alias("general_ledger"),
        )
        .filter(abs_difference > TOLERANCE)
        .withColumns(
            {name: to_money(name) for name in ("trial_balance", "general_ledger")}
        )
    )


def check_year_coverage(
    years_df: DataFrame, differences_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report, per set of books and fiscal year, whether a trial balance and full ledger exist."""
    is_ledger = F.col("is_ledger")
    is_covered = is_true(F.col("covered_through") == _fiscal_year_date(12, 31))
    is_waived = F.col("fiscal_year").isin(*settings.totals_only_years)
    input_dfs = [
        years_df,
        _compute_ledger_coverage(years_df),
        differences_df.select(*BOOK_YEAR_KEY, F.lit(1).alias("differences")),
    ]
    return (
        union_by_name(input_dfs)
        .groupBy(*BOOK_YEAR_KEY)
        .agg(
            F.bool_or(~is_ledger & F.col("closes_year")).alias("has_trial_balance"),
            F.max("covered_through").alias("covered_through"),
            F.count_if(is_ledger & F.col("truncated")).alias("truncated_files"),
            sum_or_zero("differences").alias("differences"),
        )
        .withColumn(
            "is_ok",
            F.col("has_trial_balance")
            & (F.col("differences") == 0)
            & (is_covered | is_waived),
        )
    )


def _compute_ledger_coverage(years_df: DataFrame) -> DataFrame:
    """Find the last date that untruncated ledgers cover contiguously from 1 January.

    Each window partition has at most 366 rows.
    """
    year_start = _fiscal_year_date(1, 1)
    window = Window.partitionBy(*BOOK_YEAR_KEY).orderBy("first")
    is_before_gap = ~is_true(F.datediff("next_first", "reach") <= 1)
    return (
        years_df.filter(F.col("is_ledger") & ~F.col("truncated"))
        .groupBy(*BOOK_YEAR_KEY, F.greatest("period_start", year_start).alias("first"))
        .agg(F.max(F.least("period_end", _fiscal_year_date(12, 31))).alias("last"))
        .withColumns(
            {
                "reach": F.max("last").over(window),
                "next_first": F.lead("first").over(window),
            }
        )
        .groupBy(*BOOK_YEAR_KEY)
        .agg(
            F.min("first").alias("first"),
            F.min(F.when(is_before_gap, F.col("reach"))).alias("covered_through"),
        )
        .filter(F.col("first") == year_start)
    )


def _fiscal_year_date(month: int, day: int) -> Column:
    return F.make_date("fiscal_year", F.lit(month), F.lit(day))


def _parse_amount(header: str) -> Column:
    """Parse the amount under `header`, which may have a date prefix. A blank cell becomes 0."""
    matching_cells = F.filter(
        "cells", lambda cell: F.substring_index(cell["name"], " | ", -1) == header
    )
    return or_zero(parse_cell_number(F.get(matching_cells, 0)["value"]))
