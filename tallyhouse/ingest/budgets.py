"""Ingest ledger budgets, whose modified time is not updated when their amounts change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import parse_variant, text
from tallyhouse.ingest.pulls import PullLoad
from tallyhouse.results import JobResult
from tallyhouse.sources.api_pages import explode_page_records
from tallyhouse.sources.warehouse import Warehouse

BUDGETS_ENTITY = "budgets"


def land_budgets(warehouse: Warehouse, pages: DataFrame) -> JobResult:
    """Ingest every listed budget regardless of age. The latest load supersedes earlier versions."""
    load = PullLoad(
        warehouse, "ledger", pages.filter(F.col("entity") == BUDGETS_ENTITY)
    )
    budgets_df = explode_page_records(load.pages(), F.lit("$.QueryResponse.Budget"))
    load.land(parse_variant(budgets_df, "_item", [text("_source_id", "Id")]))
    return load.finish()
