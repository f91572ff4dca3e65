"""Ingest payroll timecards by work date."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.fields import (
    extract_field,
    build_json_object,
    to_json_value,
    to_payload,
)
from tallyhouse.functions.text import non_blank
from tallyhouse.ingest.pulls import PullLoad
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.versions import get_top_row_per_key
from tallyhouse.results import JobResult
from tallyhouse.sources.api_pages import is_successful_response, explode_page_records
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.records import filter_by_entity


def land_timecards(warehouse: Warehouse, pages: DataFrame) -> JobResult:
    """Land the timecards for each pulled day, then write the day's commit marker.

    Staging reads each day from the latest pull with a marker, so a failure between the two writes
    has no effect. If more pages arrive for a day, a new marker supersedes the earlier one.
    """
    load = PullLoad(warehouse, "timecards", pages, feed=F.lit("timecards"))
    dated_pages = load.pages().withColumnRenamed("request_key", "work_date")
    dated_pages = dated_pages.filter(parse_iso_date("work_date").isNotNull())
    load.land(_build_timecard_records(dated_pages))
    load.land(
        _build_day_markers(dated_pages, filter_by_entity(load.landed(), "timecards"))
    )
    result = load.finish(counted=F.col("entity") == "timecards")
    return replace(result, rows=drop_superseded_markers(result.rows))


def drop_superseded_markers(landed: DataFrame) -> DataFrame:
    """Keep the marker with the highest page count per pull and day, and all non-marker rows."""
    is_marker = F.col("entity") == "timecard_days"
    page_count = F.substring_index("_position", ":", -1).try_cast("bigint")
    latest_markers = get_top_row_per_key(
        landed.filter(is_marker), ["_batch", "_source_id"], [page_count]
    )
    return landed.filter(~is_marker).unionByName(latest_markers)


def _build_timecard_records(pages: DataFrame) -> DataFrame:
    # Deduplicate by content: the API can return the same page under different page numbers.
    content_hash = F.sha2(extract_field("json", "body", "results"), 256)
    successful_pages = pages.filter(is_successful_response()).withColumn(
        "content", content_hash
    )
    unique_pages = get_top_row_per_key(
        successful_pages, ["_run_id", "work_date", "content"], [-F.col("page_no")]
    )

    first_name = non_blank(extract_field("text", "_item", "employeeFirstName"))
    last_name = non_blank(extract_field("text", "_item", "employeeLastName"))
    key = F.concat("work_date", F.lit("|"), F.concat_ws(" ", first_name, last_name))
    payload = build_json_object(
        key=to_json_value(key), work_date=to_json_value("work_date"), record="payload"
    )
    # Use the content hash so the position doesn't depend on which page number arrived first.
    position = F.concat_ws(":", "work_date", "content", "_index")
    timecards = explode_page_records(unique_pages, F.lit("$.results")).withColumn(
        "_position", position
    )
    return timecards.withColumns(
        {"entity": F.lit("timecards"), "_source_id": key, "payload": payload}
    )


def _build_day_markers(pages: DataFrame, landed_timecards: DataFrame) -> DataFrame:
    """Build one commit marker per run and day with at least one page, even an empty page."""
    timecards = landed_timecards.withColumn(
        "work_date", F.substring_index("_source_id", "|", 1)
    )
    return (
        union_by_name([pages, timecards])
        .groupBy("_batch", "_run_id", "work_date")
        .agg(
            F.count("_position").alias("employees"),
            F.count("page_no").alias("pages"),
            F.max("_loaded_at").alias("_loaded_at"),
        )
        .filter(F.col("pages") > 0)
        .withColumns(
            {
                "entity": F.lit("timecard_days"),
                "_source_id": F.col("work_date"),
                "_position": F.concat_ws(":", "work_date", "pages"),
                "payload": to_payload("work_date", "employees", "pages"),
            }
        )
    )
