"""Web analytics events, rolled up into sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import regexp_extract_or_null, is_true
from tallyhouse.models import model

SESSION_KEY = ("user_pseudo_id", "session_id")
# Maps each session measure to the aggregate function that combines its event-level values.
SESSION_MEASURES = {
    "session_date": F.min,
    "started_at": F.min,
    "ended_at": F.max,
    "page_views": F.sum,
    "event_count": F.sum,
    "is_engaged": F.bool_or,
    "is_ad_click": F.bool_or,
}


def filter_final_shards(events: DataFrame) -> DataFrame:
    """Keep events from the final daily exports. Intraday shards are provisional copies of them."""
    return events.filter(F.col("shard_suffix").rlike(r"^\d{8}\z"))


def to_single_event_sessions(events: DataFrame) -> DataFrame:
    """Convert each event with a session key to a single-event session for `session_aggregates`."""
    engaged = _event_param("session_engaged")
    event_time = F.timestamp_micros("event_timestamp")
    with_measures = filter_final_shards(events).withColumns(
        {
            "session_id": _event_param("ga_session_id")["int_value"],
            "session_date": F.col("event_date"),
            "started_at": event_time,
            "ended_at": event_time,
            "page_views": (F.col("event_name") == "page_view").cast("bigint"),
            "event_count": F.lit(1).cast("bigint"),
            "is_engaged": is_true(
                (engaged["string_value"] == "1") | (engaged["int_value"] == 1)
            ),
            "is_ad_click": F.isnotnull("collected_traffic_source.gclid"),
        }
    )
    return with_measures.dropna(subset=SESSION_KEY)


def session_aggregates() -> list[Column]:
    """Return associative, commutative aggregates that merge events or partial sessions."""
    return [agg_func(name).alias(name) for name, agg_func in SESSION_MEASURES.items()]


@model(
    "web_events",
    columns={
        "user_pseudo_id": "The visitor's browser id.",
        "session_id": "The session's id within that browser.",
        "session_date": "First day of the session, in the site's time zone.",
        "started_at": "Time of the first event.",
        "channel_group": "Channel of the last click before the session; 'Unassigned' if unknown.",
        "source": "Source of that click, else of the link's tags, else '(direct)'.",
        "medium": "Medium of that click, else of the link's tags, else '(none)'.",
        "campaign": "Campaign of that click, else of the link's tags.",
        "landing_path": "Path of the first page, without its query string.",
        "is_engaged": "Whether the analytics tag marked the session as engaged.",
        "is_ad_click": "Whether any event carries an ad click id.",
        "page_views": "Pages viewed.",
        "event_count": "Events of any kind.",
        "event_names": "The distinct names of its events, sorted.",
    },
    details={
        "ended_at": "Time of the last event.",
        "ad_campaign": "The ad platform's own name for the campaign clicked.",
        "device_category": "Desktop, mobile or tablet.",
        "loaded_at": "Time of the newest event in the feed, which has no load time of its own.",
    },
    dated_by="session_date",
)
def web_sessions(events: DataFrame) -> DataFrame:
    """One row per web session. The analytics tag defines sessions, ignoring inactivity gaps."""
    first_touch_columns = _first_touch_columns()
    sessions = (
        to_single_event_sessions(events)
        .withColumns(first_touch_columns)
        .groupBy(*SESSION_KEY)
        .agg(
            *session_aggregates(),
            *(F.min(name)["value"].alias(name) for name in first_touch_columns),
            F.min("device_category").alias("device_category"),
            F.sort_array(F.collect_set("event_name")).alias("event_names"),
        )
    )
    latest_event_time = filter_final_shards(events).agg(
        F.timestamp_micros(F.max("event_timestamp"))
    )
    return sessions.withColumns(
        {
            "channel_group": F.coalesce(
                "click.default_channel_group", F.lit("Unassigned")
            ),
            "source": F.coalesce(
                "click.source", "tags.manual_source", F.lit("(direct)")
            ),
            "medium": F.coalesce("click.medium", "tags.manual_medium", F.lit("(none)")),
            "campaign": F.coalesce("click.campaign_name", "tags.manual_campaign_name"),
            "ad_campaign": F.col("click.ad_campaign"),
            "landing_path": regexp_extract_or_null(
                "landing_page", "^https?://[^/?#]+(/[^?#]*)"
            ),
            "loaded_at": latest_event_time.scalar(),
        }
    )


def _event_param(key: str) -> Column:
    """Return the value of the first event parameter with the given key."""
    position = F.array_position("event_params.key", key).cast("int")
    return F.get("event_params", position - 1)["value"]


def _first_touch_columns() -> dict[str, Column]:
    """Return an event's click, tags and page as (timestamp, value) structs, or null if absent.

    The timestamp comes first so that `min` selects the earliest value.
    """

    def with_timestamp(value: Column, required: Column) -> Column:
        return F.when(
            required.isNotNull(), F.struct("event_timestamp", value.alias("value"))
        )

    click = F.col("session_traffic_source_last_click.cross_channel_campaign")
    ad_campaign = F.col(
        "session_traffic_source_last_click.google_ads_campaign.campaign_name"
    )
    traffic_source = F.coalesce(
        click["source"], click["medium"], click["default_channel_group"]
    )
    tags = F.col("collected_traffic_source").dropFields("gclid")
    is_page_event = F.col("event_name").isin("session_start", "page_view")
    page_url = F.when(is_page_event, _event_param("page_location")["string_value"])
    return {
        "click": with_timestamp(
            click.withField("ad_campaign", ad_campaign), traffic_source
        ),
        "tags": with_timestamp(
            tags, F.coalesce(tags["manual_source"], tags["manual_medium"])
        ),
        "landing_page": with_timestamp(page_url, page_url),
    }
