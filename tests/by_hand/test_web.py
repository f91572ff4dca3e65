"""Web and marketing tests over four sessions, two months of ad spend and the related deals."""

from datetime import UTC, date, datetime

from tallyhouse.marts import marketing
from tallyhouse.staging import web
from tests.helpers import normalized_rows, make_landing_rows

VALUE_FIELDS = {int: "int_value", str: "string_value"}
PAID_SEARCH_CLICK = {
    "source": "google",
    "medium": "cpc",
    "default_channel_group": "Paid Search",
}


def make_event(
    user_id,
    session_id,
    timestamp,
    name,
    *,
    click=None,
    tags=None,
    shard="20261001",
    **extra_params,
):
    event_params = {"ga_session_id": session_id, **extra_params}
    return {
        "user_pseudo_id": user_id,
        "event_date": date(2026, 10, 1 + timestamp // 100),
        "event_timestamp": timestamp,
        "event_name": name,
        "event_params": [
            {"key": key, "value": {VALUE_FIELDS[type(value)]: value}}
            for key, value in event_params.items()
        ],
        "collected_traffic_source": tags,
        "session_traffic_source_last_click": {"cross_channel_campaign": click},
        "shard_suffix": shard,
    }


def make_ad_spend(month, dollars, clicks):
    month_start = datetime(2026, month, 1, tzinfo=UTC)
    metrics = {"metrics_cost_micros": dollars * 10**6, "metrics_clicks": clicks}
    return {
        "partition_time": month_start,
        "segments_date": month_start.date(),
        "campaign_id": 1,
        **metrics,
    }


def make_deal(day, channel, contact, stage="Qualification"):
    base_fields = {
        "Created_Time": f"2026-{day}T00:00:00Z",
        "Stage": stage,
        "Amount": 500,
    }
    return base_fields | {"Marketing_Channel": channel, "Contact_Name": {"id": contact}}


RAW = {
    "web_events": [
        make_event("ann", 1, 5, "scroll", page_location="https://example.com/early"),
        make_event(
            "ann",
            1,
            10,
            "page_view",
            page_location="https://example.com/a?x=1",
            click=PAID_SEARCH_CLICK,
        ),
        make_event(
            "ann",
            1,
            20,
            "page_view",
            page_location="https://example.com/b",
            session_engaged=1,
        ),
        make_event(
            "ann", 1, 30, "phone_call", click={"source": "later"}, tags={"gclid": "x"}
        ),
        make_event("ann", 1, 190, "phone_link_click"),
        make_event("ann", 1, 40, "form_submission", shard="intraday_20261001"),
        make_event("ann", 2, 50, "Chat", click=PAID_SEARCH_CLICK, session_engaged="0"),
        make_event(
            "bob",
            1,
            60,
            "visit_bookings",
            tags={"manual_source": "mail"},
            session_engaged="1",
        ),
        make_event("bob", 1, 61, "form_submission"),
        make_event("cy", 1, 70, "chat"),
        make_event(None, 1, 80, "page_view"),
    ],
    "ad_stats": [make_ad_spend(9, 30, 4), make_ad_spend(10, 100, 9)],
    "ad_campaigns": [],
    "raw_crm": make_landing_rows(
        deals={
            "1": make_deal("08-31", "Houzz", "old"),
            "2": make_deal("10-01", "Houzz", "old", "Closed Won"),
            "3": make_deal("10-01", "Website Inquiry", "new"),
            "4": make_deal("10-02", "Google Ads (Paid)", None),
            "5": make_deal("10-02", "Radio", "other", "Closed Won"),
        }
    ),
}


def test_session_attribution_uses_first_click_then_tags_then_direct(built):
    sessions_df = built(web.web_sessions)
    attribution_columns = (
        "user_pseudo_id",
        "session_id",
        "channel_group",
        "source",
        "medium",
        "landing_path",
    )
    assert normalized_rows(
        sessions_df, *attribution_columns, "is_engaged", "event_count"
    ) == {
        ("ann", 1, "Paid Search", "google", "cpc", "/a", True, 5),
        ("ann", 2, "Paid Search", "google", "cpc", None, False, 1),
        ("bob", 1, "Unassigned", "mail", "(none)", None, True, 2),
        ("cy", 1, "Unassigned", "(direct)", "(none)", None, False, 1),
    }


def test_session_is_counted_once_per_lead_type(built):
    traffic_df = built(marketing.kpi_website_traffic)
    assert normalized_rows(
        traffic_df, "session_date", "source", *traffic_df.columns[5:14]
    ) == {
        ("2026-10-01", "google", 2, 1, 1, 2, 1, 2, 0, 1, 0),
        ("2026-10-01", "mail", 1, 1, 1, 0, 0, 1, 1, 0, 1),
        ("2026-10-01", "(direct)", 1, 0, 1, 0, 0, 0, 0, 0, 0),
    }


def test_ad_spend_per_session_deal_and_win(built):
    assert normalized_rows(built(marketing.marketing_cost_per_deal)) == {
        ("2026-09-01", 30, 4, None, None, 0, 0, 0, 0, None, None, None),
        ("2026-10-01", 100, 9, 2, 2, 3, 1, 1, 500, 50, 33.33, 100),
    }
