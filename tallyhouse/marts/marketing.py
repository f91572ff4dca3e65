"""Marketing marts: deal attribution, paid media, website traffic and cost per deal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_of, week_ending
from tallyhouse.functions.numbers import (
    to_money,
    sum_money,
    decimal_divide,
    sum_or_zero,
)
from tallyhouse.functions.text import is_true
from tallyhouse.marts.sales import (
    CLOSE_RATE_DOC,
    DEAL_FLOW_COLUMN_DOCS,
    build_deal_events,
    deal_flow_aggregates,
    exclude_test_deals,
)
from tallyhouse.models import model
from tallyhouse.operators.joins import lookup_join, union_with_label
from tallyhouse.settings import Settings
from tallyhouse.staging import ads, crm, web

# Attribution channels, keyed by reporting group.
REPEAT_CLIENTS_GROUP = "Existing / repeat clients"
MARKETING_GROUP = "Marketing & website"
CHANNEL_GROUPS = {
    REPEAT_CLIENTS_GROUP: ("EXISTING/REPEAT CLIENT",),
    "Referrals & business dev": (
        "REFERRAL - BUILDER/TRADE",
        "REFERRAL - CLIENT/WORD-OF-MOUTH",
        "BUSINESS DEVELOPMENT/OUTBOUND",
    ),
    MARKETING_GROUP: (
        "GOOGLE ADS (PAID)",
        "GOOGLE LSA (PAID)",
        "GOOGLE/BING ORGANIC",
        "GOOGLE BUSINESS PROFILE",
        "HOUZZ",
        "EMAIL/NEWSLETTER",
        "WEBSITE INQUIRY",
        "DIRECT (PHONE/WALK-IN)",
    ),
    "Unattributed / unknown": ("UNKNOWN/CAN'T DETERMINE",),
}
PAID_SEARCH = "Paid Search"


def is_marketing_sourced() -> Column:
    return is_true(F.col("marketing_channel").isin(*CHANNEL_GROUPS[MARKETING_GROUP]))


@model(
    crm.deals,
    columns={
        "week_ending": "Saturday of the week.",
        "marketing_channel": "The channel credited, upper-cased; '(unset)' if there is none.",
        "is_marketing_sourced": "Whether the channel counts as marketing's doing.",
        **DEAL_FLOW_COLUMN_DOCS,
        "close_rate_pct": CLOSE_RATE_DOC,
    },
)
def kpi_marketing_attribution(deals: DataFrame) -> DataFrame:
    """Aggregate created, won and lost deals by week and marketing channel."""
    channel = F.coalesce("marketing_channel", F.lit("(unset)")).alias(
        "marketing_channel"
    )
    return (
        build_deal_events(deals)
        .filter(F.col("event") != "open")
        .groupBy(week_ending("day").alias("week_ending"), channel)
        .agg(*deal_flow_aggregates())
        .withColumn("is_marketing_sourced", is_marketing_sourced())
    )


@model(
    crm.deals,
    columns={
        **crm.deals.describe("deal_id", "created_date"),
        "channel_group": "The group of channels that the deal is credited to.",
        "channel_inferred": "Whether that is inferred: an unreviewed service call is a repeat.",
        **crm.deals.describe("is_service_call", "outcome", "amount", "contact_id"),
        "contact_first_deal_date": "When that contact's first deal was created.",
    },
    details=crm.deals.describe(
        "owner_name",
        "marketing_channel",
        "stage",
        "expected_revenue",
        "closing_date",
        "account_id",
        "account_name",
    ),
)
def kpi_deal_attribution(deals: DataFrame) -> DataFrame:
    """Return one row per non-test deal, with the channel group it is attributed to."""
    deals = exclude_test_deals(deals)
    channel = F.col("marketing_channel")
    is_unreviewed = channel.isNull() | (channel == "NOT REVIEWED")
    is_inferred = is_unreviewed & F.col("is_service_call")
    group = F.when(is_inferred, REPEAT_CLIENTS_GROUP).when(
        is_unreviewed, "Not reviewed"
    )
    for group_name, channels in CHANNEL_GROUPS.items():
        group = group.when(channel.isin(*channels), group_name)
    first_deal_dates = deals.groupBy("contact_id").agg(
        F.min("created_date").alias("contact_first_deal_date")
    )
    return lookup_join(
        deals, first_deal_dates, "contact_id", salt="deal_id"
    ).withColumns(
        {
            "channel_group": group.otherwise("Other (unmapped)"),
            "channel_inferred": is_inferred,
        }
    )


@model(
    ads.ad_campaign_daily,
    ads.ad_campaigns,
    columns={
        **ads.ad_campaign_daily.describe("report_date", "campaign_id"),
        "campaign_name": "The campaign's present name, else 'campaign' and its id.",
        **ads.ad_campaigns.describe("channel_type", "campaign_status"),
        **ads.METRIC_DESCRIPTIONS,
        "data_through": "The newest transfer in the table.",
    },
    dated_by="report_date",
)
def kpi_paid_media(daily: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return daily ad spend and metrics per campaign, with the campaign's current name."""
    campaign_lookup = campaigns.select(
        "campaign_id", "campaign_name", "channel_type", "campaign_status"
    )
    fallback_name = F.concat(F.lit("campaign "), "campaign_id")
    return lookup_join(daily, campaign_lookup, "campaign_id").withColumns(
        {
            "campaign_name": F.coalesce("campaign_name", fallback_name),
            "data_through": daily.agg(F.max("loaded_at")).scalar(),
        }
    )


_TRAFFIC_KEY = ("session_date", "channel_group", "source", "medium", "campaign")


@model(
    web.web_sessions,
    columns={
        **web.web_sessions.describe(*_TRAFFIC_KEY),
        "sessions": "Sessions.",
        "engaged_sessions": "Sessions marked as engaged.",
        "users": "Distinct visitors. Don't add this across rows; one visitor can be in many.",
        "page_views": "Pages viewed.",
        "ad_click_sessions": "Sessions with an ad click id.",
        "key_event_sessions": "Sessions with any event that counts as a lead.",
        "form_sessions": "Sessions in which a form was sent.",
        "phone_sessions": "Sessions with a call or a tap on the phone number.",
        "booking_sessions": "Sessions that went on to the booking page.",
    },
    details={"data_through": "Time of the newest event in the feed."},
    dated_by="session_date",
)
def kpi_website_traffic(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate sessions, visitors and lead events by day, channel, source, medium and campaign."""
    lead_events = settings.lead_events

    def count_sessions_with(event_names: tuple[str, ...]) -> Column:
        target_events = F.lit(list(event_names)).cast("array<string>")
        return F.count_if(F.arrays_overlap("event_names", target_events))

    return sessions.groupBy(*_TRAFFIC_KEY).agg(
        F.count("*").alias("sessions"),
        F.count_if("is_engaged").alias("engaged_sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.sum("page_views").alias("page_views"),
        F.count_if("is_ad_click").alias("ad_click_sessions"),
        count_sessions_with(lead_events.key).alias("key_event_sessions"),
        count_sessions_with(lead_events.form).alias("form_sessions"),
        count_sessions_with(lead_events.phone).alias("phone_sessions"),
        count_sessions_with(lead_events.booking).alias("booking_sessions"),
        F.max("loaded_at").alias("data_through"),
    )


@model(
    kpi_paid_media,
    kpi_website_traffic,
    kpi_deal_attribution,
    columns={
        "month": "The month.",
        "ad_cost": "Ad spend.",
        "clicks": "Clicks on ads.",
        "paid_sessions": "Web sessions from paid search; null if no traffic was recorded at all.",
        "paid_lead_sessions": "Those of them with an event that counts as a lead.",
        "deals_created": "New deals from any marketing channel, as paid leads are rarely marked.",
        "new_client_deals": "Those whose contact had no deal before the month.",
        "deals_won": "Those of the new deals that have been won since.",
        "won_amount": "Their amount.",
        "cost_per_session": "Ad spend per paid session.",
        "cost_per_deal": "Ad spend per deal created.",
        "cost_per_win": "Ad spend per deal won.",
    },
)
def marketing_cost_per_deal(
    spend: DataFrame, traffic: DataFrame, deals: DataFrame
) -> DataFrame:
    """Compute ad spend per session, deal and win for each month with ad data.

    The sources are combined by month only, because no join key links a click to a deal.
    """
    facts = union_with_label(
        "fact",
        spend=spend.selectExpr("report_date AS day", "cost", "clicks"),
        traffic=traffic.selectExpr(
            "session_date AS day", "channel_group", "sessions", "key_event_sessions"
        ),
        deal=deals.filter(F.col("channel_group") == MARKETING_GROUP).selectExpr(
            "created_date AS day", "contact_first_deal_date", "outcome", "amount"
        ),
    ).withColumn("month", month_of("day"))
    fact_type = F.col("fact")
    is_won = F.col("outcome") == "won"

    def sum_paid_search(column: str) -> Column:
        is_paid = F.col("channel_group") == PAID_SEARCH
        return F.when(F.bool_or(fact_type == "traffic"), sum_or_zero(column, is_paid))

    denominators = {
        "session": "paid_sessions",
        "deal": "deals_created",
        "win": "deals_won",
    }
    return (
        facts.groupBy("month")
        .agg(
            F.bool_or(fact_type == "spend").alias("has_ads"),
            sum_money("cost").alias("ad_cost"),
            sum_or_zero("clicks").alias("clicks"),
            sum_paid_search("sessions").alias("paid_sessions"),
            sum_paid_search("key_event_sessions").alias("paid_lead_sessions"),
            F.count_if(fact_type == "deal").alias("deals_created"),
            F.count_if(F.expr("contact_first_deal_date >= month")).alias(
                "new_client_deals"
            ),
            F.count_if(is_won).alias("deals_won"),
            sum_money("amount", is_won).alias("won_amount"),
        )
        .filter("has_ads")
        .withColumns(
            {
                f"cost_per_{unit}": to_money(decimal_divide("ad_cost", count))
                for unit, count in denominators.items()
            }
        )
    )
