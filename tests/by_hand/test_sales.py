"""Sales model tests using five deals and three leads.

Weeks end on Saturdays: 12, 19 and 26 September and 3, 10 and 17 October.
"""

from datetime import date
from decimal import Decimal

from tallyhouse.dashboard import scorecard
from tallyhouse.marts import goals, marketing, phone_index, sales
from tallyhouse.staging import crm
from tests.helpers import normalized_rows, make_df, landed, make_landing_rows

OWNER_ANN = {"Owner": {"name": "Ann"}}
VISIT_FIELDS = {
    "$se_module": "Deals",
    "What_Id": {"id": "a"},
    "Event_Type": "Finish Out",
}


def make_deal(
    created_time, stage, closing_date, amount, probability, expected_revenue, **fields
):
    return {
        "Created_Time": f"2026-{created_time}:00Z",
        "Stage": stage,
        "Closing_Date": closing_date,
        "Amount": amount,
        "Probability": probability,
        "Expected_Revenue": expected_revenue,
        **OWNER_ANN,
        **fields,
    }


def make_deal_change(deal_id, month_day, probability, expected_revenue):
    return {
        "Deal_Id": deal_id,
        "Modified_Time": f"2026-{month_day}T12:00:00Z",
        "Probability": probability,
        "Expected_Revenue": expected_revenue,
    }


def make_visit(month_day, hours, status):
    timestamps = dict.fromkeys(
        ("Start_DateTime", "End_DateTime"), f"2026-{month_day}T12:00:00Z"
    )
    return {
        **VISIT_FIELDS,
        **timestamps,
        "Duration_Man_Hrs": hours,
        "Event_Status": status,
    }


CONVERTED_LEAD_FIELDS = {
    "Contact_Name": {"id": "pat"},
    "Converted_From_Lead": "early",
    "Tasks_Involved": 1,
}
DEALS = {
    "a": make_deal(
        "09-12T23:59",
        "Closed Won",
        "2026-09-13",
        1000,
        100,
        1000,
        **CONVERTED_LEAD_FIELDS,
    )
    | {"Marketing_Channel": " houzz ", "Test_Record": False, "Commercial": "Yes"}
    | {
        "Alarm_Monitoring_Plan": "$40",
        "Built_Using_Packages": True,
        "FO_Hours_Sold": 10,
    },
    "b": make_deal(
        "09-13T00:00",
        "Closed Lost to Competition",
        "2026-09-19",
        160,
        0,
        0,
        **CONVERTED_LEAD_FIELDS,
    )
    | {"Marketing_Channel": "HOUZZ", "Account_Name": {"id": "acme"}},
    "c": make_deal("10-04T09:00", "Service Call Complete", None, 200, 100, 200)
    | {
        "Modified_Time": "2026-10-12T09:00:00Z",
        "Tasks_Involved": 1,
        "Calls_Involved": 1,
    },
    "d": make_deal(
        "10-05T09:00", "RFP Sent", "2027-01-11", 10000, 50, 5000, Commercial="Yes"
    )
    | {"Marketing_Channel": "Radio", "FO_Hours_Sold": 17, "Labor_Needed": "2 Man"}
    | {"DE_Used": "Yes", "DE_Complete_Date": "2026-10-06"},
    "test": make_deal(
        "10-05T09:00",
        "Qualification",
        "2027-01-11",
        10000.01,
        99,
        100,
        Commercial="Yes",
    )
    | {"Owner": {"name": "Bob"}, "Test_Record": True, "Events_Involved": 1}
    | {"Converted_From_Lead": "unknown", "Account_Name": {"id": "acme"}},
}
RAW = {
    "raw_billing": [],
    "raw_crm": make_landing_rows(
        deals=DEALS,
        leads={
            "early": {"Created_Time": "2026-09-09T09:00:00Z", "Lead_Source": "Web"},
            "today": {"Created_Time": "2026-10-14T09:00:00Z", "Lead_Source": "Web"},
            "undated": {},
        },
        stage_history={
            "1": make_deal_change("a", "09-14", 100, 221),
            "2": make_deal_change("a", "09-28", 50, 500),
            "3": make_deal_change("a", "10-06", 100, 1000),
            "4": make_deal_change("d", "10-10", 50, 5000),
        },
        meetings={
            "1": make_visit("10-05", 3.5, "Complete"),
            "2": make_visit("10-06", 4, " Ready to Bill"),
            "3": make_visit("10-13", 9, "Scheduled"),
        },
        sales_trackers={"1": {"Tracker_Date": "2026-10-05", "Consults_Actual": 3}},
    ),
}
STAGES_BY_OUTCOME = {
    "won": """
        Closed Won; Closed Won - Service; Closed Won - Design Retainer; Closed Won - Not Ready;
        Closed Won - Cash and Carry; Change Order; Tentatively Scheduled; Tentatively_Scheduled;
        Rough-In; Rough-In Scheduled; Rough-In Complete; Trim-Out; Trim Out Scheduled;
        Trim-Out Complete; Finish-Out; Finish Out Scheduled; Finish-Out Complete;
        Finish Out Complete; Punch Out; Punch Out Scheduled; Service Call Scheduled;
        Service Call Complete; Installation Complete""",
    "lost": """Closed Lost; Closed Lost to Competition; Closed Lost - Unable to Contact;
        Client decided not to do work; Client in holding pattern""",
    "open": "RFP Sent; closed won; Closed Won - Other; Qualification; ",
}
CHANNELS = {
    "Existing / repeat clients": "Existing/Repeat Client",
    "Referrals & business dev": """Referral - Builder/Trade; Referral - Client/Word-of-Mouth;
        Business Development/Outbound""",
    "Marketing & website": """Google Ads (Paid); Google LSA (Paid); Google/Bing Organic; Houzz;
        Google Business Profile; Email/Newsletter; Website Inquiry; Direct (Phone/Walk-In)""",
    "Unattributed / unknown": "Unknown/Can't Determine",
    "Not reviewed": "Not Reviewed; ",
    "Other (unmapped)": "Google; Referral",
}


def make_deals_by_category(field, values_by_category):
    """Return one staged deal per field value (also its ID) and the expected (value, category) pairs."""
    expected = {
        (value.strip(), category)
        for category, values in values_by_category.items()
        for value in values.split(";")
    }
    rows = [landed("deals", value, {field: value}) for value, _ in expected]
    return crm.deals(make_df(rows, "raw_crm")), expected


def test_maps_each_stage_to_outcome(spark):
    deals_df, expected = make_deals_by_category("Stage", STAGES_BY_OUTCOME)
    assert normalized_rows(deals_df, "deal_id", "outcome") == expected


def test_maps_each_channel_to_group(spark):
    deals_df, expected = make_deals_by_category("Marketing_Channel", CHANNELS)
    assert (
        normalized_rows(
            marketing.kpi_deal_attribution(deals_df), "deal_id", "channel_group"
        )
        == expected
    )


def test_sales_by_week(built):
    assert normalized_rows(
        built(sales.kpi_sales_weekly), *sales.kpi_sales_weekly.headline
    ) == {
        ("2026-09-12", 1, 1, 1000, 0, 0, 0, 0, None, 0),
        ("2026-09-19", 0, 1, 160, 1, 1000, 1, 160, 50, 1000),
        ("2026-09-26", 0, 0, 0, 0, 0, 0, 0, None, 1000),
        ("2026-10-03", 0, 0, 0, 0, 0, 0, 0, None, 1000),
        ("2026-10-10", 0, 2, 10200, 0, 0, 0, 0, None, 1000),
        ("2026-10-17", 1, 0, 0, 1, 200, 0, 0, 100, 200),
    }


def test_sales_by_week_and_channel(built):
    assert normalized_rows(built(marketing.kpi_marketing_attribution)) == {
        ("2026-09-12", "HOUZZ", True, 1, 1000, 0, 0, 0, None),
        ("2026-09-19", "HOUZZ", True, 1, 160, 1, 1000, 1, 50),
        ("2026-10-10", "(unset)", False, 1, 200, 0, 0, 0, None),
        ("2026-10-10", "RADIO", False, 1, 10000, 0, 0, 0, None),
        ("2026-10-17", "(unset)", False, 0, 0, 1, 200, 0, 100),
    }


def test_unreviewed_service_call_is_attributed_to_repeat_clients(built):
    columns = (
        "deal_id",
        "channel_group",
        "channel_inferred",
        "outcome",
        "contact_first_deal_date",
    )
    assert normalized_rows(built(marketing.kpi_deal_attribution), *columns) == {
        ("a", "Marketing & website", False, "won", "2026-09-12"),
        ("b", "Marketing & website", False, "lost", "2026-09-12"),
        ("c", "Existing / repeat clients", True, "won", None),
        ("d", "Other (unmapped)", False, "open", None),
    }


def test_deals_by_account_and_by_contact(built):
    assert normalized_rows(
        built(phone_index.crm_record_deals), "record_type", "record_id", "deal_id"
    ) == {
        ("account", "acme", "b"),
        ("contact", "pat", "a"),
        ("contact", "pat", "b"),
    }


def test_closed_revenue_and_written_business_by_deal(built):
    columns = ("deal_id", "week_ending", "amount")
    assert normalized_rows(built(scorecard.closed_revenue), *columns) == {
        ("a", "2026-09-19", 1000)
    }
    assert normalized_rows(built(scorecard.written_business), *columns) == {
        ("d", "2026-10-10", 10000)
    }


def test_operating_scorecard_weekly_metrics(built):
    scorecard_df = built(scorecard.operating_scorecard)
    weekly_rows = normalized_rows(
        scorecard_df,
        *scorecard_df.columns[:7],
        "sales_run_rate",
        "actual_vs_billed_pct",
    )
    assert len(weekly_rows) == 79
    assert weekly_rows >= {
        ("2025-04-19", 0, 0, 0, 0, 0, 0, None, None),
        ("2026-09-19", 1000, 0, 0, 0, 0, 0, 302.4211, None),
        ("2026-10-03", 0, 0, 0, 1.65, 500, 500, 0, None),
        ("2026-10-10", 0, 10000, 3, 0, 0, 0, 1268.2927, 80),
        ("2026-10-17", 0, 0, 0, 16.5, 5000, 5000, 1238.0952, None),
    }


def test_revenue_goal_is_met_at_target_and_reports_overdue_deals_separately(spark):
    won_by_month = {
        (2025, 9): 1,
        (2025, 10): 400_000,
        (2026, 9): 399_999,
        (2026, 10): 5,
        (2026, 12): 6,
    }
    rows = [
        (date(*month, 1), Decimal(amount), 1, Decimal(70))
        for month, amount in won_by_month.items()
    ]
    monthly_df = make_df(
        [*rows, (date(2027, 1, 1), Decimal(7), 1, Decimal(70))],
        "month date, won_amount decimal(18,2), deals_won long, open_expected_closing decimal(18,2)",
    )
    assert normalized_rows(goals.goal_won_revenue(monthly_df)) == {
        ("2025-10-01", "complete", 400_000, 1, 0, True, 0, 70),
        ("2026-09-01", "complete", 399_999, 1, -1, False, 0, 70),
        ("2026-10-01", "current", 5, 1, -399_995, None, 70, 0),
        ("2026-12-01", "future", 6, 1, None, None, 70, 0),
    }
