"""Staging models for the CRM: accounts, contacts, leads, deals and their site visits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.fields import (
    DerivedField,
    amount,
    boolean,
    day,
    flag,
    integer,
    number,
    text,
    time,
)
from tallyhouse.functions.keys import address_key
from tallyhouse.functions.text import is_true, non_blank, strip
from tallyhouse.staging.records import record_id, record_model

# Deal stages that count as won or lost. Any other stage is treated as open.
WON_STAGES = (
    "Closed Won",
    "Closed Won - Service",
    "Closed Won - Design Retainer",
    "Closed Won - Not Ready",
    "Closed Won - Cash and Carry",
    "Change Order",
    "Tentatively Scheduled",
    "Tentatively_Scheduled",
    "Rough-In",
    "Rough-In Scheduled",
    "Rough-In Complete",
    "Trim-Out",
    "Trim Out Scheduled",
    "Trim-Out Complete",
    "Finish-Out",
    "Finish Out Scheduled",
    "Finish-Out Complete",
    "Finish Out Complete",
    "Punch Out",
    "Punch Out Scheduled",
    "Service Call Scheduled",
    "Service Call Complete",
    "Installation Complete",
)
LOST_STAGES = (
    "Closed Lost",
    "Closed Lost to Competition",
    "Closed Lost - Unable to Contact",
    "Client decided not to do work",
    "Client in holding pattern",
)
# Meeting types and statuses that indicate completed installation work.
JOB_VISIT_TYPES = ("Install - Warranty / Punchout", "Finish Out", "Finish-Out ($$$)")
JOB_VISIT_STATUSES = ("Ready to Bill", "Complete")


def _is_yes(answer: Column) -> Column:
    return answer.eqNullSafe("Yes")


def _is_one(count: Column) -> Column:
    return count.eqNullSafe(1)


def _deal_outcome() -> Column:
    stage = F.col("stage")
    won_or_lost = F.when(stage.isin(*WON_STAGES), "won").when(
        stage.isin(*LOST_STAGES), "lost"
    )
    return won_or_lost.otherwise("open")


def _is_job_visit() -> Column:
    is_installation = F.col("event_type").isin(*JOB_VISIT_TYPES)
    return is_true(is_installation & F.col("event_status").isin(*JOB_VISIT_STATUSES))


_OWNER_FIELD = text("owner_name", "Owner.name", "The employee who owns the record.")
_MODIFIED_AT_FIELD = time(
    "modified_at", "Modified_Time", "When the record last changed in the CRM."
)
_OWNED_RECORD_FIELDS = (
    _OWNER_FIELD,
    text("owner_email", "Owner.email", "The owner's email."),
    time("created_at", "Created_Time", "When the record was created in the CRM."),
    DerivedField(
        "created_date", lambda: utc_date("created_at"), "The day it was created."
    ),
    _MODIFIED_AT_FIELD,
)
_PERSON_FIELDS = (
    text("first_name", "First_Name", "Given name."),
    text("last_name", "Last_Name", "Family name."),
    text("full_name", "Full_Name", "Name as the CRM displays it."),
    text("email", "Email", "Email, lower-cased.", F.lower),
    text("phone", "Phone", "Main phone, as typed."),
)
_ACCOUNT_REF_FIELDS = (
    text("account_id", "Account_Name.id", "The account it belongs to."),
    text("account_name", "Account_Name.name", "That account's name."),
)

accounts = record_model(
    "crm",
    "accounts",
    "One row per CRM account: a household, builder or company.",
    (
        record_id("account_id", "The account's id in the CRM."),
        text("account_name", "Account_Name", "Name of the household or company."),
        text("industry", "Industry", "Line of business."),
        text("phone", "Phone", "Main phone, as typed."),
        text("website", "Website", "Web address."),
        text("street", "Billing_Street", "Street line of the billing address."),
        text("city", "Billing_City", "City of the billing address."),
        text("state", "Billing_State", "State of the billing address."),
        text("zip", "Billing_Code", "ZIP of the billing address, as typed."),
        DerivedField(
            "address_key",
            lambda: address_key("street", "zip"),
            "house|street|zip match key.",
        ),
        *_OWNED_RECORD_FIELDS,
    ),
)

contacts = record_model(
    "crm",
    "contacts",
    "One row per CRM contact: a person, usually attached to an account.",
    (
        record_id("contact_id", "The contact's id in the CRM."),
        *_PERSON_FIELDS,
        text("mobile", "Mobile", "Mobile phone, as typed."),
        *_ACCOUNT_REF_FIELDS,
        *_OWNED_RECORD_FIELDS,
    ),
)

leads = record_model(
    "crm",
    "leads",
    "One row per CRM lead: an enquiry, before it is qualified as a deal.",
    (
        record_id("lead_id", "The lead's id in the CRM."),
        *_PERSON_FIELDS,
        text("company", "Company", "The company that enquired, if any."),
        text("lead_source", "Lead_Source", "How the lead reached us."),
        text("lead_status", "Lead_Status", "How far the lead has been followed up."),
        text("industry", "Industry", "Line of business."),
        text("city", "City", "City."),
        text("state", "State", "State."),
        *_OWNED_RECORD_FIELDS,
    ),
)

deals = record_model(
    "crm",
    "deals",
    "One row per CRM deal, classified as won, lost or open. Test records are flagged, not dropped.",
    (
        record_id("deal_id", "The deal's id in the CRM."),
        text("deal_name", "Deal_Name", "Title of the deal."),
        text("description", "Description", "The salesperson's notes."),
        text("stage", "Stage", "Sales or delivery stage."),
        DerivedField(
            "outcome",
            _deal_outcome,
            "won, lost or open, by stage. An unknown stage is open.",
        ),
        text(
            "sales_process",
            "Pipeline",
            "The set of stages that the deal moves through.",
        ),
        amount("amount", "Amount", "Value of the deal."),
        integer(
            "probability", "Probability", "Hand-typed chance of winning, in percent."
        ),
        amount(
            "expected_revenue", "Expected_Revenue", "Amount weighted by probability."
        ),
        day("closing_date", "Closing_Date", "When the deal closed or is expected to."),
        text("lead_source", "Lead_Source", "How the customer first reached us."),
        text(
            "marketing_channel",
            "Marketing_Channel",
            "The channel credited on review, trimmed and upper-cased; null if blank.",
            lambda channel: F.upper(non_blank(channel)),
        ),
        text(
            "lead_id",
            "Converted_From_Lead",
            "The lead that this deal was converted from.",
        ),
        boolean("test_record", "Test_Record", "The test box as stored; null if unset."),
        DerivedField(
            "is_test", lambda: is_true("test_record"), "Whether this is a test record."
        ),
        DerivedField(
            "is_service_call",
            lambda: F.concat_ws(" ", "deal_name", "stage").rlike("(?i)service call"),
            "Whether the name or stage says 'service call'.",
        ),
        text(
            "is_commercial",
            "Commercial",
            "Whether the customer is a business.",
            _is_yes,
        ),
        text(
            "alarm_monitoring_plan",
            "Alarm_Monitoring_Plan",
            "Monitoring plan sold with it.",
        ),
        text("service_plan", "Pick_Service_Plan", "Service plan sold with it."),
        text(
            "estimate_number",
            "QB_Estimate_Num",
            "Hand-typed quote number, trimmed.",
            non_blank,
        ),
        number("finish_hours_sold", "FO_Hours_Sold", "Finish-out labor hours sold."),
        number("total_hours_sold", "Total_Hours_Sold", "All labor hours sold."),
        text("labor_needed", "Labor_Needed", "The crew planned, such as '2 Man Crew'."),
        flag(
            "is_packaged",
            "Built_Using_Packages",
            "Whether it was quoted from set packages.",
        ),
        text(
            "uses_design",
            "DE_Used",
            "Whether design and engineering worked on it.",
            _is_yes,
        ),
        day("_design_completed", "DE_Completed"),
        day("_design_complete_date", "DE_Complete_Date"),
        DerivedField(
            "design_completed_on",
            lambda: F.coalesce("_design_completed", "_design_complete_date"),
            "When design and engineering finished.",
        ),
        number(
            "has_tasks", "Tasks_Involved", "Whether tasks were logged on it.", _is_one
        ),
        number(
            "has_events",
            "Events_Involved",
            "Whether meetings were logged on it.",
            _is_one,
        ),
        number(
            "has_calls", "Calls_Involved", "Whether calls were logged on it.", _is_one
        ),
        *_ACCOUNT_REF_FIELDS,
        text("contact_id", "Contact_Name.id", "The contact it is with."),
        text("contact_name", "Contact_Name.name", "That contact's name."),
        *_OWNED_RECORD_FIELDS,
        DerivedField(
            "closed_date",
            lambda: F.coalesce("closing_date", utc_date("modified_at")),
            "The day a won or lost deal counts on: its closing date, else its last change.",
        ),
    ),
)

meetings = record_model(
    "crm",
    "meetings",
    "One row per CRM meeting. Technicians book their site visits as meetings on a deal.",
    (
        record_id("meeting_id", "The meeting's id in the CRM."),
        text("attached_to", "$se_module", "The kind of record it is attached to."),
        text(
            "deal_id",
            "What_Id.id",
            "The deal it is attached to; null if it is attached to anything else.",
            lambda related_id: F.when(F.col("attached_to") == "Deals", related_id),
        ),
        text("event_type", "Event_Type", "Kind of visit, trimmed.", strip),
        text("event_status", "Event_Status", "Progress of the visit, trimmed.", strip),
        DerivedField(
            "is_job_visit", _is_job_visit, "Whether it is finished installation work."
        ),
        time("start_at", "Start_DateTime", "Start of the visit."),
        time("end_at", "End_DateTime", "End of the visit."),
        number(
            "man_hours", "Duration_Man_Hrs", "Duration times the number of technicians."
        ),
        integer("technicians", "Num_Resources", "Technicians on the visit."),
        _OWNER_FIELD,
        _MODIFIED_AT_FIELD,
    ),
)

stage_history = record_model(
    "crm",
    "stage_history",
    "One row per change of a deal's stage, probability or amount.",
    (
        record_id("history_id", "The change's id in the CRM."),
        text("deal_id", "Deal_Id", "The deal that changed."),
        text("stage", "Stage", "Stage from this change on."),
        integer("probability", "Probability", "Chance of winning from this change on."),
        amount("amount", "Amount", "Value of the deal from this change on."),
        amount(
            "expected_revenue", "Expected_Revenue", "Amount weighted by probability."
        ),
        time("changed_at", "Modified_Time", "When the change was made."),
    ),
)

sales_trackers = record_model(
    "crm",
    "sales_trackers",
    "One row per hand-kept report of a salesperson's activity.",
    (
        record_id("tracker_id", "The report's id in the CRM."),
        day("tracker_date", "Tracker_Date", "The day reported on."),
        integer("consults", "Consults_Actual", "Consultations held."),
        _OWNER_FIELD,
    ),
)
