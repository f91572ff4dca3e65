"""Project and labor model tests covering each deal link status, with orders, visits and payroll."""

from tallyhouse.marts import labor, projects
from tests.helpers import normalized_rows, make_landing_rows


def make_proposal(quote_number, price=None, cost=None, **summary):
    proposal = {"summary": {"price": price, "cost": cost, **summary}}
    return {
        "proposal": proposal,
        "proposal_info": {"dataTags": {"quoteNumber": quote_number}},
    }


def make_product(project_id, quantity, unit_cost):
    return {"projectId": project_id, "quantity": quantity, "unitCost": unit_cost}


def make_visit(event_type, status, hours, start_date="2026-09-20", module="Deals"):
    return {
        "$se_module": module,
        "What_Id": {"id": "worked"},
        "Event_Type": event_type,
        "Event_Status": status,
        "Duration_Man_Hrs": hours,
        "Start_DateTime": f"{start_date}T00:00:00Z",
    }


def make_timecard(work_date, last_name, **hours):
    pay_items = [
        {"payItemName": pay_type.replace("_", " "), "payItemHours": hours[pay_type]}
        for pay_type in hours
    ]
    record = {"employeeLastName": last_name, "timecardData": [{"payItems": pay_items}]}
    return {"work_date": work_date, "record": record}


RAW = {
    "raw_projects": make_landing_rows(
        v2_projects=dict.fromkeys(
            ("done", "idle", "unsold", "blank", "stray", "twice"), {}
        ),
        v2_project_proposals={
            "done": make_proposal(" 41 ", 300, 200, productCost=1.5),
            "idle": make_proposal("42", 100, 100.01),
            "blank": make_proposal(" ", 100),
            "stray": make_proposal("43"),
            "twice": make_proposal("44"),
        },
        v2_purchase_orders={
            "1": {
                "products": [
                    make_product("done", 3, 0.335),
                    make_product("done", 1, 0.005),
                ]
            },
            "2": {"products": [make_product("done", 1, 1), make_product("", 9, 9)]},
        },
        projects={
            "1": {"clientName": " ada VANE", "price": 10},
            "2": {"client": {"name": "Ada Vane"}, "price": 20},
            "3": {"clientName": "Bo"},
            "4": {"clientName": " "},
        },
    ),
    "raw_crm": make_landing_rows(
        deals={
            "worked": {"QB_Estimate_Num": "41 ", "FO_Hours_Sold": 5},
            "waiting": {"QB_Estimate_Num": "42"},
            "test": {"QB_Estimate_Num": "43", "Test_Record": True},
            "one": {"QB_Estimate_Num": "44"},
            "other": {"QB_Estimate_Num": "44"},
        },
        meetings={
            "1": make_visit("Install - Warranty / Punchout", "Complete", 1),
            "2": make_visit(" Finish Out", "Ready to Bill ", 2, "2026-09-19"),
            "3": make_visit("Finish-Out ($$$)", "Complete", 4, "2026-10-04"),
            "4": make_visit("Finish Out", "Scheduled", 100),
            "5": make_visit("Consultation", "Complete", 100),
            "6": make_visit(
                "Finish Out", "Complete", 16, "2026-09-13", module="Accounts"
            ),
        },
    ),
    "raw_ledger": make_landing_rows(
        customer={
            "10": {"DisplayName": "Ada Vane"},
            "9": {"DisplayName": "ADA VANE"},
            "11": {"DisplayName": "Bo"},
            "12": {"DisplayName": ""},
        },
        invoice={
            "1": {"CustomerRef": {"value": "9"}, "TotalAmt": 100, "Balance": 30},
            "2": {"CustomerRef": {"value": "9"}, "TotalAmt": 5},
            "3": {"CustomerRef": {"value": "10"}, "TotalAmt": 999},
        },
    ),
    "raw_timecards": make_landing_rows(
        timecards={
            "1": make_timecard("2026-09-13", "Vane", Hourly_Regular=8, Overtime=2),
            "2": make_timecard("2026-09-19", None, Hourly_Regular=5),
            "3": make_timecard("2026-09-19", "Vane", Hourly_Regular=1),
            "4": make_timecard("2026-09-19", "Away", PTO=8),
            "5": make_timecard("2026-10-03", "Away", Holiday=4),
        },
        timecard_days=dict.fromkeys(("2026-09-13", "2026-09-19", "2026-10-03"), {}),
    ),
}


def test_job_costing_compares_sold_and_actual_cost(built):
    costing_df = built(projects.kpi_project_job_costing)
    assert normalized_rows(
        costing_df.dropna(subset="sold_price"), *costing_df.columns[:9]
    ) == {
        ("done", "41", 300, 200, 33.3, False, 2.02, 2, 0.52),
        ("idle", "42", 100, 100.01, 0, True, None, None, None),
        ("blank", None, 100, None, None, None, None, None, None),
    }


def test_hours_are_null_unless_quote_matches_exactly_one_non_test_deal(built):
    costing_df = built(projects.kpi_project_job_costing)
    assert normalized_rows(costing_df, "project_id", *costing_df.columns[9:14]) == {
        ("done", "linked", "worked", 3, 7, 2),
        ("idle", "linked", "waiting", 0, 0, None),
        ("unsold", "no proposal", None, None, None, None),
        ("blank", "no quote number", None, None, None, None),
        ("stray", "no deal with this estimate number", None, None, None, None),
        ("twice", "several deals", None, None, None, None),
    }


def test_duplicate_customer_names_resolve_to_lowest_numeric_id(built):
    margins_df = built(projects.kpi_project_margin)
    assert normalized_rows(margins_df, "project_id", *margins_df.columns[3:10]) == {
        ("1", 10, None, "9", 2, 105, 75, 30),
        ("2", 20, None, "9", 2, 105, 75, 30),
        ("3", None, None, "11", 1, None, None, None),
        ("4", None, None, None, None, None, None, None),
    }


def test_utilization_covers_exactly_the_weeks_in_payroll_date_range(built):
    assert normalized_rows(built(labor.labor_utilization)) == {
        ("2026-09-19", 2, 16, 2, 8, 2, 18, 112.5),
        ("2026-09-26", 0, 0, 0, 0, 1, 1, None),
        ("2026-10-03", 0, 0, 0, 4, 0, 0, None),
    }
