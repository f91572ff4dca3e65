"""Unit tests for column expressions. Names, addresses and phone numbers are synthetic."""

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import cells, dates, keys, numbers
from tests.helpers import october_time, evaluate

pytestmark = pytest.mark.usefixtures("spark")


def assert_evaluates_to(expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(expression, cases, data_type))) == cases


def test_address_key_normalizes_spelling_and_keeps_unit_numbers():
    cases = {
        " 12 Northwest Elm Street": "12|nwelm|23000",
        "12 N.W. ELM ST.": "12|nwelm|23000",
        "12 Elm St Apt 4": "12|elm4|23000",
        "12 Eastway Stone Way": "12|eastwaystone|23000",
        "12B Elm St": "12||23000",
        "Elm St": "||23000",
        None: "||23000",
    }
    assert_evaluates_to(keys.address_key("value", F.lit("VA 23000-1234")), cases)


def test_complete_address_requires_house_number_street_and_zip():
    cases = {
        "1|elm|23000": True,
        "|elm|23000": False,
        "1||23000": False,
        "1|elm|": False,
    }
    assert_evaluates_to(keys.is_complete_address("value"), cases)


def test_name_normalization_and_tokenization():
    assert_evaluates_to(
        keys.name_key("value"),
        {"Vane (Cabin), Ada-Mé": "vane ada m", " (x) ": None, None: None},
    )
    assert_evaluates_to(
        keys.inverted_name_key("value"),
        {"Vane (a, b), Ada, Jr": "ada jr vane", "Ada Vane": "ada vane"},
    )
    assert_evaluates_to(
        keys.tokenize_name("value"),
        {"Al O'Neil & Mary-Jo 42": ["oneil", "maryjo"], None: []},
    )


def test_names_overlap_ignores_short_tokens_and_propagates_null():
    assert_evaluates_to(
        keys.names_overlap(F.lit("Bo Vane"), "value"),
        {"VANES LLC": True, "Bo Quill": False, None: None},
    )


def test_phone_key_uses_last_ten_digits():
    assert_evaluates_to(
        keys.phone_key("value"),
        {"+1 804-555-0142": "8045550142", "804-555-0142 x9": "0455501429", "555": None},
    )


def test_hash_phone_normalizes_formats_and_returns_null_for_invalid_numbers():
    equivalent_numbers = (
        "(804) 555-0142",
        "+1 804-555-0142",
        "804.555.0142 Ext. 204",
        "18045550142 #7",
    )
    invalid_numbers = (
        "",
        None,
        "555-0142",
        "+44 20 7946 0958",
        "0045550142",
        "8041550142",
    )
    cases = dict.fromkeys(
        equivalent_numbers, sha256(b"pepper:8045550142").hexdigest()
    ) | dict.fromkeys(invalid_numbers)
    assert_evaluates_to(keys.hash_phone("value", "pepper"), cases)


def test_repair_street_puts_house_number_first():
    cases = {
        "7 Route 9 South": "7 Route 9 South",
        "and 35 40 Demo Pl": "40 Demo Pl",
        "Sample Road, 12": "12 Sample Road",
        "Maple Ave": "Maple Ave",
    }
    assert_evaluates_to(keys.repair_street("value"), cases)


def test_account_key_skips_empty_components():
    blank = F.lit("")
    cases = {
        "Northcott-Marlow, Eve 23000": "northcottmarlowe-23000-northcot",
        "**": "unkeyed",
    }
    assert_evaluates_to(keys.account_key("value", blank, "value", "value"), cases)


def test_parse_cell_number_handles_formatted_and_invalid_values():
    valid_cases = {
        "$ 1,822.35 ": "1822.35",
        "(12.00)": "-12",
        "37%": "0.37",
        "(5%)": "-0.05",
        "(-5)": "5",
        "1.5E-2": "0.015",
    }
    cases = {
        cell_text: Decimal(expected) for cell_text, expected in valid_cases.items()
    }
    assert_evaluates_to(
        cells.parse_cell_number("value"),
        cases | dict.fromkeys(("#REF!", "(12", "NaN", "1.2.3", "$", None)),
    )


def test_parse_cell_month_infers_missing_year_from_tab_month():
    cases = {
        "46098.0": date(2026, 3, 1),
        "December": date(2017, 12, 1),
        "due in JAN": date(2018, 1, 1),
        "Sept. 2016": date(2016, 9, 1),
        "Omar": None,
        "Marée": None,
        "20000": None,
    }
    assert_evaluates_to(
        cells.parse_cell_month("value", not_after=F.lit(date(2018, 1, 1))), cases
    )


def test_parses_month_and_revision_flag_from_tab_name():
    month_cases = {
        "Revised April 2024": date(2024, 4, 1),
        "Dec31 2017": date(2017, 12, 1),
        "April": None,
    }
    assert_evaluates_to(cells.parse_tab_month("value"), month_cases)
    assert_evaluates_to(
        cells.is_revised_tab("value"),
        {"April 2024 REVISED": True, "April 2024": False, "Revised": False},
    )


def test_duplicate_column_names_get_numeric_suffix():
    assert_evaluates_to(
        cells.deduplicate_column_names(F.split("value", ",")),
        {"a,b,a,a": ["a", "b", "a (2)", "a (3)"]},
    )


def test_weeks_end_on_saturday_and_week_one_contains_january_first():
    saturday = date(2026, 1, 3)
    sunday = date(2026, 1, 4)
    assert_evaluates_to(
        dates.week_ending("value"),
        {saturday: saturday, sunday: date(2026, 1, 10)},
        "date",
    )
    assert_evaluates_to(
        dates.last_saturday("value"), {saturday: saturday, sunday: saturday}, "date"
    )
    assert_evaluates_to(
        dates.week_number("value"),
        {saturday: 1, sunday: 2, date(2025, 12, 31): 53},
        "date",
    )


def test_utc_date_truncates_timestamp_in_utc():
    assert_evaluates_to(
        dates.utc_date("value"),
        {october_time(1, 23): date(2026, 10, 1), october_time(2, 0): date(2026, 10, 2)},
        "timestamp",
    )


def test_short_date_resolves_two_digit_years_using_pivot():
    cases = {
        "01/02/68": date(2068, 1, 2),
        "01/02/69": date(1969, 1, 2),
        "02/30/20": None,
        "n/a/xx": None,
    }
    assert_evaluates_to(dates.short_date("value", last_century_from=69), cases)


def test_shift_months_clamps_to_month_end():
    assert dates.shift_months(date(2026, 8, 31), -18) == date(2025, 2, 28)


def test_percent_rounds_half_away_from_zero():
    cases = {
        Decimal("400.00"): 7.3,
        Decimal("-400.00"): -7.3,
        Decimal("0.00"): None,
        None: None,
    }
    assert_evaluates_to(numbers.percent(F.lit(29), "value"), cases, "decimal(18,2)")


def test_tier_upper_bounds_are_inclusive():
    assert_evaluates_to(
        numbers.assign_tier("value", [20, 60]),
        {0: 1, 20: 1, 21: 2, 61: 3, -1: 4, None: 4},
        "int",
    )
