"""Edge-case tests for column functions."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import struct

from clinicmart.functions import coding, dates, text
from clinicmart.functions.dates import Period
from tests.helpers import at, day, create_df


@pytest.fixture
def check(strained_spark):
    """Return a helper that checks an expression, or a tuple of expressions, against {input: expected} cases."""

    def check_cases(schema, expression, cases):
        input_df = create_df(
            strained_spark,
            schema,
            [key if isinstance(key, tuple) else (key,) for key in cases],
        )
        result_col = (
            struct(*expression) if isinstance(expression, tuple) else expression
        )
        assert (
            dict(
                zip(
                    cases, (value for (value,) in input_df.select(result_col).collect())
                )
            )
            == cases
        )

    return check_cases


def test_text_in_ignores_only_case_and_trailing_spaces(check):
    cases = {"ÓLM  ": True, " ólm": False, "ólm\t": False, "olm": False, None: None}
    check("x string", text.text_in("x", "Ólm "), cases)


def test_contains_any_matches_substrings_literally(check):
    check(
        "x string",
        text.contains_any("x", "50%", "a.c"),
        {"x\n50% OFF": True, "A.C": True, "500 abc": False, None: None},
    )
    check("x string", text.contains_any("x"), {"anything": False})


def test_replacements_are_literal_ordered_and_case_insensitive(check):
    replacements = [("v1", "$2\\"), ("2\\", "É"), ("é.", "!")]
    check(
        "x string",
        text.replace_many("x", replacements),
        {"V1v10": "$É$É0", "V1.": "$!", "éx": "éx", None: None},
    )
    check(
        "x string",
        text.replace_text("x", " Colleague"),
        {"HQ COLLEAGUE": "HQ", "Colleague": "Colleague"},
    )


def test_replace_many_applies_all_replacements_in_long_list(check):
    replacements = [(f"<{number}>", f"<{number + 1}>") for number in range(600)]
    check("x string", text.replace_many("x", replacements), {"<0>": "<600>"})


def test_split_outcome(check):
    cases = {
        "Held - Unwell - Cold": ("Held", "Unwell - Cold"),
        "ab-cd": ("a", "d"),
        "Held": ("Held", None),
        "-x": ("", ""),
        None: (None, None),
    }
    check("x string", text.split_outcome("x"), cases)


def test_split_location_team(check):
    cases = {
        "North  - Desk - Late ": ("North", "Desk Late"),
        "Finance -Billing": ("Finance", "-Billing"),
        "Out-of-hours ": ("Out-of-hours ", "Out-of-hours "),
        None: (None, None),
    }
    check("x string", text.split_location_team("x"), cases)


def test_text_cleaning(check):
    check("x string", text.normalise_key("x"), {" qa1  0aa": "QA10AA"})
    check(
        "x string",
        text.default_blank("x", "?"),
        {"": "?", "  ": "?", None: "?", " a ": " a "},
    )
    check("x string", text.flatten_lines("x"), {"a\r\nb\n": "a\r|b|"})
    check("x string", text.normalize_name("x"), {"O'Müran-Yáñez 2": "omuranyanez"})
    check(
        "a string, b string",
        text.concat_ws_strict(" ", "a", "b"),
        {("Ana", "Vale"): "Ana Vale", ("Ana", None): None},
    )


def test_parse_timestamp_accepts_only_strict_iso_format(check):
    valid_cases = {
        "2024-02-29": at("2024-02-29"),
        "2025-09-07 00:30:00": at("2025-09-07 00:30"),
        "2025-01-01T23:59:59.9999999": at("2025-01-01 23:59:59.999999"),
    }
    invalid_inputs = [
        *(
            "",
            "2025",
            "2025-1-1",
            "2025-02-29",
            "0000-01-01",
            "31/07/2025",
            " 2025-01-01",
            "2025-01-01\n",
        ),
        *(
            "2025-01-01 24:00:00",
            "2025-01-01 10:00",
            "2025-01-01T10:00:00Z",
            "2025-01-01 10:00:00.12345678",
        ),
    ]
    check(
        "x string",
        dates.parse_timestamp("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_combine_date_time(check):
    cases = {
        "09:30": at("2025-10-01 09:30"),
        "23:59:59": at("2025-10-01 23:59:59"),
        "9:30": None,
        "25:00": None,
    }
    check(
        "x string",
        dates.combine_date_time(
            dates.timestamp_ntz_literal(at("2025-10-01 14:00")), "x"
        ),
        cases,
    )


def test_period_upper_bound_is_start_of_last_day(check):
    cases = {
        at("2025-07-01"): True,
        at("2025-09-30"): True,
        at("2025-09-30 00:00:01"): False,
        None: None,
    }
    check("x timestamp_ntz", Period.parse("2025-07-01..2025-09-30").holds("x"), cases)


def test_previous_quarter():
    assert str(Period.previous_quarter(day("2025-03-31"))) == "2024-10-01..2024-12-31"
    assert str(Period.previous_quarter(day("2025-10-01"))) == "2025-07-01..2025-09-30"


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period.parse("2025-02-01..2025-01-01")


def test_day_arithmetic_ignores_daylight_saving(check):
    check(
        "x timestamp_ntz",
        dates.shift_days("x", -1),
        {at("2025-09-08"): at("2025-09-07")},
    )
    cases = {
        at("2025-09-07"): day("2025-09-07"),
        at("2025-09-07 00:00:01"): day("2025-09-08"),
    }
    check("x timestamp_ntz", dates.ceil_to_date("x"), cases)


def test_format_weeks_days(check):
    check(
        "x int", dates.format_weeks_days("x"), {62: "8w 6d", 63: "9w 0d", None: "w d"}
    )


def test_impute_age_fills_null_with_calendar_year_difference(check):
    age_col = dates.impute_age(
        "x",
        dates.date_literal(day("2000-12-31")),
        dates.date_literal(day("2020-01-01")),
    )
    check("x int", age_col, {None: 20, 19: 19})


def test_length_of_service(check):
    cases = {
        (day("2024-02-29"), day("2025-02-28")): (Decimal("1.00"), 1, 0, 0),
        (day("2025-01-31"), day("2025-03-30")): (Decimal("0.16"), 0, 1, 30),
        (day("2025-10-01"), day("2025-10-01")): (Decimal("0.00"), 0, 0, 0),
        (day("2025-11-01"), day("2025-10-01")): (Decimal("-0.08"), None, None, None),
        (None, day("2025-10-01")): (None, None, None, None),
    }
    check(
        "a date, b date",
        (dates.service_years("a", "b"), *dates.service_ymd("a", "b")),
        cases,
    )


def test_coding(check):
    check(
        "x string",
        coding.recode("x", {"Male": "1"}, "X"),
        {"MALE ": "1", "other": "X", None: "X"},
    )
    transitions = {("a", "a"): "3", ("a", "b"): "2", (None, "b"): "1", ("a", None): "1"}
    check(
        "a string, b string",
        coding.classify_transition("a", "b", coding.NEW),
        transitions,
    )
    label_col = coding.label_presence(
        ["a", "b"], {(True, False): "first", (True, True): "both"}
    )
    check(
        "a int, b int", label_col, {(1, None): "first", (1, 2): "both", (None, 2): None}
    )
