"""Tests for the scalar column functions, checked against plain Python. All contact details are synthetic."""

import csv
import random
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct

from tests.builders import evaluate_rule
from tillroll.functions import dates
from tillroll.functions.contacts import normalize_email, normalize_phone
from tillroll.functions.numbers import (
    exact,
    excess,
    finite,
    parse_id,
    parse_number,
    percent,
    round_half_even,
)
from tillroll.functions.records import split_record
from tillroll.functions.text import WHITE_SPACE, lower_case, title_case, words

NO_BREAK_SPACE = chr(0xA0)


def assert_rule_outputs(spark, rule, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate_rule(spark, rule, cases, data_type))) == cases


def test_title_case_capitalizes_after_any_uncased_character(spark):
    cases = {
        "t-shirt": "T-Shirt",
        "MEN'S WEAR": "Men'S Wear",
        "4k tv": "4K Tv",
        "gift_card": "Gift_Card",
        f"{NO_BREAK_SPACE}CRÈME\t": "Crème",
        " two  spaces ": "Two  Spaces",
        "ज़ोरवेलपुर": "ज़ोरवेलपुर",
        "": None,
        "  ": None,
        WHITE_SPACE: None,
        None: None,
    }
    assert_rule_outputs(spark, title_case("value"), cases)


def test_text_cleaning_matches_python_and_is_idempotent(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(f"abCD  éÑжЖ19-'_.\t\n{NO_BREAK_SPACE}茶🍵", k=rng.randrange(9))
        )
        for _ in range(3000)
    ]
    title_cased = [text.strip().title() or None for text in texts]
    assert evaluate_rule(spark, title_case("value"), texts) == title_cased
    assert evaluate_rule(spark, title_case("value"), title_cased) == title_cased
    assert evaluate_rule(spark, lower_case("value"), texts) == [
        text.strip().lower() or None for text in texts
    ]


def test_words_returns_distinct_alphanumeric_tokens(spark):
    assert_rule_outputs(
        spark,
        words("value"),
        {
            "Non-Stick PAN, pan K12": ["non", "stick", "pan", "k12"],
            "--": [],
            None: None,
        },
    )


def test_parse_date_accepts_default_formats_and_prefers_day_first(large_scale):
    cases = {
        "03/02/2024": datetime(2024, 2, 3),
        "03/25/2024": datetime(2024, 3, 25),
        "5-3-2024": datetime(2024, 3, 5),
        f"{NO_BREAK_SPACE}2024-3-05\n": datetime(2024, 3, 5),
        "2024-03-05 4:07:9": datetime(2024, 3, 5, 4, 7, 9),
        "29 fEB 2024": datetime(2024, 2, 29),
        "01/01/1000": datetime(1000, 1, 1),
        "10/10/1582": datetime(1582, 10, 10),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        # This timestamp falls in a DST gap in the session time zone.
        "2024-09-08 00:30:00": datetime(2024, 9, 8, 0, 30),
    }
    assert_rule_outputs(large_scale, dates.parse_date("value"), cases)


def test_parse_date_returns_null_for_invalid_input(spark):
    invalid_dates = [
        "31/02/2024",
        "02/30/2024",
        "29/02/1500",
        "13/13/2024",
        "0/1/2024",
        "01/01/0999",
        "1/1/10000",
    ]
    invalid_times = [
        "2024-03-05 24:00:00",
        "2024-03-05 10:00:60",
        "2024-03-05T10:00:00",
        "2024-03-05 10:00",
    ]
    unsupported_formats = [
        "1/1/24",
        "03-25-2024",
        "5  Mar 2024",
        "5 March 2024",
        "2024",
        "2024/03/05",
        "٥/٣/٢٠٢٤",
        "",
        None,
    ]
    assert_rule_outputs(
        spark,
        dates.parse_date("value"),
        dict.fromkeys(invalid_dates + invalid_times + unsupported_formats),
    )


def test_parse_date_supports_custom_formats(spark):
    cases = {
        "03/02/2024": datetime(2024, 3, 2),
        "5.3.2024 9:30": datetime(2024, 3, 5, 9, 30),
        "Mar 5, '2024": datetime(2024, 3, 5),
        "5x3x2024 9:30": None,
        "2024-03-05": None,
    }
    assert_rule_outputs(
        spark,
        dates.parse_date("value", ["M/d/yyyy", "d.M.yyyy H:m", "MMM d, 'yyyy"]),
        cases,
    )


@pytest.mark.parametrize("date_format", ["yyyy-M", "dd/MM/yyyy", "d/M/yy"])
def test_parse_date_raises_on_unsupported_format_pattern(spark, date_format):
    with pytest.raises(ValueError, match="Date format"):
        dates.parse_date("value", [date_format])


def test_calendar_labels(spark):
    cases = {
        datetime(2024, 3, 31, 23, 59): ("2024-03", 2024, 3, "Mar", "Q1"),
        datetime(1000, 10, 1): ("1000-10", 1000, 10, "Oct", "Q4"),
        None: (None,) * 5,
    }
    assert_rule_outputs(
        spark, struct(*dates.calendar_columns("value").values()), cases, "timestamp_ntz"
    )


def test_month_numbers_are_consecutive_across_years(spark):
    december, january = evaluate_rule(
        spark, dates.month_number("value"), ["2023-12", "2024-01"]
    )
    assert january - december == 1
    assert evaluate_rule(
        spark, dates.month_label("value"), [december, january], "int"
    ) == ["2023-12", "2024-01"]


def test_rounding_matches_numpy(spark):
    numbers = [
        0.125,
        1.005,
        1.015,
        2.665,
        -5.125,
        *(thousandths / 1000 for thousandths in range(5, 20000, 10)),
    ]
    assert (
        evaluate_rule(spark, round_half_even("value"), numbers, "double")
        == np.round(numbers, 2).tolist()
    )


def test_amounts_are_cast_to_exact_decimal_or_kept_as_overflow(spark):
    amounts = ["0.07", "-0.29", "1.15", "9999999999999.99", "1e17", "-2.5e23"]
    assert_rule_outputs(
        spark,
        exact("value"),
        {float(amount): Decimal(amount) for amount in amounts} | {None: None},
        "double",
    )
    assert_rule_outputs(spark, exact("value"), {-2.5e30: None, 1e40: None}, "double")
    assert_rule_outputs(
        spark,
        excess("value"),
        {-2.5e30: -2.5e30, 1e40: 1e40, -2.5e23: None, None: None},
        "double",
    )


def test_percent_is_null_for_zero_or_null_denominator(spark):
    assert_rule_outputs(
        spark,
        percent(lit(1), "value", places=2),
        {3: 33.33, 0: None, None: None},
        "int",
    )


def test_non_finite_numbers_become_null(spark):
    numbers = [float("nan"), float("inf"), float("-inf"), None, -1e308]
    assert evaluate_rule(spark, finite("value"), numbers, "double") == [
        None,
        None,
        None,
        None,
        -1e308,
    ]


def test_parse_id_accepts_only_signed_64_bit_integers(spark):
    valid_cases = {
        "+12": 12,
        f"{NO_BREAK_SPACE}-007\t": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0" * 30: 0,
    }
    assert_rule_outputs(
        spark,
        parse_id("value"),
        valid_cases
        | dict.fromkeys([str(2**63), "1.0", "8.00E+09", "1 2", "+", "", "٣"]),
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {" 1.5 ": 1.5, ".5": 0.5, "5.": 5.0, "-8.00E+09": -8e9}
    invalid_inputs = [
        "10%",
        "2d",
        "2f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        ".",
        "1e",
    ]
    assert_rule_outputs(
        spark, parse_number("value"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_email_and_phone_normalization(spark):
    invalid_emails = dict.fromkeys(
        ["n/a", "@x", "x@", "a@b@c", f"a{NO_BREAK_SPACE}b@x", "", None]
    )
    assert_rule_outputs(
        spark,
        normalize_email("value"),
        {f"{NO_BREAK_SPACE}Ada@Mail.Example ": "ada@mail.example"} | invalid_emails,
    )
    invalid_phones = dict.fromkeys(
        ["(000) 000-0000", "11111111111", "123456789", "", None]
    )
    valid_phones = {"(001) 234-5678": "0012345678", "00000000001": "00000000001"}
    assert_rule_outputs(spark, normalize_phone("value"), valid_phones | invalid_phones)


def test_split_record_matches_csv_module_but_rejects_malformed_quotes(spark):
    valid_lines = [
        "a,b",
        ",",
        '"a,b",c',
        'a,"say ""hi""",',
        '"",""',
        '""""',
        '"x' + '""' * 20000 + '",' + "y," * 20000,
    ]
    assert evaluate_rule(spark, split_record("value"), valid_lines) == list(
        csv.reader(valid_lines)
    )
    assert_rule_outputs(
        spark,
        split_record("value"),
        dict.fromkeys(['a,"b', 'a"b', '"a"b', ' "a"', '"a" ,b', '"""']),
    )
