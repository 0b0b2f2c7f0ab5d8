"""Tests for date, number, phone and name column expressions. Malformed strings and phone numbers are synthetic."""

import math
from datetime import datetime

import numpy as np
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.sheets import make_dataframe
from vouchbook.functions.dates import is_malformed, parse_date_text
from vouchbook.functions.identifiers import number_as_text, extract_number, usable_phone
from vouchbook.functions.names import fold_name


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def malformed(text):
    return is_malformed(text, parse_date_text(text))


def test_parses_valid_dates(spark):
    cases = {
        "2023-01-05": datetime(2023, 1, 5),
        "  2023-1-5 ": datetime(2023, 1, 5),
        "2023-01-05T10:30": datetime(2023, 1, 5, 10, 30),
        "2024-02-29 23:59:59.9999999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    assert evaluate(spark, parse_date_text, cases) == list(cases.values())


def test_flags_malformed_dates(spark):
    date_strings = [
        "2023-02-30",
        "05/01/2023",
        "2023/01/05",
        "2023-01",
        "44931",
        "2023-01-05T10:30:00-05:00",
        "0000-01-01",
    ]
    date_strings += [
        "2023-01-05 10:30:00Z",
        "2023-01-05 24:00",
        "2023-01-05 10:30:60",
        "2023-01-05 9:30",
    ]
    date_strings += ["2023-01-05\n", "\t"]
    assert all(evaluate(spark, malformed, date_strings))


def test_blank_dates_are_not_malformed(spark):
    assert evaluate(spark, malformed, [None, "", "   "]) == [False, False, False]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@given(st.lists(st.floats(), min_size=100, max_size=200))
@example(
    [
        0.0,
        12.5,
        3001234567.0,
        999000000001.5,
        1e-7,
        1e22,
        1e23,
        2e23,
        2.0**63,
        -1.2345678901234568e18,
        math.nan,
    ]
)
@example(
    [2.0**exponent for exponent in range(-1074, 1024, 7)]
    + [2.0**89, 2.0**-44, 1.7976931348623157e308, 0.3, 2.5]
)
def test_formats_numbers_as_shortest_positional_decimal(spark, numbers):
    for number, text in zip(
        numbers, evaluate(spark, number_as_text, numbers, "double")
    ):
        assert text == (
            np.format_float_positional(number or 0.0, trim="-")
            if math.isfinite(number)
            else None
        )


def test_validates_numeric_phones(spark):
    invalid_phones = [
        None,
        math.nan,
        math.inf,
        0.0,
        -5550001.0,
        999999.0,
        5550001.5,
        999999999999.0,
        1e15,
        1e300,
    ]
    phones = evaluate(spark, usable_phone, [1e6, 1e15 - 1, *invalid_phones], "double")
    assert phones == [10**6, 10**15 - 1] + [None] * len(invalid_phones)


def test_extracts_valid_phones_from_strings(spark):
    cases = {
        "+555 000-1234": 5550001234,
        "(00) 555 0001": 5550001,
        "0555000": None,
        "999 999 999 999": None,
    }
    cases |= {"1" * 30: None, "no phone": None, "": None, None: None}
    assert evaluate(
        spark, lambda text: usable_phone(extract_number(text)), cases
    ) == list(cases.values())


def test_normalizes_names(spark):
    names = [
        "Íñigo Peña",
        " I\N{COMBINING ACUTE ACCENT}ÑIGO\N{NO-BREAK SPACE}\t pena\n",
        "\N{EM SPACE}",
        None,
    ]
    assert evaluate(spark, fold_name, names) == ["inigo pena", "inigo pena", "", None]
    assert evaluate(spark, fold_name, [None]) == [None]


def test_caseless_mode_applies_unicode_case_folding(spark):
    names = ["Strauß Οδός", "STRAUSS ΟΔΟΣ", "STRAUẞ οδοσ"]
    normalized = evaluate(
        spark, lambda name: fold_name(name, caseless=True), [*names, None]
    )
    assert normalized == ["strauss οδοσ"] * 3 + [None]
