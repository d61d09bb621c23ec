import csv
import random

import pytest
from pyspark.sql import functions as F

from tests.support import parse_date, create_df, parse_timestamp, rows
from tillbook.functions import dates, money, text
from tillbook.operators.cleaning import whole_units


@pytest.fixture
def evaluate(spark):
    def apply_function(function, data_type, values):
        df = create_df(spark, [(value,) for value in values], f"value {data_type}")
        return dict(
            zip(values, (row[0] for row in rows(df.select(function(F.col("value"))))))
        )

    return apply_function


@pytest.mark.parametrize(
    ("function", "data_type", "expected"),
    [
        (
            money.to_cents,
            "double",
            {0.125: 12, 0.375: 38, 0.545: 55, 1.015: 101, None: None},
        ),
        (
            money.exact_label,
            "double",
            {1234450: "Rs 12,344.50", -5: "Rs -0.05", None: None},
        ),
        (
            money.whole_label,
            "double",
            {1234450: "Rs 12,344", 150: "Rs 2", -40: "Rs -0", 0: "Rs 0"},
        ),
        (
            money.thousands_label,
            "double",
            {
                260_450_000: "Rs 2604K",
                150_000: "Rs 2K",
                -1: "Rs -0K",
                1e16: "Rs 100000000000K",
            },
        ),
        (whole_units, "double", {2.75: 2, None: 0, 2.0**63: None, float("inf"): None}),
        (
            dates.parse_day,
            "string",
            {
                "2024-02-29": parse_date("2024-02-29"),
                **dict.fromkeys(
                    ["2025-02-29", "2026-1-05", "2026-01-05 ", "2026-01-05\n", "2026"]
                ),
            },
        ),
        (
            dates.utc_day,
            "timestamp",
            {
                parse_timestamp("2026-07-01 00:00:00"): parse_date("2026-07-01"),
                parse_timestamp("1969-12-31 23:59:59.5"): parse_date("1969-12-31"),
            },
        ),
        (
            dates.first_whole_day,
            "timestamp",
            {
                parse_timestamp("2026-07-01 00:00:00"): parse_date("2026-07-01"),
                parse_timestamp("2026-07-01 00:00:00.000001"): parse_date("2026-07-02"),
            },
        ),
        (
            dates.month_day_label,
            "date",
            {parse_date("0987-03-04"): "03-04", None: None},
        ),
        (
            text.first_word,
            "string",
            {" \tTea, loose": "Tea,", "a\u00a0b": "a", " \n": None},
        ),
        (text.comparable_name, "string", {" TEA\t\r\nÉ ": "tea É", "  ": None}),
    ],
)
def test_column_function_returns_expected_values(
    evaluate, function, data_type, expected
):
    assert evaluate(function, data_type, list(expected)) == expected


def test_line_revenue_normalizes_negative_zero(evaluate):
    revenue = evaluate(
        lambda price: money.line_revenue(F.lit(0), price), "double", [-50.0]
    )
    assert str(revenue[-50.0]) == "0.0"


def test_percent_rounds_half_to_even(evaluate):
    percentages = evaluate(
        lambda numerator: money.percent(numerator, F.lit(2000)), "bigint", [1, 3, 5, 7]
    )
    assert percentages == {1: 0.0, 3: 0.2, 5: 0.2, 7: 0.4}
