from datetime import date

import pytest
from pyspark.sql import functions as F

from quotemill.functions import feed_text, numbers
from quotemill.functions.dates import shift_date
from tests.support import INF, NAN


def evaluate(spark, column_func, data_type: str, values) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_func(F.col("value"))).collect()]


def test_parse_price_accepts_only_plain_decimals(spark):
    valid = {"100,5": 100.5, "7.25": 7.25, "-3": -3.0, " \n\t12,0\n": 12.0, "007": 7.0}
    valid |= {"12,": 12.0, ",5": 0.5, "-.5": -0.5}
    # Synthetic malformed prices.
    invalid = [
        None,
        "",
        "n/a",
        "1 000,5",
        "1.000,5",
        "1e3",
        "+1",
        "NaN",
        "1d",
        "٣",
        "--1",
        ",",
    ]
    parsed = evaluate(spark, feed_text.parse_price, "string", [*valid, *invalid])
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_parse_date_accepts_only_valid_dates(spark):
    valid = {"09.01.2024": date(2024, 1, 9), "29.2.2024": date(2024, 2, 29)}
    # Synthetic malformed dates.
    invalid = [
        None,
        "",
        "29.02.2023",
        "1.13.2024",
        "1.1.24",
        "2024-1-9",
        "1.1.0000",
        "1.1.2024\n",
    ]
    parsed = evaluate(spark, feed_text.parse_date, "string", [*valid, *invalid])
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_is_finite_is_never_null(spark):
    actual = evaluate(
        spark, numbers.is_finite, "double", [0.0, -1e308, None, NAN, INF, -INF]
    )
    assert actual == [True, True, False, False, False, False]


def test_rounding_modes_differ_only_on_ties(spark):
    values = [0.125, -0.125, 0.375, 0.126, 1e20, None]
    half_away = evaluate(
        spark, lambda value: numbers.round_half_away(value, 2), "double", values
    )
    half_even = evaluate(
        spark, lambda value: numbers.round_half_even(value, 2), "double", values
    )
    assert half_away == [0.13, -0.13, 0.38, 0.13, 1e20, None]
    assert half_even == [0.12, -0.12, 0.38, 0.13, 1e20, None]


def test_trend_direction_ignores_floating_point_noise(spark):
    prices = [100 + 1e-11, 100 + 1e-9, 99.0, None]
    actual = evaluate(
        spark,
        lambda value: numbers.trend_direction(value, F.lit(100.0)),
        "double",
        prices,
    )
    assert actual == ["flat", "up", "down", "flat"]


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (date(2024, 8, 31), date(2024, 2, 29)),
        (date(2023, 8, 31), date(2023, 2, 28)),
        (None, None),
    ],
)
def test_shift_date_clamps_to_month_end(start, expected):
    assert shift_date(start, months=-6) == expected
