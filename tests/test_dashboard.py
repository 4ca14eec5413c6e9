"""Tests for the dashboard tabs served from stored tables."""

from datetime import date

import pytest

from quotemill.operators.dashboard import build_tabs
from quotemill.plans.dashboards import dashboard_forecast_summary, serve_dashboard
from tests.support import assert_same_rows

JAN_1 = date(2024, 1, 1)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)


def test_price_forecast_join_handles_duplicate_and_null_keys(spark):
    # Synthetic data with duplicate keys, null keys, a null price and a null forecast.
    quote_rows = [(1, JAN_1, 1.0), (1, JAN_31, 2.0), (1, JAN_31, 3.0), (1, None, 4.0)]
    quote_rows += [
        (2, JAN_1, 5.0),
        (None, JAN_1, 6.0),
        (None, FEB_1, 7.0),
        (3, JAN_1, None),
    ]
    forecast_rows = [
        (1, JAN_31, 10.0),
        (1, JAN_31, None),
        (1, FEB_1, 20.0),
        (1, None, 30.0),
    ]
    forecast_rows += [(None, JAN_1, 40.0), (3, JAN_1, 50.0), (4, FEB_1, 60.0)]
    changes_df = spark.createDataFrame(
        [(*row, 9.0, 0.5) for row in quote_rows],
        "series_id long, quote_date date, buy_price double, sell_price double, "
        "buy_change_pct double",
    )
    monthly_df = spark.createDataFrame(
        [],
        "series_id long, month_start date, avg_buy_price double, avg_sell_price double, "
        "metric_value double",
    )
    forecasts_df = spark.createDataFrame(
        forecast_rows, "series_id long, forecast_date date, forecast double"
    )
    joined_rows = [
        *[
            (1, JAN_31, price, forecast)
            for price in (2.0, 3.0)
            for forecast in (10.0, None)
        ],
        (1, JAN_1, 1.0, None),
        (1, FEB_1, None, 20.0),
        (1, None, 4.0, None),
        (1, None, None, 30.0),
        (None, JAN_1, None, 40.0),
        (3, JAN_1, None, 50.0),
        (4, FEB_1, None, 60.0),
    ]
    assert_same_rows(
        build_tabs(changes_df, changes_df.limit(0), monthly_df, forecasts_df),
        [
            (key, "recent", day, buy, 9.0, 0.5, None, None)
            for key, day, buy in quote_rows
        ]
        + [
            (key, "forecast", day, buy, None, None, None, forecast)
            for key, day, buy, forecast in joined_rows
        ],
    )
