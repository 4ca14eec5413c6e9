"""Tests that compare reports on small inputs with manually calculated results."""

from datetime import date, timedelta
from math import sqrt

import pytest

from quotemill.jobs import JOBS
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_timestamp,
    make_daily_rows,
    write_tables,
)

EXPERIMENT = "six_month_forecast"
SERVED = "price_forecast"
FEBRUARY, MARCH, MAY = (date(2024, month, 1) for month in (2, 3, 5))


def jan(day: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 2024-01-01."""
    return date(2023, 12, 31) + timedelta(day)


def make_quote(
    series_id: int, day: date, buy: float | None, hours: float = 27, spread: float = 1
) -> tuple:
    return series_id, day, buy, (buy or 0) + spread, make_timestamp(day, hours)


def run(
    run_id,
    series_id,
    batch_id,
    model,
    day,
    rmse,
    status="FINISHED",
    experiment=EXPERIMENT,
) -> tuple:
    return (
        run_id,
        series_id,
        batch_id,
        experiment,
        model,
        status,
        make_timestamp(jan(day)),
        rmse,
        rmse and rmse / 2,
    )


def version(
    series_id: int,
    version_number: int,
    run_id: str,
    stage="Production",
    model_name=SERVED,
) -> tuple:
    return series_id, model_name, version_number, run_id, stage, make_timestamp(jan(1))


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job on the tables in `tmp_path` and checks its output rows."""
    return lambda job_name, expected, **options: assert_same_rows(
        JOBS[job_name](spark, str(tmp_path), **options), expected
    )


def test_dashboard_price_summaries_and_charts(tmp_path, expect):
    rows = [*make_daily_rows([10, 0, 20]), make_quote(1, jan(1), 99, hours=1)]
    rows += [
        make_quote(1, jan(3), NAN, hours=99),
        make_quote(2, jan(456), 0.125, spread=-0.125),
    ]
    series = [(1, " one ", "RUB", jan(1)), (3, "unquoted", None, jan(1))]
    write_tables(tmp_path, recent_quotes=rows, quote_history=rows, price_series=series)
    expect(
        "dashboard_recent_summary",
        [(1, " one ", 3, 10.0), (2, None, 1, 0.12), (3, "unquoted", 0, None)],
    )
    expect(
        "dashboard_recent_chart",
        [
            (1, jan(1), 10.0, 11.0, None, None, 1),
            (1, jan(2), 0.0, 1.0, -100.0, -90.91, 2),
            (1, jan(3), 20.0, 21.0, None, 2000.0, 3),
        ],
        series_ids=[1],
    )
    expect(
        "dashboard_history_summary",
        [
            (1, 0.0, 20.0, 10.0, 10.0, jan(1), jan(3)),
            (2, 0.12, 0.12, 0.12, None, jan(456), jan(456)),
        ],
    )
    period = dict(first_day=jan(2), last_day=jan(3))
    expect(
        "dashboard_history_range",
        [(1, jan(2), 0, 1, 1), (1, jan(3), 20, 21, 2)],
        **period
    )
    expect(
        "dashboard_settled_year",
        [(1, jan(1), 10, 11, 1), (1, jan(2), 0, 1, 2), (1, jan(3), 20, 21, 3)],
    )
    metrics = dict(
        avg_buy_price=10, avg_sell_price=11, avg_spread=1, volatility=sqrt(200 / 3)
    )
    metrics |= dict(max_buy_price=20, min_buy_price=0)
    expect(
        "dashboard_monthly_metrics",
        [(1, jan(1), *m) for m in metrics.items()],
        series_ids=[1],
    )


@pytest.fixture
def forecasts(tmp_path):
    """Write tables where series 1 has an old, a current and a newer but invalid forecast."""
    forecast_log = [
        (1, make_timestamp(jan(1)), "old", jan(1), jan(2), 25.0),
        (1, make_timestamp(jan(1)), "old", jan(1), jan(2), 25.0),
        (1, make_timestamp(jan(1)), "old", jan(1), jan(4), 5.0),
        (1, make_timestamp(jan(3)), "new", jan(3), jan(5), 32.0),
        (1, make_timestamp(jan(3)), "new", jan(3), jan(4), 2.0),
        (1, make_timestamp(jan(3)), "new", jan(3), jan(6), 50.005),
        (1, make_timestamp(jan(5)), "bad", jan(5), jan(6), NAN),
        (2, make_timestamp(jan(1)), None, jan(1), jan(2), 7.0),
    ]
    rows = [
        make_quote(1, jan(day), buy) for day, buy in [(1, 10), (2, 20), (4, 0), (5, 40)]
    ]
    runs = [run("old", 1, 1, "SARIMAX", 1, 4.0), run("fine", 3, 1, "SARIMAX", 1, NAN)]
    versions = [
        version(1, 1, "old"),
        version(1, 2, "new", "Staging"),
        version(3, 1, "fine"),
    ]
    write_tables(
        tmp_path,
        forecast_log=forecast_log,
        quote_history=rows,
        recent_quotes=[*rows[2:], make_quote(3, jan(1), 1)],
        model_runs=runs,
        model_versions=versions,
    )


def test_forecast_accuracy(forecasts, expect):
    expect(
        "actual_vs_forecast",
        [
            (1, make_timestamp(jan(1)), jan(2), 1, 25.0, 20.0, 5.0, 25.0),
            (1, make_timestamp(jan(1)), jan(4), 3, 5.0, 0.0, 5.0, None),
            (1, make_timestamp(jan(3)), jan(4), 1, 2.0, 0.0, 2.0, None),
            (1, make_timestamp(jan(3)), jan(5), 2, 32.0, 40.0, -8.0, 20.0),
            (1, make_timestamp(jan(3)), jan(6), 3, 50.005, None, None, None),
            (2, make_timestamp(jan(1)), jan(2), 1, 7.0, None, None, None),
        ],
    )
    # The errors are 5, 5, 2 and -8, and the actuals 20, 0, 0 and 40 have a variance of 275.
    expect("forecast_error_metrics", [(1, 4, 5.0, sqrt(29.5), 22.5, 1 - 29.5 / 275)])
    # January 3 has no quote, so the latest price as of that date is from January 2.
    expect(
        "forecast_error_by_horizon",
        [("SARIMAX", 1, 1, 25.0, 50.0, 1), ("unknown", 2, 1, 20.0, 50.0, 0)],
    )
    expect(
        "production_drift_alerts",
        [(1, "old", 4.0, 2, 5.0, "degraded"), (3, "fine", None, 0, None, "no_data")],
    )
    # The ratios at the one-day horizon are 0 and 0.8; their 5th/95th percentiles are 0.04/0.76.
    expect(
        "forecast_intervals",
        [
            (1, jan(4), 1, 2.0, 2, 0.08, 1.52),
            (1, jan(5), 2, 32.0, 1, 40.0, 40.0),
            (1, jan(6), 3, 50.005, 1, 0.0, 0.0),
            (2, jan(2), 1, 7.0, 2, 0.28, 5.32),
        ],
    )


def test_features_use_row_offsets_not_calendar_days(tmp_path, expect):
    days = [jan(3 * i) for i in range(1, 10)]
    rows = [
        make_quote(1, day, price) for price, day in enumerate(days, 1)
    ] + make_daily_rows([5], 2)
    write_tables(tmp_path, recent_quotes=rows, quote_history=rows)
    expect("lag_features", [(1, days[7], 8, 7, 1, 5), (1, days[8], 9, 8, 2, 6)])
    expect("lag_matrix", [(1, days[8], 9, 8, 7, 6, 5, 4, 3, 2, 1)], lags=8)
    expect("lag_matrix", [])
    expect(
        "holdout_split",
        [(1, days[n], n + 1, "train", n + 1) for n in range(7)]
        + [
            (1, days[7], 8, "test", 1),
            (1, days[8], 9, "test", 2),
            (2, jan(1), 5, "test", 1),
        ],
        horizon=2,
    )
    expect(
        "build_training_sets",
        [
            (1, days[7], "train", 4.5, *[value / 4.5 for value in (8, 7, 1, 4)]),
            (1, days[8], "test", 4.5, *[value / 4.5 for value in (9, 8, 2, 5)]),
        ],
        horizon=1,
    )


def test_alternating_series_has_alternating_autocorrelations(tmp_path, expect):
    write_tables(
        tmp_path,
        quote_history=make_daily_rows([0, 1] * 24) + make_daily_rows(range(45), 2),
    )
    expect(
        "seasonal_autocorrelation",
        [(1, lag, 40 - lag, (-1) ** lag * (40 - lag) / 40) for lag in range(1, 15)]
        + [(2, lag, 37 - lag, None) for lag in range(1, 15)],
    )


def test_drawdown_volatility_top_movers_and_market_breadth(tmp_path, expect):
    rows = (
        make_daily_rows([10, 20, 5, 20])
        + make_daily_rows([4, 0, 4], 2)
        + make_daily_rows([8, 8], 3)
    )
    series = [(1, "a", " rub", jan(1)), (2, "b", "RUB", jan(1))]
    write_tables(tmp_path, quote_history=rows, price_series=series)
    expect(
        "peak_to_trough_drawdown",
        [
            (1, 0.75, jan(2), jan(3), jan(4)),
            (2, 0.0, None, None, None),
            (3, 0.0, None, None, None),
        ],
    )
    expect(
        "rolling_volatility",
        [
            *[(series_id, jan(1), None, None) for series_id in (1, 2, 3)],
            (1, jan(2), 1.0, None),
            (1, jan(3), -0.75, 1.75 / sqrt(2)),
            (1, jan(4), 3.0, 3.75 / sqrt(2)),
            (2, jan(2), -1.0, None),
            (2, jan(3), None, None),
            (3, jan(2), 0.0, None),
        ],
        span=2,
    )
    expect(
        "top_daily_movers",
        [
            (jan(2), 1, 1, 20.0, 1.0),
            (jan(2), 2, 2, 0.0, -1.0),
            (jan(3), 1, 1, 5.0, -0.75),
            (jan(4), 1, 1, 20.0, 3.0),
        ],
        count=2,
    )
    expect(
        "daily_market_breadth",
        [
            ("RUB", jan(1), 2, 0, 0, 0, None),
            ("RUB", jan(2), 2, 1, 1, 0, 0.0),
            ("RUB", jan(3), 2, 0, 1, 0, -0.75),
            ("RUB", jan(4), 1, 1, 0, 0, 3.0),
            ("UNKNOWN", jan(1), 1, 0, 0, 0, None),
            ("UNKNOWN", jan(2), 1, 0, 0, 1, 0.0),
        ],
    )


def test_detects_two_day_price_spike_as_anomaly(tmp_path, expect):
    rows = make_daily_rows([10] * 23 + [35, 35]) + make_daily_rows([70.1] * 25, 2)
    write_tables(tmp_path, quote_history=rows, recent_quotes=rows)
    zscore = 23 / sqrt(1150 / 24)
    expect("anomaly_episodes", [(1, jan(24), jan(25), 2, zscore)])
    expect(
        "trailing_zscore_anomalies",
        [
            (1, jan(24), 35.0, 24, 265 / 24, 23 / sqrt(24)),
            (1, jan(25), 35.0, 25, 12.0, zscore),
        ],
    )


def test_price_equal_to_iqr_fence_is_not_an_outlier(tmp_path, expect):
    rows = make_daily_rows([-2, 2, 3, 4, 7]) + make_daily_rows([1, 2, 3, 4, 8], 2)
    write_tables(tmp_path, quote_history=rows)
    expect(
        "monthly_iqr_outliers",
        [(1, jan(1), -2, -1, 7, "low"), (2, jan(5), 8, -1, 7, "high")],
    )


def test_monthly_trend_streaks_and_period_rollup(tmp_path, expect):
    prices = {jan(1): 1, jan(7): 3, FEBRUARY: 5, MARCH: 7, MAY: 9}
    write_tables(
        tmp_path, quote_history=[make_quote(1, day, buy) for day, buy in prices.items()]
    )
    expect(
        "monthly_trend_streaks",
        [
            (1, jan(1), jan(1), "flat", 1, 2, 2),
            (1, FEBRUARY, MARCH, "up", 2, 5, 7),
            (1, MAY, MAY, "flat", 1, 9, 9),
        ],
    )
    single_quote_weeks = [
        ("week", jan(29), 5),
        ("week", jan(57), 7),
        ("week", jan(120), 9),
    ]
    expect(
        "period_rollup",
        [
            (1, "week", jan(1), 2, 1, 3, 1, 3, 2, 1.0),
            (1, "quarter", jan(1), 4, 1, 7, 1, 7, 4, sqrt(5)),
            (1, "quarter", date(2024, 4, 1), 1, 9, 9, 9, 9, 9, 0.0),
            (1, "year", jan(1), 5, 1, 9, 1, 9, 5, sqrt(8)),
            *[
                (1, grain, start, 1, *[price] * 5, 0.0)
                for grain, start, price in single_quote_weeks
            ],
        ],
    )


def test_history_with_duplicates_revisions_and_invalid_prices(tmp_path, expect):
    loads = [(10, 1), (10, 1), (12, 2), (12, 3), (10, 48), (None, 60), (INF, 61)]
    rows = [make_quote(1, jan(1), buy, hours) for buy, hours in loads]
    rows += [
        make_quote(1, jan(5), -1, 4),
        make_quote(1, jan(10), 7, 5, spread=-1),
        make_quote(3, jan(12), 1, 0),
    ]
    series = [(series_id, None, None, jan(1)) for series_id in (1, 2)]
    write_tables(tmp_path, quote_history=rows, price_series=series)
    expect(
        "deduplicate_history",
        [(*rows[4], 5, 2), (*rows[7], 1, 1), (*rows[8], 1, 1), (*rows[9], 1, 1)],
    )
    expect(
        "validate_history",
        [
            (1, "ok", 5, jan(1), jan(1)),
            (1, "missing", 1, jan(1), jan(1)),
            (1, "not_finite", 1, jan(1), jan(1)),
            (1, "not_positive", 1, jan(5), jan(5)),
            (1, "crossed", 1, jan(10), jan(10)),
            (3, "ok", 1, jan(12), jan(12)),
        ],
    )
    expect(
        "quote_revisions",
        [
            (1, jan(1), 1, make_timestamp(jan(1), 2), 10, 11, 12, 13),
            (1, jan(1), 2, make_timestamp(jan(3)), 12, 13, 10, 11),
        ],
    )
    expect(
        "history_as_known_at",
        [(1, jan(1), 12, 13, True)],
        known_at=make_timestamp(jan(1), 2),
    )
    expect("quote_gaps", [(1, jan(6), jan(9), 4, -1, 7)])
    expect(
        "series_freshness",
        [(1, 9, jan(10), 2, 3, 4.0, 61.0), (2, 0, None, None, 0, None, None)],
    )
    expect(
        "calendar_filled_quotes",
        [(1, jan(1 + age), jan(1), 10, 11, age) for age in range(4)]
        + [(1, jan(5 + age), jan(5), -1, 0, age) for age in range(5)]
        + [(1, jan(10), jan(10), 7, 6, 0), (3, jan(12), jan(12), 1, 2, 0)],
    )


def test_reconciles_recent_quotes_with_history(tmp_path, expect):
    before_cutoff = date(2024, 2, 28)
    cutoff = date(2024, 2, 29)
    latest_date = date(2024, 8, 31)
    common_rows = [make_quote(1, before_cutoff, 1), make_quote(1, latest_date, 1)]
    write_tables(
        tmp_path,
        recent_quotes=[*common_rows, make_quote(1, cutoff, 2), make_quote(1, MAY, 3)],
        quote_history=[
            *common_rows,
            make_quote(1, jan(1), 4),
            make_quote(1, MARCH, 5),
            make_quote(1, MAY, 3, spread=2),
        ],
    )
    expect(
        "reconcile_recent_with_history",
        [
            (1, before_cutoff, "expired", 1.0, 2.0, 1.0, 2.0),
            (1, cutoff, "only_recent", 2.0, 3.0, None, None),
            (1, MARCH, "only_history", None, None, 5.0, 6.0),
            (1, MAY, "differs", 3.0, 4.0, 3.0, 5.0),
        ],
    )


def test_plans_reruns_for_failed_and_missing_feed_requests(tmp_path, expect):
    attempts = [(1, jan(1), 500), (1, jan(1), 500), (2, jan(1), 404), (3, jan(3), 200)]
    write_tables(
        tmp_path,
        feed_responses=[
            (n, 1, day, make_timestamp(day), status, None)
            for n, day, status in attempts
        ],
        price_series=[(1, None, None, jan(-9)), (2, None, None, jan(3))],
    )
    expect(
        "plan_feed_reruns",
        [
            (1, jan(1), 2, 404, "01/01/2024", "2024-01-01"),
            (1, jan(2), 0, None, "02/01/2024", "2024-01-02"),
            (2, jan(3), 0, None, "03/01/2024", "2024-01-03"),
        ],
    )
