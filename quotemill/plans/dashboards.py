"""Tile and chart queries for the four dashboard tabs, optionally filtered by `series_ids`."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.execution import run_concurrently
from quotemill.functions.dates import shift_date
from quotemill.operators import dashboard, monthly
from quotemill.operators.changes import with_changes
from quotemill.operators.quotes import deduplicate_quotes, get_latest_quotes
from quotemill.plans.forecasts import publish_forecasts
from quotemill.plans.inputs import (
    read_history_quotes,
    read_latest_forecasts,
    get_max_history_date,
    filter_series,
    recent_quotes,
)
from quotemill.plans.marts import build_daily_marts, build_monthly_mart
from quotemill.sources.warehouse import Warehouse, read_table

_TABLE_BUILDERS = {
    "change_mart": build_daily_marts,
    "monthly_mart": build_monthly_mart,
    "forecasts": publish_forecasts,
}


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    series_ids: Sequence[int] | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    metric: str = "avg_buy_price",
) -> DataFrame:
    """Return chart data for the 'recent', 'history', 'monthly' and 'forecast' tabs.

    The change mart, monthly mart and forecast table are read as last written, and are built only
    if missing. `first_day` and `last_day` (inclusive) filter the history tab. `metric` selects
    what the monthly tab shows alongside its mean prices.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    metric_col = dashboard.mart_metric(metric)
    if pending_jobs := [
        job for name, job in _TABLE_BUILDERS.items() if not warehouse.holds(name)
    ]:
        root = str(warehouse.root)
        run_concurrently(
            spark,
            *[
                partial(job, spark, data_dir, warehouse_dir=root)
                for job in pending_jobs
            ],
        )
    changes, monthly_stats, forecasts = (
        filter_series(warehouse.read(name), series_ids) for name in _TABLE_BUILDERS
    )
    history = filter_series(
        warehouse.read("quote_history", first_day, last_day), series_ids
    )
    monthly_stats = monthly_stats.withColumn("metric_value", metric_col)
    return dashboard.build_tabs(
        changes, deduplicate_quotes(history), monthly_stats, forecasts
    )


def dashboard_recent_summary(
    spark: SparkSession, data_dir: str, *, series_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the day count and mean buy price per series for the six-month tiles."""
    series = filter_series(read_table(spark, data_dir, "price_series"), series_ids)
    return dashboard.recent_summary(
        filter_series(recent_quotes(spark, data_dir), series_ids), series
    )


def dashboard_recent_chart(
    spark: SparkSession, data_dir: str, *, series_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return both prices and their daily changes in date order for the six-month charts and table."""
    quotes = filter_series(recent_quotes(spark, data_dir), series_ids)
    return dashboard.chart_points(with_changes(quotes))


def dashboard_history_summary(
    spark: SparkSession, data_dir: str, *, series_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return min, max and mean price, volatility and dates per series for the history tiles."""
    return dashboard.history_summary(
        filter_series(read_history_quotes(spark, data_dir), series_ids)
    )


def dashboard_history_range(
    spark: SparkSession,
    data_dir: str,
    *,
    series_ids: Sequence[int] | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return history chart points for an inclusive date range, defaulting to the full history."""
    history = read_table(spark, data_dir, "quote_history", first_day, last_day)
    return dashboard.chart_points(
        deduplicate_quotes(filter_series(history, series_ids))
    )


def dashboard_settled_year(
    spark: SparkSession, data_dir: str, *, series_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return history chart points for the year ending 90 days before the latest quote.

    Late-arriving data has been loaded by then, so the quotes in this period are stable.
    """
    last_day = shift_date(get_max_history_date(spark, data_dir), days=-90)
    date_range = {"first_day": shift_date(last_day, days=-365), "last_day": last_day}
    return dashboard_history_range(spark, data_dir, series_ids=series_ids, **date_range)


def dashboard_monthly_metrics(
    spark: SparkSession, data_dir: str, *, series_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the monthly chart's six selectable metrics, one row per series, month and metric."""
    return monthly.compute_chart_metrics(
        filter_series(read_history_quotes(spark, data_dir), series_ids)
    )


def dashboard_forecast_summary(
    spark: SparkSession, data_dir: str, *, series_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the forecast tiles: latest price and first and last current forecast per series."""
    actuals = get_latest_quotes(
        filter_series(read_table(spark, data_dir, "recent_quotes"), series_ids)
    )
    forecasts = filter_series(read_latest_forecasts(spark, data_dir), series_ids)
    return dashboard.forecast_summary(actuals, forecasts)


def dashboard_actual_and_forecast(
    spark: SparkSession, data_dir: str, *, series_ids: Sequence[int] | None = None
) -> DataFrame:
    """Combine recent prices and the current forecast into one labelled line for the forecast chart."""
    quotes = filter_series(recent_quotes(spark, data_dir), series_ids)
    forecasts = filter_series(read_latest_forecasts(spark, data_dir), series_ids)
    return dashboard.actual_and_forecast(quotes, forecasts)
