"""Accuracy reports for published forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.execution import collect_scalar
from quotemill.operators import accuracy
from quotemill.operators.large_groups import find_skewed_keys
from quotemill.operators.quotes import deduplicate_quotes, get_quotes_since
from quotemill.plans.inputs import read_serving_versions
from quotemill.sources.warehouse import read_table


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published forecast with the actual price on its forecast date, if available."""
    return accuracy.comparison(_pairs(spark, data_dir, "left"))


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R squared for each series' published forecasts."""
    return accuracy.error_metrics(_pairs(spark, data_dir), "series_id")


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast error per model family and horizon against a last-known-price baseline."""
    forecast_log, runs = (
        read_table(spark, data_dir, name) for name in ("forecast_log", "model_runs")
    )
    start_date = collect_scalar(
        forecast_log, F.min(F.least("origin_date", "forecast_date"))
    )
    quotes = get_quotes_since(read_table(spark, data_dir, "quote_history"), start_date)
    return accuracy.errors_by_horizon(accuracy.published(forecast_log), quotes, runs)


def production_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each serving model's live error as 'no_data', 'fails_gate', 'degraded' or 'ok'."""
    runs = read_table(spark, data_dir, "model_runs")
    return accuracy.drift(
        read_serving_versions(spark, data_dir), runs, _pairs(spark, data_dir)
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, *, tail: float = 0.05
) -> DataFrame:
    """Compute prediction intervals for current forecasts from all series' past errors per horizon.

    A fraction `tail` of those errors lies beyond each bound, so the default is a 90 percent interval.
    """
    forecast_log = read_table(spark, data_dir, "forecast_log")
    forecasts = accuracy.current_forecasts(forecast_log)
    skewed_keys = find_skewed_keys(forecast_log, [accuracy.horizon()])
    return accuracy.intervals(forecasts, _pairs(spark, data_dir), tail, skewed_keys)


def _pairs(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """Join published forecasts to actuals without reading the years before the first forecast."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    rows = read_table(
        spark,
        data_dir,
        "quote_history",
        collect_scalar(forecast_log, F.min("forecast_date")),
    )
    return accuracy.with_actuals(
        accuracy.published(forecast_log), deduplicate_quotes(rows), how
    )
