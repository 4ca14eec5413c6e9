"""Readers for the cleaned inputs shared across reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.accuracy import as_logged, current_forecasts
from quotemill.operators.quotes import deduplicate_quotes
from quotemill.operators.registry import get_serving_versions
from quotemill.sources.warehouse import Warehouse, read_table


def filter_series(df: DataFrame, series_ids: Sequence[int] | None) -> DataFrame:
    """Filter to `series_ids`, or keep all rows if None. The predicate is pushed down to the scan."""
    return (
        df
        if series_ids is None
        else df.filter(F.col("series_id").isin(list(series_ids)))
    )


def read_history_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_quotes(read_table(spark, data_dir, "quote_history"))


def recent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_quotes(read_table(spark, data_dir, "recent_quotes"))


def read_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest forecast per series, including published forecasts not yet in the log."""
    warehouse = Warehouse(spark, data_dir, data_dir)
    if not warehouse.holds("forecasts"):
        return current_forecasts(warehouse.read("forecast_log"))
    log = warehouse.table("forecast_log").read()
    return current_forecasts(
        log.union(as_logged(warehouse.read("forecasts")).select(log.columns))
    )


def get_max_history_date(spark: SparkSession, data_dir: str) -> date | None:
    """Return the latest quote date in the history, including rows with invalid prices."""
    return Warehouse(spark, data_dir, data_dir).table("quote_history").last_day()


def read_serving_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_serving_versions(read_table(spark, data_dir, "model_versions"))
