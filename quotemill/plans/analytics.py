"""Reports on anomalies, trends and price movements across series."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.execution import get_partition_count_by_rows
from quotemill.operators import anomalies, changes, market, monthly, sketches
from quotemill.operators.large_groups import find_skewed_keys
from quotemill.operators.quotes import QUOTE_KEY, deduplicate_quotes
from quotemill.plans.inputs import read_history_quotes, recent_quotes
from quotemill.policy import ANOMALY_ZSCORE, RETENTION_MONTHS
from quotemill.sources.warehouse import read_table


def peak_to_trough_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery dates."""
    return market.compute_max_drawdowns(read_history_quotes(spark, data_dir))


def trailing_zscore_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = RETENTION_MONTHS,
    threshold: float = ANOMALY_ZSCORE,
) -> DataFrame:
    """Find anomalous quotes by z-score over a trailing window, without look-ahead."""
    num_partitions = get_partition_count_by_rows(
        read_table(spark, data_dir, "quote_history")
    )
    return anomalies.find_trailing_anomalies(
        read_history_quotes(spark, data_dir), months, threshold, num_partitions
    )


def monthly_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes more than 1.5 interquartile ranges outside their month's quartiles."""
    return anomalies.find_iqr_outliers(read_history_quotes(spark, data_dir))


def anomaly_episodes(
    spark: SparkSession, data_dir: str, *, threshold: float = ANOMALY_ZSCORE
) -> DataFrame:
    """Group consecutive anomalous recent quotes into episodes so one price shock raises one alert."""
    return anomalies.find_anomaly_episodes(recent_quotes(spark, data_dir), threshold)


def monthly_trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' streaks of consecutive rising, falling or flat months."""
    return monthly.find_trend_streaks(read_history_quotes(spark, data_dir))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quote history by week, quarter and year for long-range charts."""
    return monthly.rollup(read_history_quotes(spark, data_dir))


def rolling_volatility(
    spark: SparkSession, data_dir: str, *, span: int = 30
) -> DataFrame:
    """Compute each quote's return and the standard deviation of the last `span` returns, not annualised."""
    quotes_with_volatility = changes.with_rolling_volatility(
        read_history_quotes(spark, data_dir), span
    )
    return quotes_with_volatility.select(*QUOTE_KEY, "daily_return", "volatility")


def top_daily_movers(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top `count` series per day by absolute return."""
    return market.find_top_movers(read_history_quotes(spark, data_dir), count)


def daily_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rising and falling series per currency and day to distinguish market moves from feed errors."""
    rows = read_table(spark, data_dir, "quote_history")
    series = read_table(spark, data_dir, "price_series")
    return market.compute_market_breadth(
        deduplicate_quotes(rows), series, find_skewed_keys(rows, ["quote_date"])
    )


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' price quartiles over all loaded rows, in bounded memory."""
    return sketches.estimate_price_quartiles(
        read_table(spark, data_dir, "quote_history")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's median and tail daily returns across series to calibrate anomaly thresholds."""
    return sketches.estimate_return_quantiles(read_history_quotes(spark, data_dir))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and series-days per month and year from the raw, uncleaned rows."""
    return sketches.estimate_coverage(read_table(spark, data_dir, "quote_history"))


def approx_heavy_series(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find series that account for at least `share` of history rows, including reloads and revisions."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "quote_history"), share
    )
