"""Summary metrics and chart data for the dashboard."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import round_half_even, zero_if_negligible
from quotemill.operators.monthly import CHART_METRICS
from quotemill.operators.quotes import PRICE_COLUMNS, series_date_window

# Chart legend labels: "actual" and "forecast" in Russian.
ACTUAL_LABEL = "Факт"
FORECAST_LABEL = "Прогноз"


def _round_for_display(value: Column, name: str) -> Column:
    return round_half_even(value, 2).alias(name)


def recent_summary(quotes: DataFrame, series: DataFrame) -> DataFrame:
    """Return the day count and mean buy price of every series in either `quotes` or `series`."""
    quote_stats = quotes.groupBy("series_id").agg(
        F.count("*").alias("day_count"),
        _round_for_display(F.avg("buy_price"), "avg_buy_price"),
    )
    series_names = series.select("series_id", "series_name")
    return series_names.join(quote_stats, "series_id", "full").fillna(0, "day_count")


def history_summary(quotes: DataFrame) -> DataFrame:
    """Return each series' date range and buy price min, max, mean and sample standard deviation."""
    return quotes.groupBy("series_id").agg(
        _round_for_display(F.min("buy_price"), "min_buy_price"),
        _round_for_display(F.max("buy_price"), "max_buy_price"),
        _round_for_display(F.avg("buy_price"), "avg_buy_price"),
        _round_for_display(F.stddev_samp("buy_price"), "volatility"),
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
    )


def chart_points(quotes: DataFrame) -> DataFrame:
    """Number each series' quotes in date order as `point_no`."""
    point_no = F.row_number().over(series_date_window()).cast("bigint")
    return quotes.drop("loaded_at").withColumn("point_no", point_no)


def forecast_summary(latest_quotes: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the latest price and the first and last forecast of each series with forecasts."""
    actuals = latest_quotes.select(
        "series_id",
        F.col("quote_date").alias("last_actual_date"),
        _round_for_display(F.col("buy_price"), "last_actual"),
    )
    forecast_endpoints = forecasts.groupBy("series_id").agg(
        _round_for_display(F.min_by("forecast", "forecast_date"), "first_forecast"),
        _round_for_display(F.max_by("forecast", "forecast_date"), "last_forecast"),
        F.max("forecast_date").alias("last_forecast_date"),
    )
    return actuals.join(forecast_endpoints, "series_id", "right")


def actual_and_forecast(quotes: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union actual prices and forecasts into labelled chart points, for series with forecasts."""

    def to_points(
        df: DataFrame, date_col: str, label: str, price_col: str
    ) -> DataFrame:
        return df.select(
            "series_id",
            F.col(date_col).alias("point_date"),
            F.lit(label).alias("point_type"),
            F.col(price_col).alias("buy_price"),
        )

    actuals = quotes.join(forecasts.select("series_id"), "series_id", "left_semi")
    return to_points(actuals, "quote_date", ACTUAL_LABEL, "buy_price").unionByName(
        to_points(forecasts, "forecast_date", FORECAST_LABEL, "forecast")
    )


def mart_metric(name: str) -> Column:
    """Return the expression that computes the named chart metric from a monthly mart row."""
    if name not in CHART_METRICS:
        raise ValueError(
            f"The metric must be one of {', '.join(CHART_METRICS)}, not {name!r}"
        )
    noisy_metrics = {
        "avg_spread": F.col("avg_sell_price") - F.col("avg_buy_price"),
        "volatility": F.col("volatility"),
    }
    scale = F.greatest(
        *map(F.abs, ["min_buy_price", "max_buy_price", "avg_sell_price"])
    )
    return (
        zero_if_negligible(noisy_metrics[name], scale)
        if name in noisy_metrics
        else F.col(name)
    )


def build_tabs(
    changes: DataFrame,
    history: DataFrame,
    monthly_mart: DataFrame,
    forecasts: DataFrame,
) -> DataFrame:
    """Build the chart points for all four tabs. `monthly_mart` must include `metric_value`."""

    def to_points(
        df: DataFrame, tab: str, date_col: str, *value_cols: str
    ) -> DataFrame:
        label = F.lit(tab).alias("tab")
        point_date = F.col(date_col).alias("point_date")
        return df.select("series_id", label, point_date, *value_cols)

    recent_points = to_points(
        changes, "recent", "quote_date", *PRICE_COLUMNS, "buy_change_pct"
    )
    forecast_points = to_points(forecasts, "forecast", "forecast_date", "forecast")
    tab_dfs = [
        _build_recent_and_forecast_tabs(recent_points, forecast_points),
        to_points(history, "history", "quote_date", *PRICE_COLUMNS),
        to_points(
            monthly_mart.withColumnsRenamed(
                {f"avg_{price}": price for price in PRICE_COLUMNS}
            ),
            "monthly",
            "month_start",
            *PRICE_COLUMNS,
            "metric_value",
        ),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tab_dfs
    ).select(
        "series_id",
        "tab",
        "point_date",
        *PRICE_COLUMNS,
        "buy_change_pct",
        "metric_value",
        "forecast",
    )


def _build_recent_and_forecast_tabs(
    recent_points: DataFrame, forecast_points: DataFrame
) -> DataFrame:
    """Build both tabs with one scan and one shuffle by series.

    The number of rows per series is bounded by the date range. The forecast tab also shows the
    recent buy prices of its series: on that day's forecast row if there is one, otherwise as
    separate points. Null series IDs and dates never match.
    """
    window = Window.partitionBy("series_id").orderBy("point_date")
    series_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    is_forecast = F.col("tab") == "forecast"
    has_series = F.col("series_id").isNotNull()
    has_key = has_series & F.col("point_date").isNotNull()
    series_has_forecast = has_series & F.bool_or(is_forecast).over(series_window)
    day_has_forecast = has_key & F.bool_or(is_forecast).over(day_window)
    is_on_both_tabs = ~is_forecast & series_has_forecast & ~day_has_forecast
    target_tabs = F.when(is_on_both_tabs, F.lit(["recent", "forecast"])).otherwise(
        F.array("tab")
    )
    actuals = F.when(
        is_forecast & has_key, F.collect_list("buy_price").over(day_window)
    )
    return (
        recent_points.unionByName(forecast_points, allowMissingColumns=True)
        .withColumns({"shown_on": target_tabs, "actuals": actuals})
        .withColumn("actual", F.explode_outer("actuals"))
        .withColumn("tab", F.explode("shown_on"))
        .withColumn("buy_price", F.coalesce("buy_price", "actual"))
        .withColumn("sell_price", F.when(~is_forecast, F.col("sell_price")))
        .withColumn("buy_change_pct", F.when(~is_forecast, F.col("buy_change_pct")))
        .drop("shown_on", "actuals", "actual")
    )
