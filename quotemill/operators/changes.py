"""Day-over-day price changes, relative to the series' preceding quote regardless of date gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import relative_change, round_half_away
from quotemill.operators.quotes import (
    QUOTE_KEY,
    series_date_window,
    prices_differ,
    get_prior_and_current_versions,
)

RELOADED = "reloaded"


def daily_return(price_col: str = "buy_price") -> Column:
    """Return the unrounded fractional change, or null if the previous price is missing or zero."""
    return relative_change(
        F.col(price_col), F.lag(price_col).over(series_date_window())
    )


def with_returns(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("daily_return", daily_return())


def with_changes(quotes: DataFrame) -> DataFrame:
    """Add the percentage changes in buy and sell price, rounded to two decimal places."""
    unrounded = {
        f"{side}_change_pct": daily_return(f"{side}_price") * 100
        for side in ("buy", "sell")
    }
    # Round in a separate step: rounding references its input five times, and Spark would evaluate
    # the window function for each reference.
    rounded = {name: round_half_away(F.col(name), 2) for name in unrounded}
    return quotes.withColumns(unrounded).withColumns(rounded)


def with_rolling_volatility(quotes: DataFrame, window_size: int) -> DataFrame:
    """Add the daily return and its rolling sample standard deviation.

    Volatility is null unless the window holds `window_size` non-null returns.
    """
    window = series_date_window().rowsBetween(1 - window_size, Window.currentRow)
    is_full_window = F.count("daily_return").over(window) == window_size
    return with_returns(quotes).withColumn(
        "volatility", F.when(is_full_window, F.stddev_samp("daily_return").over(window))
    )


def collect_quoted_months(months: DataFrame) -> DataFrame:
    """Collect each series' distinct `month_start` values into a sorted array.

    The array stays small because it has at most one entry per calendar month.
    """
    sorted_months = F.sort_array(F.collect_set("month_start"))
    return months.groupBy("series_id").agg(sorted_months.alias("months"))


def find_affected_months(
    changed_months: DataFrame, quoted_months: DataFrame
) -> DataFrame:
    """Return each changed series-month and the nearest quoted months before and after, at any gap.

    These cover every row that a quote in a changed month can affect, and that row's predecessor.
    """
    month = F.col("month_start")
    prev_month = F.array_max(F.filter("months", lambda other: other < month))
    next_month = F.array_min(F.filter("months", lambda other: other > month))
    affected_month = F.explode(
        F.array_compact(F.array(prev_month, month, next_month))
    ).alias("month_start")
    return (
        changed_months.join(quoted_months, "series_id")
        .select("series_id", affected_month)
        .distinct()
    )


def compute_change_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the change mart rows to upsert for `incoming`, each with a `merge_action`.

    The action is 'inserted' for a new row, 'updated' if its own or its predecessor's prices
    changed, or 'reloaded' if only its load time advanced.
    """
    combined = stored.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )
    old_version = F.col("then")
    new_version = F.col("now")
    old_predecessor = F.last(old_version, ignorenulls=True).over(
        series_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    predecessor_changed = prices_differ(
        old_predecessor, F.lag(new_version).over(series_date_window())
    )
    action = (
        F.when(old_version.isNull(), "inserted")
        .when(prices_differ(old_version, new_version) | predecessor_changed, "updated")
        .when(old_version != new_version, RELOADED)
    )
    with_actions = get_prior_and_current_versions(combined, F.col("is_stored")).select(
        *QUOTE_KEY, "now.*", action.alias("merge_action")
    )
    return with_changes(with_actions).filter(F.col("merge_action").isNotNull())
