"""Per-series drawdowns and market-wide price movement metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.changes import with_returns
from quotemill.operators.large_groups import aggregate_with_quantiles
from quotemill.operators.quotes import series_date_window, full_series_window
from quotemill.operators.ranking import top_n_per_key

UNKNOWN_CURRENCY = "UNKNOWN"


def compute_max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute the maximum relative drawdown of each series, using only positive prices."""
    price = F.col("buy_price")
    quote_date = F.col("quote_date")
    peak = F.col("peak")
    running_window = series_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The minimum of this struct is the largest drawdown, with ties broken by earliest date.
    drawdown = F.struct((-((peak - price) / peak)).alias("change"), quote_date, peak)
    trough = F.col("trough")
    date_conditions = {
        "peak_date": price == trough["peak"],
        "trough_date": quote_date == trough["quote_date"],
        "recovery_date": (quote_date > trough["quote_date"])
        & (price >= trough["peak"]),
    }
    has_drawdown = trough["change"] < 0
    return (
        quotes.filter(price > 0)
        .withColumn("peak", F.max(price).over(running_window))
        .withColumn("trough", F.min(drawdown).over(full_series_window()))
        .groupBy("series_id")
        .agg(
            F.max(F.abs(trough["change"])).alias("max_drawdown"),
            *[
                F.min(F.when(has_drawdown & cond, quote_date)).alias(name)
                for name, cond in date_conditions.items()
            ],
        )
    )


def find_top_movers(quotes: DataFrame, n: int) -> DataFrame:
    """Return the top `n` quotes per day by absolute return."""
    returns = with_returns(quotes).filter(F.col("daily_return").isNotNull())
    order_by = [F.abs("daily_return").desc(), "series_id"]
    return top_n_per_key(returns, ["quote_date"], order_by, n).select(
        "quote_date", "place", "series_id", "buy_price", "daily_return"
    )


def compute_market_breadth(
    quotes: DataFrame, series: DataFrame, skewed_keys: DataFrame | None
) -> DataFrame:
    """Compute rising, falling and unchanged series counts and the median return per currency and day."""
    currencies = series.select(
        "series_id", F.upper(F.trim("currency")).alias("currency")
    )
    currency = F.coalesce(F.nullif("currency", F.lit("")), F.lit(UNKNOWN_CURRENCY))
    returns = with_returns(quotes).join(currencies, "series_id", "left")
    daily_return = F.col("daily_return")
    return aggregate_with_quantiles(
        returns.withColumn("currency", currency),
        ["currency", "quote_date"],
        [
            F.count("*").alias("quoted"),
            F.count_if(daily_return > 0).alias("rising"),
            F.count_if(daily_return < 0).alias("falling"),
            F.count_if(daily_return == 0).alias("unchanged"),
        ],
        "daily_return",
        {"median_return": 0.5},
        skewed_keys,
    )
