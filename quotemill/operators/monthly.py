"""Statistics per series and calendar period."""

from functools import reduce
from itertools import starmap
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.aggregates import volatility
from quotemill.functions.dates import month_start
from quotemill.functions.numbers import (
    subtract_with_tolerance,
    sorted_quantile,
    trend_direction,
    zero_if_negligible,
)
from quotemill.operators.quotes import (
    QUOTE_KEY,
    prices_differ,
    get_prior_and_current_versions,
)

MONTH_KEY = ["series_id", "month_start"]

# Metrics available in the monthly chart.
CHART_METRICS = [
    "avg_buy_price",
    "avg_sell_price",
    "avg_spread",
    "volatility",
    "max_buy_price",
    "min_buy_price",
]
ROLLUP_GRAINS = ["week", "quarter", "year"]


def with_month(df: DataFrame, date_column: str = "quote_date") -> DataFrame:
    return df.withColumn("month_start", month_start(date_column))


def monthly_stats(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute count, means, min, max, volatility and any `extra_aggs` per series and month."""
    return (
        with_month(quotes)
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("day_count"),
            F.avg("buy_price").alias("avg_buy_price"),
            F.avg("sell_price").alias("avg_sell_price"),
            F.min("buy_price").alias("min_buy_price"),
            F.max("buy_price").alias("max_buy_price"),
            volatility("buy_price").alias("volatility"),
            *extra_aggs,
        )
    )


def previous_month_value(value: Column) -> Column:
    """Return `value` for the series' previous calendar month, or null if that month has no row."""
    month_window = Window.partitionBy("series_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag(value).over(month_window))


def with_trend(months: DataFrame) -> DataFrame:
    """Add the month-over-month return and trend direction, if the previous month has quotes."""
    mean = F.col("avg_buy_price")
    previous_mean = F.col("previous_mean")
    return (
        months.withColumn("previous_mean", previous_month_value(mean))
        .withColumn(
            "month_return",
            F.try_divide(subtract_with_tolerance(mean, previous_mean), previous_mean),
        )
        .withColumn("trend_direction", trend_direction(mean, previous_mean))
        .drop("previous_mean")
    )


def monthly_mart(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the monthly mart rows, including `day_count` and any `extra_aggs`.

    A series has at most 31 quotes per month, so one sorted array gives the exact quartiles and the
    number of days above the mean in a single pass. `max_drawdown` is the month's price range
    (max - min), regardless of which came first.
    """
    prices = F.col("prices")
    q1, median, q3 = (sorted_quantile(prices, p) for p in (0.25, 0.5, 0.75))
    above_avg_prices = F.filter(
        prices, lambda price: subtract_with_tolerance(price, F.col("avg_buy_price")) > 0
    )
    sorted_prices = F.sort_array(F.collect_list("buy_price")).alias("prices")
    # Repartition by series so the aggregation and the month-over-month window share one shuffle.
    months = monthly_stats(quotes.repartition("series_id"), sorted_prices, *extra_aggs)
    enriched = months.withColumns(
        {
            "median_buy_price": median,
            "q1_buy_price": q1,
            "q3_buy_price": q3,
            "iqr_buy_price": q3 - q1,
            "above_avg_days": F.size(above_avg_prices).cast("bigint"),
            "max_drawdown": F.col("max_buy_price") - F.col("min_buy_price"),
        }
    )
    return with_trend(enriched.drop("prices"))


def compute_chart_metrics(quotes: DataFrame) -> DataFrame:
    """Compute the monthly chart metrics in long format."""
    months = monthly_stats(
        quotes,
        F.avg(F.col("sell_price") - F.col("buy_price")).alias("avg_spread"),
        F.max(F.greatest(F.abs("buy_price"), F.abs("sell_price"))).alias("scale"),
    )
    denoised = months.withColumns(
        {
            name: zero_if_negligible(F.col(name), F.col("scale"))
            for name in ("avg_spread", "volatility")
        }
    )
    return denoised.unpivot(MONTH_KEY, CHART_METRICS, "metric", "metric_value")


def find_trend_streaks(quotes: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive calendar months with the same trend direction."""
    direction_window = Window.partitionBy("series_id", "trend_direction").orderBy(
        "month_start"
    )
    # Gaps and islands: subtracting the row number maps every month in a streak to the same date.
    streak_key = F.add_months("month_start", -F.row_number().over(direction_window))
    return (
        with_trend(monthly_stats(quotes.repartition("series_id")))
        .withColumn("streak", streak_key)
        .groupBy("series_id", "trend_direction", "streak")
        .agg(
            F.min("month_start").alias("start_month"),
            F.max("month_start").alias("end_month"),
            F.count("*").alias("month_count"),
            F.min_by("avg_buy_price", "month_start").alias("first_avg_price"),
            F.max_by("avg_buy_price", "month_start").alias("last_avg_price"),
        )
        .select(
            "series_id",
            "start_month",
            "end_month",
            "trend_direction",
            "month_count",
            "first_avg_price",
            "last_avg_price",
        )
    )


def rollup(quotes: DataFrame) -> DataFrame:
    """Compute each series' buy price OHLC, mean and volatility per week, quarter and year."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("quote_date", grain).alias("period_start"),
        )
        for grain in ROLLUP_GRAINS
    ]
    # Repartition by series before exploding so each quote is shuffled once, not once per grain.
    return (
        quotes.repartition("series_id")
        .select("series_id", "quote_date", "buy_price", F.inline(F.array(*periods)))
        .groupBy("series_id", "grain", "period_start")
        .agg(
            F.count("*").alias("day_count"),
            F.min_by("buy_price", "quote_date").alias("open_price"),
            F.max_by("buy_price", "quote_date").alias("close_price"),
            F.min("buy_price").alias("min_price"),
            F.max("buy_price").alias("max_price"),
            F.avg("buy_price").alias("avg_price"),
            volatility("buy_price").alias("volatility"),
        )
    )


def expand_months(months: DataFrame, *offsets: int) -> DataFrame:
    """Return the given series-month keys plus those shifted by `offsets` months, deduplicated."""
    shifted_months = F.array(
        *[F.add_months("month_start", offset) for offset in (0, *offsets)]
    )
    return months.select(
        "series_id", F.explode(shifted_months).alias("month_start")
    ).distinct()


def compute_month_changes(corrections: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the mart keys invalidated by `corrections`, with `changed_days` and `mart_action`.

    `stored` must include the existing mart keys for each corrected month and the following month.
    """
    changed_months = (
        with_month(corrections)
        .groupBy(*MONTH_KEY)
        .agg(F.count("*").alias("changed_days"))
    )
    is_changed = F.col("changed_days").isNotNull()
    is_stored = F.col("stored").isNotNull()
    action = (
        F.when(~is_stored, "inserted").when(is_changed, "updated").otherwise("follows")
    )
    return (
        expand_months(changed_months, 1)
        .join(changed_months, MONTH_KEY, "left")
        .join(stored.select(*MONTH_KEY, F.lit(True).alias("stored")), MONTH_KEY, "left")
        .filter(is_changed | is_stored)
        .select(*MONTH_KEY, "changed_days", action.alias("mart_action"))
        .fillna(0, "changed_days")
    )


def is_late_arriving() -> Column:
    """Check whether a row was loaded after its mart row was built at the start of the next month."""
    return F.col("loaded_at") >= F.add_months(month_start("quote_date"), 1).cast(
        "timestamp_ntz"
    )


def recompute_stale_mart_rows(rows: DataFrame) -> DataFrame:
    """Recompute mart rows for stale months and for months whose return depends on them.

    A month is stale if `changed_days` is positive: quotes were added or changed after its row was
    built at the start of the next month. Stale months are detected and rebuilt in a single pass.
    """
    quotes = get_prior_and_current_versions(rows, ~is_late_arriving()).select(
        *QUOTE_KEY,
        "now.*",
        F.col("then.buy_price").alias("built_price"),
        prices_differ(F.col("then"), F.col("now")).alias("changed"),
    )
    months = monthly_mart(
        quotes,
        F.count("built_price").alias("built_days"),
        F.avg("built_price").alias("built_avg_buy_price"),
        F.count_if("changed").alias("changed_days"),
    )
    is_stale = F.col("changed_days") > 0
    return months.withColumn(
        "is_due", is_stale | previous_month_value(is_stale)
    ).filter("is_due")


def find_changed_rows(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the `rebuilt` mart rows that are new or differ from `stored` beyond float tolerance."""
    old = F.col("old")
    scale = F.greatest(F.abs("min_buy_price"), F.abs("max_buy_price"))

    def is_unchanged(name: str, dtype: str) -> Column:
        is_equal = F.col(name).eqNullSafe(old[name])
        if dtype != "double":
            return is_equal
        diff = zero_if_negligible(
            F.col(name) - old[name], F.lit(1) if name == "month_return" else scale
        )
        return is_equal | diff.eqNullSafe(0)

    joined = rebuilt.join(
        stored.select(*MONTH_KEY, F.struct("*").alias("old")), MONTH_KEY, "left"
    )
    return joined.filter(~reduce(and_, starmap(is_unchanged, stored.dtypes))).select(
        *stored.columns
    )
