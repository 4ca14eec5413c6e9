"""Price anomaly detection using z-scores and interquartile ranges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.execution import get_partition_count
from quotemill.functions.aggregates import has_multiple_values
from quotemill.functions.dates import month_start
from quotemill.functions.numbers import subtract_with_tolerance, round_half_away
from quotemill.operators.changes import daily_return
from quotemill.operators.joins import join_lookup
from quotemill.operators.quotes import QUOTE_KEY, series_date_window, full_series_window
from quotemill.policy import ANOMALY_ZSCORE, RETENTION_MONTHS

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def zscore(mean: Column, stddev: Column) -> Column:
    """Return the z-score of the buy price, or null if `stddev` is null or zero."""
    return F.try_divide(F.col("buy_price") - mean, stddev)


def _series_zscore() -> Column:
    window = full_series_window()
    return zscore(
        F.avg("buy_price").over(window), F.stddev_samp("buy_price").over(window)
    )


def with_anomalies(quotes: DataFrame, threshold: float = ANOMALY_ZSCORE) -> DataFrame:
    """Add the daily return, the full-series z-score and a flag for |z-score| > `threshold`."""
    score = F.col("zscore_buy")
    scored = quotes.withColumns(
        {"daily_return": daily_return(), "zscore_buy": _series_zscore()}
    )
    return scored.withColumns(
        {
            "daily_return": round_half_away(F.col("daily_return"), 6),
            "zscore_buy": round_half_away(score, 6),
            "anomaly_flag": F.when(F.abs(score) > threshold, 1).otherwise(0),
        }
    )


def compute_series_stats(quotes: DataFrame) -> DataFrame:
    """Compute the buy price mean and sample standard deviation of each non-constant series."""
    series_stats = quotes.groupBy("series_id").agg(
        F.avg("buy_price").alias("mean"),
        F.when(has_multiple_values("buy_price"), F.stddev_samp("buy_price")).alias(
            "deviation"
        ),
    )
    return series_stats.filter(F.col("deviation").isNotNull())


def find_price_alerts(
    df: DataFrame, series_stats: DataFrame, threshold: float = ANOMALY_ZSCORE
) -> DataFrame:
    """Return distinct prices whose absolute z-score against `series_stats` exceeds `threshold`."""
    prices = df.select(*QUOTE_KEY, "buy_price").distinct()
    score = zscore(F.col("mean"), F.col("deviation"))
    return (
        join_lookup(prices, series_stats, ["series_id"])
        .filter(F.abs(score) > threshold)
        .select(*prices.columns, score.alias("zscore_buy"))
    )


def find_anomaly_episodes(
    quotes: DataFrame, threshold: float = ANOMALY_ZSCORE
) -> DataFrame:
    """Return one row per maximal run of consecutive anomalous quotes."""
    row_number = F.row_number().over(series_date_window())
    anomalies = quotes.select(
        *QUOTE_KEY,
        row_number.alias("position"),
        F.abs(_series_zscore()).alias("distance"),
    ).filter(F.col("distance") > threshold)
    # Gaps and islands: within a run, row numbers before and after filtering differ by a constant.
    return (
        anomalies.withColumn("episode", F.col("position") - row_number)
        .groupBy("series_id", "episode")
        .agg(
            F.min("quote_date").alias("start_date"),
            F.max("quote_date").alias("end_date"),
            F.count("*").alias("quote_count"),
            F.max("distance").alias("max_abs_zscore"),
        )
        .drop("episode")
    )


def find_trailing_anomalies(
    quotes: DataFrame,
    months: int = RETENTION_MONTHS,
    threshold: float = ANOMALY_ZSCORE,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return quotes that are anomalous within their trailing window of `months` months."""
    return (
        compute_trailing_stats(quotes, months, num_partitions)
        .withColumn("zscore_buy", zscore(F.col("period_mean"), F.col("deviation")))
        .filter(F.abs("zscore_buy") > threshold)
        .drop("deviation")
    )


def compute_trailing_stats(
    quotes: DataFrame, months: int, num_partitions: int | None = None
) -> DataFrame:
    """Compute the count, mean and sample standard deviation over each quote's trailing `months`.

    Spark would recompute a sliding frame for every row. Instead, the calendar is split into blocks
    of `months`, so each period is a suffix of one block plus a prefix of the next, and both are
    running aggregates. Merging their moments (Chan, Golub and LeVeque) avoids subtracting large
    sums, so constant prices have a standard deviation of exactly zero.

    The data is explicitly repartitioned by series into `num_partitions`. Spark would size the
    partitions by shuffle bytes, but each quote's three rows in the two sorts take far more space.
    """

    def running_moments(
        price_col: str, date_col: str, *order_by: Column | str
    ) -> Column:
        block = F.floor((F.year(date_col) * 12 + F.month(date_col)) / months)
        window = Window.partitionBy("series_id", block).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.struct(
            F.count(price_col).over(window).alias("count"),
            F.coalesce(F.avg(price_col).over(window), F.lit(0.0)).alias("mean"),
            F.coalesce(F.var_pop(price_col).over(window), F.lit(0.0)).alias("variance"),
        )

    # For the descending pass, each quote emits a priced row on its own date and a null-priced
    # marker row at the start of its period. The marker receives the moments of that block's suffix.
    period_endpoints = F.array(
        F.struct(F.col("quote_date").alias("day"), F.col("buy_price").alias("price")),
        F.struct(
            F.add_months("quote_date", -months).alias("day"), F.lit(None).alias("price")
        ),
    )
    is_period_start = F.col("price").isNull()
    partial_moments = (
        quotes.repartition(num_partitions or get_partition_count(quotes), "series_id")
        .withColumn("late", running_moments("buy_price", "quote_date", "quote_date"))
        .select("*", F.inline(period_endpoints))
        .withColumn(
            "early", running_moments("price", "day", F.desc("day"), is_period_start)
        )
        .filter(is_period_start)
    )
    early, late = F.col("early"), F.col("late")
    count = early["count"] + late["count"]
    delta = subtract_with_tolerance(early["mean"], late["mean"])
    sum_sq_within = (
        early["count"] * early["variance"] + late["count"] * late["variance"]
    )
    sum_sq_between = delta * delta * early["count"] * late["count"] / count
    return partial_moments.select(
        *QUOTE_KEY,
        "buy_price",
        count.alias("period_quotes"),
        (late["mean"] + delta * early["count"] / count).alias("period_mean"),
        F.sqrt(F.try_divide(sum_sq_within + sum_sq_between, count - 1)).alias(
            "deviation"
        ),
    )


def find_iqr_outliers(quotes: DataFrame) -> DataFrame:
    """Return quotes outside Tukey's fences for their series and calendar month."""
    month_window = Window.partitionBy("series_id", month_start("quote_date"))
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    price = F.col("buy_price")
    with_fences = quotes.withColumn(
        "quartiles", F.percentile(price, [0.25, 0.75]).over(month_window)
    ).select(
        *QUOTE_KEY,
        price,
        (q1 - IQR_MULTIPLIER * (q3 - q1)).alias("lower_fence"),
        (q3 + IQR_MULTIPLIER * (q3 - q1)).alias("upper_fence"),
    )
    side = F.when(subtract_with_tolerance(price, F.col("lower_fence")) < 0, "low").when(
        subtract_with_tolerance(price, F.col("upper_fence")) > 0, "high"
    )
    return with_fences.withColumn("side", side).filter(F.col("side").isNotNull())
