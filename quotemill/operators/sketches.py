"""Approximate aggregations using mergeable sketches, whose memory does not grow with group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import month_start
from quotemill.functions.numbers import is_finite
from quotemill.operators.changes import with_returns
from quotemill.operators.quotes import QUOTE_KEY

# The relative rank error of a quantile sketch is at most 1 / accuracy.
PRICE_ACCURACY = 1_000
RETURN_ACCURACY = 5_000

# 2^14 HyperLogLog buckets give a standard error of 0.8 percent.
HLL_BITS = 14


def _approx_quantiles(
    column: str, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    estimates = F.percentile_approx(column, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_price_quartiles(rows: DataFrame) -> DataFrame:
    """Compute count, min, max and approximate quartiles of all loaded finite buy prices per series."""
    quartiles = {"q1_buy_price": 0.25, "median_buy_price": 0.5, "q3_buy_price": 0.75}
    return (
        rows.filter(is_finite("buy_price"))
        .groupBy("series_id")
        .agg(
            F.count("*").alias("value_count"),
            F.min("buy_price").alias("min_buy_price"),
            *_approx_quantiles("buy_price", quartiles, PRICE_ACCURACY),
            F.max("buy_price").alias("max_buy_price"),
        )
    )


def estimate_return_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate the p01, p50 and p99 of daily returns across all series, per month."""
    quantiles = {"p01_return": 0.01, "p50_return": 0.5, "p99_return": 0.99}
    return (
        with_returns(quotes)
        .filter(F.col("daily_return").isNotNull())
        .groupBy(month_start("quote_date").alias("month_start"))
        .agg(
            F.count("*").alias("return_count"),
            *_approx_quantiles("daily_return", quantiles, RETURN_ACCURACY),
        )
    )


def estimate_coverage(rows: DataFrame) -> DataFrame:
    """Estimate distinct series and series-days per month, and per year by merging monthly sketches."""
    monthly_sketches = rows.groupBy(month_start("quote_date").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("series_id", HLL_BITS).alias("series"),
        F.hll_sketch_agg(F.xxhash64(*QUOTE_KEY), HLL_BITS).alias("quotes"),
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("month_start", grain).alias("period_start"),
        )
        for grain in ("month", "year")
    ]
    return (
        monthly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("series")).alias("series_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("quotes")).alias("quote_estimate"),
        )
    )


def find_heavy_hitters(rows: DataFrame, min_share: float) -> DataFrame:
    """Find the series that account for at least `min_share` of all rows.

    A frequent-items sketch returns at most 2 / `min_share` candidates with no false negatives. Only
    those candidates are counted, which avoids shuffling a count for every series.
    """
    candidates = rows.freqItems(["series_id"], min_share / 2).first()[0]
    total_rows = rows.count()
    return (
        rows.filter(
            F.array_contains(
                F.lit(candidates).cast("array<bigint>"), F.col("series_id")
            )
        )
        .groupBy("series_id")
        .agg(F.count("*").alias("row_estimate"))
        .filter(F.try_divide("row_estimate", F.lit(total_rows)) >= min_share)
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )
