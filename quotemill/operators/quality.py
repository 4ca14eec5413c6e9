"""Data quality checks for invalid, missing, late and revised rows."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import day, timestamp_ntz_literal
from quotemill.operators.feed import SOURCE_ID_COLUMNS
from quotemill.operators.large_groups import (
    MAX_AGG,
    aggregate_with_quantiles,
    with_row_number,
    with_preceding_aggregate,
)
from quotemill.operators.monthly import MONTH_KEY, with_month
from quotemill.operators.quotes import (
    DEDUP_ORDER_COLUMNS,
    PRICE_COLUMNS,
    QUOTE_KEY,
    series_date_window,
    has_finite_prices,
    prices_differ,
    get_prior_and_current_versions,
    version,
)

VERDICT_OK = "ok"
LATE_THRESHOLD_HOURS = 48


def verdict() -> Column:
    """Return the first price validation failure for a row, or 'ok'."""
    buy = F.col("buy_price")
    sell = F.col("sell_price")
    return (
        F.when(buy.isNull() | sell.isNull(), "missing")
        .when(~has_finite_prices(), "not_finite")
        .when((buy <= 0) | (sell <= 0), "not_positive")
        .when(sell < buy, "crossed")
        .otherwise(VERDICT_OK)
    )


def count_verdicts(validated_rows: DataFrame) -> DataFrame:
    return validated_rows.groupBy("series_id", "verdict").agg(
        F.count("*").alias("row_count"),
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
    )


def get_quotes_with_load_counts(rows: DataFrame) -> DataFrame:
    """Return deduplicated quotes with their counts of loads and distinct price pairs."""
    per_price = (
        rows.filter(has_finite_prices())
        .groupBy(*QUOTE_KEY, *PRICE_COLUMNS)
        .agg(F.max("loaded_at").alias("loaded_at"), F.count("*").alias("load_count"))
    )
    per_date = per_price.groupBy(*QUOTE_KEY).agg(
        F.max(version()).alias("quote"),
        F.sum("load_count").alias("load_count"),
        F.count("*").alias("price_count"),
    )
    return per_date.select(*QUOTE_KEY, "quote.*", "load_count", "price_count")


def revisions(rows: DataFrame, sliced: bool) -> DataFrame:
    """Return every load that changed a price for its series and date, with the previous prices."""
    loads = rows.filter(has_finite_prices()).select(*QUOTE_KEY, *DEDUP_ORDER_COLUMNS)
    if sliced:
        # Drop exact duplicates: they are not revisions and cannot be split across slices.
        loads = loads.distinct()
    old = F.col("old")
    with_previous = with_preceding_aggregate(
        loads, QUOTE_KEY, DEDUP_ORDER_COLUMNS, "old", MAX_AGG, version(), sliced
    )
    changed = with_previous.filter(old.isNotNull() & prices_differ(old, version()))
    return with_row_number(
        changed, QUOTE_KEY, DEDUP_ORDER_COLUMNS, "revision_no", sliced
    ).select(
        *QUOTE_KEY,
        "revision_no",
        "loaded_at",
        *[old[price].alias(f"old_{price}") for price in PRICE_COLUMNS],
        *PRICE_COLUMNS,
    )


def get_point_in_time_quotes(rows: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the quotes as of load time `as_of`, flagging those that have since been revised."""
    prior_version = F.col("then")
    return (
        get_prior_and_current_versions(
            rows, F.col("loaded_at") <= timestamp_ntz_literal(as_of)
        )
        .filter(prior_version.isNotNull())
        .select(
            *QUOTE_KEY,
            "then.buy_price",
            "then.sell_price",
            prices_differ(prior_version, F.col("now")).alias("revised_since"),
        )
    )


def reconcile_recent_quotes(
    recent: DataFrame, history: DataFrame, cutoff: date | None
) -> DataFrame:
    """Report expired `recent` quotes (before `cutoff`) and mismatches with `history` from then on."""
    recent_prices = F.col("recent")
    history_prices = F.col("history")
    joined = recent.select(*QUOTE_KEY, F.struct(*PRICE_COLUMNS).alias("recent")).join(
        history.select(*QUOTE_KEY, F.struct(*PRICE_COLUMNS).alias("history")),
        QUOTE_KEY,
        "full",
    )
    is_current = F.col("quote_date") >= day(cutoff)
    problem = (
        F.when(~is_current & recent_prices.isNotNull(), "expired")
        .when(is_current & history_prices.isNull(), "only_recent")
        .when(is_current & recent_prices.isNull(), "only_history")
        .when(is_current & prices_differ(recent_prices, history_prices), "differs")
    )
    price_columns = [
        F.col(f"{table}.{price}").alias(f"{table}_{price}")
        for table in ("recent", "history")
        for price in PRICE_COLUMNS
    ]
    return joined.filter(problem.isNotNull()).select(
        *QUOTE_KEY, problem.alias("problem"), *price_columns
    )


def find_gaps(quotes: DataFrame, min_days: int) -> DataFrame:
    """Find gaps of at least `min_days` missing days between consecutive quotes of a series."""
    previous_date = F.lag("quote_date").over(series_date_window())
    return quotes.select(
        "series_id",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("quote_date", 1).alias("gap_end"),
        (F.datediff("quote_date", previous_date) - 1).alias("missing_days"),
        F.lag("buy_price").over(series_date_window()).alias("price_before"),
        F.col("buy_price").alias("price_after"),
    ).filter(F.col("missing_days") >= min_days)


def compute_freshness(
    series: DataFrame,
    rows: DataFrame,
    latest_date: date | None,
    skewed_keys: DataFrame | None,
) -> DataFrame:
    """Compute the days behind `latest_date` and load latency statistics for each listed series."""
    delay = F.col("loaded_at") - F.col("quote_date").cast("timestamp_ntz")
    load_stats = aggregate_with_quantiles(
        rows.withColumn("hours", delay.cast("decimal(18, 6)").cast("double") / 3600),
        ["series_id"],
        [
            F.count("*").alias("row_count"),
            F.max("quote_date").alias("last_date"),
            F.count_if(F.col("hours") >= LATE_THRESHOLD_HOURS).alias("late_rows"),
            F.max("hours").alias("max_delay_hours"),
        ],
        "hours",
        {"median_delay_hours": 0.5},
        skewed_keys,
    )
    return series.join(load_stats, "series_id", "left").select(
        "series_id",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "last_date",
        F.datediff(day(latest_date), "last_date").alias("days_behind"),
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
        "median_delay_hours",
        "max_delay_hours",
    )


def count_lake_duplicates(lake: DataFrame) -> DataFrame:
    """Deduplicate lake rows, adding a `count` and keeping the minimum lineage among duplicates."""
    lineage_columns = [*SOURCE_ID_COLUMNS, "record_no", "feed_name"]
    min_lineage = F.min(
        F.when(F.col("record_no").isNotNull(), F.struct(*lineage_columns))
    ).alias("origin")
    value_columns = lake.drop(*lineage_columns).columns
    counts = lake.groupBy(*value_columns).agg(min_lineage, F.count("*").alias("count"))
    return counts.select(*value_columns, "origin.*", "count")


def compute_compaction_counts(
    duplicate_counts: DataFrame, compacted: DataFrame
) -> DataFrame:
    """Count lake rows before and after compaction, per series and month.

    `duplicate_counts` holds the distinct pre-compaction rows with their `count`. `is_whole` is true
    if, for every load date, the compacted row count equals the number of those distinct rows.
    """
    join_keys = ["series_id", "load_date"]
    counts_before = duplicate_counts.groupBy(*join_keys).agg(
        F.sum("count").alias("rows_before"), F.count("*").alias("expected")
    )
    counts_after = compacted.groupBy(*join_keys).agg(F.count("*").alias("rows_after"))
    return (
        with_month(counts_before.join(counts_after, join_keys, "full"), "load_date")
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
            F.count("*").alias("load_days"),
            F.bool_and(F.col("expected").eqNullSafe(F.col("rows_after"))).alias(
                "is_whole"
            ),
        )
    )
