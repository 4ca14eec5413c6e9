"""Operators that turn loaded rows into deduplicated quotes.

Loads never deduplicate, so a series and date can have any number of *rows*. Its *quote* is the
latest row with finite buy and sell prices. A series has at most one quote per calendar day
regardless of polling frequency, which bounds the size of this package's per-series windows and arrays.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.dates import day, shift_date
from quotemill.functions.numbers import is_finite
from quotemill.operators.ranking import first_per_key
from quotemill.policy import RETENTION_MONTHS

QUOTE_KEY = ["series_id", "quote_date"]
PRICE_COLUMNS = ["buy_price", "sell_price"]

# Deduplication keeps the row that sorts highest on these columns for each series and date.
DEDUP_ORDER_COLUMNS = ["loaded_at", *PRICE_COLUMNS]


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending quote date."""
    return Window.partitionBy("series_id").orderBy("quote_date")


def full_series_window() -> WindowSpec:
    """Return an unbounded per-series window that shares a sort and pass with `series_date_window`."""
    return series_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def has_finite_prices() -> Column:
    return is_finite("buy_price") & is_finite("sell_price")


def version() -> Column:
    """Return a struct of a row's load time and prices that sorts by deduplication precedence."""
    return F.struct(*DEDUP_ORDER_COLUMNS)


def prices_differ(left: Column, right: Column) -> Column:
    """Check whether two versions differ in either price. A null version differs from a non-null one."""
    same_buy = left["buy_price"].eqNullSafe(right["buy_price"])
    return ~(same_buy & left["sell_price"].eqNullSafe(right["sell_price"]))


def deduplicate_quotes(rows: DataFrame) -> DataFrame:
    """Return one quote per series and date, pruning duplicate and superseded rows before the shuffle."""
    return first_per_key(
        rows.filter(has_finite_prices()),
        QUOTE_KEY,
        [F.desc(c) for c in DEDUP_ORDER_COLUMNS],
    )


def get_latest_quotes(rows: DataFrame) -> DataFrame:
    """Return the latest quote for each series without deduplicating every date first."""
    newest_first = [F.desc(column) for column in ["quote_date", *DEDUP_ORDER_COLUMNS]]
    return first_per_key(rows.filter(has_finite_prices()), ["series_id"], newest_first)


def get_quotes_since(rows: DataFrame, start_date: date | None) -> DataFrame:
    """Return quotes from `start_date` onward plus each series' last prior quote, in a single pass."""
    date_bucket = F.greatest("quote_date", day(shift_date(start_date, days=-1)))
    newest_first = [F.desc(column) for column in ["quote_date", *DEDUP_ORDER_COLUMNS]]
    valid_rows = rows.filter(has_finite_prices()).withColumn("slot", date_bucket)
    return first_per_key(valid_rows, ["series_id", "slot"], newest_first).drop("slot")


def merge_quotes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate two sets of rows. The merge is commutative and idempotent."""
    return deduplicate_quotes(stored.unionByName(incoming))


def is_loadable() -> Column:
    """Check whether a lake row has a quote timestamp and finite prices."""
    return F.col("quote_ts").isNotNull() & has_finite_prices()


def select_loadable_rows(lake: DataFrame) -> DataFrame:
    """Select the loadable lake rows and project them to the warehouse schema."""
    return lake.filter(is_loadable()).select(
        "series_id",
        F.col("quote_ts").cast("date").alias("quote_date"),
        *PRICE_COLUMNS,
        F.col("written_at").alias("loaded_at"),
    )


def retention_cutoff(as_of: date | None, months: int = RETENTION_MONTHS) -> date | None:
    """Return the earliest date still within the retention period on `as_of`."""
    return shift_date(as_of, months=-months)


def apply_retention(
    rows: DataFrame, as_of: date | None, months: int = RETENTION_MONTHS
) -> DataFrame:
    """Drop rows that have expired by `as_of`. Rows dated after `as_of` are kept."""
    return rows.filter(F.col("quote_date") >= day(retention_cutoff(as_of, months)))


def find_corrections(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming quotes with a new key ('inserted') or a later-loaded price change ('updated')."""
    old = F.col("old")
    joined = incoming.join(
        stored.select(*QUOTE_KEY, version().alias("old")), QUOTE_KEY, "left"
    )
    is_update = (F.col("loaded_at") > old["loaded_at"]) & prices_differ(version(), old)
    action = F.when(old.isNull(), "inserted").when(is_update, "updated")
    return (
        joined.withColumn("merge_action", action).filter(action.isNotNull()).drop("old")
    )


def get_prior_and_current_versions(rows: DataFrame, is_prior: Column) -> DataFrame:
    """Return each quote's latest version matching `is_prior` (`then`, or null) and overall (`now`)."""
    return (
        rows.filter(has_finite_prices())
        .groupBy(*QUOTE_KEY)
        .agg(
            F.max(F.when(is_prior, version())).alias("then"),
            F.max(version()).alias("now"),
        )
    )


def forward_fill_quotes(quotes: DataFrame) -> DataFrame:
    """Forward-fill each quote over the calendar days before the series' next quote."""
    days_to_next = F.datediff(
        F.lead("quote_date").over(series_date_window()), "quote_date"
    )
    return (
        quotes.withColumn("oldest_age", F.coalesce(days_to_next - 1, F.lit(0)))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "oldest_age")))
        .select(
            "series_id",
            F.date_add("quote_date", "age_days").alias("calendar_date"),
            F.col("quote_date").alias("source_date"),
            *PRICE_COLUMNS,
            "age_days",
        )
    )


def build_timelines(quotes: DataFrame) -> DataFrame:
    """Build a forward-filled daily `timeline` array per series, from its first quote to its last."""
    points = F.sort_array(F.collect_list(F.struct("quote_date", "buy_price"))).alias(
        "points"
    )

    def forward_fill_point(point: Column, index: Column) -> Column:
        days_to_next = F.datediff(
            F.get("points", index + 1)["quote_date"], point["quote_date"]
        )
        return F.array_repeat(point, F.coalesce(days_to_next, F.lit(1)))

    timeline = F.flatten(F.transform("points", forward_fill_point)).alias("timeline")
    return quotes.groupBy("series_id").agg(points).select("series_id", timeline)


def quote_as_of(date_column: str) -> Column:
    """Look up the latest quote on or before `date_column` in the row's `timeline`, or null if none."""
    offset = F.datediff(date_column, F.get("timeline", 0)["quote_date"])
    return F.get("timeline", F.least(offset, F.size("timeline") - 1))
