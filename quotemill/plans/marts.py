"""Jobs that build and maintain the daily and monthly marts."""

from collections.abc import Collection
from datetime import date

from dateutil.rrule import MONTHLY, rrule
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.execution import cached, cached_summary, run_concurrently
from quotemill.functions.dates import day, shift_date
from quotemill.operators import anomalies, changes, monthly
from quotemill.operators.joins import bloom_filter_by_keys
from quotemill.operators.monthly import MONTH_KEY, with_month
from quotemill.operators.quotes import (
    PRICE_COLUMNS,
    QUOTE_KEY,
    deduplicate_quotes,
    has_finite_prices,
    select_loadable_rows,
)
from quotemill.policy import ANOMALY_ZSCORE
from quotemill.sources.scratch import materialize
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse


def build_daily_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    threshold: float = ANOMALY_ZSCORE,
) -> DataFrame:
    """Rebuild the change and anomaly marts from recent quotes and return them as one DataFrame.

    The change mart holds each quote's percentage changes. The anomaly mart holds its return, its
    z-score over the series' entire recent period and a flag for z-scores beyond `threshold`.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    quotes = deduplicate_quotes(warehouse.read("recent_quotes")).drop("loaded_at")
    change_mart = warehouse.table("change_mart")
    anomaly_mart = warehouse.table("anomaly_mart")
    mart_rows = materialize(
        anomalies.with_anomalies(changes.with_changes(quotes), threshold)
    )
    run_concurrently(
        spark,
        lambda: change_mart.replace(mart_rows),
        lambda: anomaly_mart.replace(mart_rows),
    )
    return mart_rows


def build_monthly_mart(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and return monthly statistics for the full history, partitioned by month."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    quotes = deduplicate_quotes(warehouse.read("quote_history"))
    # Cache because the write scans its input twice, first to sample range partition boundaries.
    with cached_summary(monthly.monthly_mart(quotes)) as monthly_stats:
        return warehouse.store("monthly_mart", monthly_stats)


def replace_mart_month(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Recompute one partition of the monthly mart and return the full mart.

    `month` is any date in the target month and defaults to the history's last completed month. Only
    that month and the previous one are read, and no other partition is overwritten. A month with
    no quotes ends up empty.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    mart = warehouse.table("monthly_mart")
    month = month or get_last_completed_month(warehouse)
    if month:
        month = month.replace(day=1)
        mart.rewrite([month], lambda _: _compute_mart_rows(warehouse, [month]))
    return mart.read()


def catch_up_monthly_mart(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the mart's missing completed months from the history and return the full mart.

    Covers any number of missed monthly runs in one pass. An existing month is rebuilt if the next
    month is missing, since it may have been incomplete. The in-progress month is skipped.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    mart = warehouse.table("monthly_mart")
    history = warehouse.table("quote_history")
    if last_completed_month := get_last_completed_month(warehouse):
        existing_months = mart.periods()
        finalized_months = {
            month
            for month in existing_months
            if shift_date(month, months=1) in existing_months
        }
        first_month = min([*finalized_months, last_completed_month])
        earlier_quotes = history.read(last=shift_date(first_month, days=-1))
        candidate_months = {
            dt.date() for dt in rrule(MONTHLY, first_month, until=last_completed_month)
        }
        backfill_quotes = earlier_quotes.unionByName(
            history.read_periods(candidate_months - finalized_months)
        )
        if backfill_months := history.periods_of(
            backfill_quotes.filter(has_finite_prices())
        ):
            mart.rewrite(
                backfill_months,
                lambda _: _compute_mart_rows(warehouse, backfill_months),
            )
    return mart.read()


def repair_stale_months(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild mart rows made stale by late-arriving or revised quotes and report those months.

    A month's row is built at the start of the next month. The month after a stale one is also
    rebuilt, because its return depends on the stale mean. Only series-months around late-arriving
    rows are shuffled, and only rows that differ from the stored ones are upserted.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    mart = warehouse.table("monthly_mart")
    history = warehouse.table("quote_history")
    late_quotes = with_month(
        warehouse.read("quote_history").filter(monthly.is_late_arriving())
    )
    with cached(monthly.expand_months(late_quotes, -1, 1)) as months:
        rebuilt_rows = materialize(
            monthly.recompute_stale_mart_rows(_read_series_months(history, months))
        )
    with cached(
        monthly.find_changed_rows(rebuilt_rows, mart.read_around(rebuilt_rows))
    ) as changed_rows:
        if not changed_rows.isEmpty():
            mart.upsert(changed_rows, MONTH_KEY)
    return rebuilt_rows.filter(F.col("changed_days") > 0).select(
        *MONTH_KEY,
        "built_days",
        "built_avg_buy_price",
        "day_count",
        "avg_buy_price",
        "changed_days",
    )


def update_daily_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Merge a load date range from the lake into the full-history change mart; return changed rows.

    A late-arriving or revised quote also updates the following row. The mart is initialized from
    the history on the first run, and the result always matches a full rebuild.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    history = deduplicate_quotes(warehouse.read("quote_history"))
    mart = warehouse.table("history_change_mart", changes.with_changes(history))
    mart.create()
    incoming = select_loadable_rows(warehouse.read("lake_quotes", first_day, last_day))
    index = warehouse.table("history_change_months")
    updates = upsert_change_mart(mart, index, incoming, keep_updates=True)
    return updates.filter(F.col("merge_action") != changes.RELOADED).select(
        *QUOTE_KEY, *PRICE_COLUMNS, "buy_change_pct", "sell_change_pct", "merge_action"
    )


def read_daily_marts(warehouse: Warehouse) -> DataFrame:
    """Read the change and anomaly marts, joined on the quote key."""
    anomaly_metrics = warehouse.read("anomaly_mart").drop(*PRICE_COLUMNS)
    return warehouse.read("change_mart").join(anomaly_metrics, QUOTE_KEY)


def upsert_change_mart(
    mart: Table, index: Table, incoming: DataFrame, *, keep_updates: bool = False
) -> DataFrame:
    """Upsert and return the change mart rows added or modified by `incoming`.

    `index` lists the months in which each series has quotes, so adjacent quotes can be found without
    scanning other partitions. It is rebuilt if an interrupted run left it out of sync with the mart.

    With `keep_updates`, the returned rows are materialized to avoid recomputation. The copy is
    retained for the lifetime of the application, so it is unsuitable for streaming micro-batches.
    """
    is_index_current = (
        not index.read().filter(F.col("mart_version") == mart.version()).isEmpty()
    )
    quoted_months = (
        index.read()
        if is_index_current
        else changes.collect_quoted_months(with_month(mart.read()))
    )
    incoming_months = with_month(incoming).select(*MONTH_KEY).distinct()
    all_months = quoted_months.select(
        "series_id", F.explode("months").alias("month_start")
    ).union(incoming_months)
    with cached(quoted_months), cached(incoming_months):
        with cached(
            changes.find_affected_months(incoming_months, quoted_months)
        ) as months:
            existing_quotes = _read_series_months(mart, months).select(
                *incoming.columns
            )
            with cached(
                changes.compute_change_upserts(existing_quotes, incoming)
            ) as updates:
                mart.upsert(updates, QUOTE_KEY)
                applied_updates = materialize(updates) if keep_updates else updates
        version = F.lit(mart.version())
        index.replace(
            changes.collect_quoted_months(all_months).withColumn(
                "mart_version", version
            )
        )
    return applied_updates


def plan_month_changes(mart: Table, corrections: DataFrame) -> DataFrame:
    """Compute the changes that `corrections` would make to the current monthly mart."""
    affected_months = monthly.expand_months(with_month(corrections), 1)
    return monthly.compute_month_changes(corrections, mart.read_around(affected_months))


def apply_month_changes(warehouse: Warehouse) -> None:
    """Rebuild the monthly mart rows listed in `mart_changes`, leaving other partitions untouched."""
    pending_changes = warehouse.read("mart_changes")
    quotes = _read_series_months(
        warehouse.table("quote_history"), monthly.expand_months(pending_changes, -1)
    )
    with cached(
        monthly.monthly_mart(deduplicate_quotes(quotes)).join(
            pending_changes, MONTH_KEY
        )
    ) as rebuilt_rows:
        warehouse.table("monthly_mart").upsert(rebuilt_rows, MONTH_KEY)


def get_last_completed_month(warehouse: Warehouse) -> date | None:
    """Return the first day of the month before the latest month in the history."""
    latest_date = warehouse.table("quote_history").last_day()
    return latest_date and shift_date(latest_date.replace(day=1), months=-1)


def _compute_mart_rows(warehouse: Warehouse, months: Collection[date]) -> DataFrame:
    """Compute the mart rows for `months`, also reading each preceding month for its mean."""
    required_months = {*months, *(shift_date(month, months=-1) for month in months)}
    mart_rows = monthly.monthly_mart(
        deduplicate_quotes(
            warehouse.table("quote_history").read_periods(required_months)
        )
    )
    return mart_rows.filter(F.col("month_start").isin([day(month) for month in months]))


def _read_series_months(quotes: Table, months: DataFrame) -> DataFrame:
    """Read the given series-months without a shuffle. May include Bloom filter false positives."""
    periods = [
        row.month_start for row in months.select("month_start").distinct().collect()
    ]
    filtered_quotes = bloom_filter_by_keys(
        with_month(quotes.read_periods(periods)), months, MONTH_KEY
    )
    return filtered_quotes.drop("month_start")
