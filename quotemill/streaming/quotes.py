"""Streaming jobs for quotes.

A quote of any age can be revised, so no watermark could safely evict these streams' state. State
is therefore kept in Parquet tables rather than in the state store, and each batch reads and
rewrites only the affected and adjacent months. The streams consume both a table's incoming files
and the writes that other jobs make to it in the warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.execution import cached, collect_scalar, run_concurrently
from quotemill.operators import anomalies, monthly
from quotemill.operators.monthly import MONTH_KEY
from quotemill.operators.quotes import (
    QUOTE_KEY,
    deduplicate_quotes,
    has_finite_prices,
    select_loadable_rows,
    merge_quotes,
    apply_retention,
    retention_cutoff,
)
from quotemill.plans.loading import append_corrections, corrected_history
from quotemill.plans.marts import upsert_change_mart
from quotemill.policy import ANOMALY_ZSCORE, RETENTION_MONTHS
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import stream_table_changes


def stream_lake_to_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert lake rows into the corrected history as they are written, keeping the latest load.

    New and restated prices are also appended to `quote_history`, which marts and reports read.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    history_table = corrected_history(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: history_table.merge(select_loadable_rows(batch_df), merge_quotes),
            lambda: append_corrections(warehouse, select_loadable_rows(batch_df)),
        )

    stream_table_changes(warehouse, "lake_to_history", ["lake_quotes"], process_batch)
    return history_table.read()


def stream_recent_window(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Maintain a rolling window of the last `months` months of quotes as they are loaded.

    The retention cutoff is based on the latest quote date across all series, so inactive series
    also expire, and late rows never restore an expired date.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    recent_table = warehouse.table("live_recent_quotes")

    def process_batch(batch_df: DataFrame) -> None:
        valid_quotes = batch_df.filter(has_finite_prices())
        previous_max_date = recent_table.last_day()
        max_date = max(
            filter(
                None,
                [previous_max_date, collect_scalar(valid_quotes, F.max("quote_date"))],
            ),
            default=None,
        )
        # Expire before merging: if the job stops in between, the retry still advances the cutoff.
        if previous_max_date and max_date > previous_max_date:
            recent_table.expire(retention_cutoff(max_date, months))
        recent_table.merge(
            apply_retention(valid_quotes, max_date, months), merge_quotes
        )

    stream_table_changes(warehouse, "recent_window", ["quote_history"], process_batch)
    return recent_table.read().drop("loaded_at")


def stream_daily_changes(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the change mart from the lake. A late or revised quote also corrects the next row."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    mart_table = warehouse.table("live_change_mart")
    index_table = warehouse.table("live_change_months")

    def process_batch(batch_df: DataFrame) -> None:
        upsert_change_mart(mart_table, index_table, select_loadable_rows(batch_df))

    stream_table_changes(warehouse, "daily_changes", ["lake_quotes"], process_batch)
    return mart_table.read().drop("loaded_at")


def stream_monthly_stats(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain month-to-date statistics using the latest revision of each price.

    Min and max aggregates do not support retraction, so each month affected by a batch is
    recomputed from its stored quotes.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    quotes_table = warehouse.table("live_month_quotes")
    stats_table = warehouse.table("live_monthly_stats")

    def process_batch(batch_df: DataFrame) -> None:
        valid_quotes = batch_df.filter(has_finite_prices())
        affected_months = quotes_table.periods_of(valid_quotes)
        quotes_table.rewrite(
            affected_months, lambda existing_df: merge_quotes(existing_df, valid_quotes)
        )
        with cached(
            monthly.monthly_stats(quotes_table.read_periods(affected_months))
        ) as updated_stats:
            stats_table.upsert(updated_stats, MONTH_KEY)

    stream_table_changes(warehouse, "monthly_stats", ["quote_history"], process_batch)
    return stats_table.read()


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    threshold: float = ANOMALY_ZSCORE,
) -> DataFrame:
    """Emit one alert per incoming price that is an outlier against its series' six-month baseline.

    Baseline statistics are computed from `recent_quotes` when the stream starts. Alerts are not
    retracted if the price is later corrected.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    alerts_table = warehouse.table("live_alerts")
    series_stats = anomalies.compute_series_stats(
        deduplicate_quotes(warehouse.read("recent_quotes"))
    )

    def process_batch(batch_df: DataFrame) -> None:
        alerts = anomalies.find_price_alerts(
            select_loadable_rows(batch_df), series_stats, threshold
        )
        alerts_table.append_new(alerts, [*QUOTE_KEY, "buy_price"])

    with cached(series_stats):
        stream_table_changes(warehouse, "alerts", ["lake_quotes"], process_batch)
    return alerts_table.read()
