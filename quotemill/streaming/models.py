"""Streaming jobs that update forecasts, forecast errors and promotion candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.execution import cached, run_concurrently
from quotemill.models.moving_average import latest_means
from quotemill.operators import accuracy
from quotemill.operators.joins import bloom_filter_by_keys
from quotemill.operators.monthly import MONTH_KEY, with_month
from quotemill.operators.quotes import QUOTE_KEY, has_finite_prices, merge_quotes
from quotemill.operators.runs import passes, scored_runs
from quotemill.policy import HORIZON, PROMOTION_ERROR_THRESHOLD, SEASON
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import (
    stream_table_changes,
    make_upsert_sink,
    read_stream,
    run_stream,
)


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each run's live RMSE and MAE as forecasts and prices arrive, in either order.

    A stream-stream join cannot retract its output when a price is revised. Instead, both sides are
    partitioned by month, and only the series-months affected by a batch are rejoined and
    reaggregated. Each score is stored with the monthly error sums it is computed from.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    actuals_table = warehouse.table("live_actuals")
    forecasts_table = warehouse.table("live_forecasts")
    errors_table = warehouse.table("live_run_errors")

    def process_batch(quotes: DataFrame, forecast_log: DataFrame) -> None:
        valid_quotes = quotes.filter(has_finite_prices())
        forecasts = accuracy.published(forecast_log.dropna(subset="run_id"))
        run_concurrently(
            spark,
            lambda: actuals_table.merge(valid_quotes, merge_quotes),
            lambda: forecasts_table.append_new(forecasts, accuracy.FORECAST_KEY),
        )
        affected_keys = valid_quotes.select(*QUOTE_KEY).union(
            forecast_log.select("series_id", "forecast_date")
        )
        affected_months = actuals_table.periods_of(affected_keys)

        def read_affected_rows(table: Table) -> DataFrame:
            monthly_df = with_month(
                table.read_periods(affected_months), table.layout.split.column
            )
            return bloom_filter_by_keys(
                monthly_df, with_month(affected_keys), MONTH_KEY
            )

        joined_df = accuracy.with_actuals(
            read_affected_rows(forecasts_table), read_affected_rows(actuals_table)
        )
        with cached(accuracy.monthly_error_sums(joined_df)) as error_sums:
            errors_table.merge(error_sums, accuracy.with_new_sums)

    stream_table_changes(
        warehouse, "forecast_errors", ["recent_quotes", "forecast_log"], process_batch
    )
    return errors_table.read().drop("months")


def stream_best_run(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each series' promotion candidate as runs are logged. State is one run per series."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    candidates_table = warehouse.table("live_best_runs")
    # Break ties in favour of the newest run, which has the least time until a fixed future date.
    time_left = F.lit("9999-01-01").cast("timestamp_ntz") - F.col("started_at")
    best_run = F.min(F.struct("rmse", time_left.alias("time_left"), "run_id", "model"))
    candidates = (
        scored_runs(read_stream(warehouse, "model_runs"))
        .groupBy("series_id")
        .agg(F.count("*").alias("scored_runs"), best_run.alias("best"))
        .select("series_id", "scored_runs", "best.run_id", "best.model", "best.rmse")
        .withColumn("passes_gate", passes(PROMOTION_ERROR_THRESHOLD))
    )
    sink = make_upsert_sink(candidates_table, "series_id", "scored_runs")
    run_stream(warehouse, "best_run", candidates, sink)
    return candidates_table.read()


def stream_moving_average_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    window: int = SEASON,
    horizon: int = HORIZON,
) -> DataFrame:
    """Refresh each series' moving-average forecast whenever a quote arrives.

    Each forecast is stored with the `window` quotes it is computed from. Quotes are never deleted,
    so older ones are never needed again.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    averages_table = warehouse.table("live_moving_averages")

    def refresh_forecasts(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        quotes = merge_quotes(
            existing_df.select("series_id", F.inline("quotes")), batch_df
        )
        return latest_means(quotes, window).withColumns(
            {
                "forecast": F.col("mean"),
                "first_forecast_date": F.date_add("last_date", 1),
                "last_forecast_date": F.date_add("last_date", horizon),
            }
        )

    stream_table_changes(
        warehouse,
        "moving_average",
        ["recent_quotes"],
        lambda batch_df: averages_table.merge(batch_df, refresh_forecasts),
    )
    return averages_table.read().drop("quotes")
