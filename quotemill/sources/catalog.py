"""Schemas and storage layouts for every table that the jobs read or write."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

from quotemill.sources.layout import TableLayout, PartitionSpec

_QUOTE_SCHEMA = "series_id bigint, quote_date date, buy_price double, sell_price double"
_LOADED_QUOTE_SCHEMA = f"{_QUOTE_SCHEMA}, loaded_at timestamp_ntz"
_CHANGES_SCHEMA = "buy_change_pct double, sell_change_pct double"
_RESPONSE_SCHEMA = (
    "response_id bigint, series_id bigint, request_date date, fetched_at timestamp_ntz, "
    "http_status int, body string"
)
_PAYLOAD_SCHEMA = (
    "payload_id bigint, series_id bigint, request_date date, fetched_at timestamp_ntz, "
    "content binary"
)
_MONTH_STATS_SCHEMA = (
    "avg_buy_price double, avg_sell_price double, min_buy_price double, max_buy_price double, "
    "volatility double"
)
_LOGGED_FORECAST_SCHEMA = (
    "series_id bigint, issued_at timestamp_ntz, run_id string, origin_date date, "
    "forecast_date date, forecast double"
)
_EXAMPLES_SCHEMA = (
    StructType()
    .add("series_id", LongType())
    .add("quote_date", DateType())
    .add("price_scale", DoubleType())
    .add("label", DoubleType())
    .add("features", VectorUDT())
)

COEFFICIENTS_TYPE = "struct<ar: double, ma: double, sar: double, sma: double>"
TREES_TYPE = "array<struct<features: array<int>, thresholds: array<double>, leaves: array<double>>>"
_SHARED_TREES_SCHEMA = f"offset_input string, base_score double, trees {TREES_TYPE}"
_SEASONAL_STATE_SCHEMA = (
    "trained_through date, last_values array<double>, last_errors array<double>, "
    f"coefficients {COEFFICIENTS_TYPE}"
)

_SORT_BY_DATE = ("quote_date", "series_id")
_SORT_BY_SERIES = ("series_id",)
_QUOTE_MONTH_PARTITION = PartitionSpec("quote_month", "quote_date", "month")
_REQUEST_MONTH_PARTITION = PartitionSpec("request_month", "request_date", "month")
_FORECAST_MONTH_PARTITION = PartitionSpec("forecast_month", "forecast_date", "month")
_MART_MONTH_PARTITION = PartitionSpec("month_start", "month_start", "month")
_MONTH_INDEX_LAYOUT = TableLayout(
    "series_id bigint, months array<date>, mart_version int"
)


def _build_history_layout(schema: str) -> TableLayout:
    """Build a date-sorted layout for tables that hold decades of quotes.

    Data is partitioned by year, and a year is split into monthly partitions when its rows change.
    """
    year_partition = PartitionSpec("quote_year", "quote_date", "year")
    return TableLayout(
        schema,
        _SORT_BY_DATE,
        _QUOTE_MONTH_PARTITION,
        year_partition,
        rebuild_coarse=True,
    )


LAYOUTS = {
    # Feed and lake
    "price_series": TableLayout(
        "series_id bigint, series_name string, currency string, start_date date"
    ),
    "feed_responses": TableLayout(_RESPONSE_SCHEMA, split=_REQUEST_MONTH_PARTITION),
    "quarantined_responses": TableLayout(
        f"{_RESPONSE_SCHEMA}, verdict string", split=_REQUEST_MONTH_PARTITION
    ),
    "feed_payloads": TableLayout(_PAYLOAD_SCHEMA, split=_REQUEST_MONTH_PARTITION),
    "quarantined_payloads": TableLayout(
        f"{_PAYLOAD_SCHEMA}, verdict string", split=_REQUEST_MONTH_PARTITION
    ),
    "backfilled_days": TableLayout(
        "load_date date, responses bigint, series_landed bigint, series_skipped bigint, "
        "rows_landed bigint"
    ),
    "lake_quotes": TableLayout(
        "series_id bigint, load_date date, quote_ts timestamp_ntz, buy_price double, "
        "sell_price double, written_at timestamp_ntz, response_id bigint, record_no int, "
        "payload_id bigint, feed_name string",
        _SORT_BY_SERIES,
        split=PartitionSpec("load_date", "load_date", "day"),
        coarse_split=PartitionSpec("load_month", "load_date", "month"),
        compression="gzip",
    ),
    "lake_compaction": TableLayout(
        "series_id bigint, month_start date, rows_before bigint, rows_after bigint, "
        "load_days bigint, is_whole boolean"
    ),
    "rejected_lake_rows": TableLayout(
        "series_id bigint, load_date date, quote_ts timestamp_ntz, buy_price double, "
        "sell_price double, written_at timestamp_ntz",
        split=PartitionSpec("load_month", "load_date", "month"),
    ),
    # Quotes
    "quote_history": _build_history_layout(_LOADED_QUOTE_SCHEMA),
    "recent_quotes": TableLayout(_LOADED_QUOTE_SCHEMA),
    "corrected_history": _build_history_layout(_LOADED_QUOTE_SCHEMA),
    "history_corrections": TableLayout(_LOADED_QUOTE_SCHEMA),
    "deduplicated_history": _build_history_layout(
        f"{_LOADED_QUOTE_SCHEMA}, load_count bigint, price_count bigint"
    ),
    "sound_history": TableLayout(_LOADED_QUOTE_SCHEMA),
    "quarantined_history": TableLayout(f"{_LOADED_QUOTE_SCHEMA}, verdict string"),
    # Marts
    "change_mart": TableLayout(f"{_QUOTE_SCHEMA}, {_CHANGES_SCHEMA}"),
    "anomaly_mart": TableLayout(
        f"{_QUOTE_SCHEMA}, daily_return double, zscore_buy double, anomaly_flag int"
    ),
    "history_change_mart": _build_history_layout(
        f"{_LOADED_QUOTE_SCHEMA}, {_CHANGES_SCHEMA}"
    ),
    "history_change_months": _MONTH_INDEX_LAYOUT,
    "mart_changes": TableLayout(
        "series_id bigint, month_start date, changed_days bigint, mart_action string"
    ),
    "monthly_mart": TableLayout(
        f"series_id bigint, month_start date, {_MONTH_STATS_SCHEMA}, median_buy_price double, "
        "q1_buy_price double, q3_buy_price double, iqr_buy_price double, month_return double, "
        "trend_direction string, above_avg_days bigint, max_drawdown double",
        _SORT_BY_SERIES,
        _MART_MONTH_PARTITION,
    ),
    # Training and model registry
    "training_set": TableLayout(_EXAMPLES_SCHEMA),
    "test_set": TableLayout(_EXAMPLES_SCHEMA),
    "model_runs": TableLayout(
        "run_id string, series_id bigint, batch_id bigint, experiment string, model string, "
        "status string, started_at timestamp_ntz, rmse double, mae double"
    ),
    "model_artifacts": TableLayout(
        f"run_id string, model string, {_SEASONAL_STATE_SCHEMA}, base_score double, trees {TREES_TYPE}, "
        "series_id bigint, batch_id bigint, train_rows bigint, rmse double, mae double"
    ),
    "model_versions": TableLayout(
        "series_id bigint, model_name string, model_version bigint, run_id string, stage string, "
        "created_at timestamp_ntz"
    ),
    "training_results": TableLayout(
        "series_id bigint, train_rows bigint, ma_rmse double, ma_mae double, sarima_rmse double, "
        "sarima_mae double, boosted_rmse double, boosted_mae double, best_model string, "
        "new_version bigint, batch_id bigint, started_at timestamp_ntz"
    ),
    "registered_winners": TableLayout(
        "series_id bigint, model_version bigint, batch_id bigint, run_id string, model string, "
        "rmse double, stage string"
    ),
    "promotion_decisions": TableLayout(
        "series_id bigint, run_id string, rmse double, incumbent_version bigint, "
        "incumbent_rmse double, outcome string, new_version bigint, serving_version bigint"
    ),
    "rollback_decisions": TableLayout(
        "series_id bigint, from_version bigint, to_version bigint, run_id string, "
        "archived_count bigint"
    ),
    "seasonal_models": TableLayout(
        f"series_id bigint, {_SEASONAL_STATE_SCHEMA}, value_count bigint, zero_sse double, sse double"
    ),
    "advanced_seasonal_models": TableLayout(
        f"series_id bigint, run_id string, {_SEASONAL_STATE_SCHEMA}, new_quotes bigint"
    ),
    "shared_tree_candidates": TableLayout(f"max_depth int, {_SHARED_TREES_SCHEMA}"),
    "shared_tree_scores": TableLayout(
        "max_depth int, tree_count int, series_count bigint, baseline_score double, score double, "
        "is_best boolean"
    ),
    "shared_tree_model": TableLayout(
        f"max_depth int, tree_count int, score double, {_SHARED_TREES_SCHEMA}"
    ),
    "weekly_winners": TableLayout(
        "series_id bigint, week_start date, model string, rmse double, forecasts array<double>, "
        "last_price double, outcomes array<struct<step: int, actual: double>>"
    ),
    # Forecasts
    "forecast_log": TableLayout(
        _LOGGED_FORECAST_SCHEMA, split=_FORECAST_MONTH_PARTITION
    ),
    "forecasts": TableLayout(
        "series_id bigint, step int, forecast_date date, run_id string, model string, "
        "forecast double, issued_at timestamp_ntz"
    ),
    "skipped_forecasts": TableLayout("series_id bigint, run_id string, reason string"),
    # Maintained by streaming jobs
    "live_feed_health": TableLayout(
        "interval_start timestamp_ntz, responses bigint, timeouts bigint, http_errors bigint, "
        "failure_share double"
    ),
    "live_recent_quotes": TableLayout(
        _LOADED_QUOTE_SCHEMA, _SORT_BY_DATE, _QUOTE_MONTH_PARTITION
    ),
    "live_change_mart": _build_history_layout(
        f"{_LOADED_QUOTE_SCHEMA}, {_CHANGES_SCHEMA}"
    ),
    "live_change_months": _MONTH_INDEX_LAYOUT,
    "live_month_quotes": _build_history_layout(_LOADED_QUOTE_SCHEMA),
    "live_monthly_stats": TableLayout(
        f"series_id bigint, month_start date, day_count bigint, {_MONTH_STATS_SCHEMA}",
        split=_MART_MONTH_PARTITION,
        coarse_split=PartitionSpec("year_start", "month_start", "year"),
        rebuild_coarse=True,
    ),
    "live_alerts": TableLayout(
        "series_id bigint, quote_date date, buy_price double, zscore_buy double",
        split=_QUOTE_MONTH_PARTITION,
    ),
    "live_actuals": _build_history_layout(_LOADED_QUOTE_SCHEMA),
    "live_forecasts": TableLayout(
        _LOGGED_FORECAST_SCHEMA, split=_FORECAST_MONTH_PARTITION
    ),
    "live_run_errors": TableLayout(
        "series_id bigint, run_id string, pair_count bigint, rmse double, mae double, "
        "months array<struct<month_start: date, pair_count: bigint, squared_error: double, "
        "absolute_error: double>>"
    ),
    "live_best_runs": TableLayout(
        "series_id bigint, scored_runs bigint, run_id string, model string, rmse double, "
        "passes_gate boolean"
    ),
    "live_moving_averages": TableLayout(
        "series_id bigint, forecast double, values_used int, first_forecast_date date, "
        "last_forecast_date date, quotes array<struct<quote_date: date, buy_price: double, "
        "sell_price: double, loaded_at: timestamp_ntz>>"
    ),
}
