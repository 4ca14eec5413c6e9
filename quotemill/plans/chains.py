"""Scheduler entry points. Each pipeline resumes after an interruption, skipping completed stages.

The next call resumes an interrupted run with its original options. If that call has different
options or detects new input, it then starts a new run as well. If `run_id` is given, only that
run is started or resumed.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.execution import cached, run_concurrently
from quotemill.operators.monthly import MONTH_KEY
from quotemill.operators.quotes import select_loadable_rows
from quotemill.operators.registry import get_serving_versions
from quotemill.operators.runs import scored_runs
from quotemill.plans import forecasts, landing, loading, marts, registry, training
from quotemill.policy import BIN_COUNT, SPIKE_MOVES
from quotemill.sources.journal import Journal
from quotemill.sources.warehouse import Warehouse


def run_daily_chain(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Ingest the feed, load the history and recent tables, then rebuild and return the daily marts.

    `first_day` is the first request date to ingest and load. It defaults to the earliest available.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)

    def run_stages(journal: Journal, first_day: date | None) -> None:
        run_stage = partial(_stage, warehouse, journal)

        def run_history_branch() -> None:
            run_stage(loading.load_lake_to_history, first_day=first_day)

        def run_recent_branch() -> None:
            run_stage(loading.refresh_recent_quotes, first_day=first_day)
            run_stage(marts.build_daily_marts)

        run_stage(landing.ingest_feed_to_lake, first_day=first_day)
        run_concurrently(spark, run_history_branch, run_recent_branch)

    warehouse.chain("daily", "feed_responses").run(
        run_stages, run_id, first_day=first_day
    )
    return marts.read_daily_marts(warehouse)


def run_correction_chain(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Propagate new and revised prices from the feed to the lake, history and monthly mart.

    Returns the full mart, including the current month. `changed_days` counts the quotes per month
    that this run added or revised. `mart_action` is 'inserted' for a new row, 'updated' for a row
    with changed days, 'follows' for the month after such a row, and 'kept' for an unchanged row.

    Run this before the daily chain: dates already loaded into the history are not detected as new.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    history = warehouse.table("quote_history")
    mart = warehouse.table("monthly_mart")

    def find_corrections(first_day: date | None) -> None:
        # Persist the corrections first: they can no longer be identified after the merge.
        incoming = select_loadable_rows(warehouse.read("lake_quotes", first_day))
        with cached(incoming):
            corrections = loading.find_history_corrections(history, incoming)
            stored_corrections = warehouse.store("history_corrections", corrections)
        warehouse.store(
            "mart_changes", marts.plan_month_changes(mart, stored_corrections)
        )

    def merge_history(absent_at_version: int | None) -> None:
        corrections = warehouse.read("history_corrections")
        history.append_new(corrections, corrections.columns, absent_at_version)

    def run_stages(journal: Journal, first_day: date | None) -> None:
        run_stage = partial(_stage, warehouse, journal)
        run_concurrently(
            spark,
            lambda: mart.exists() or run_stage(marts.build_monthly_mart),
            lambda: run_stage(landing.ingest_feed_to_lake, first_day=first_day),
        )
        # New corrections are absent from this history version. A resumed run's may already be merged.
        absent_at_version = (
            None if journal.is_done("find_corrections") else history.version()
        )
        journal.once("find_corrections", lambda: find_corrections(first_day))
        journal.once("merge_history", lambda: merge_history(absent_at_version))
        journal.once("update_mart", lambda: marts.apply_month_changes(warehouse))

    warehouse.chain("correction", "feed_responses").run(
        run_stages, run_id, first_day=first_day
    )
    report = mart.read().join(warehouse.read("mart_changes"), MONTH_KEY, "left")
    return report.fillna({"changed_days": 0, "mart_action": "kept"})


def run_weekly_chain(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    spike_moves: float = SPIKE_MOVES,
    bin_count: int = BIN_COUNT,
) -> DataFrame:
    """Train and promote models, publish forecasts, and return the outcome per trained series.

    Resuming a run does not register duplicate model versions.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)

    def run_stages(journal: Journal, **fit_options: float) -> None:
        training.train(warehouse, journal, **fit_options)
        journal.once("decide", lambda: registry.decide_promotions(warehouse))
        journal.once("promote", lambda: registry.apply_promotions(warehouse))
        _stage(warehouse, journal, forecasts.publish_forecasts)

    weekly_chain = warehouse.chain("weekly", "recent_quotes")
    weekly_chain.run(run_stages, run_id, spike_moves=spike_moves, bin_count=bin_count)
    return _build_weekly_report(warehouse)


def run_prediction_chain(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish and log the daily forecasts, and return the row count or skip reason per series.

    Resuming a run does not log its forecasts twice.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)

    def run_stages(journal: Journal) -> None:
        _stage(warehouse, journal, forecasts.publish_forecasts)
        journal.once("log", lambda: forecasts.log_issue(warehouse))

    warehouse.chain("prediction", "recent_quotes", "model_versions").run(
        run_stages, run_id
    )
    forecast_counts = warehouse.read("forecasts").groupBy("series_id", "run_id").count()
    return (
        forecast_counts.withColumnRenamed("count", "forecast_rows")
        .unionByName(warehouse.read("skipped_forecasts"), allowMissingColumns=True)
        .fillna(0, "forecast_rows")
    )


def _stage(
    warehouse: Warehouse,
    journal: Journal,
    job: Callable[..., DataFrame],
    **options: date | None,
) -> None:
    spark = warehouse.spark
    data_dir = str(warehouse.data)
    root = str(warehouse.root)
    journal.once(
        job.__name__, lambda: job(spark, data_dir, warehouse_dir=root, **options)
    )


def _build_weekly_report(warehouse: Warehouse) -> DataFrame:
    results = warehouse.read("training_results")
    previous_best_rmse = (
        scored_runs(warehouse.read("model_runs"))
        .join(results, ["series_id", "batch_id"], "left_anti")
        .groupBy("series_id")
        .agg(F.min("rmse").alias("old_best_rmse"))
    )
    decisions = warehouse.read("promotion_decisions").drop("run_id")
    forecast_counts = warehouse.read("forecasts").groupBy("series_id").count()
    return (
        results.join(previous_best_rmse, "series_id", "left")
        .join(decisions, "series_id", "left")
        .join(
            get_serving_versions(warehouse.read("model_versions")), "series_id", "left"
        )
        .join(forecast_counts, "series_id", "left")
        .select(
            "series_id",
            "old_best_rmse",
            "incumbent_rmse",
            "ma_rmse",
            F.least("ma_rmse", "sarima_rmse", "boosted_rmse").alias("new_best_rmse"),
            "outcome",
            F.col("run_id").alias("serving_run_id"),
            F.coalesce("count", F.lit(0)).alias("forecast_rows"),
        )
    )
