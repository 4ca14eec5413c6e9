"""The weekly training job, split into two idempotent stages: fit and register."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.execution import run_concurrently
from quotemill.functions.dates import utc_now
from quotemill.models import training
from quotemill.models.series import collect_price_arrays
from quotemill.operators.quotes import deduplicate_quotes
from quotemill.operators.registry import register
from quotemill.policy import (
    BIN_COUNT,
    SPIKE_MOVES,
    TRAINED_MODEL_NAME,
    TRAINING_ERROR_THRESHOLD,
)
from quotemill.sources.journal import Journal
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse


def train_and_register_models(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    gate: float = TRAINING_ERROR_THRESHOLD,
    spike_moves: float = SPIKE_MOVES,
    bin_count: int = BIN_COUNT,
) -> DataFrame:
    """Fit three models per series and register the best if its RMSE meets the `gate` threshold.

    A series needs at least 45 recent quotes; the last 14 are held out for evaluation. Every model
    is stored and logged as a run. Returns each series' error metrics, best model and new version.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.chain("training", "recent_quotes").run(
        partial(train, warehouse),
        gate=gate,
        spike_moves=spike_moves,
        bin_count=bin_count,
    )
    return warehouse.read("training_results").drop("batch_id", "started_at")


def train(
    warehouse: Warehouse,
    journal: Journal,
    gate: float = TRAINING_ERROR_THRESHOLD,
    **fit_options: float,
) -> None:
    """Run the fit and register stages, recording progress in `journal`."""
    batch_id, started_at = journal.remember("batch", lambda: _next_batch(warehouse))
    options = training.FitOptions(**fit_options)
    start = datetime.fromisoformat(started_at)
    journal.once("fit", lambda: _fit_batch(warehouse, batch_id, start, gate, options))
    journal.once("register", lambda: _register_batch(warehouse, batch_id))


def _next_batch(warehouse: Warehouse) -> tuple[int, str]:
    """Return the next batch's ID and start time.

    Artifacts are checked too, since an aborted run may have stored models without logging them.
    """
    runs = warehouse.table("model_runs").read().select("batch_id", "started_at")
    artifacts = warehouse.table("model_artifacts").read().select("batch_id")
    batches = runs.unionByName(artifacts, allowMissingColumns=True)
    last_id, last_start = batches.agg(F.max("batch_id"), F.max("started_at")).first()
    # New runs must have the latest timestamp even if an earlier job's clock was ahead.
    start = max(utc_now(), (last_start or datetime.min) + timedelta(seconds=1))
    return (last_id or 0) + 1, start.isoformat()


def _fit_batch(
    warehouse: Warehouse,
    batch_id: int,
    start: datetime,
    gate: float,
    options: training.FitOptions,
) -> None:
    """Fit and store the batch's models, then write their comparison to `training_results`."""
    series = collect_price_arrays(deduplicate_quotes(warehouse.read("recent_quotes")))
    models = training.fit_models(series, batch_id, options)
    artifacts = _append_batch(warehouse.table("model_artifacts"), models, batch_id)
    versions = warehouse.table("model_versions").read()
    warehouse.store(
        "training_results", training.compare(artifacts, versions, gate, start)
    )


def _register_batch(warehouse: Warehouse, batch_id: int) -> None:
    """Write the stored training results to the run log and the model registry."""
    results = warehouse.read("training_results")
    runs_table = warehouse.table("model_runs")
    versions_table = warehouse.table("model_versions")
    updated_versions = register(
        versions_table.read(),
        training.versions_of(results),
        TRAINED_MODEL_NAME,
        utc_now(),
    )
    run_concurrently(
        warehouse.spark,
        lambda: _append_batch(runs_table, training.runs_of(results), batch_id),
        lambda: versions_table.replace(updated_versions),
    )


def _append_batch(table: Table, df: DataFrame, batch_id: int) -> DataFrame:
    """Append the batch unless an earlier attempt already wrote it, and return its stored rows.

    Each batch has its own files, so Parquet statistics let the lookup skip other batches.
    """
    existing_df = table.read().filter(F.col("batch_id") == batch_id)
    return (
        existing_df
        if table.exists() and not existing_df.isEmpty()
        else table.append(df)
    )
