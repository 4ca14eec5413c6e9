"""Data quality jobs that clean the history and report invalid rows, gaps and revisions."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.execution import collect_scalar, run_concurrently
from quotemill.operators import quality
from quotemill.operators.large_groups import apply_with_skew_split, find_skewed_keys
from quotemill.operators.quotes import QUOTE_KEY, deduplicate_quotes, retention_cutoff
from quotemill.plans.inputs import get_max_history_date
from quotemill.sources.warehouse import Warehouse, read_table

# Default lookback for `history_as_known_at`: four weekly training runs.
DEFAULT_LOOK_BACK = timedelta(days=28)


def deduplicate_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return one quote per series and date, with its load and change counts."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    quotes = quality.get_quotes_with_load_counts(warehouse.read("quote_history"))
    return warehouse.store("deduplicated_history", quotes)


def validate_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the history into valid and quarantined rows, and return verdict counts per series.

    A row's verdict is the first match among 'missing', 'not_finite', 'not_positive',
    'crossed' (sell price below buy price) and 'ok'.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    validated = warehouse.read("quote_history").withColumn("verdict", quality.verdict())
    is_valid = F.col("verdict") == quality.VERDICT_OK
    valid_history = warehouse.table("sound_history")
    quarantine = warehouse.table("quarantined_history")
    run_concurrently(
        spark,
        lambda: valid_history.replace(validated.filter(is_valid)),
        lambda: quarantine.replace(validated.filter(~is_valid)),
    )
    stored = (
        valid_history.read()
        .withColumn("verdict", F.lit(quality.VERDICT_OK))
        .unionByName(quarantine.read())
    )
    return quality.count_verdicts(stored)


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price revision by a later load, per series and date, with old and new values."""
    history = read_table(spark, data_dir, "quote_history")
    return apply_with_skew_split(
        history, find_skewed_keys(history, QUOTE_KEY), quality.revisions
    )


def history_as_known_at(
    spark: SparkSession, data_dir: str, *, known_at: datetime | None = None
) -> DataFrame:
    """Return a six-month point-in-time snapshot as of `known_at`, to reproduce a training run.

    `known_at` defaults to four weeks before the latest load. `revised_since` flags the quotes
    whose prices have changed since then.
    """
    if known_at is None:
        max_loaded_at = collect_scalar(
            read_table(spark, data_dir, "quote_history"), F.max("loaded_at")
        )
        known_at = max_loaded_at and max_loaded_at - DEFAULT_LOOK_BACK
    cutoff = retention_cutoff(known_at and known_at.date())
    return quality.get_point_in_time_quotes(
        read_table(spark, data_dir, "quote_history", cutoff), known_at
    )


def reconcile_recent_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies between the recent table and the history, which are loaded separately.

    A recent quote older than six months is reported as 'expired'. Discrepancies within the
    six-month window are 'only_recent', 'only_history' or 'differs'.
    """
    recent = read_table(spark, data_dir, "recent_quotes")
    min_date, max_date = recent.agg(F.min("quote_date"), F.max("quote_date")).first()
    cutoff = retention_cutoff(max_date)
    first_day = min(min_date, cutoff) if max_date else date.max
    history = read_table(spark, data_dir, "quote_history", first_day)
    return quality.reconcile_recent_quotes(
        deduplicate_quotes(recent), deduplicate_quotes(history), cutoff
    )


def quote_gaps(spark: SparkSession, data_dir: str, *, min_days: int = 4) -> DataFrame:
    """Find gaps of at least `min_days` days without a quote (default: longer than a long weekend)."""
    return quality.find_gaps(
        deduplicate_quotes(read_table(spark, data_dir, "quote_history")), min_days
    )


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listed series' lag behind the latest quote and its load latency."""
    history = read_table(spark, data_dir, "quote_history")
    series = read_table(spark, data_dir, "price_series")
    max_date = get_max_history_date(spark, data_dir)
    return quality.compute_freshness(
        series, history, max_date, find_skewed_keys(history, ["series_id"])
    )
