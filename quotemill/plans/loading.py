"""Jobs that load the lake into the warehouse's quote tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.execution import cached, collect_scalar, run_concurrently
from quotemill.functions.dates import timestamp_ntz_literal, utc_now
from quotemill.operators import quotes
from quotemill.operators.joins import bloom_filter_by_keys
from quotemill.operators.quotes import (
    QUOTE_KEY,
    deduplicate_quotes,
    select_loadable_rows,
)
from quotemill.policy import RETENTION_MONTHS
from quotemill.sources.database import Database
from quotemill.sources.scratch import materialize
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse


def load_lake_to_history(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Append quotes for a load date range (default: all) to the history; return the inserted rows.

    Any (series, date) key already in the history is skipped, so reruns are idempotent. Lake rows
    that lack a date or two finite prices are written to `rejected_lake_rows`.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    lake = warehouse.read("lake_quotes", first_day, last_day)
    history = warehouse.table("quote_history")
    rejected_table = warehouse.table("rejected_lake_rows")
    invalid_rows = lake.filter(~quotes.is_loadable())
    run_concurrently(
        spark,
        history.create,
        lambda: rejected_table.upsert(invalid_rows, ["series_id", "load_date"]),
    )
    with cached(deduplicate_quotes(select_loadable_rows(lake))) as incoming:
        return history.append_new(incoming, QUOTE_KEY)


def refresh_recent_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
    months: int = RETENTION_MONTHS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Merge lake quotes into the recent table, apply the retention window, and return the table.

    `as_of` defaults to the lake's latest load date. `first_day` and `last_day` limit the load
    dates that are read. Retention is applied even if the lake has no new data.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    recent = warehouse.table("recent_quotes").read()
    as_of = (
        as_of
        or warehouse.table("lake_quotes").last_day()
        or collect_scalar(recent, F.max("quote_date"))
    )
    incoming = select_loadable_rows(warehouse.read("lake_quotes", first_day, last_day))
    refreshed = quotes.apply_retention(
        quotes.merge_quotes(recent, incoming), as_of, months
    )
    return warehouse.store("recent_quotes", refreshed)


def upsert_history_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Upsert lake quotes into the corrected history and return it with each row's `merge_action`.

    New dates are 'inserted'. An existing quote is 'updated' only by a strictly later one with a
    different price, and is otherwise 'kept'. Only changed partitions are rewritten. Changes are
    also appended to `quote_history`, where marts and reports read them as the latest loads.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    target = corrected_history(warehouse)
    incoming = select_loadable_rows(warehouse.read("lake_quotes", first_day, last_day))
    corrections = quotes.find_corrections(
        target.read_around(incoming), deduplicate_quotes(incoming)
    )
    changed_rows = materialize(corrections)
    append_corrections(warehouse, changed_rows.drop("merge_action"))
    target.upsert(changed_rows, QUOTE_KEY)
    merge_actions = changed_rows.select(*QUOTE_KEY, "merge_action")
    return (
        target.read()
        .join(merge_actions, QUOTE_KEY, "left")
        .fillna("kept", "merge_action")
    )


def import_series_from_database(
    spark: SparkSession,
    data_dir: str,
    *,
    jdbc_url: str,
    schema: str,
    table: str,
    series_id: int,
    warehouse_dir: str | None = None,
    target: str = "quote_history",
) -> DataFrame:
    """Import a JDBC table with `date`, `buy_price` and `sell_price` columns as one series.

    Migrates a single-series installation into the history or, via `target`, the recent table.
    Skips dates that already exist for the series and returns the inserted quotes.
    """
    source_rows = Database(spark, jdbc_url).read(schema, table, split_by="date")
    incoming = source_rows.withColumns(
        {
            "series_id": F.lit(series_id),
            "quote_date": F.col("date").cast("date"),
            "loaded_at": timestamp_ntz_literal(utc_now()),
        }
    )
    target_table = Warehouse(spark, data_dir, warehouse_dir).table(target)
    return target_table.append_new(materialize(deduplicate_quotes(incoming)), QUOTE_KEY)


def find_history_corrections(history: Table, incoming: DataFrame) -> DataFrame:
    """Return the `incoming` quotes that are new to the history or are later price revisions."""
    existing = bloom_filter_by_keys(history.read_around(incoming), incoming, QUOTE_KEY)
    return quotes.find_corrections(
        deduplicate_quotes(existing), deduplicate_quotes(incoming)
    )


def append_corrections(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Idempotently append the corrections in `incoming` to the history so all readers see them."""
    history = warehouse.table("quote_history")
    history.append(find_history_corrections(history, incoming))


def corrected_history(warehouse: Warehouse) -> Table:
    """Return the table with one quote per series and date, seeded from the append-only history."""
    return warehouse.table(
        "corrected_history", deduplicate_quotes(warehouse.read("quote_history"))
    )
