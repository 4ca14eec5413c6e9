"""Jobs that ingest the feed into the raw data lake."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.execution import cached, run_concurrently
from quotemill.functions.dates import day, date_sequence, shift_date
from quotemill.functions.numbers import finite_or_null
from quotemill.operators import feed, quality
from quotemill.operators.quotes import PRICE_COLUMNS
from quotemill.sources.journal import Journal
from quotemill.sources.payloads import read_payload_files
from quotemill.sources.warehouse import Warehouse, read_table


class CompactionError(RuntimeError):
    """Raised when the compacted files fail row count validation."""


def ingest_feed_to_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Ingest responses for a request date range (default: all) and return the landed quotes.

    The latest valid response per series and request date overwrites the lake's rows for that key;
    a later failed response deletes nothing. Responses that are malformed or have an unparseable
    price for the target metal are written to `quarantined_responses`.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    land_responses(warehouse, warehouse.read("feed_responses", first_day, last_day))
    return read_landed_quotes(warehouse)


def ingest_payload_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    payload_dir: str | None = None,
) -> DataFrame:
    """Ingest raw XML files, decoding each with its declared encoding, and return the quotes.

    Payloads are read from `feed_payloads` or, if `payload_dir` is given, from its
    `request_date=DAY/series_id=ID/*.xml` files, and are ingested like responses. Payloads that are
    malformed or have an unparseable target metal price go to `quarantined_payloads` unchanged.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    if payload_dir:
        payloads = read_payload_files(spark, payload_dir, first_day, last_day)
    else:
        payloads = warehouse.read("feed_payloads", first_day, last_day)
    with cached(feed.validate_payloads(payloads)) as validated:
        _write_to_lake_and_quarantine(
            warehouse, validated, "payload_id", "quarantined_payloads"
        )
    return read_landed_quotes(warehouse, "payload_id", "feed_name")


def backfill_feed_days(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = 92,
) -> DataFrame:
    """Backfill a request date range (default: all) and return ingestion counts per day.

    Days are ingested in batches of `days_per_step`, then recorded in `backfilled_days`. An
    interrupted run resumes after its last completed batch. A new run reprocesses its full range,
    so it picks up late-arriving responses.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    if not (first_day and last_day):
        min_date, max_date = _get_request_date_range(warehouse.read("feed_responses"))
        first_day = first_day or min_date
        last_day = last_day or max_date
    backfill_log = warehouse.table("backfilled_days")

    def ingest_batch(batch_start: date, batch_end: date) -> None:
        load_dates = F.explode(date_sequence(day(batch_start), day(batch_end))).alias(
            "load_date"
        )
        with cached(
            feed.validate_responses(
                warehouse.read("feed_responses", batch_start, batch_end)
            )
        ) as validated:
            _write_to_lake_and_quarantine(warehouse, validated)
            backfill_log.upsert(
                feed.compute_landing_counts(
                    validated, spark.range(1).select(load_dates)
                ),
                ["load_date"],
            )

    def run_batches(journal: Journal, first: date, last: date, step: int) -> None:
        while first <= last:
            batch_end = min(shift_date(first, days=step - 1), last)
            journal.once(
                f"through-{batch_end}", partial(ingest_batch, first, batch_end)
            )
            first = shift_date(batch_end, days=1)

    if first_day and last_day:
        backfill_chain = warehouse.chain("backfill", "feed_responses")
        backfill_chain.run(
            run_batches, first=first_day, last=last_day, step=max(days_per_step, 1)
        )
    return backfill_log.read().filter(
        F.col("load_date").between(day(first_day), day(last_day))
    )


def parse_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all metals' Record elements into typed rows; unparseable values are null and flagged."""
    return feed.parse_records(read_table(spark, data_dir, "feed_responses"))


def audit_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each response can be ingested and, if not, why.

    The verdict is the first match among 'http_error', 'malformed', 'no_records',
    'other_metals', 'bad_record' and 'ok'.
    """
    return feed.build_audit_rows(
        feed.validate_responses(read_table(spark, data_dir, "feed_responses"))
    )


def plan_feed_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unanswered (series, date) pairs in the request date range that need a retry."""
    responses = read_table(spark, data_dir, "feed_responses")
    series = read_table(spark, data_dir, "price_series")
    return feed.find_unanswered_requests(
        series, responses, *_get_request_date_range(responses)
    )


def read_lake_day(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    load_day: date | None = None,
) -> DataFrame:
    """Read one load date (default: the latest), scanning only its partition.

    An export-only lake is partitioned by day first. A missing partition yields no rows.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    lake = warehouse.table("lake_quotes")
    lake.create()
    load_day = load_day or lake.last_day()
    return lake.read(load_day, load_day).select(
        "series_id",
        "load_date",
        F.col("quote_ts").cast("date").alias("quote_date"),
        *[
            finite_or_null(price_column).alias(price_column)
            for price_column in PRICE_COLUMNS
        ],
    )


def compact_lake(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate and compact the lake's daily partitions into monthly ones; return row counts.

    Duplicates match on the lake's six value columns; the row whose origin sorts first is kept.
    The monthly files are read back and counted per series and load date. They replace the daily
    files only if all counts match.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    lake = warehouse.table("lake_quotes")
    lake.create()
    with cached(quality.count_lake_duplicates(lake.read())) as deduplicated:

        def verify_row_counts(compacted: DataFrame) -> None:
            counts = warehouse.store(
                "lake_compaction",
                quality.compute_compaction_counts(deduplicated, compacted),
            )
            if not counts.filter(~F.col("is_whole")).isEmpty():
                raise CompactionError(
                    "Row counts differ; the lake keeps its previous files"
                )

        lake.compact(deduplicated, verify_row_counts)
    return warehouse.read("lake_compaction").drop("is_whole")


def land_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Validate responses and write them to the lake or quarantine. This is idempotent."""
    with cached(feed.validate_responses(responses)) as validated:
        _write_to_lake_and_quarantine(warehouse, validated)


def read_landed_quotes(
    warehouse: Warehouse, id_column: str = "response_id", *extra_columns: str
) -> DataFrame:
    """Read lake rows ingested from responses, or from files if `id_column` is `payload_id`."""
    lake = warehouse.table("lake_quotes").read()
    return lake.filter(F.col(id_column).isNotNull()).select(
        "series_id",
        "load_date",
        "record_no",
        id_column,
        F.col("quote_ts").cast("date").alias("quote_date"),
        *PRICE_COLUMNS,
        *extra_columns,
    )


def _write_to_lake_and_quarantine(
    warehouse: Warehouse,
    validated: DataFrame,
    id_column: str = "response_id",
    quarantine_name: str = "quarantined_responses",
) -> None:
    lake = warehouse.table("lake_quotes")
    quarantine = warehouse.table(quarantine_name)
    rejected_rows = validated.filter(feed.is_rejected()).drop("quotes").distinct()
    with cached(feed.build_landing_rows(validated, id_column)) as landing_rows:
        # Materialize the caches first, or each writer would parse the bodies on its own executors.
        landing_rows.count()
        run_concurrently(
            warehouse.spark,
            lambda: lake.merge(landing_rows, feed.replace_series_days),
            lambda: quarantine.append_new(rejected_rows, [id_column]),
        )


def _get_request_date_range(responses: DataFrame) -> tuple[date | None, date | None]:
    return tuple(responses.agg(F.min("request_date"), F.max("request_date")).first())
