"""Streaming jobs for feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.feed import HTTP_OK
from quotemill.plans.landing import land_responses, read_landed_quotes
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import make_upsert_sink, read_stream, run_stream


def stream_feed_to_lake(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest responses into the lake, keeping the most recently fetched per series and day."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    responses = read_stream(warehouse, "feed_responses")
    run_stream(
        warehouse,
        "feed_to_lake",
        responses,
        lambda batch_df: land_responses(warehouse, batch_df),
    )
    return read_landed_quotes(warehouse)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    minutes: int = 10,
) -> DataFrame:
    """Track the feed's timeouts, HTTP errors and failure rate per tumbling window of fetch time.

    Deduplication has no watermark, so that late duplicates are never counted. As a result, the
    state store retains every response ID.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    health_table = warehouse.table("live_feed_health")
    status = F.col("http_status")
    counts = (
        read_stream(warehouse, "feed_responses")
        .select("response_id", "fetched_at", status)
        .dropDuplicates(["response_id"])
        .groupBy(F.window("fetched_at", f"{minutes} minutes"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(status != HTTP_OK).alias("http_errors"),
        )
    )
    failure_rate = (F.col("timeouts") + F.col("http_errors")) / F.col("responses")
    window_metrics = counts.withColumns(
        {"interval_start": F.col("window.start"), "failure_share": failure_rate}
    ).drop("window")
    sink = make_upsert_sink(health_table, "interval_start", "responses")
    run_stream(warehouse, "feed_health", window_metrics, sink)
    return health_table.read()
