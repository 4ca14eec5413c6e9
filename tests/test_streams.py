"""Tests that streaming results are independent of batching, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from random import Random

import pytest

from quotemill.jobs import JOBS
from quotemill.statements import get_job_sql
from quotemill.streaming.quotes import stream_monthly_stats, stream_recent_window
from quotemill.streaming.runner import FILES_PER_BATCH_SETTING, INTERVAL_SETTING
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_daily_rows,
    list_data_files,
    make_feed_response,
    folders_opened,
    read_input,
    run_sql,
    crash_after_publish,
    crash_before_publish,
    read_stored_rows,
    write_tables,
)

# Job name -> (streaming input tables, static input tables, last table written).
STREAMS = {
    "stream_feed_to_lake": (["feed_responses"], [], "lake_quotes"),
    "stream_feed_health": (["feed_responses"], [], "live_feed_health"),
    "stream_lake_to_history": (["lake_quotes"], ["quote_history"], "corrected_history"),
    "stream_recent_window": (["quote_history"], [], "live_recent_quotes"),
    "stream_daily_changes": (["lake_quotes"], [], "live_change_mart"),
    "stream_monthly_stats": (["quote_history"], [], "live_monthly_stats"),
    "stream_anomaly_alerts": (["lake_quotes"], ["recent_quotes"], "live_alerts"),
    "stream_forecast_errors": (
        ["forecast_log", "recent_quotes"],
        [],
        "live_run_errors",
    ),
    "stream_best_run": (["model_runs"], [], "live_best_runs"),
    "stream_moving_average_forecast": (["recent_quotes"], [], "live_moving_averages"),
}


def expected_rows(job_name: str, data_dir: str):
    if job_name == "stream_feed_to_lake":
        return by_hand.expected_landed_quotes(data_dir)
    return run_sql(data_dir, get_job_sql(job_name))


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_out_of_order_batches_and_crashes(
    spark, setting, odd_dir, tmp_path, warehouse_dir, name
):
    streaming_tables, static_tables, last_output_table = STREAMS[name]
    data_dir = write_tables(
        tmp_path / "in", **{t: read_input(odd_dir, t) for t in static_tables}
    )
    rows_by_table = {table: read_input(odd_dir, table) for table in streaming_tables}
    for table_rows in rows_by_table.values():
        Random(5).shuffle(table_rows)

    def write_batch(batch_index: int):
        write_tables(
            data_dir,
            **{
                table: rows_by_table[table][batch_index::3]
                for table in streaming_tables
            },
        )

    def run_stream():
        with setting(FILES_PER_BATCH_SETTING, 1):
            return JOBS[name](spark, data_dir, warehouse_dir=warehouse_dir)

    write_batch(0)
    assert_same_rows(run_stream(), expected_rows(name, data_dir))
    write_batch(1)
    with crash_before_publish(f"{last_output_table}/_commits"):
        run_stream()
    # This time the batch is committed but not checkpointed, so it will be replayed again.
    with crash_after_publish(f"{last_output_table}/_commits"):
        run_stream()
    write_batch(2)
    assert_same_rows(run_stream(), expected_rows(name, odd_dir))


def test_polling_stream_ingests_files_until_stopped(
    spark, setting, tmp_path, warehouse_dir
):
    rows = make_daily_rows([10, 20])
    data_dir = write_tables(tmp_path, recent_quotes=rows[:1])
    job = JOBS["stream_moving_average_forecast"]
    with setting(INTERVAL_SETTING, "200 milliseconds"), ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, data_dir, warehouse_dir=warehouse_dir)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert (
                read_stored_rows(spark, warehouse_dir, "live_moving_averages")[0][
                    "forecast"
                ]
                == 10
            )
            write_tables(tmp_path, recent_quotes=rows[1:])
            # The first call may return after a poll that listed the directory just before
            # the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().first().forecast == 15


def test_recent_window_advances_and_drops_expired_late_rows(
    spark, tmp_path, warehouse_dir
):
    def ingest(rows: list[tuple]) -> list[tuple]:
        data_dir = write_tables(tmp_path, quote_history=rows)
        recent_df = stream_recent_window(spark, data_dir, warehouse_dir=warehouse_dir)
        return sorted((row.series_id, row.quote_date) for row in recent_df.collect())

    february = date(2024, 2, 28)
    leap_day = date(2024, 2, 29)
    august = date(2024, 8, 31)
    assert ingest(make_daily_rows([1, 2], 1, february)) == [
        (1, february),
        (1, leap_day),
    ]
    assert ingest(make_daily_rows([3], 2, august)) == [(1, leap_day), (2, august)]
    assert ingest(make_daily_rows([9], 1, february)) == [(1, leap_day), (2, august)]


def test_revision_recomputes_stats_and_rerun_without_new_files_is_noop(
    spark, tmp_path, warehouse_dir
):
    def ingest(rows: list[tuple]):
        data_dir = write_tables(tmp_path, quote_history=rows)
        return stream_monthly_stats(spark, data_dir, warehouse_dir=warehouse_dir)

    month_start = date(2024, 1, 1)
    ingest(make_daily_rows([900, 10]))
    revised_df = ingest([(1, month_start, 10.0, 11.0, make_timestamp(month_start, 99))])
    assert revised_df.collect() == [(1, month_start, 2, 10.0, 11.0, 10.0, 10.0, 0.0)]
    files = list_data_files(Path(warehouse_dir))
    stream_monthly_stats(spark, str(tmp_path), warehouse_dir=warehouse_dir)
    assert list_data_files(Path(warehouse_dir)) == files


def test_prices_propagate_from_feed_through_lake_and_history_to_marts(spark, tmp_path):
    data_dir = write_tables(tmp_path, quote_history=make_daily_rows([10, 20]))
    jan_2, jan_3, jan_4 = (date(2024, 1, day) for day in (2, 3, 4))
    for response_id, requested_date, prices in [
        (1, jan_3, {jan_3: 30}),
        (2, jan_4, {jan_2: 50}),
    ]:
        write_tables(
            data_dir,
            feed_responses=[make_feed_response(response_id, requested_date, prices)],
        )
        for job_name in (
            "stream_feed_to_lake",
            "stream_lake_to_history",
            "stream_daily_changes",
        ):
            changes_df = JOBS[job_name](spark, data_dir, warehouse_dir=data_dir)
    buy_changes_df = changes_df.select("quote_date", "buy_change_pct")
    assert_same_rows(buy_changes_df, [(jan_2, None), (jan_3, -40.0)])
    mart_df = JOBS["build_monthly_mart"](spark, data_dir, warehouse_dir=data_dir)
    assert mart_df.first().avg_buy_price == (10 + 50 + 30) / 3


def test_incremental_forecast_errors_prune_unrelated_partitions(
    spark, tmp_path, warehouse_dir
):
    def ingest(**tables) -> list:
        data_dir = write_tables(tmp_path, **tables)
        metrics_df = JOBS["stream_forecast_errors"](
            spark, data_dir, warehouse_dir=warehouse_dir
        )
        return metrics_df.collect()

    old_date = date(2022, 1, 1)
    new_date = date(2024, 1, 1)
    forecasts = [
        (1, make_timestamp(old_date), "run", old_date, day, 13.0)
        for day in (old_date, new_date)
    ]
    assert ingest(
        recent_quotes=make_daily_rows([12], 1, old_date), forecast_log=forecasts
    ) == [(1, "run", 1, 1.0, 1.0)]
    with folders_opened() as scanned_partitions:
        assert ingest(recent_quotes=make_daily_rows([20], 1, new_date)) == [
            (1, "run", 2, 5.0, 4.0)
        ]
    assert scanned_partitions == {"quote_month=2024-01-01", "forecast_month=2024-01-01"}
