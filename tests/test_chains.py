from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from quotemill.operators import monthly
from quotemill.plans import chains
from quotemill.sources.warehouse import Warehouse, read_table
from quotemill.statements import get_job_sql
from tests import by_hand
from tests.support import (
    NAN,
    assert_same_rows,
    make_timestamp,
    make_daily_rows,
    list_data_files,
    make_feed_response,
    random_walk,
    read_input,
    rows_computed,
    collect_sorted_rows,
    rows_read,
    run_sql,
    crash_before_publish,
    write_tables,
)


@pytest.fixture(scope="module")
def landed_dir(odd_dir, tmp_path_factory) -> str:
    """Write the edge-case tables with the feed ingested into the lake by the reference code."""
    responses = by_hand.read_landable_responses(odd_dir)
    overwritten_keys = {(row["series_id"], row["request_date"]) for row in responses}
    lake_rows = [
        row
        for row in read_input(odd_dir, "lake_quotes")
        if (row["series_id"], row["load_date"]) not in overwritten_keys
    ] + [
        (
            row["series_id"],
            row["request_date"],
            make_timestamp(day),
            buy,
            sell,
            row["fetched_at"],
        )
        for row in responses
        for _, _, day, buy, sell in by_hand.parse_target_metal_records(row)
    ]
    quote_tables = {
        name: read_input(odd_dir, name) for name in ("quote_history", "recent_quotes")
    }
    return write_tables(
        tmp_path_factory.mktemp("landed"), lake_quotes=lake_rows, **quote_tables
    )


@pytest.fixture(scope="module")
def whole_week(spark, odd_dir, tmp_path_factory) -> tuple[list, str]:
    """Return the report and warehouse directory of an uninterrupted weekly run."""
    baseline_dir = str(tmp_path_factory.mktemp("week"))
    return (
        chains.run_weekly_chain(spark, odd_dir, warehouse_dir=baseline_dir).collect(),
        baseline_dir,
    )


@pytest.mark.parametrize(
    "stop",
    [
        None,
        "/ingest_feed_to_lake",
        "/load_lake_to_history",
        "recent_quotes/",
        "anomaly_mart/",
    ],
)
def test_daily_chain_is_idempotent_when_resumed_or_rerun(
    spark, odd_dir, landed_dir, tmp_path, warehouse_dir, stop
):
    if stop:
        with crash_before_publish(stop):
            chains.run_daily_chain(spark, odd_dir, warehouse_dir=warehouse_dir)
    else:
        chains.run_daily_chain(spark, odd_dir, warehouse_dir=warehouse_dir)
    marts_df = chains.run_daily_chain(spark, odd_dir, warehouse_dir=warehouse_dir)

    expected_recent = run_sql(landed_dir, get_job_sql("refresh_recent_quotes"))
    appended_rows = collect_sorted_rows(
        run_sql(landed_dir, get_job_sql("load_lake_to_history"))
    )
    old_history = [tuple(row.values()) for row in read_input(odd_dir, "quote_history")]
    refreshed_dir = write_tables(
        tmp_path / "refreshed", recent_quotes=expected_recent.to_pylist()
    )
    assert_same_rows(read_table(spark, warehouse_dir, "recent_quotes"), expected_recent)
    assert_same_rows(
        read_table(spark, warehouse_dir, "quote_history"), old_history + appended_rows
    )
    assert_same_rows(marts_df, run_sql(refreshed_dir, get_job_sql("build_daily_marts")))


def test_stages_wait_for_upstream_and_are_skipped_once_complete(
    spark, tiny_dir, warehouse_dir
):
    def list_table_files(*tables: str) -> list[set]:
        return [list_data_files(Path(warehouse_dir) / table) for table in tables]

    with crash_before_publish("recent_quotes/"):
        chains.run_daily_chain(spark, tiny_dir, warehouse_dir=warehouse_dir)
    committed_files = list_table_files("lake_quotes", "quote_history")
    assert all(committed_files) and not any(
        list_table_files("change_mart", "anomaly_mart")
    )
    chains.run_daily_chain(spark, tiny_dir, warehouse_dir=warehouse_dir)
    assert list_table_files("lake_quotes", "quote_history") == committed_files


@pytest.mark.parametrize("names_its_day", [True, False])
def test_next_daily_run_completes_interrupted_and_current_days(
    spark, tmp_path, names_its_day
):
    monday = date(2024, 1, 8)
    tuesday = date(2024, 1, 9)

    def run_for_day(day: date) -> None:
        data_dir = write_tables(
            tmp_path, feed_responses=[make_feed_response(day.day, day, {day: 10})]
        )
        first_day = day if names_its_day else None
        chains.run_daily_chain(
            spark, data_dir, warehouse_dir=data_dir, first_day=first_day
        )

    with crash_before_publish("recent_quotes/"):
        run_for_day(monday)
    run_for_day(tuesday)
    for name in ("lake_quotes", "quote_history", "recent_quotes"):
        stored_rows = collect_sorted_rows(read_table(spark, str(tmp_path), name))
        assert [row[1] for row in stored_rows] == [monday, tuesday]


def test_incremental_corrections_match_full_mart_rebuild(
    spark, odd_dir, landed_dir, tmp_path
):
    merged_rows = run_sql(
        landed_dir, get_job_sql("upsert_history_corrections")
    ).to_pylist()
    merged_dir = write_tables(tmp_path, quote_history=merged_rows)
    rebuilt_mart = run_sql(merged_dir, get_job_sql("build_monthly_mart"))
    result = chains.run_correction_chain(spark, odd_dir).collect()
    assert_same_rows([row[:-2] for row in result], rebuilt_mart)
    changed_rows = [row for row in merged_rows if row["merge_action"] != "kept"]
    changed_day_counts = Counter(
        (row["series_id"], row["quote_date"].replace(day=1)) for row in changed_rows
    )
    assert {
        row[:2]: row.changed_days for row in result if row.changed_days
    } == changed_day_counts


@pytest.mark.parametrize(
    "stop", ["/find_corrections", "/merge_history", "/update_mart"]
)
def test_resumed_correction_rewrites_exactly_the_affected_months(spark, tmp_path, stop):
    load_date = date(2024, 5, 2)
    correction_response = make_feed_response(
        1, load_date, {date(2024, 1, 5): 10, date(2024, 2, 1): 39, load_date: 7}
    )
    history = make_daily_rows([10] * 100)
    data_dir = write_tables(
        tmp_path, quote_history=history, feed_responses=[correction_response]
    )

    def run_corrections() -> list[tuple]:
        mart_df = chains.run_correction_chain(spark, data_dir, warehouse_dir=data_dir)
        columns = ["avg_buy_price", "trend_direction", "changed_days", "mart_action"]
        return mart_df.orderBy("month_start").select(columns).collect()

    with crash_before_publish(stop):
        run_corrections()
    expected = [
        (10, "flat", 0, "kept"),
        (11, "up", 1, "updated"),
        (10, "down", 0, "follows"),
        (10, "flat", 0, "kept"),
        (7, "down", 1, "inserted"),
    ]
    assert run_corrections() == expected
    partition_dirs = (
        Warehouse(spark, data_dir, data_dir).table("monthly_mart").folders()
    )
    assert [
        name[-5:] for name in partition_dirs if name.startswith("write=000001")
    ] == ["01-01", "04-01"]
    if stop == "/update_mart":
        assert run_corrections() == [(*row[:2], 0, "kept") for row in expected]


def test_correction_chain_reads_lake_once_and_builds_each_month_once(spark, tmp_path):
    correction_response = make_feed_response(
        1, date(2024, 5, 2), {date(2024, 1, 5): 41}
    )
    data_dir = write_tables(
        tmp_path,
        quote_history=make_daily_rows([10] * 90),
        feed_responses=[correction_response],
    )
    with (
        rows_read(spark, "lake_quotes") as lake_counter,
        rows_read(spark, "quote_history") as history_counter,
        rows_computed(spark, monthly, "monthly_mart") as mart_counter,
    ):
        chains.run_correction_chain(spark, data_dir).collect()
    # The history is scanned once for the initial mart, once to find corrections, twice to partition
    # it by date, and once more, including the new row, to rebuild the two affected months.
    assert (lake_counter.value, history_counter.value, mart_counter.value) == (
        1,
        4 * 90 + 91,
        3 + 2,
    )


@pytest.mark.parametrize(
    "stop", [None, "quote_history/_commits/000002", "/merge_history"]
)
def test_corrections_are_appended_once_despite_duplicate_and_invalid_rows(
    spark, tmp_path, stop
):
    jan_1 = date(2024, 1, 1)
    jan_2 = date(2024, 1, 2)
    load_date = date(2024, 5, 2)
    # Synthetic edge cases: every row duplicated, null series IDs or dates, and NaN or null prices.
    history = [*make_daily_rows([10, NAN]), *make_daily_rows([5], series_id=None)] * 2
    corrections = [
        (1, jan_1, 20.0, 21.0, make_timestamp(load_date)),
        (1, jan_2, 40.0, 41.0, make_timestamp(jan_1)),
    ]
    lake_rows = [
        (series_id, load_date, make_timestamp(day), *values)
        for series_id, day, *values in corrections
    ]
    lake_rows += [
        (1, load_date, None, 1.0, 2.0, make_timestamp(load_date)),
        (2, load_date, make_timestamp(jan_1), NAN, None, make_timestamp(load_date)),
    ]
    data_dir = write_tables(
        tmp_path, quote_history=history, lake_quotes=lake_rows * 2, feed_responses=[]
    )
    if stop:
        with crash_before_publish(stop):
            chains.run_correction_chain(spark, data_dir, warehouse_dir=data_dir)
    mart_df = chains.run_correction_chain(spark, data_dir, warehouse_dir=data_dir)
    assert_same_rows(
        mart_df.select("series_id", "avg_buy_price", "changed_days", "mart_action"),
        [(1, 30.0, 2, "updated"), (None, 5.0, 0, "kept")],
    )
    assert_same_rows(
        read_table(spark, data_dir, "quote_history"), history + corrections
    )


@pytest.mark.parametrize(
    "stop",
    [
        "training_results/",
        "model_runs/_commits/000002",
        "/register",
        "/promote",
        "/forecasts/",
    ],
)
def test_resumed_weekly_chain_registers_no_duplicates(
    spark, odd_dir, whole_week, warehouse_dir, stop
):
    baseline_report, baseline_dir = whole_week
    with crash_before_publish(stop):
        chains.run_weekly_chain(spark, odd_dir, warehouse_dir=warehouse_dir)
    assert_same_rows(
        chains.run_weekly_chain(spark, odd_dir, warehouse_dir=warehouse_dir),
        baseline_report,
    )
    for name in ("model_versions", "model_runs", "model_artifacts", "forecasts"):
        resumed_df, baseline_df = (
            read_table(spark, root, name).drop("created_at", "started_at", "issued_at")
            for root in (warehouse_dir, baseline_dir)
        )
        assert_same_rows(resumed_df, baseline_df)


def test_weekly_chain_uses_completed_runs_and_ignores_abandoned_runs(
    spark, tmp_path, warehouse_dir
):
    def run_week(run_id: str, prices: list[float]):
        data_dir = write_tables(
            tmp_path / run_id, recent_quotes=make_daily_rows(prices)
        )
        report_df = chains.run_weekly_chain(
            spark, data_dir, warehouse_dir=warehouse_dir, run_id=run_id
        )
        return report_df.first()

    first_report = run_week("first", random_walk(60))
    with crash_before_publish("training_results/"):
        run_week("abandoned", random_walk(60, seed=1))
    improved_report = run_week("steady", [70.0] * 60)
    tied_report = run_week("equal", [80.0] * 60)
    assert (first_report.outcome, first_report.incumbent_rmse) == ("promoted", None)
    assert (improved_report.outcome, improved_report.incumbent_rmse) == (
        "promoted",
        first_report.new_best_rmse,
    )
    assert improved_report.new_best_rmse == 0
    assert (tied_report.outcome, tied_report.serving_run_id) == (
        "archived",
        improved_report.serving_run_id,
    )
