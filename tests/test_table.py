from contextlib import nullcontext
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemill.plans.housekeeping import compact_table, list_superseded_folders
from quotemill.sources.catalog import LAYOUTS
from quotemill.sources.scratch import materialize, get_checkpoint_dir
from quotemill.sources.warehouse import Warehouse, read_table
from tests.support import (
    assert_same_rows,
    make_daily_rows,
    list_data_files,
    folders_opened,
    crash_before_publish,
    write_tables,
)

KEY = ["series_id", "quote_date"]
ROWS = make_daily_rows(range(500), start=date(2023, 1, 1))


@pytest.fixture
def table(spark, tmp_path, warehouse_dir):
    data_dir = write_tables(tmp_path, quote_history=reversed(ROWS))
    return Warehouse(spark, data_dir, warehouse_dir).table("quote_history")


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, LAYOUTS["quote_history"].columns)


def periods(table) -> list[str]:
    return sorted(folder.partition("/")[2] for folder in table.folders())


def test_table_is_initialized_from_export_and_sorted_by_date(table, warehouse_dir):
    assert not table.exists()
    assert_same_rows(table.read(), ROWS)
    table.create()
    assert periods(table) == ["quote_year=2023-01-01", "quote_year=2024-01-01"]
    assert_same_rows(table.read(), ROWS)
    assert table.last_day() == ROWS[-1][1]
    for path in list_data_files(warehouse_dir):
        dates = pq.ParquetFile(path).read()["quote_date"].to_pylist()
        assert dates == sorted(dates)


def test_date_range_read_prunes_partitions(table):
    table.create()
    january_df = table.read(date(2024, 1, 1), date(2024, 1, 31))
    assert january_df.count() == 31
    assert all("quote_year=2024" in path for path in january_df.inputFiles())


def test_upsert_splits_year_partition_then_rewrites_only_affected_month(table, frame):
    table.create()
    table.upsert(frame(make_daily_rows([-1], start=date(2024, 2, 3))), KEY)
    assert periods(table) == [
        *[f"quote_month=2024-0{month}-01" for month in range(1, 6)],
        "quote_year=2023-01-01",
    ]
    partitions_before = set(table.folders())
    revised_rows = make_daily_rows([-2], start=date(2024, 2, 3))
    table.upsert(frame(revised_rows), KEY)
    (rewritten_partition,) = set(table.folders()) - partitions_before
    assert rewritten_partition.endswith("quote_month=2024-02-01")
    assert_same_rows(
        table.read(), [row for row in ROWS if row[1] != date(2024, 2, 3)] + revised_rows
    )


def test_crash_before_commit_preserves_rows_and_retry_succeeds(table, frame):
    table.create()
    with crash_before_publish("_commits"):
        table.replace(frame(ROWS[:3]))
    assert_same_rows(table.read(), ROWS)
    table.replace(frame(ROWS[:3]))
    assert_same_rows(table.read(), ROWS[:3])


def test_replace_retains_files_for_earlier_snapshots(
    spark, table, frame, warehouse_dir
):
    table.create()
    snapshot_df = table.read()
    files = list_data_files(warehouse_dir)
    folders = table.folders()
    table.replace(frame([]))
    assert table.read().count() == 0
    assert_same_rows(snapshot_df, ROWS)
    assert files <= list_data_files(warehouse_dir)
    assert_same_rows(
        list_superseded_folders(spark, warehouse_dir),
        [("quote_history", f"{table.path}/{folder}") for folder in folders],
    )


def test_rewrite_fails_on_concurrent_commit(table, frame):
    table.create()

    def commit_concurrent_write(existing_df):
        table.replace(frame(ROWS[:2]))
        return existing_df

    with pytest.raises(FileExistsError):
        table.rewrite([date(2024, 1, 1)], commit_concurrent_write)
    assert_same_rows(table.read(), ROWS[:2])


def test_appends_are_visible_and_compaction_merges_them(
    spark, table, frame, warehouse_dir
):
    table.replace(frame([]))
    for count in range(1, 10):
        table.append(frame([ROWS[count]]))
        assert len(table.folders()) == count
    assert_same_rows(
        compact_table(spark, warehouse_dir, table="quote_history"), ROWS[1:10]
    )
    assert periods(table) == ["quote_year=2023-01-01"]


def test_append_new_scans_only_writes_after_given_version(table, frame):
    table.create()
    version = table.version()
    new_rows = make_daily_rows([1, 2], series_id=2)
    table.append(frame(new_rows[:1]))
    with folders_opened() as scanned_partitions:
        assert_same_rows(
            table.append_new(frame(new_rows), KEY, absent_at=version), new_rows[1:]
        )
    assert scanned_partitions == {"quote_month=2024-01-01"}
    assert_same_rows(table.read(), ROWS + new_rows)


def test_write_produces_few_files_in_global_date_order(table, frame, warehouse_dir):
    rows = [
        row for series_id in range(6) for row in make_daily_rows(range(1500), series_id)
    ]
    table.replace(frame(rows).repartition(16))
    files = sorted(list_data_files(warehouse_dir))
    assert len(files) < 8 + len(periods(table))
    dates = [
        day
        for path in files
        for day in pq.ParquetFile(path).read()["quote_date"].to_pylist()
    ]
    assert dates == sorted(row[1] for row in rows)


def test_reads_only_requested_dates_from_year_partition(table, frame):
    table.create()
    assert_same_rows(
        table.read_around(frame([ROWS[40], ROWS[300]])), [ROWS[40], ROWS[300]]
    )
    assert_same_rows(
        table.read_periods([date(2023, 1, 1), date(2023, 2, 9)]), ROWS[:59]
    )


def test_expire_keeps_cutoff_date(table):
    table.create()
    table.expire(date(2024, 2, 29))
    assert_same_rows(table.read(), [row for row in ROWS if row[1] >= date(2024, 2, 29)])


def test_read_table_prefers_warehouse_over_export(spark, tmp_path, frame):
    data_dir = write_tables(tmp_path, quote_history=ROWS)
    Warehouse(spark, data_dir, data_dir).store("quote_history", frame(ROWS[:1]))
    assert_same_rows(read_table(spark, data_dir, "quote_history"), ROWS[:1])


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="recent_quotes.parquet"):
        read_table(spark, str(tmp_path), "recent_quotes")


def test_materialize_truncates_lineage_using_checkpoint_dir(spark):
    materialized_df = materialize(
        spark.range(5).select((F.col("id") * 2).alias("double"))
    )
    assert_same_rows(materialized_df, [(0,), (2,), (4,), (6,), (8,)])
    checkpoint_dir = Path(str(get_checkpoint_dir(spark)).removeprefix("file:"))
    assert all(f"{checkpoint_dir}/" in path for path in materialized_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_chain_resumes_interrupted_runs_with_original_options(spark, tmp_path):
    warehouse, executed_stages, should_fail = (
        Warehouse(spark, str(tmp_path), str(tmp_path)),
        [],
        True,
    )

    def run_stages(journal, day: date) -> None:
        journal.once("first", lambda: executed_stages.append(f"first {day.day}"))
        if should_fail:
            raise InterruptedError
        journal.once("second", lambda: executed_stages.append(f"second {day.day}"))

    def run_chain(day: int, run_id: str | None = None) -> list[str]:
        executed_stages.clear()
        with pytest.raises(InterruptedError) if should_fail else nullcontext():
            warehouse.chain("job", "quote_history").run(
                run_stages, run_id, day=date(2024, 1, day)
            )
        return executed_stages

    assert run_chain(1) == ["first 1"]
    assert run_chain(1) == []
    assert run_chain(2) == []
    should_fail = False
    assert run_chain(3) == ["second 1", "first 2", "second 2", "first 3", "second 3"]
    should_fail = True
    assert run_chain(3) == ["first 3"]
    should_fail = False
    write_tables(tmp_path, quote_history=ROWS)
    assert run_chain(3) == ["second 3", "first 3", "second 3"]
    assert run_chain(4, "daily/05:00") == ["first 4", "second 4"]
    assert run_chain(4, "daily/05:00") == []
    with pytest.raises(ValueError, match="other options"):
        run_chain(5, "daily/05:00")
