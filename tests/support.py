"""Test helpers for building small input tables, comparing results and injecting job failures."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime, time, timedelta
from itertools import accumulate
from pathlib import Path
from random import Random
from types import ModuleType
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.sources.paths import StoragePath
from quotemill.sources.table import Table
from quotemill.sources.warehouse import read_table

NAN, INF = math.nan, math.inf

_ID = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_DAY, _TIME = pa.date32(), pa.timestamp("us")
_REAL_LIST = pa.list_(_REAL)
_QUOTE_COLUMNS = dict(
    series_id=_ID, quote_date=_DAY, buy_price=_REAL, sell_price=_REAL, loaded_at=_TIME
)

INPUT_COLUMNS = {
    "price_series": dict(
        series_id=_ID, series_name=_TEXT, currency=_TEXT, start_date=_DAY
    ),
    "feed_responses": dict(
        response_id=_ID,
        series_id=_ID,
        request_date=_DAY,
        fetched_at=_TIME,
        http_status=pa.int32(),
        body=_TEXT,
    ),
    "feed_payloads": dict(
        payload_id=_ID,
        series_id=_ID,
        request_date=_DAY,
        fetched_at=_TIME,
        content=pa.binary(),
    ),
    "lake_quotes": dict(
        series_id=_ID,
        load_date=_DAY,
        quote_ts=_TIME,
        buy_price=_REAL,
        sell_price=_REAL,
        written_at=_TIME,
    ),
    "quote_history": _QUOTE_COLUMNS,
    "recent_quotes": _QUOTE_COLUMNS,
    "model_runs": dict(
        run_id=_TEXT,
        series_id=_ID,
        batch_id=_ID,
        experiment=_TEXT,
        model=_TEXT,
        status=_TEXT,
        started_at=_TIME,
        rmse=_REAL,
        mae=_REAL,
    ),
    "model_versions": dict(
        series_id=_ID,
        model_name=_TEXT,
        model_version=_ID,
        run_id=_TEXT,
        stage=_TEXT,
        created_at=_TIME,
    ),
    "model_artifacts": dict(
        run_id=_TEXT,
        model=_TEXT,
        trained_through=_DAY,
        last_values=_REAL_LIST,
        last_errors=_REAL_LIST,
        coefficients=pa.struct(dict(ar=_REAL, ma=_REAL, sar=_REAL, sma=_REAL)),
        base_score=_REAL,
        trees=pa.list_(
            pa.struct(
                dict(
                    features=pa.list_(pa.int32()),
                    thresholds=_REAL_LIST,
                    leaves=_REAL_LIST,
                )
            )
        ),
    ),
    "forecast_log": dict(
        series_id=_ID,
        issued_at=_TIME,
        run_id=_TEXT,
        origin_date=_DAY,
        forecast_date=_DAY,
        forecast=_REAL,
    ),
}


def write_tables(data_dir: Path | str, **tables: Iterable[Sequence | Mapping]) -> str:
    """Append one Parquet file to each named input table. Rows may be tuples or dicts."""
    for name, rows in tables.items():
        columns = INPUT_COLUMNS[name]
        records = [
            row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
        ]
        path = Path(data_dir) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(records, pa.schema(columns))
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(table, path / "_incoming")
        (path / "_incoming").rename(path / f"{uuid4().hex}.parquet")
    return str(data_dir)


def read_input(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_stored_rows(spark: SparkSession, warehouse_dir: str, name: str) -> list[dict]:
    return [
        row.asDict(recursive=True)
        for row in read_table(spark, warehouse_dir, name).collect()
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        return pa.table(connection.sql(sql))


def make_timestamp(day: date, hours: float = 0) -> datetime:
    return datetime.combine(day, time()) + timedelta(hours=hours)


def make_daily_rows(
    prices: Iterable[float], series_id: int = 1, start: date = date(2024, 1, 1)
) -> list[tuple]:
    """Build one quote per day, with sell price = buy price + 1, loaded at 03:00 the next day."""
    daily_prices = (
        (start + timedelta(days=offset), price) for offset, price in enumerate(prices)
    )
    return [
        (series_id, day, float(price), price + 1.0, make_timestamp(day, 27))
        for day, price in daily_prices
    ]


def random_walk(length: int, seed: int = 0) -> list[float]:
    rng = Random(seed)
    return list(accumulate((rng.gauss(0, 1) for _ in range(length - 1)), initial=100.0))


def collect_by_series(df: DataFrame, column: str = "forecast") -> dict[int, list]:
    """Collect the values of `column` for each series, ordered by step."""
    values_by_series = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.step):
        values_by_series[row.series_id].append(row[column])
    return dict(values_by_series)


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns and then by float columns."""
    if isinstance(result, DataFrame):
        result = result.collect()
    elif isinstance(result, pa.Table):
        result = [row.values() for row in result.to_pylist()]

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        float_values = [value for value, is_float in zip(row, float_mask) if is_float]
        return non_float_keys, [
            (value is None, INF if value != value else value) for value in float_values
        ]

    rows = [tuple(row) for row in result]
    float_mask = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, abs_tol: float = 1e-9) -> None:
    """Assert the rows are equal as multisets; floats may differ by 1e-9 relative or `abs_tol`."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            (
                pytest.approx(value, rel=1e-9, abs=abs_tol, nan_ok=True)
                if isinstance(value, float) or _is_float_list(value)
                else value
            )
            for value in expected_row
        ]
        assert (
            actual_row == expected_row or list(actual_row) == approx_row
        ), f"{actual_row} instead of {expected_row}"


def _is_float_list(value) -> bool:
    return isinstance(value, list) and any(
        isinstance(element, float) for element in value
    )


def list_data_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


@contextmanager
def folders_opened() -> Iterator[set[str]]:
    """Gather the period folders, such as `quote_year=2024-01-01`, that tables read in the block."""
    scanned_partitions = set()
    original_scan = Table._scan

    def recording_scan(table: Table, folders: Sequence[str]) -> DataFrame:
        scanned_partitions.update(
            folder.partition("/")[2] for folder in folders if "/" in folder
        )
        return original_scan(table, folders)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_scan", recording_scan)
        yield scanned_partitions


@contextmanager
def rows_read(spark: SparkSession, name: str) -> Iterator[Accumulator]:
    """Count the rows Spark reads from a table's partitions or initial export, including rescans."""
    counter = spark.sparkContext.accumulator(0)
    original_scan = Table._scan
    original_initial_rows = Table._initial_rows

    def wrap_with_counter(read: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        def read_and_count(table: Table, *args) -> DataFrame:
            df = read(table, *args)
            return (
                _with_row_counter(df, counter)
                if str(table.path).endswith(f"/{name}")
                else df
            )

        return read_and_count

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_scan", wrap_with_counter(original_scan))
        patch.setattr(Table, "_initial_rows", wrap_with_counter(original_initial_rows))
        yield counter


@contextmanager
def rows_computed(
    spark: SparkSession, module: ModuleType, name: str
) -> Iterator[Accumulator]:
    """Count an operator's output rows, including any that Spark recomputes."""
    counter = spark.sparkContext.accumulator(0)
    operator = getattr(module, name)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            module, name, lambda *args: _with_row_counter(operator(*args), counter)
        )
        yield counter


def _with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    @F.udf("boolean")
    def count_row() -> bool:
        counter.add(1)
        return True

    return df.filter(count_row.asNondeterministic()())


def make_feed_response(
    response_id: int, request_date: date, prices: Mapping[date, float]
) -> tuple:
    """Build a synthetic response for series 1, fetched at noon, with sell price = buy price + 1."""
    records = "".join(
        f'<Record Date="{day:%d.%m.%Y}" Code="1"><Buy>{buy}</Buy><Sell>{buy + 1}</Sell></Record>'
        for day, buy in prices.items()
    )
    return (
        response_id,
        1,
        request_date,
        make_timestamp(request_date, 12),
        200,
        f"<Metall>{records}</Metall>",
    )


def crash_before_publish(marker: str) -> AbstractContextManager:
    """Inject and expect a crash just before the commit or marker file at this path is published."""
    return _inject_crash(marker, publishes=False)


def crash_after_publish(marker: str) -> AbstractContextManager:
    """Inject and expect a crash just after the commit or marker file at this path is published."""
    return _inject_crash(marker, publishes=True)


@contextmanager
def _inject_crash(marker: str, publishes: bool):
    original_publish = StoragePath.publish

    def failing_publish(directory: StoragePath, name: str, text: str = "") -> None:
        is_crash_point = marker in f"{directory}/{name}"
        if publishes or not is_crash_point:
            original_publish(directory, name, text)
        if is_crash_point:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoragePath, "publish", failing_publish)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
