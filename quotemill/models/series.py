"""Utilities for collecting prices into one array per series and fitting models on those arrays."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.execution import get_partition_count
from quotemill.functions.arrays import tail, without_tail
from quotemill.policy import HORIZON, MIN_QUOTES

# Prices fitted per block: enough to amortize numpy's call overhead, few enough to stay in cache.
BLOCK_VALUES = 16_384

FitFunction = Callable[[np.ndarray], Sequence[np.ndarray | pa.Array]]


def collect_price_arrays(quotes: DataFrame) -> DataFrame:
    """Collect each series' `dates` and buy `prices` into arrays, oldest first.

    Array length is bounded by the number of calendar days covered.
    """
    points = F.sort_array(F.collect_list(F.struct("quote_date", "buy_price")))
    return (
        quotes.repartition(get_partition_count(quotes), "series_id")
        .groupBy("series_id")
        .agg(points.alias("points"))
        .select(
            "series_id",
            F.col("points.quote_date").alias("dates"),
            F.col("points.buy_price").alias("prices"),
        )
    )


def is_trainable() -> Column:
    return F.size("prices") >= MIN_QUOTES


def with_holdout(series: DataFrame) -> DataFrame:
    """Filter to trainable series and add `training`: the prices before the holdout period."""
    return series.filter(is_trainable()).withColumn(
        "training", without_tail(F.col("prices"), HORIZON)
    )


def explode_holdout(series: DataFrame, forecasts: Column) -> DataFrame:
    """Return one row per holdout quote, with the corresponding element of `forecasts`."""
    index = F.col("index")
    return series.select(
        "series_id",
        tail(F.col("dates"), HORIZON).alias("held_dates"),
        tail(F.col("prices"), HORIZON).alias("held_prices"),
        F.posexplode(forecasts).alias("index", "forecast"),
    ).select(
        "series_id",
        (index + 1).alias("step"),
        F.col("held_dates")[index].alias("quote_date"),
        F.col("held_prices")[index].alias("actual"),
        "forecast",
    )


def forecast_rows(
    series: DataFrame, last_date: Column, forecasts: Column, *extra_columns: str
) -> DataFrame:
    """Explode `forecasts` into one row per calendar day after `last_date`."""
    step = F.col("index") + 1
    return series.select(
        "series_id",
        last_date.alias("origin"),
        *extra_columns,
        F.posexplode(forecasts).alias("index", "forecast"),
    ).select(
        "series_id",
        step.alias("step"),
        F.date_add("origin", step).alias("forecast_date"),
        *extra_columns,
        "forecast",
    )


def with_fit(
    series: DataFrame, prices_column: str, fit_fn: FitFunction, fit_schema: str
) -> DataFrame:
    """Apply `fit_fn` to the arrays in `prices_column` and append the columns in `fit_schema`.

    `fit_fn` takes a matrix with one series per row, left-padded with NaN, and returns one array
    per field. A series' padding depends only on its own length, so its result is independent of
    the other series in the partition.
    """
    schema = StructType([*series.schema, *StructType.fromDDL(fit_schema)])
    column_names = schema.names

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, matrix in _iter_padded_blocks(batch, prices_column):
                with np.errstate(all="ignore"):
                    fit_columns = [to_arrow(field) for field in fit_fn(matrix)]
                yield pa.RecordBatch.from_arrays(
                    [*block.columns, *fit_columns], column_names
                )

    return series.mapInArrow(fit_batches, schema)


def to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to an Arrow list array."""
    if isinstance(values, pa.Array):
        return values
    flat = pa.array(values.ravel())
    return flat if values.ndim == 1 else split_into_lists(flat, values.shape[-1])


def split_into_lists(values: pa.Array, size: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, size, dtype=np.int32), values
    )


def _iter_padded_blocks(
    batch: pa.RecordBatch, prices_column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    lengths = batch[prices_column].value_lengths().to_numpy()
    # Four length buckets per power of two limit padding to 20% of a long series' row.
    bucket_steps = 2 ** np.maximum(np.log2(lengths).astype(int) - 2, 5)
    widths = np.ceil(lengths / bucket_steps).astype(int) * bucket_steps
    for width in np.unique(widths):
        row_indices = np.flatnonzero(widths == width)
        block_count = min(
            len(row_indices), 1 + len(row_indices) * width // BLOCK_VALUES
        )
        for block_indices in np.array_split(row_indices, block_count):
            block = batch.take(block_indices)
            matrix = np.full((len(block_indices), width), np.nan)
            is_price = np.arange(width) >= width - lengths[block_indices, None]
            matrix[is_price] = block[prices_column].flatten().to_numpy()
            yield block, matrix
