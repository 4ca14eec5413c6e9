"""Caching, concurrency and partitioning helpers that affect execution but never results."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.quotemill.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_summary(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but also clean up shuffle files on exit.

    Use this for small results of large shuffles. Spark would otherwise keep the files until its
    next garbage collection, while later steps add their own.
    """
    with cached(rows):
        yield rows
        # Get the RDD before unpersisting to reuse the cached lineage and avoid recomputation.
        rdd = rows.rdd
    rdd.cleanShuffleDependencies()


def collect_scalar(rows: DataFrame, agg_expr: Column) -> Any:
    """Collect one aggregate value so later filters can push it down to the scan as a literal."""
    return rows.agg(agg_expr).first()[0]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> None:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def get_partition_count(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Passing it explicitly stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_partition_count_by_rows(rows: DataFrame) -> int:
    """Return a partition count that keeps rows per task bounded as the input grows.

    This counts `rows`, so pass an untransformed table that can be counted from file metadata.
    """
    spark = rows.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(rows.count() / rows_per_task)
    )
