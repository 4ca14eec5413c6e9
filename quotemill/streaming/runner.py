"""Helpers for reading tables as streams and running checkpointed streaming queries."""

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.execution import cached
from quotemill.operators.ranking import first_per_key
from quotemill.sources.catalog import LAYOUTS
from quotemill.sources.paths import StoragePath
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse

FILES_PER_BATCH_SETTING = "spark.quotemill.stream.filesPerBatch"
INTERVAL_SETTING = "spark.quotemill.stream.interval"
DEFAULT_FILES_PER_BATCH = 10_000


def read_stream(warehouse: Warehouse, name: str) -> DataFrame:
    """Stream the files arriving under `data_dir/NAME.parquet` using the table's declared schema."""
    if not warehouse.export(name).exists():
        raise FileNotFoundError(
            f"Found no {warehouse.export(name)} to read as a stream"
        )
    return _read_file_stream(warehouse, name)


def stream_table_changes(
    warehouse: Warehouse,
    stream_name: str,
    tables: Sequence[str],
    sink: Callable[..., None],
) -> None:
    """Stream changes to `tables` from both incoming files and other jobs' commits.

    `sink` receives one DataFrame per table for each micro-batch. Rewriting a partition redelivers
    its unchanged rows, so `sink` must be idempotent.
    """
    sources = []
    for table in tables:
        if not warehouse.holds(table):
            raise FileNotFoundError(f"Found no table {table} to read as a stream")
        table_streams = [
            _read_file_stream(warehouse, table),
            _commits(warehouse.table(table)),
        ]
        sources += [df.withColumn("table", F.lit(table)) for df in table_streams]

    def read_table_changes(table: str, batch_df: DataFrame) -> DataFrame:
        table_df = batch_df.filter(F.col("table") == table)
        versions = [
            row.version for row in table_df.select("version").dropna().collect()
        ]
        committed_df = warehouse.table(table).written_by(versions)
        return (
            table_df.filter(F.col("version").isNull())
            .select(*committed_df.columns)
            .unionByName(committed_df)
        )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            sink(*[read_table_changes(table, batch_df) for table in tables])

    stream_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sources
    )
    run_stream(warehouse, stream_name, stream_df, process_batch)


def run_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    sink: Callable[[DataFrame], None],
) -> None:
    """Pass each micro-batch of new or changed rows to `sink`, resuming from the last checkpoint.

    The query stops once it has caught up, unless `spark.quotemill.stream.interval` sets a polling
    interval. An interrupted batch is replayed on restart, so `sink` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        sink(batch_df)

    interval = warehouse.spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", str(warehouse.root / "_streams" / stream_name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_upsert_sink(
    table: Table, key_col: str, count_col: str
) -> Callable[[DataFrame], None]:
    """Return an upsert sink for a streaming aggregate whose `count_col` only increases per key."""

    def keep_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return first_per_key(
            existing_df.unionByName(updates_df), [key_col], [F.desc(count_col)]
        )

    return lambda batch_df: table.merge(batch_df, keep_latest)


def _read_file_stream(warehouse: Warehouse, name: str) -> DataFrame:
    spark = warehouse.spark
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    reader = spark.readStream.schema(LAYOUTS[name].columns)
    # Spark only streams a literal path if it is a directory, but a glob may match one file or none.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{_escape_glob(warehouse.data)}/{{{name}}}.parquet"
    )


def _commits(table: Table) -> DataFrame:
    """Stream the `version` of each commit to a table."""
    commit_files = table.path.spark.readStream.text(
        f"{_escape_glob(table.commits)}/*.json", wholetext=True
    )
    version = F.substring_index("_metadata.file_name", ".", 1)
    return commit_files.select(version.cast("int").alias("version"))


def _escape_glob(path: StoragePath) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))
