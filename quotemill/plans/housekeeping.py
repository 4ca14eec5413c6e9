"""Warehouse storage maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.catalog import LAYOUTS
from quotemill.sources.warehouse import Warehouse


def compact_table(spark: SparkSession, data_dir: str, *, table: str) -> DataFrame:
    """Compact a warehouse table in `data_dir` without changing its rows, and return it.

    Every append adds directories, so tables with daily or streaming appends become slow to open.
    """
    warehouse = Warehouse(spark, data_dir, data_dir)
    return warehouse.store(table, warehouse.read(table))


def list_superseded_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse directories in `data_dir` that are no longer referenced by any table.

    Jobs never delete data. These directories are safe to delete once no job is running and no
    reader is using an earlier version of their table.
    """
    warehouse = Warehouse(spark, data_dir, data_dir)
    tables = {
        name: warehouse.table(name)
        for name in warehouse.root.names()
        if name in LAYOUTS
    }
    folders = [
        (name, f"{table.path}/{folder}")
        for name, table in tables.items()
        for folder in table.superseded()
    ]
    return spark.createDataFrame(folders, "table_name string, folder string")
