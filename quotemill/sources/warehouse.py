"""Access to named tables: the source Parquet exports and the warehouse tables jobs maintain."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.catalog import LAYOUTS
from quotemill.sources.journal import RunHistory
from quotemill.sources.paths import StoragePath
from quotemill.sources.scratch import create_scratch_dir
from quotemill.sources.table import Table


class Warehouse:
    """Reads and writes the tables under `warehouse_dir`.

    A table that has not been written yet is initialized from `data_dir/NAME.parquet`, a read-only
    file or directory. Without a `warehouse_dir`, the job is a dry run and its tables are
    temporary, lasting only as long as the Spark application.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ):
        self.spark = spark
        self.data = StoragePath(spark, data_dir)
        self.root = (
            StoragePath(spark, warehouse_dir)
            if warehouse_dir
            else create_scratch_dir(spark)
        )

    def table(self, name: str, initial_df: DataFrame | None = None) -> Table:
        """Return a writable table. A missing one starts from `initial_df`, its export or empty."""
        layout = LAYOUTS[name]
        path = self.root / name
        export_path = self.export(name)
        if (
            initial_df is None
            and export_path.exists()
            and not Table(path, layout).exists()
        ):
            initial_df = self.spark.read.schema(layout.columns).parquet(
                str(export_path)
            )
        return Table(path, layout, initial_df)

    def read(
        self, name: str, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Read the current rows of a required table, raising FileNotFoundError if it is missing."""
        if not self.holds(name):
            raise FileNotFoundError(
                f"Found neither {self.root / name} nor {self.export(name)}"
            )
        return self.table(name).read(first, last)

    def holds(self, name: str) -> bool:
        """Return whether the table exists in the warehouse or as an export."""
        return (
            self.export(name).exists()
            or Table(self.root / name, LAYOUTS[name]).exists()
        )

    def chain(self, name: str, *input_tables: str) -> RunHistory:
        """Return the run history of a resumable job that reads but never writes `input_tables`."""
        input_state = [
            [
                Table(self.root / table, LAYOUTS[table]).version(),
                self.export(table).size(),
            ]
            for table in input_tables
        ]
        return RunHistory(self.root / "_runs" / name, input_state)

    def export(self, name: str) -> StoragePath:
        return self.data / f"{name}.parquet"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows."""
        table = Table(self.root / name, LAYOUTS[name])
        table.replace(df)
        return table.read()


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Read a table for a report. `data_dir` may contain exports, a warehouse or both."""
    return Warehouse(spark, data_dir, data_dir).read(name, first, last)
