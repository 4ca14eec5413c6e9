"""Read and write relational warehouse tables over JDBC."""

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

JDBC_CONFIG_PREFIX = "spark.quotemill.jdbc"

_CREDENTIAL_KEYS = ("user", "password")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
_JDBC_BATCH_SIZE = 10_000


class Database:
    """A JDBC database that Spark reads and writes using at most `connections` connections.

    Credentials default to the session's `spark.quotemill.jdbc.user` and `.password`, which keeps
    secrets out of URLs and command lines. Values in `properties` take precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        credentials = {
            key: spark.conf.get(f"{JDBC_CONFIG_PREFIX}.{key}", None)
            for key in _CREDENTIAL_KEYS
        }
        self.properties = {
            key: value for key, value in credentials.items() if value
        } | (properties or {})
        self.connections = connections

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an embedded in-memory Derby database for test runs, with no server or open port."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "Executors cannot reach an in-process database; pass a JDBC URL"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid4().hex};create=true")

    def read(self, schema: str, table: str, split_by: str = "series_id") -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer or date column `split_by`."""
        qualified_name = _quote_identifiers(schema, table)
        column = _quote_identifiers(split_by)
        with self._transaction() as connection:
            bounds = connection.createStatement().executeQuery(
                f"SELECT MIN({column}), MAX({column}) FROM {qualified_name}"
            )
            bounds.next()
            lower_bound = bounds.getString(1)
            upper_bound = bounds.getString(2)
        reader = self.spark.read.option("fetchsize", _JDBC_BATCH_SIZE)
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return reader.jdbc(self.url, qualified_name, properties=self.properties)

    def replace(self, schema: str, table: str, df: DataFrame) -> None:
        """Overwrite a table with the distinct rows of `df`, creating the schema and table if needed.

        Tasks load a staging table in parallel, and a single transaction copies it to the target, so
        a failed write leaves the existing rows intact. A task retried after committing stages its
        rows twice, so the copy deduplicates them.
        """
        target = _quote_identifiers(schema, table)
        staging_name = f"{table}_{uuid4().hex[:12]}"
        staging = _quote_identifiers(schema, staging_name)
        columns = ", ".join(_quote_identifiers(column) for column in df.columns)
        self._create_schema(schema)
        empty_df = df.filter("false")
        empty_df.write.jdbc(self.url, target, "ignore", self.properties)
        empty_df.write.jdbc(self.url, staging, "error", self.properties)
        try:
            writer = df.write.options(
                numPartitions=self.connections, batchsize=_JDBC_BATCH_SIZE
            )
            writer.jdbc(self.url, staging, "append", self.properties)
            self._execute(
                f"DELETE FROM {target}",
                f"INSERT INTO {target} ({columns}) SELECT DISTINCT {columns} FROM {staging}",
            )
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _create_schema(self, schema: str) -> None:
        with self._transaction() as connection:
            existing_schemas = connection.getMetaData().getSchemas()
            while existing_schemas.next():
                if existing_schemas.getString("TABLE_SCHEM") == schema:
                    return
            connection.createStatement().executeUpdate(
                f"CREATE SCHEMA {_quote_identifiers(schema)}"
            )

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _quote_identifiers(*names: str) -> str:
    for name in names:
        if not _IDENTIFIER.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain SQL identifier")
    return ".".join(f'"{name}"' for name in names)
