"""Read feed responses that a fetcher saved as individual XML files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import day


def read_payload_files(
    spark: SparkSession,
    payload_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read `request_date=DAY/series_id=ID/*.xml` files into the `feed_payloads` schema.

    Each file's modification time is used as `fetched_at` and hashed with its path to derive
    `payload_id`. Files outside the inclusive date range are not opened.
    """
    files = spark.read.format("binaryFile").load(payload_dir, pathGlobFilter="*.xml")
    if "request_date" not in files.columns:
        # Spark cannot infer the partition columns when there are no files.
        files = files.withColumns({"request_date": day(None), "series_id": F.lit(None)})
    in_range = F.col("request_date").between(
        day(start_date or date.min), day(end_date or date.max)
    )
    return files.filter(in_range).select(
        F.xxhash64("path", "modificationTime").alias("payload_id"),
        F.col("series_id").cast("bigint"),
        "request_date",
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("fetched_at"),
        "content",
    )
