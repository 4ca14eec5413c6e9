"""Read and write sharded WARC archives that are byte-identical for the same pages and options.

Records are range-partitioned and sorted by URL, and one task writes each shard's files. A task
writes each file under a temporary name and renames it to include its digest, so retried and
speculative tasks are idempotent. The archive is committed once `manifest.json` lists its files.
"""

import gzip
import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.batches import MIB
from quotemill.llm.ranges import range_partition_id
from quotemill.llm.warc_records import (
    Capture,
    Record,
    format_record,
    parse_records,
    sha256,
)
from quotemill.sources.paths import StoragePath
from quotemill.sources.scratch import materialize

MANIFEST_FILENAME = "manifest.json"

_TEMP_DIR = "_temporary"
_FILE_SCHEMA = "name string, shard int, records long, bytes long, sha256 string"
_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, payload binary, "
    "payload_bytes long, payload_digest string, refers_to long, refers_to_record string, "
    "file string"
)
_HEADER_BYTES = 600
_READ_BATCH_BYTES = 4 * MIB


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_shards: int = 16,
    shard_bytes: int = 1024 * MIB,
    file_bytes: int = 128 * MIB,
    min_revisit_bytes: int = 100,
    compression_level: int = 4,
) -> list[dict]:
    """Archive `pages` (page_id, url, html) in the directory `path` and return the manifest entries.

    Each shard holds about `shard_bytes` before compression. Each record is a gzip member, and files
    roll over before exceeding `file_bytes`; an oversized record gets its own file. Payloads of at
    least `min_revisit_bytes` are deduplicated: the page with the smallest page_id is written as a
    response record and the others as revisit records.

    Null html becomes an empty payload. Null ids and URLs round-trip as null, and null ids sort
    first. Spaces and control characters in URLs are percent-encoded. Duplicate rows each get a
    record, other columns are ignored, and empty input produces an empty manifest. A committed
    archive is never overwritten. `path` must be on a filesystem that pyarrow supports.
    """
    archive_dir = StoragePath(pages.sparkSession, path)
    if (archive_dir / MANIFEST_FILENAME).exists():
        raise FileExistsError(f"{path} already holds an archive")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    metadata_columns = {"digest": F.sha2("payload", 256), "size": F.length("payload")}
    captures = materialize(pages.withColumns(metadata_columns).drop("payload"))
    total_bytes = captures.agg(F.sum(F.col("size") + _HEADER_BYTES)).first()[0] or 0
    shard_count = max(min_shards, math.ceil(total_bytes / shard_bytes))
    # Each revisit marker row sorts just before its page. This avoids a join, so the payloads are
    # shuffled only once.
    sorted_pages = (
        pages.unionByName(
            _find_revisits(captures, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn(
            "shard", range_partition_id(captures, shard_count, "url", "page_id")
        )
        .repartitionById(shard_count, "shard")
        .sortWithinPartitions("shard", "url", "page_id", F.asc_nulls_first("payload"))
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    uri = archive_dir.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, key=lambda row: row["shard"]):
            records = _format_records(shard_rows, date)
            members = (
                gzip.compress(record, compression_level, mtime=0) for record in records
            )
            entries = list(_write_rolling_files(members, uri, shard, file_bytes))
            yield pa.RecordBatch.from_pylist(entries, file_schema)

    file_schema = to_arrow_schema(StructType.fromDDL(_FILE_SCHEMA))
    written_files = sorted_pages.mapInArrow(write_partition, _FILE_SCHEMA).collect()
    entries = [entry.asDict() for entry in sorted(written_files)]
    archive_dir.publish(
        MANIFEST_FILENAME, "".join(f"{json.dumps(entry)}\n" for entry in entries)
    )
    return entries


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the files listed in the archive's manifest, returning one row per record.

    Files are streamed, and a digest or record count mismatch fails the task. A revisit has a null
    `payload`; its `payload_bytes` and `payload_digest` are those of the page in `refers_to`.
    """
    archive_dir = StoragePath(spark, path)
    manifest = spark.read.schema(_FILE_SCHEMA).json(
        str(archive_dir / MANIFEST_FILENAME), mode="FAILFAST"
    )
    uri = archive_dir.uri()
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for records in _batch_records(_read_file(uri, entry)):
                columns = [*zip(*records), [entry["name"]] * len(records)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild pages (page_id, url, html) from records, resolving revisits to their payloads."""
    responses = records.where(F.col("record_type") == "response")
    payloads = responses.select(F.col("record_id").alias("refers_to_record"), "payload")
    revisits = records.drop("payload").join(payloads, "refers_to_record")
    page_columns = ["page_id", "url", F.col("payload").cast("string").alias("html")]
    return responses.select(page_columns).unionByName(revisits.select(page_columns))


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages that duplicate an earlier page's payload, with that page as `original`."""
    capture = F.struct("page_id", "url", "digest")
    originals = materialize(
        captures.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(capture).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    duplicates = captures.join(originals, "digest").where(capture != F.col("original"))
    return duplicates.select("page_id", "url", "original")


def _format_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    for page_key, page_rows in groupby(
        rows, key=lambda row: (row["page_id"], row["url"])
    ):
        originals, repeat_counts = {}, {}
        for row in page_rows:
            if original := row["original"]:
                originals[original["digest"]] = Capture(**original)
                continue
            digest = sha256(row["payload"])
            repeat_counts[digest] = repeat_counts.get(digest, -1) + 1
            yield format_record(
                Capture(*page_key, digest),
                row["payload"],
                date,
                originals.get(digest),
                repeat_counts[digest],
            )


def _write_rolling_files(
    members: Iterator[bytes], uri: str, shard: int, file_bytes: int
) -> Iterator[dict]:
    """Write a shard's gzip members, rolling over by size, and yield a manifest entry per file."""
    fs, archive_dir = _resolve_filesystem(uri)
    fs.create_dir(f"{archive_dir}/{_TEMP_DIR}")
    member, file_index = next(members, None), 0
    while member:
        temp_path = f"{archive_dir}/{_TEMP_DIR}/{uuid4().hex}"
        digest = hashlib.sha256()
        size = 0
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=MIB
        ) as stream:
            while member and (not record_count or size + len(member) <= file_bytes):
                stream.write(member)
                digest.update(member)
                size, record_count, member = (
                    size + len(member),
                    record_count + 1,
                    next(members, None),
                )
        checksum = digest.hexdigest()
        name = f"pages-{shard:06d}-{file_index:05d}-{checksum[:16]}.warc.gz"
        fs.move(temp_path, f"{archive_dir}/{name}")
        yield {
            "name": name,
            "shard": shard,
            "records": record_count,
            "bytes": size,
            "sha256": checksum,
        }
        file_index += 1


def _read_file(uri: str, entry: dict) -> Iterator[Record]:
    fs, archive_dir = _resolve_filesystem(uri)
    count = 0
    with (
        fs.open_input_stream(
            f"{archive_dir}/{entry['name']}", compression=None
        ) as compressed,
        gzip.open(compressed) as stream,
    ):
        for record in parse_records(stream):
            count += 1
            yield record
    if count != entry["records"]:
        raise ValueError(
            f"{entry['name']} has {count} records instead of {entry['records']}"
        )


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += _HEADER_BYTES + len(record.payload or b"")
        if size >= _READ_BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
