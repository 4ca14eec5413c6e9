import gzip
import io
import zlib
from pathlib import Path

import pytest

from quotemill.llm.queries import warc_round_trip
from quotemill.llm.warc import MANIFEST_FILENAME, read_warc, restore_pages, write_warc
from quotemill.llm.warc_records import Capture, format_record, parse_records, sha256
from quotemill.sources.paths import StoragePath
from quotemill.statements import get_job_sql
from tests.llm.corpus import make_df, generate_text
from tests.support import assert_same_rows, run_sql

PAGE_SCHEMA = "page_id long, url string, html string, shard string"
DUPLICATE_HTML = "é" * 50
PAGES = [
    (9, "http://a.example/", DUPLICATE_HTML),
    (3, "http://z.example/", DUPLICATE_HTML),
    (5, None, DUPLICATE_HTML),
    (5, None, DUPLICATE_HTML),
    (6, "http://b.example/", "x" * 99),
    (7, "http://b.example/", "x" * 99),
    (8, "http://c.example/ä", None),
    (None, "", ""),
    (1, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (2, "http://e.example/", generate_text(2, 200_000)),
    *[(100 + n, f"http://f.example/{n % 7}", generate_text(n, 300)) for n in range(40)],
]
OPTIONS = {"min_shards": 3, "file_bytes": 8000}


def make_pages_df(spark, rows=PAGES):
    return make_df(spark, [(*row, "clash") for row in rows], PAGE_SCHEMA)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> tuple[Path, list[dict]]:
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    return archive_dir, write_warc(make_pages_df(spark), str(archive_dir), **OPTIONS)


def test_round_trip_restores_all_pages(spark, archive):
    restored = restore_pages(read_warc(spark, str(archive[0]))).collect()
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert sorted(map(tuple, restored), key=repr) == sorted(expected, key=repr)


def test_deduplicates_100_byte_payloads_keeping_lowest_page_id(spark, archive):
    records = read_warc(spark, str(archive[0])).collect()
    revisits = [row for row in records if row.record_type == "revisit"]
    assert sorted((row.page_id, row.refers_to) for row in revisits) == [
        (5, 3),
        (5, 3),
        (9, 3),
    ]
    payload_fields = {
        (row.payload, row.payload_bytes, row.payload_digest) for row in revisits
    }
    assert payload_fields == {(None, 100, sha256(DUPLICATE_HTML.encode()))}
    assert len({row.record_id for row in records}) == len(PAGES)


def test_files_roll_over_by_compressed_size_and_preserve_url_order(archive):
    archive_dir, manifest_entries = archive
    sort_keys = []
    for entry in manifest_entries:
        content = (archive_dir / entry["name"]).read_bytes()
        assert (len(content), sha256(content)) == (entry["bytes"], entry["sha256"])
        assert len(content) <= OPTIONS["file_bytes"] or entry["records"] == 1
        while content:
            decompressor = zlib.decompressobj(31)
            (record,) = parse_records(io.BytesIO(decompressor.decompress(content)))
            sort_keys.append((record.url is not None, record.url, record.page_id))
            content = decompressor.unused_data
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == len(PAGES)
    assert (
        len(manifest_entries) > len({entry["shard"] for entry in manifest_entries}) == 3
    )
    assert not list((archive_dir / "_temporary").iterdir())


def test_interrupted_write_is_not_committed_and_retry_is_byte_identical(
    spark, archive, tmp_path, monkeypatch
):
    def failing_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "publish", failing_publish)
        write_warc(make_pages_df(spark, PAGES[:20]), str(tmp_path), **OPTIONS)
    assert not (tmp_path / MANIFEST_FILENAME).exists()
    write_warc(
        make_pages_df(spark, PAGES[::-1]).repartition(5), str(tmp_path), **OPTIONS
    )
    assert (tmp_path / MANIFEST_FILENAME).read_bytes() == (
        archive[0] / MANIFEST_FILENAME
    ).read_bytes()


def test_committed_archive_cannot_be_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark), str(archive[0]))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path), min_shards=2) == []
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_prevents_url_header_injection_and_detects_corruption():
    # The malicious URL and the corrupted records are synthetic test data.
    capture = Capture(1, "http://a.example/\r\nWARC-Type: revisit", sha256(b"payload"))
    serialized = format_record(capture, b"payload", "1970-01-01T00:00:00Z", None, 0)
    (record,) = parse_records(gzip.open(io.BytesIO(gzip.compress(serialized))))
    assert (record.record_type, record.url) == (
        "response",
        "http://a.example/%0D%0AWARC-Type:%20revisit",
    )
    for corrupted in (
        serialized.replace(b"payload", b"pbyload"),
        serialized[:-6],
        b"junk" + serialized,
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupted)))


def test_round_trip_matches_reference_sql(spark, tiny_dir):
    expected = run_sql(tiny_dir, get_job_sql("warc_round_trip"))
    assert_same_rows(warc_round_trip(spark, tiny_dir), expected)
