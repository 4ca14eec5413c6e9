"""Parse and validate XML feed responses, and build landing rows for the data lake."""

import codecs
import re
from datetime import date
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.functions.dates import (
    day,
    date_sequence,
    format_folder_date,
    format_request_date,
)
from quotemill.functions.feed_text import parse_date, parse_price
from quotemill.operators.joins import anti_join
from quotemill.operators.ranking import first_per_key
from quotemill.policy import METAL_CODE

HTTP_OK = 200
VERDICT_OK = "ok"

# Lineage columns identifying the response or saved file that a landed row came from.
SOURCE_ID_COLUMNS = ["response_id", "payload_id"]

_REQUEST_KEY = ["series_id", "request_date"]
_TEXT_FIELDS = [(name, pa.string()) for name in ("code", "date", "buy", "sell")]
_RAW_RECORDS_TYPE = pa.list_(pa.struct([("record_no", pa.int32()), *_TEXT_FIELDS]))
_DOCUMENT_TYPE = pa.struct([("feed_name", pa.string()), ("records", _RAW_RECORDS_TYPE)])

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_DECLARED_ENCODING = re.compile(rb"""<\?xml\s[^>]*?\bencoding\s*=\s*["']([^"']*)""")


def _decode_content(content: bytes) -> str | None:
    bom_encodings = (
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    )
    declaration = _DECLARED_ENCODING.match(content)
    try:
        return content.decode(
            next(bom_encodings, declaration[1].decode() if declaration else "utf-8")
        )
    except (LookupError, ValueError):
        return None


def _parse_xml_body(body: str | bytes | None) -> tuple | None:
    try:
        root = ElementTree.fromstring(
            (_decode_content(body) if isinstance(body, bytes) else body) or ""
        )
    except (ElementTree.ParseError, ValueError):
        return None
    return root.get("name"), [
        (
            record_no,
            node.get("Code"),
            node.get("Date"),
            node.findtext("Buy"),
            node.findtext("Sell"),
        )
        for record_no, node in enumerate(root.findall("Record"), start=1)
    ]


def _parse_xml_column(body: Column) -> Column:
    """Parse XML into a struct of `feed_name` and raw `records`, or null if it is malformed.

    Binary bodies are decoded using the byte-order mark, falling back to the declared encoding and
    then UTF-8. Decoding is strict: an unknown encoding or invalid byte makes the body malformed.

    Spark's `from_xml` is too lenient here: it accepts anything after the root element and matches
    names case-insensitively. The `xpath` functions fail the job on a malformed body.
    """

    @F.arrow_udf(from_arrow_type(_DOCUMENT_TYPE))
    def split_records(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_xml_body(body) for body in bodies.to_pylist()], _DOCUMENT_TYPE
        )

    return split_records(body)


def _cast_record(record: Column) -> Column:
    return F.struct(
        record["record_no"].alias("record_no"),
        parse_date(record["date"]).alias("quote_date"),
        parse_price(record["buy"]).alias("buy_price"),
        parse_price(record["sell"]).alias("sell_price"),
    )


def _is_valid(quote: Column) -> Column:
    has_prices = quote["buy_price"].isNotNull() & quote["sell_price"].isNotNull()
    return quote["quote_date"].isNotNull() & has_prices


def parse_records(responses: DataFrame) -> DataFrame:
    """Parse successful, well-formed responses into one typed row per Record, for all metals."""
    document = _parse_xml_column(F.col("body"))
    records = (
        responses.where(F.col("http_status") == HTTP_OK)
        .select("response_id", "series_id", F.explode(document["records"]).alias("raw"))
        .withColumn("quote", _cast_record(F.col("raw")))
    )
    return records.select(
        "response_id",
        "quote.record_no",
        "series_id",
        F.col("raw.code").alias("metal_code"),
        "quote.quote_date",
        "quote.buy_price",
        "quote.sell_price",
        _is_valid(F.col("quote")).alias("is_valid"),
    ).distinct()


def validate_responses(responses: DataFrame, metal_code: str = METAL_CODE) -> DataFrame:
    """Add `verdict`, `feed_name`, `record_count` and the typed `quotes` for `metal_code`.

    The large `body` column is set to null unless the response needs to be quarantined.
    """
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    records = F.col("document.records")
    quotes = F.col("quotes")
    verdict = (
        F.when(~is_http_ok, "http_error")
        .when(records.isNull(), "malformed")
        .when(F.size(records) == 0, "no_records")
        .when(F.size(quotes) == 0, "other_metals")
        .when(~F.forall(quotes, _is_valid), "bad_record")
        .otherwise(VERDICT_OK)
    )
    metal_records = F.filter(records, lambda record: record["code"] == metal_code)
    return (
        responses.withColumn(
            "document", _parse_xml_column(F.when(is_http_ok, F.col("body")))
        )
        .withColumn("quotes", F.transform(metal_records, _cast_record))
        .withColumns({"verdict": verdict, "record_count": F.array_size(records)})
        .withColumn("body", F.when(is_rejected(), F.col("body")))
        .withColumn("feed_name", F.col("document.feed_name"))
        .drop("document")
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Validate saved files (`payload_id`, `content`) as if they were successful responses."""
    responses = payloads.withColumnsRenamed(
        {"payload_id": "response_id", "content": "body"}
    )
    validated_df = validate_responses(
        responses.withColumn("http_status", F.lit(HTTP_OK))
    )
    return validated_df.withColumnsRenamed(
        {"response_id": "payload_id", "body": "content"}
    )


def is_rejected() -> Column:
    """Return whether a successful response failed validation with malformed XML or a bad record."""
    return F.col("verdict").isin("malformed", "bad_record")


def build_audit_rows(validated_df: DataFrame) -> DataFrame:
    """Build one audit row per response with its verdict and record counts."""
    return validated_df.select(
        "response_id",
        *_REQUEST_KEY,
        "verdict",
        F.col("record_count").cast("bigint"),
        F.array_size("quotes").cast("bigint").alias("wanted_count"),
    ).distinct()


def build_landing_rows(validated_df: DataFrame, id_column: str) -> DataFrame:
    """Build lake rows from the latest valid response or file per series and request date."""
    valid_df = validated_df.where(F.col("verdict") == VERDICT_OK)
    latest_df = first_per_key(
        valid_df, _REQUEST_KEY, [F.desc("fetched_at"), F.desc(id_column)]
    )
    ids = [
        (F.col(name) if name == id_column else F.lit(None)).alias(name)
        for name in SOURCE_ID_COLUMNS
    ]
    return latest_df.select("*", F.inline("quotes")).select(
        "series_id",
        F.col("request_date").alias("load_date"),
        F.col("quote_date").cast("timestamp_ntz").alias("quote_ts"),
        "buy_price",
        "sell_price",
        F.col("fetched_at").alias("written_at"),
        *ids,
        "record_no",
        "feed_name",
    )


def replace_series_days(stored: DataFrame, landing: DataFrame) -> DataFrame:
    """Upsert `landing` into `stored` by series and load date, unless the stored response is newer.

    Stored rows without a source ID were imported, and any response replaces them.
    """
    merge_key = ["series_id", "load_date"]
    source_id = F.coalesce(*SOURCE_ID_COLUMNS)
    version = F.when(
        source_id.isNotNull(), F.struct("written_at", source_id.alias("origin"))
    )
    stored_versions = stored.where(version.isNotNull()).select(
        *merge_key, version.alias("landed")
    )
    upserts = (
        landing.join(stored_versions.distinct(), merge_key, "left")
        .where(F.col("landed").isNull() | (version >= F.col("landed")))
        .drop("landed")
    )
    return anti_join(stored, upserts, merge_key).unionByName(upserts)


def compute_landing_counts(validated_df: DataFrame, load_dates: DataFrame) -> DataFrame:
    """Count responses, landed and skipped series, and landed rows for each of `load_dates`."""
    valid_response = F.when(
        F.col("verdict") == VERDICT_OK,
        F.struct("fetched_at", "response_id", "quote_count"),
    )
    series_counts = (
        validated_df.select(
            *_REQUEST_KEY,
            "fetched_at",
            "response_id",
            "verdict",
            F.array_size("quotes").alias("quote_count"),
        )
        .distinct()
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.count("*").alias("responses"),
            F.max(valid_response)["quote_count"].alias("landed"),
        )
    )
    daily_counts = series_counts.groupBy(F.col("request_date").alias("load_date")).agg(
        F.sum("responses").alias("responses"),
        F.count("landed").alias("series_landed"),
        F.count_if(F.col("landed").isNull()).alias("series_skipped"),
        F.sum("landed").alias("rows_landed"),
    )
    return load_dates.join(daily_counts, "load_date", "left").fillna(0)


def find_unanswered_requests(
    series: DataFrame,
    responses: DataFrame,
    first_date: date | None,
    last_date: date | None,
) -> DataFrame:
    """Return the series-days from `first_date` through `last_date` with no HTTP 200 response.

    Days before a series' `start_date` are excluded.
    """
    expected_dates = date_sequence(
        F.greatest("start_date", day(first_date)), day(last_date)
    )
    expected_requests = series.select(
        "series_id", F.explode(expected_dates).alias("request_date")
    )
    attempt_columns = ["fetched_at", "response_id", "http_status"]
    attempt_stats = (
        responses.select(*_REQUEST_KEY, *attempt_columns)
        .distinct()
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.struct(*attempt_columns))["http_status"].alias("last_status"),
            F.bool_or(F.col("http_status") == HTTP_OK).alias("answered"),
        )
    )
    return (
        expected_requests.join(attempt_stats, _REQUEST_KEY, "left")
        .where(~F.col("answered").eqNullSafe(True))
        .select(
            *_REQUEST_KEY,
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            "last_status",
            format_request_date("request_date").alias("request_key"),
            format_folder_date("request_date").alias("folder_key"),
        )
    )
