"""Small synthetic corpora for the tests."""

import base64
from functools import cache
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.bpe import SPLIT_PATTERN
from quotemill.llm.chunks import resolve_tokenizer_path


def generate_text(seed: int, word_count: int) -> str:
    rng = Random(seed)
    syllables = "ka lo mi ne su ta ri ve po da".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(word_count))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "a",
    "123 456 !!!",
    "It's  they're \n\n we'll   I'd go   x \x1c y ",
    "Привет, мир! 你好，世界 🙂🙂 é \x00 İß",
    "<|endoftext|> is plain text here",
    "a" * 5001,
    generate_text(0, 60_000),
    "twice the same",
    "twice the same",
]


def make_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def make_documents_df(
    spark: SparkSession, texts: list[str | None], *conflicting_cols: str
) -> DataFrame:
    """Build documents with IDs from 0, plus columns that collide with operator column names."""
    rows = [
        (doc_id, text, *["clash"] * len(conflicting_cols))
        for doc_id, text in enumerate(texts)
    ]
    extra_ddl = "".join(f", {name} string" for name in conflicting_cols)
    return make_df(spark, rows, f"doc_id long, text string{extra_ddl}")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def has_shuffle(df: DataFrame) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


@cache
def tiktoken_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
