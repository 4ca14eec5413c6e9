"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The
first two stages train their models on the `documents` and `labels` tables in `sf_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.language import filter_identified_languages
from quotemill.llm.near_duplicates import drop_near_duplicates
from quotemill.llm.queries import (
    train_language_model,
    build_packed_pieces,
    read_corpus_table,
    train_toxicity_model,
)
from quotemill.llm.toxicity import drop_toxic
from quotemill.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are written in one of the corpus's languages."""
    return filter_identified_languages(docs, train_language_model(spark, sf_dir))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences, returning one row per document piece."""
    return build_packed_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
