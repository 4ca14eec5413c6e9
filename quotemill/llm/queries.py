"""Queries that run each operator on a full table in `data_dir` and return auditable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import bpe
from quotemill.llm.batches import MIB
from quotemill.llm.chunks import resolve_tokenizer_path
from quotemill.llm.extraction import fit_content_model
from quotemill.llm.graph_search import build_graph_index, search_graph_index
from quotemill.llm.language import LanguageModel, fit_language_model
from quotemill.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from quotemill.llm.packing import ID_TYPE, pack_documents
from quotemill.llm.page_labels import bootstrap_labels
from quotemill.llm.pivot_search import build_pivot_index, quantize, search_pivot_index
from quotemill.llm.sharding import assign_shards
from quotemill.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity_model
from quotemill.llm.warc import read_warc, write_warc
from quotemill.sources.scratch import create_scratch_dir

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Holdout splits as (held-out fold, number of folds).
_LANGUAGE_HOLDOUT = (2, 4)
_TOXICITY_HOLDOUT = (1, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, and limit Arrow batches to 8 MiB unless a limit is already set.

    Spark's default suits narrow rows, but text expands several times over during processing.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * MIB)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back and return each record's metadata.

    `archive_dir` defaults to a scratch directory.
    """
    archive_dir = archive_dir or str(create_scratch_dir(spark) / "archive")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    encoded_df = bpe.encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    token_ids_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a content model on a sample of pages, then extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = fit_content_model(bootstrap_labels(pages)).main_text()
    return pages.select(
        "page_id",
        "url",
        text.alias("text"),
        F.length(text).cast("long").alias("n_chars"),
    )


def shuffle_into_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by at most one."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(documents, shards, seed=seed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Run exact top-k inner product search over quantized vectors for ids divisible by 100."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), 1024)
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    return search_pivot_index(build_pivot_index(vectors), queries, k)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out of training."""
    prediction = train_language_model(spark, data_dir).predict()
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        _in_fold(*_LANGUAGE_HOLDOUT).alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit language prototypes on the documents, holding out one of four folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return fit_language_model(documents.filter(~_in_fold(*_LANGUAGE_HOLDOUT)))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the documents held out of training."""
    score = train_toxicity_model(spark, data_dir).score()
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        _in_fold(*_TOXICITY_HOLDOUT).alias("held_out"),
        score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity classifier on the labelled documents, holding out one of three folds."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(*_TOXICITY_HOLDOUT)
    )
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups by linking documents that share 80% of four-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, SimilarityConfig(shingle_words=4))


def build_packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return each piece's position."""
    return build_packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `documents` and return one row per piece, with a checksum of its packed token ids."""
    sequences = pack_documents(
        documents, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    offset, length = (
        (F.col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    return sequences.select("sequence_id", "token_bytes", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(F.substring("token_bytes", offset + 1, length)).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def find_approximate_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Run approximate top-k inner product search on a graph index for ids divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return search_graph_index(build_graph_index(embeddings), queries, k)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
