from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import make_df, read_table_rows, tiktoken_encoding

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, output_dir, documents: list[tuple], labels: list[tuple]) -> str:
    documents_df = make_df(spark, documents, DOCUMENT_SCHEMA).withColumns(
        {"node": F.lit(1), "score": F.lit(2)}
    )
    documents_df.write.parquet(str(output_dir / "documents.parquet"))
    make_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, small_dir, tmp_path):
    documents, labels = (
        [tuple(row.values()) for row in read_table_rows(small_dir, name)]
        for name in ("documents", "labels")
    )
    clean_ids = {
        doc_id for doc_id, quality, toxic in labels if (quality, toxic) == (1, 0)
    }
    source_text = next(
        row[1]
        for row in documents
        if row[0] in clean_ids and row[2] == "en" and row[4] > 2000
    )
    clean_text = " ".join(reversed(source_text.split()))
    # Synthetic texts: one clean, two without letters, one toxic, an exact and a near duplicate.
    synthetic_texts = [
        clean_text,
        None,
        "12 34 !!",
        f"{clean_text} idiot scum loser clown",
        clean_text,
        f"{clean_text} the",
    ]
    rows = documents + [
        (10**6 + n, text, None, None, None) for n, text in enumerate(synthetic_texts)
    ]
    data_dir = write_corpus(spark, tmp_path, rows, labels)

    df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    columns = df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        stage(spark, df, data_dir).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append({row.doc_id for row in df.select("doc_id").collect()})

    synthetic_ids_by_stage = [
        sorted(n - 10**6 for n in ids if n >= 10**6) for ids in ids_by_stage
    ]
    assert synthetic_ids_by_stage == [[0, 3, 4, 5], [0, 4, 5], [0], [0]]
    assert (
        clean_ids <= ids_by_stage[0]
        and len(clean_ids & ids_by_stage[1]) >= 0.98 * len(clean_ids)
        and ids_by_stage[3] == ids_by_stage[2]
    )
    token_counts = [
        len(tiktoken_encoding().encode_ordinary(r[1])) + 1
        for r in rows
        if r[0] in ids_by_stage[2]
    ]
    assert df.agg(F.sum("length")).first()[0] == sum(token_counts)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert pieces_df.collect() == [] and "sequence_id" in pieces_df.columns
