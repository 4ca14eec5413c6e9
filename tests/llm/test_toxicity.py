import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from quotemill.llm.identity_terms import TermSwapper
from quotemill.llm.queries import score_document_toxicity
from quotemill.llm.sparse_logistic import SparseRows, fit_paired_logistic, sigmoid
from quotemill.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    return [
        row[0]
        for row in make_documents_df(spark, texts, "score")
        .select(model.score())
        .collect()
    ]


def test_only_sentences_with_an_identity_term_get_a_counterfactual():
    swapper = TermSwapper([["red", "blue"], ["cats", "dogs"]])
    assert swapper.pairs("No reddish one. RED cats sleep!\nDogs bark", seed=-3) == [
        ("RED cats sleep!", "blue dogs sleep!"),
        ("Dogs bark", "cats bark"),
    ]


def test_fairness_penalty_removes_identity_bias_and_still_detects_insults(spark):
    # Synthetic sentences with biased labels: two identity terms appear only in toxic examples.
    rng, examples = Random(5), []
    for i in range(600):
        is_toxic = i % 3 == 0
        group = rng.choice(
            ["gay", "muslim"] if is_toxic and i % 2 else ["tall", "local"]
        )
        has_insult = is_toxic and i % 30 != 3
        word = rng.choice(["idiot", "moron"] if has_insult else ["friend", "teacher"])
        examples.append(
            (f"{generate_text(i, 3)}. You are a {group} {word}.", int(is_toxic))
        )
    documents_df = make_documents_df(spark, [text for text, _ in examples], "toxic")
    labels_df = make_df(
        spark, [(n, label) for n, (_, label) in enumerate(examples)], LABEL_SCHEMA
    )
    eval_texts = [
        "I am a gay teacher.",
        "My muslim friend.",
        "You tall idiot.",
        "You gay idiot.",
    ]
    biased_scores, fair_scores = (
        score_texts(
            spark, fit_toxicity_model(documents_df, labels_df, **options), eval_texts
        )
        for options in ({"fairness": 0}, {})
    )
    assert min(biased_scores[:2]) >= THRESHOLD
    assert max(fair_scores[:2]) < 0.3 and min(fair_scores[2:]) > 0.9
    assert fair_scores[2] == pytest.approx(fair_scores[3], abs=0.02)


def test_paired_logistic_converges_to_constrained_optimum():
    rng = np.random.default_rng(0)
    dense = (rng.random((400, 12)) < 0.2) * rng.random((400, 12))
    labels = (rng.random(400) < sigmoid(6 * dense[:, 0] + 4 * dense[:, 1] - 2)).astype(
        float
    )
    labels[:40] = np.nan
    matrix = SparseRows(*np.nonzero(dense), dense[dense != 0])
    weights, bias = fit_paired_logistic(
        matrix, labels, np.ones(400), 12, sparsity=0.5, ridge=0.3
    )
    residuals = np.where(
        np.isnan(labels), dense @ weights, sigmoid(dense @ weights + bias) - labels
    )
    gradient = residuals @ dense + 0.5 + 0.3 * weights
    assert np.abs(gradient[weights > 0]).max() < 0.02 and gradient.min() > -0.02
    assert weights.argsort()[-2:].tolist() == [1, 0] and weights.min() == 0


def test_scores_count_words_and_stems_anywhere_in_a_text(spark):
    model = ToxicityModel({"idiot": 6.0, "moro*": 1.0}, -3.0)
    texts = [
        "IDIOT!",
        "morons,moronic",
        f"{EDGE_CASE_TEXTS[9]} idiot",
        *EDGE_CASE_TEXTS,
    ]
    logits = [
        6 * math.log(2) - 3,
        math.log(3) - 3,
        6 * math.log(2) - 3,
        *[-3] * len(EDGE_CASE_TEXTS),
    ]
    assert score_texts(spark, model, texts) == pytest.approx(sigmoid(np.array(logits)))
    assert drop_toxic(make_documents_df(spark, texts[:3]), model).collect() == [
        (1, texts[1])
    ]
    assert score_texts(spark, model, []) == []


def test_training_handles_edge_case_rows_and_sample_limit(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{generate_text(n, 5)} {'idiot' * (n % 2)}" for n in range(200)],
    ]
    labels = [(n, int("idiot" in (text or ""))) for n, text in enumerate(texts)]
    labels += [(None, 1), (3, None), (4, 7), (10**6, 1), *labels[:20]]
    df = make_documents_df(spark, texts, "toxic", "seed")
    model = fit_toxicity_model(
        df.union(df), make_df(spark, labels, LABEL_SCHEMA), max_examples=150
    )
    toxic_score, null_text_score = score_texts(spark, model, ["what an idiot", None])
    assert toxic_score >= THRESHOLD > 0.1 > null_text_score


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    model = fit_toxicity_model(
        make_documents_df(spark, ["a", "b"]), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert score_texts(spark, model, ["a", None]) == pytest.approx([expected] * 2)


def test_classifies_held_out_documents(spark, small_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(small_dir, "labels")
    }
    result = score_document_toxicity(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in result
    )
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in result if row.held_out
    )
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
