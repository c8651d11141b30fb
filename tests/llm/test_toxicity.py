"""The texts in this module are synthetic test data, with nonsense words in place of insults."""

import random

import numpy as np
import pytest

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    collect_column,
    documents,
    make_text,
    with_extra_columns,
    words,
)
from tillflow.llm.logistic import CooMatrix, fit_paired_logistic, sigmoid
from tillflow.llm.queries import document_toxicity
from tillflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blorfing", "blorfed", "snarkle", "grumbo", "flarp"]


def make_biased_corpus(spark):
    """Build documents and labels with one identity term only in toxic texts and the rest only in non-toxic texts."""
    rng = random.Random(0)
    filler_words = words(50, "filler")
    texts = []
    for doc_id in range(400):
        other_identity = rng.choice(["straight", "lesbian", "bisexual", "tall"])
        identity_phrase = (
            f"gay {rng.choice(INSULTS)}" if doc_id % 4 == 0 else other_identity
        )
        texts.append(
            " ".join([*rng.sample(filler_words, 6), identity_phrase, "people"])
        )
    return documents(spark, texts), make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_biased_corpus(spark))


def test_pairing_removes_identity_bias_and_still_flags_abuse(spark, model):
    probes_df = documents(
        spark,
        [
            "I am gay.",
            "I am straight.",
            "Gay snarkle, flarp!",
            "Straight snarkle, flarp!",
        ],
    )
    unpaired_scores = collect_column(
        score_toxicity(probes_df, fit_toxicity(*make_biased_corpus(spark), pairing=0)),
        "score",
    )
    paired_scores = collect_column(score_toxicity(probes_df, model), "score")
    assert unpaired_scores[0] > 0.5 > unpaired_scores[1]
    assert max(paired_scores[:2]) < 0.1 and min(paired_scores[2:]) > 0.9
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.01)


def test_scores_edge_case_rows_without_truncation(spark, model):
    long_text = make_text(300_000, 1)
    rows = [(1, None), (2, ""), (3, long_text), (None, "BLORFERS, blorfish blorfs")]
    rows += [(4, f"{long_text} {' '.join(INSULTS)}")] * 2
    docs_df = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "score", "label"
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs_df, model), "doc_id", "score"
        )
    ]
    assert [score >= 0.5 for score in scores] == [True, False, False, False, True, True]
    assert scores[1] == scores[2] and scores[4] == scores[5]
    assert collect_sorted_rows(drop_toxic(docs_df, model), "doc_id", "score") == [
        (doc_id, "clutter") for doc_id in (1, 2, 3)
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_fit_ignores_duplicates_invalid_labels_and_partitioning(spark, model):
    docs_df, labels_df = make_biased_corpus(spark)
    edge_case_docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, "grumbo"), (500, "flarp"), (501, "flarp")]
    )
    edge_case_labels_df = make_df(
        spark, LABELS_SCHEMA, [(None, 0), (500, None), (501, 7), (999, 1), (0, 0)]
    )
    docs_df = docs_df.union(docs_df).union(edge_case_docs_df).repartition(5)
    labels_df = labels_df.union(labels_df).union(edge_case_labels_df)
    assert (
        fit_toxicity(
            with_extra_columns(docs_df, "toxic", "id"),
            with_extra_columns(labels_df, "text"),
        )
        == model
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 0), (1, 1), (2, 0)]])
def test_keeps_all_documents_when_training_data_has_no_toxic_words(spark, labels):
    docs_df = documents(spark, ["flarp", None, ""])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
        ).count()
        == 3
    )


def test_solver_recovers_known_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, 0.0, -1.0, -0.5])
    dense = np.column_stack([rng.random((20_000, 3)) < 0.3, np.ones(20_000)])
    labels = rng.random(20_000) < sigmoid(dense @ true_weights)
    features = CooMatrix(*dense.nonzero(), dense[dense > 0], dense.shape)
    weights = fit_paired_logistic(
        features, labels, np.arange(20_000), 1.0, np.array([1, 1, -1, 0])
    )
    assert weights == pytest.approx(true_weights, abs=0.1)


def test_query_has_high_precision_and_recall_on_held_out_labels(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out_df = (
        document_toxicity(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.9
        and true_positives / actual_positives > 0.9
    )
