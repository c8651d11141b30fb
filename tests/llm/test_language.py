import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    collect_column,
    documents,
    measure_peak_bytes,
    make_text,
    with_extra_columns,
)
from tillflow.llm import kneser_ney
from tillflow.llm.kneser_ney import ORDER, compute_cross_entropies
from tillflow.llm.language import fit_languages, identify_language
from tillflow.llm.queries import document_languages

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    ("The weather, they think, is rather THIN there.", "en"),
    ("Then the other brother went north", "en"),
    ("Zwölf Zwerge zwängen sich zwischen Zweige", "de"),
    ("Zwölf Zwerge zwängen sich zwischen Zweige", "de"),
    (None, "fr"),
    ("123", "fr"),
    ("no language", None),
]


def ngrams(text):
    normalized = " " * (ORDER - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [
        normalized[start : start + ORDER]
        for start in range(len(normalized) - ORDER + 1)
    ]


def reference_cross_entropy(corpus, text):
    counts = {ORDER: Counter(ngram for doc in corpus for ngram in ngrams(doc))}
    for order in reversed(range(1, ORDER)):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 1 / 1000
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(counts[len(ngram)][ngram] - 0.75, 0)
            + 0.75 * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return np.mean([-math.log2(probability(ngram)) for ngram in ngrams(text)])


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        with_extra_columns(
            make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), "corpus", "gram", "count"
        )
    )


def test_cross_entropies_match_reference_kneser_ney(model):
    texts = ["the thin zwerg", "  Ärger -- 42 mal!", "x", "Ελληνικά"]
    entropies, _ = compute_cross_entropies(pa.array(texts), list(model.models.values()))
    corpora = [
        [text for text, lang in TRAINING_ROWS if lang == target_lang]
        for target_lang in ("de", "en")
    ]
    assert list(model.models) == ["de", "en"]
    assert entropies == pytest.approx(
        np.array(
            [
                [reference_cross_entropy(corpus, text) for corpus in corpora]
                for text in texts
            ]
        )
    )


def test_model_retains_all_ngrams_for_large_alphabet(spark):
    # Synthetic text made of random CJK ideographs.
    text = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x4E00 + 3_000, 120_000))
    )
    zh_model = fit_languages(make_df(spark, LABELLED_SCHEMA, [(text, "zh")])).models[
        "zh"
    ]
    entropies, _ = compute_cross_entropies(pa.array([text[500:510]]), [zh_model])
    assert entropies[0, 0] == pytest.approx(
        reference_cross_entropy([text], text[500:510])
    )
    assert np.count_nonzero(zh_model.shares) == len(
        {ngram[start:] for ngram in ngrams(text) for start in range(ORDER)}
    )


def test_model_sharding_preserves_cross_entropies(spark, model, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_SHARD_NGRAMS", 10)
    sharded_models = list(
        fit_languages(make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS)).models.values()
    )
    texts = pa.array([*(text for text, _ in TRAINING_ROWS), "x"])
    assert all(len(lang_model.shards) > 5 for lang_model in sharded_models)
    assert (
        compute_cross_entropies(texts, sharded_models)[0]
        == compute_cross_entropies(texts, list(model.models.values()))[0]
    ).all()


@pytest.mark.parametrize("stretch", [1, 2, 5, 23])
def test_text_chunking_preserves_cross_entropies(model, monkeypatch, stretch):
    texts = pa.array(
        [*(text for text, _ in TRAINING_ROWS), "", "a b ---------- c", "x"]
    )
    entropies, lengths = compute_cross_entropies(texts, list(model.models.values()))
    monkeypatch.setattr(kneser_ney, "_STRETCH_CHARS", stretch)
    chunked_entropies, chunked_lengths = compute_cross_entropies(
        texts, list(model.models.values())
    )
    assert (
        chunked_entropies == pytest.approx(entropies)
        and (chunked_lengths == lengths).all()
    )


def test_peak_memory_is_bounded_for_long_text(model):
    texts = pa.array(["the other north " * 1_000_000])
    assert (
        measure_peak_bytes(
            lambda: compute_cross_entropies(texts, list(model.models.values()))
        )
        < 12 * texts.nbytes
    )


def test_handles_edge_case_texts_and_ids(spark, model):
    long_text = "zwischen Zwergen " * 10 + "the other north " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (None, "Zwerge"),
        (4, long_text),
        (4, long_text),
    ]
    predictions_df = identify_language(
        with_extra_columns(make_df(spark, DOCUMENTS_SCHEMA, rows), "score", "lang"),
        model,
    )
    assert collect_sorted_rows(
        predictions_df.select(
            "doc_id", "lang_pred", F.round("score"), "rejected", "lang"
        )
    ) == [
        (None, "de", 1, False, "clutter"),
        *((doc_id, "und", 0, True, "clutter") for doc_id in (1, 2, 3)),
        *[(4, "en", 1, False, "clutter")] * 2,
    ]
    assert collect_column(
        identify_language(documents(spark, [None]), model), "lang_pred"
    ) == ["und"]
    assert identify_language(documents(spark, []), model).collect() == []


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied_model = fit_languages(
        make_df(spark, LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")])
    )
    assert collect_sorted_rows(
        identify_language(documents(spark, ["words"]), tied_model), "lang_pred", "score"
    ) == [("a", 0.5)]
    untrained_model = fit_languages(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_sorted_rows(
        identify_language(documents(spark, ["words"]), untrained_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_pruned_model_stays_accurate_and_rejects_unseen_languages(spark, data_root):
    docs_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    pruned_model = fit_languages(docs_df.filter("doc_id % 4 > 0"), max_ngrams=1500)
    assert all(
        np.count_nonzero(lang_model.shares) <= 1500
        for lang_model in pruned_model.models.values()
    )
    predictions_df = identify_language(docs_df.filter("doc_id % 4 = 0"), pruned_model)
    accuracy, rejection_rate = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.97 and rejection_rate <= 0.05
    unseen_language_texts = [
        make_text(50, 1),
        "Это совсем другой язык. " * 10,
        "Hyvää päivää, mitä kuuluu ystäväni? " * 10,
    ]
    assert (
        collect_column(
            identify_language(documents(spark, unseen_language_texts), pruned_model),
            "rejected",
        )
        == [True] * 3
    )


def test_document_languages_is_accurate_on_held_out_documents(spark, data_root):
    docs_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    predictions_df = document_languages(spark, f"{data_root}/sf0.01").join(
        docs_df, "doc_id"
    )
    num_rows, accuracy = predictions_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred)) FILTER (WHERE held_out)"
    ).first()
    assert num_rows == docs_df.count() and accuracy > 0.98
