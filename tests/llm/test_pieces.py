import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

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
from tillflow.llm import pieces
from tillflow.llm.pieces import PieceVocabulary, decode_pieces, encode_pieces
from tillflow.llm.queries import PIECE_MODEL_FILE, document_pieces
from tillflow.llm.tables import resolve_vocabulary_path

SENTENCE = "Internationalisation is unquestionably a wonderful understatement."
TEXT_FRAGMENTS = [
    "the",
    "ing",
    "a",
    "=",
    " ",
    "   ",
    "\n",
    "\t",
    "\0",
    "É",
    "ß",
    "梦",
    "🦩",
    "\U0010ffff",
    "<s>",
    "12",
    "ﬁ",
]


def make_fuzz_texts(count):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)
    ]
    return [*texts, SENTENCE, "a" * 1000, " " * 200, "theinger" * 40, make_text(300, 1)]


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load(resolve_vocabulary_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_vocabulary_path(PIECE_MODEL_FILE))


def test_encoding_without_dropout_matches_sentencepiece(spark, vocabulary, library):
    texts = make_fuzz_texts(2000)
    assert collect_column(
        encode_pieces(documents(spark, texts), vocabulary, dropout=0), "ids"
    ) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0, 0.1, 0.6, 1])
def test_encode_decode_round_trip(spark, vocabulary, dropout):
    texts = [*make_fuzz_texts(300), "▁marked▁ ▁", None, ""]
    encoded_df = encode_pieces(documents(spark, texts), vocabulary, dropout=dropout)
    assert (
        collect_column(decode_pieces(encoded_df.drop("text"), vocabulary), "text")
        == texts
    )
    assert all(collect_column(encoded_df, "round_trip"))


def test_segmentation_depends_on_seed_doc_id_and_position_but_not_partitioning(
    spark, vocabulary
):
    docs_df = documents(spark, [SENTENCE * 5] * 30)
    baseline_ids = collect_column(encode_pieces(docs_df, vocabulary), "ids")
    assert len({tuple(ids) for ids in baseline_ids}) == 30
    assert (
        collect_column(encode_pieces(docs_df.repartition(3), vocabulary), "ids")
        == baseline_ids
    )
    assert all(
        map(
            list.__ne__,
            collect_column(encode_pieces(docs_df, vocabulary, seed=1), "ids"),
            baseline_ids,
        )
    )


def test_merge_skip_rate_matches_dropout(vocabulary):
    ids = vocabulary.encode(
        pa.array([" ".join("a" * 20_000)]), np.array([7]), dropout=0.25
    )
    assert len(ids[0]) / 20_000 == pytest.approx(1.25, abs=0.01)


def test_short_and_long_run_merge_queues_skip_same_merges(vocabulary, monkeypatch):
    texts = pa.array(make_fuzz_texts(200))
    results = []
    for threshold in (1, 10_000):
        monkeypatch.setattr(pieces, "_SHORT_RUN", threshold)
        results.append(
            vocabulary.encode(texts, np.arange(len(texts)) << 50, dropout=0.3)
        )
    assert results[0] == results[1]


@pytest.mark.parametrize("stretch", [1, 37])
def test_chunk_size_does_not_affect_token_ids(vocabulary, monkeypatch, stretch):
    texts = pa.array([None, *make_fuzz_texts(50), "", None])
    keys = np.arange(len(texts)) << 50
    expected = vocabulary.encode(texts, keys, dropout=0.3)
    monkeypatch.setattr(pieces, "_STRETCH_CHARS", stretch)
    assert vocabulary.encode(texts, keys, dropout=0.3) == expected


def test_peak_memory_is_small_multiple_of_input_size(vocabulary):
    texts = pa.array([SENTENCE * 100_000])
    assert (
        measure_peak_bytes(lambda: vocabulary.encode(texts, np.array([7]), dropout=0.1))
        < 12 * texts.nbytes
    )


def test_handles_edge_case_rows(spark, vocabulary):
    long_text = make_text(150_000, 1)
    rows = [(1, None), (2, ""), (None, SENTENCE), (None, SENTENCE), (3, long_text)]
    encoded_df = encode_pieces(
        with_extra_columns(make_df(spark, DOCUMENTS_SCHEMA, rows), "ids", "round_trip"),
        vocabulary,
    )
    first_row, second_row, null_row, empty_row, long_row = collect_sorted_rows(
        encoded_df, "doc_id", "ids", "round_trip"
    )
    assert (
        first_row == second_row
        and null_row == (1, None, True)
        and empty_row == (2, [], True)
        and long_row[2]
    )
    assert encode_pieces(documents(spark, []), vocabulary).collect() == []
    edge_case_ids_df = make_df(
        spark,
        "doc_id long, ids array<int>",
        enumerate([[1, 264, 2], [0, -1, 10**6, None], [258]]),
    )
    assert collect_column(decode_pieces(edge_case_ids_df, vocabulary), "text") == [
        "a",
        "�" * 4,
        "�",
    ]


def test_sentencepiece_decodes_query_output_to_sample_texts(spark, data_root, library):
    texts = collect_column(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "text"
    )
    assert (
        library.decode(
            collect_column(document_pieces(spark, f"{data_root}/sf0.01"), "ids")
        )
        == texts
    )
