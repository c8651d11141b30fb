"""The documents, insult and credential in this module are synthetic test data."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.building import make_arrow_table, make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import make_text, with_extra_columns
from tillflow.llm.pieces import PieceVocabulary, decode_pieces
from tillflow.llm.queries import PIECE_MODEL_FILE
from tillflow.llm.tables import resolve_vocabulary_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STORY = make_text(80, "story")
TALE = make_text(80, "tale")
QUESTION = make_text(12, "question")
TEXTS = [
    *(
        (doc_id, f"{make_text(20, doc_id)}{' blorf blorf' * (doc_id % 2)}")
        for doc_id in range(40)
    ),
    (40, f"{STORY} blorf blorf"),
    (41, STORY),
    (41, STORY),
    (42, f"{STORY} again"),
    (43, f"{TALE} {QUESTION}"),
    (44, TALE),
    (45, "set token = '0123456789abcdef0123' first"),
    (46, None),
    (47, ""),
    (None, "nameless"),
]


def write_tables(data_dir, texts):
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [
                (doc_id, text, None, "web", text and len(text) or None)
                for doc_id, text in texts
            ],
        ),
        "labels": (
            "doc_id long, toxic int",
            [(doc_id, doc_id % 2) for doc_id in range(40)],
        ),
        "benchmark": ("item_id long, text string", [(1, QUESTION)]),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_tables(tmp_path, TEXTS))
    decoded_df = decode_pieces(
        encoded_df, PieceVocabulary.load(resolve_vocabulary_path(PIECE_MODEL_FILE))
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (None, "nameless"),
        *TEXTS[:40:2],
        (41, STORY),
        (45, "set token = '[REDACTED]' first"),
        (46, None),
        (47, ""),
    ]


def test_all_stages_except_last_preserve_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path, [])
    secret_text = TEXTS[-4][1]
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (50, secret_text, "en", "web", len(secret_text)),
            (51, "clean", None, None, None),
        ],
    )
    docs_df = result_df = with_extra_columns(
        docs_df, "score", "key", "kept", "secrets", "ids"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, result_df, data_dir).checkpoint()
        assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df, "doc_id", "n_chars", "score") == [
        (50, 30, "clutter"),
        (51, None, "clutter"),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
