import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    collect_column,
    documents,
    make_text,
    with_extra_columns,
    words,
)
from tillflow.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
from tillflow.llm.queries import benchmark_overlap, reference_sql

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "What is the boiling point of water at sea level in degrees"


def brute_force_contamination(text, items):
    def tokenize(value):
        return re.findall(
            WORD_PATTERN,
            (value or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        )

    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(len(item), 10)
        item_ngrams = (
            [item[n : n + ngram_size] for n in range(len(item) - ngram_size + 1)]
            if item
            else []
        )
        for start in range(len(doc_tokens)):
            if doc_tokens[start : start + ngram_size] in item_ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(doc_tokens),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_contamination_matches_brute_force(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)

    def make_random_text(length):
        return "".join(
            rng.choice(["a", "A", "é", "É"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(length)
        )

    items = list(
        enumerate(
            make_random_text(length) for length in [0, 3, 4, 5, 6, 9, 10, 11, 40, 90]
        )
    )
    texts = [
        make_random_text(rng.randrange(200)) + rng.choice(items)[1][: rng.randrange(60)]
        for _ in range(80)
    ]
    texts += [item for _, item in items]
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items)
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_nine_word_match_is_ignored_and_overlapping_ngrams_are_merged(spark):
    texts = [QUESTION.rsplit(" ", 3)[0], f"Quiz: {QUESTION.upper()}? Again: {QUESTION}"]
    texts.append(f"{make_text(30_000, 1)} {QUESTION}")
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [(7, QUESTION)])
    )
    assert collect_column(result_df, "n_hit") == [0, 24, 12]
    assert collect_column(result_df, "spans") == [
        [],
        [(1, 13), (14, 26)],
        [(30_000, 30_012)],
    ]


def test_lower_containment_threshold_allows_partial_matches(spark):
    item_words = words(10, 1)
    texts = [
        " ".join([*item_words[:prefix_length], *words(10 - prefix_length, 2)])
        for prefix_length in (10, 7, 6)
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, [(1, " ".join(item_words))]),
        containment=0.5,
    )
    assert collect_column(result_df, "n_hit") == [10, 10, 0]


def test_null_empty_and_duplicate_rows_are_checked_independently(strained):
    rows = [
        (1, None),
        (2, ""),
        (3, QUESTION),
        (3, QUESTION),
        (3, "clean"),
        (None, QUESTION),
        (None, "no name"),
    ]
    docs_df = with_extra_columns(
        make_df(strained, DOCUMENTS_SCHEMA, rows), "key", "words", "n_hit", "item_id"
    )
    items_df = make_df(
        strained,
        ITEMS_SCHEMA,
        [(1, QUESTION), (1, QUESTION), (2, None), (3, "?!"), (None, "no name")],
    )
    result_df = find_contamination(docs_df, with_extra_columns(items_df, "window"))
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (None, 2, 2, []),
        (None, 12, 12, [1]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 1, 0, []),
        (3, 12, 12, [1]),
        (3, 12, 12, [1]),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "clean"),
    ]


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
        ).count()
        == 0
    )
    assert collect_column(
        find_contamination(
            documents(spark, [QUESTION]), make_df(spark, ITEMS_SCHEMA, [])
        ),
        "contaminated",
    ) == [False]


def test_plans_contain_no_python_udfs_or_cross_joins(spark, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    find_contamination(
        documents(spark, [QUESTION]), make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    )
    assert plans and not any(
        re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
        for plan in plans
    )


def test_benchmark_overlap_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{data_root}/sf0.001/{table_name}.parquet"
            ).create_view(table_name)
        expected = connection.sql(reference_sql("benchmark_overlap")).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_sorted_rows(benchmark_overlap(spark, f"{data_root}/sf0.001")), expected
    )
