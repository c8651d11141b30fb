import random
from itertools import combinations

import numpy as np
import pyarrow as pa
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
from tillflow.llm import near_duplicates
from tillflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillflow.llm.queries import near_duplicate_documents
from tillflow.llm.shingles import MinMaxHash


def shingle_set(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_duplicates(texts):
    shingle_sets, components = [shingle_set(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, component == doc_id)
        for doc_id, component in enumerate(components)
    ]


def apply_random_edits(base_words, num_edits, seed):
    edited_words = list(base_words)
    for position, word in zip(
        random.Random(seed).sample(range(len(base_words)), num_edits),
        words(num_edits, seed),
    ):
        edited_words[position] = word
    return " ".join(edited_words)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_components_match_brute_force(request, session):
    base_words = words(100, "base")
    chain_words = words(400, "ribbon")
    boilerplate = make_text(60, "licence")
    texts = [apply_random_edits(base_words, 1 + seed % 5, seed) for seed in range(60)]
    texts += [
        " ".join(chain_words[start : start + 80])
        for start in [*range(0, 150, 10), *range(152, 300, 9)]
    ]
    texts += [f"{make_text(own, f'own {own}')} {boilerplate}" for own in range(5, 45)]
    texts += [
        texts[3],
        texts[3].upper(),
        "one two",
        "ONE\ttwo ",
        "one two three",
        "Été",
        "été",
    ]
    random.Random(0).shuffle(texts)
    assert collect_sorted_rows(
        find_near_duplicates(documents(request.getfixturevalue(session), texts))
    ) == brute_force_near_duplicates(texts)


def test_links_documents_only_at_or_above_jaccard_threshold(spark):
    first = words(104, 1)
    second = words(104, 2)
    long_doc = words(40_000, 3)
    same_prefix_doc = [*long_doc[:20_000], *words(20_000, 4)]
    texts = [
        " ".join(tokens)
        for tokens in (
            first,
            first[:79],
            second,
            second[:78],
            long_doc,
            same_prefix_doc,
        )
    ]
    assert collect_column(
        find_near_duplicates(documents(spark, texts)), "component_id"
    ) == [0, 0, 2, 3, 4, 5]


def test_large_cluster_and_shared_boilerplate_yield_few_candidate_pairs(
    spark, monkeypatch
):
    base_words = words(120, "base")
    boilerplate = make_text(60, "licence")
    captured_pairs = []
    texts = [apply_random_edits(base_words, seed % 9, seed) for seed in range(1500)] + [
        f"{make_text(20, n)} {boilerplate}" for n in range(1500)
    ]
    original_block_pairs = near_duplicates.block_pairs
    monkeypatch.setattr(
        near_duplicates,
        "block_pairs",
        lambda *args: captured_pairs.append(original_block_pairs(*args))
        or captured_pairs[0],
    )
    components = collect_column(
        find_near_duplicates(documents(spark, texts)), "component_id"
    )
    assert all(components[seed] == 0 for seed in range(1500) if seed % 9 <= 3)
    assert components[1500:] == list(range(1500, 3000))
    assert captured_pairs[0].count() < len(texts)


def test_handles_edge_case_rows(spark):
    duplicate_text = make_text(30, 1)
    unique_text = make_text(30, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (None, duplicate_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
        (6, unique_text),
    ]
    docs_df = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "key",
        "node",
        "size",
        "kept",
        "component_id",
    )
    assert collect_sorted_rows(find_near_duplicates(docs_df)) == [
        (None, 26, 5, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (3, 0, 3, True),
        (5, 26, 5, True),
        (5, 26, 5, True),
        (6, 26, 5, False),
        (6, 26, 6, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (5, duplicate_text),
        (6, unique_text),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_keeps_all_rows_when_input_has_no_words(spark, texts):
    assert collect_column(find_near_duplicates(documents(spark, texts)), "kept") == [
        True
    ] * len(texts)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHash(bands=2000)
    base_words = words(204, 1)
    shingles, offsets = hasher.sets(
        pa.array([" ".join(base_words), " ".join(base_words[:154])])
    )
    first, second = hasher.signatures(shingles, offsets[:-1])
    assert [half.mean() for half in np.split(first == second, 2)] == pytest.approx(
        [0.75, 0.75], abs=0.03
    )


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    texts = collect_column(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "text"
    )
    assert collect_sorted_rows(
        near_duplicate_documents(spark, f"{data_root}/sf0.01")
    ) == brute_force_near_duplicates(texts)
