import hashlib
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
import tiktoken

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    collect_column,
    documents,
    make_text,
    with_extra_columns,
)
from tillflow.llm.packing import (
    SPLIT_PATTERN,
    ByteVocabulary,
    best_fit_decreasing,
    read_shard,
    write_packed,
)
from tillflow.llm.queries import BYTE_RANKS_FILE, packed_sequences
from tillflow.llm.tables import resolve_vocabulary_path

END_OF_TEXT_ID = 50256


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.load(resolve_vocabulary_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def unpack_documents(shard_dir, index_df):
    """Reconstruct each document's token IDs using only the contents of the shard files."""
    segments = defaultdict(list)
    for (shard_name,) in index_df.select("shard").distinct().collect():
        shard = read_shard(shard_dir, shard_name)
        segment_metadata = zip(
            shard["doc_ids"],
            shard["doc_offsets"],
            shard["position_resets"],
            shard["lengths"],
        )
        for doc_id, offset, (row, start), length in segment_metadata:
            segments[doc_id].append(
                (offset, shard["input_ids"][row, start : start + length].tolist())
            )
            assert shard["position_ids"][row, start : start + length].tolist() == list(
                range(length)
            )
    return {
        doc_id: [token_id for _, ids in sorted(doc_segments) for token_id in ids]
        for doc_id, doc_segments in segments.items()
    }


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_free_space_matches_linear_search(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=500)
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    occupancy = np.zeros((len(free_space), capacity), int)
    for (row, start), length in zip(best_fit_decreasing(lengths, capacity), lengths):
        occupancy[row, start : start + length] += 1
    assert occupancy.max() == 1 and sorted(capacity - occupancy.sum(axis=1)) == sorted(
        free_space
    )


def test_splits_only_oversized_documents_and_index_matches_shards(
    spark, vocabulary, encoder, tmp_path
):
    texts = [make_text(seed % 23, seed) for seed in range(200)] + [
        make_text(9000, 0),
        "é🦩 <|endoftext|>\n\n  x",
    ]
    index_df = write_packed(
        documents(spark, texts),
        vocabulary,
        str(tmp_path),
        sequence_length=64,
        shard_tokens=1000,
    )
    expected = [[*encoder.encode_ordinary(text), END_OF_TEXT_ID] for text in texts]
    assert unpack_documents(str(tmp_path), index_df) == dict(enumerate(expected))

    rows = index_df.collect()
    segment_starts = sorted(
        segment_start
        for row in rows
        for segment_start in zip(row.doc_ids, row.doc_offsets)
    )
    assert segment_starts == [
        (doc_id, start)
        for doc_id, ids in enumerate(expected)
        for start in range(0, len(ids), 64)
    ]
    for row in rows[::20]:
        ids = read_shard(str(tmp_path), row.shard)["input_ids"][row.row]
        assert (
            hashlib.sha256(ids).hexdigest() == row.ids_sha256
            and (ids[row.n_tokens :] == END_OF_TEXT_ID).all()
        )
        assert [*row.position_resets, row.n_tokens] == row.cu_seqlens
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens)
        ):
            assert ids[start:end].tolist() == expected[doc_id][offset : offset + 64]


def test_long_texts_without_spaces_match_unchunked_encoding(
    spark, vocabulary, encoder, tmp_path
):
    # All texts are synthetic test data.
    texts = [
        "今日はいい天気ですね。それでは、ドラゴンを見に行きましょう。" * 5_000,
        "information\nunderstanding\tinternational\n\n" * 3_000,
        '{"description":"something","number":12345},' * 3_000,
        "we'll\n\n\nthey're\r\n" * 8_000,
        "a " + "international" * 9_000 + "\n" * 40_001 + "end",
    ]
    index_df = write_packed(documents(spark, texts), vocabulary, str(tmp_path))
    ids = unpack_documents(str(tmp_path), index_df)
    assert [
        ids[doc_id] == [*encoder.encode_ordinary(text), END_OF_TEXT_ID]
        for doc_id, text in enumerate(texts)
    ] == [True] * len(texts)


def test_handles_edge_case_rows(spark, vocabulary, encoder, tmp_path):
    long_text = "a" * 100_000 + " " * 100_000
    rows = [(1, None), (2, ""), (None, "a"), (3, "b"), (3, "b"), (4, long_text)]
    docs_df = with_extra_columns(make_df(spark, DOCUMENTS_SCHEMA, rows), "id", "shard")
    first_index_df, second_index_df = (
        write_packed(docs_df, vocabulary, str(tmp_path / name))
        for name in ("first", "second")
    )
    ids = unpack_documents(str(tmp_path / "first"), first_index_df)
    assert encoder.decode(ids.pop(4)[:-1]) == long_text
    assert ids == {
        2: [END_OF_TEXT_ID],
        -1: [64, END_OF_TEXT_ID],
        3: [65, END_OF_TEXT_ID, 65, END_OF_TEXT_ID],
    }
    assert collect_sorted_rows(first_index_df) == collect_sorted_rows(second_index_df)
    assert (
        write_packed(
            documents(spark, []), vocabulary, str(tmp_path / "empty")
        ).collect()
        == []
    )


def test_query_packs_sample_data_losslessly_with_minimal_padding(
    spark, data_root, encoder
):
    texts = collect_column(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "text"
    )
    index_df = packed_sequences(spark, f"{data_root}/sf0.01")
    ids = unpack_documents(index_df.first().folder, index_df)
    assert [encoder.decode(ids[doc_id][:-1]) for doc_id in range(len(texts))] == texts
    assert index_df.selectExpr("avg(n_tokens)").first()[0] > 0.99 * 2048
