import math

import numpy as np
import pytest

from tests.building import make_df, create_session
from tests.comparing import collect_sorted_rows
from tests.llm.building import collect_column, with_extra_columns
from tillflow.llm import embeddings
from tillflow.llm.embeddings import find_similar_vectors, estimate_required_passes
from tillflow.llm.queries import near_duplicate_vectors
from tillflow.llm.sign_sketches import (
    SKETCH_COLUMNS,
    SketchFilter,
    max_hamming_distance,
    compute_sign_hashes,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_components(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency, labels = unit_vectors @ unit_vectors.T >= 0.9, np.arange(len(matrix))
    while (
        (min_labels := np.where(adjacency, labels, len(matrix)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return [
        (vec_id, num_matches - 1, label, label == vec_id)
        for vec_id, (num_matches, label) in enumerate(
            zip(adjacency.sum(axis=1), labels)
        )
    ]


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_matches_brute_force_when_components_exceed_window(request, session):
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((600, 32)))
    vectors += [
        make_vector_at_cosine(vectors[n], 0.9001 if n % 2 else 0.8999, rng)
        for n in range(100)
    ]
    vectors += [make_vector_at_cosine(vectors[100], 0.995, rng) for _ in range(200)]
    vectors += [
        make_vector_at_cosine(vectors[101], rng.uniform(0.91, 1), rng)
        for _ in range(200)
    ]
    for _ in range(40):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.93, rng))
    matrix = rng.permutation(np.array(vectors))
    vectors_df = make_df(
        request.getfixturevalue(session), VECTORS_SCHEMA, enumerate(matrix.tolist())
    )
    assert collect_sorted_rows(
        find_similar_vectors(vectors_df, window=16)
    ) == brute_force_components(matrix)


def test_hamming_bound_matches_false_negative_rate_at_threshold():
    rng = np.random.default_rng(1)
    vector = rng.standard_normal(16)
    hashes = compute_sign_hashes(
        np.array([vector, make_vector_at_cosine(vector, 0.9, rng)]),
        ([seed] for seed in range(8_000)),
    )
    hamming_distances = (
        np.bitwise_count((hashes[0] ^ hashes[1]).view(np.uint64))
        .reshape(-1, len(SKETCH_COLUMNS))
        .sum(axis=1)
    )
    assert 0.02 < np.mean(hamming_distances > max_hamming_distance(0.9, 0.05)) < 0.06
    assert hamming_distances.max() <= max_hamming_distance(0.9, 1e-6)
    assert max_hamming_distance(1.0, 1e-6) == 0


def make_sketch_df(spark, sketch_ids, cluster_ids):
    """Build a DataFrame indexed by ``place``, with one independent random sketch per distinct sketch ID."""
    sketches = (
        np.random.default_rng(0)
        .integers(-(2**63), 2**63, size=(max(sketch_ids) + 1, len(SKETCH_COLUMNS)))[
            sketch_ids
        ]
        .tolist()
    )
    schema = ", ".join(f"{name} long" for name in ["place", "cluster", *SKETCH_COLUMNS])
    return make_df(
        spark,
        schema,
        [(n, cluster_ids[n], *sketch) for n, sketch in enumerate(sketches)],
    )


@pytest.mark.parametrize(("batch_rows", "stretch_rows"), [(3, 50), (1_000, 3)])
def test_sketch_filter_keeps_candidates_across_batches_chunks_and_partitions(
    spark, batch_rows, stretch_rows
):
    num_partitions, window = 4, 5
    rng = np.random.default_rng(2)
    sketch_ids = rng.integers(40, size=600)
    cluster_ids = rng.integers(3, size=600).tolist()
    sketches_df = make_sketch_df(
        create_session(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
        ),
        sketch_ids,
        cluster_ids,
    )
    neighbour_pairs = [
        (a, b) for a in range(600) for b in range(600) if abs(a - b) <= window
    ]
    required_positions = {
        a
        for a, b in neighbour_pairs
        if sketch_ids[a] == sketch_ids[b] and cluster_ids[a] != cluster_ids[b]
    }
    candidates_df = SketchFilter(window, 10, stretch_rows, resorts=2).suspects(
        sketches_df, ["place"], num_partitions
    )
    candidate_positions = [
        row.place for row in candidates_df.filter("lane = 0").collect()
    ]
    assert required_positions <= set(candidate_positions)
    assert (
        len(set(candidate_positions))
        == len(candidate_positions)
        <= len(required_positions) + 2 * num_partitions * window
    )


def test_extra_sort_passes_emit_distant_duplicates_once_as_adjacent_rows(spark):
    sketches_df = make_sketch_df(spark, np.arange(600) % 300, range(600))
    candidates_df = SketchFilter(5, 10, stretch_rows=600, resorts=4).suspects(
        sketches_df, ["place"], ranges=1
    )
    positions = collect_column(candidates_df.filter("lane > 0"), "place", "lane")
    assert sorted(positions) == list(range(600))
    assert [position + 300 for position in positions[::2]] == positions[1::2]


def test_isolated_pairs_at_threshold_meet_target_recall(spark):
    rng = np.random.default_rng(4)
    vectors = list(rng.standard_normal((14_000, 64)))
    matrix = np.array(
        vectors
        + [make_vector_at_cosine(vector, 0.9001, rng) for vector in vectors[:2_000]]
    )
    result_df = find_similar_vectors(
        make_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist())),
        window=2,
        recall=0.99,
    )
    assert result_df.filter("component_id = vec_id - 14000").count() >= 0.985 * 2_000


def test_finds_near_duplicate_pairs_in_dense_region(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(64)
    clustered_vectors = [
        make_vector_at_cosine(centre, math.sqrt(0.8), rng) for _ in range(2_000)
    ]
    near_duplicates = [
        make_vector_at_cosine(vector, 0.9005, rng) for vector in clustered_vectors[:300]
    ]
    matrix = np.array(
        [*clustered_vectors, *rng.standard_normal((3_700, 64)), *near_duplicates]
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    assert collect_sorted_rows(
        find_similar_vectors(vectors_df, window=4)
    ) == brute_force_components(matrix)


def test_single_edge_connects_vector_to_large_component(spark):
    rng = np.random.default_rng(6)
    vectors = list(rng.standard_normal((2_000, 64)))
    large_component = [
        make_vector_at_cosine(vectors[0], 0.98, rng) for _ in range(1_000)
    ]
    matrix = np.array(
        vectors
        + large_component
        + [
            make_vector_at_cosine(vector, 0.9005, rng)
            for vector in large_component[:100]
        ]
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    assert collect_sorted_rows(
        find_similar_vectors(vectors_df, window=8)
    ) == brute_force_components(matrix)


def test_later_rounds_avoid_shuffling_singletons_and_merged_components(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    shuffled_row_counts = []
    original_window_links = embeddings._window_links

    def spy_window_links(codes_df, *args):
        shuffled_row_counts.append(codes_df.count())
        return original_window_links(codes_df, *args)

    monkeypatch.setattr(embeddings, "_window_links", spy_window_links)
    vectors = list(rng.standard_normal((2_000, 64)))
    matrix = np.array(
        vectors + [make_vector_at_cosine(vectors[0], 0.995, rng) for _ in range(1_000)]
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    assert collect_sorted_rows(
        find_similar_vectors(vectors_df, window=32)
    ) == brute_force_components(matrix)
    assert len(shuffled_row_counts) == 2 and shuffled_row_counts[1] < 1_000


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e200, 2e200]),
        (None, [1e-200, 2e-200]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0])]
    vectors_df = with_extra_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "id", "node", "vector", "n_links", "kept"
    )
    assert collect_sorted_rows(find_similar_vectors(vectors_df)) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_or_all_null_vectors(spark, rows):
    assert find_similar_vectors(make_df(spark, VECTORS_SCHEMA, rows)).count() == len(
        rows
    )


def test_required_passes_grow_slowly_with_row_count():
    assert [
        estimate_required_passes(num_rows, 0.9, 256, 0.999)
        for num_rows in (0, 256, 10**4, 10**6, 10**9)
    ] == [1, 1, 11, 14, 53]


def test_near_duplicate_vectors_matches_brute_force_on_sample_data(spark, data_root):
    vectors = collect_column(
        spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet"),
        "embedding",
        "vec_id",
    )
    assert collect_sorted_rows(
        near_duplicate_vectors(spark, f"{data_root}/sf0.01")
    ) == brute_force_components(np.array(vectors))
