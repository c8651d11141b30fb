"""Cluster near-duplicate vectors using sorted random-projection LSH passes (Charikar, STOC 2002).

Each pass sorts all vectors by a hash of random hyperplane signs and compares each vector with a bounded
window of the following rows. Tasks emit only enough verified links to span the groups they find, and links
from all passes are merged into connected components. A component can be much larger than the window, so its
direct links are then counted exactly.

The sort operates on a 32-byte sketch of each vector. The full vector is compared only if its window contains a
similar sketch from another component. Passes run in rounds, so groups merged in one round are skipped in the next.
After the first round, tasks also re-sort their chunk of a pass locally, which avoids most of the shuffles.

Dense regions that overflow the window get additional passes or an exact comparison; see ``crowds``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tillflow.functions.numbers import floor_divide
from tillflow.llm.batches import add_columns, to_list_array, lengths_to_offsets
from tillflow.llm.blocks import LINKS_SCHEMA, block_pairs, build_spanning_links
from tillflow.llm.crowds import find_dense_nodes, merge_dense_components
from tillflow.llm.sign_sketches import (
    SKETCH_COLUMNS,
    SketchFilter,
    hamming_distance_pmf,
    window_collision_probability,
    sign_agreement_probability,
    compute_sign_hashes,
)
from tillflow.llm.vectors import cosine_similarities, to_scaled_matrix
from tillflow.operators.components import connected_components
from tillflow.operators.ordered import BlockedWindow, RunningSum
from tillflow.operators.skew import join_dimension
from tillflow.session import task_count
from tillflow.storage import materialize

_WINDOWS_PER_BLOCK = 8
_WINDOWS_PER_DENSE_BLOCK = 16
# A few passes merge most groups. Later rounds are sized to fit in a single shuffle.
_FIRST_ROUND_PASSES = 3
_PASSES_PER_ROUND = 16
# Fraction of the false negative budget (1 - recall) allowed for the sketch filter.
_SKETCH_MISS_FRACTION = 0.001
# Chunk and range boundaries split some pairs. With this many chunks per range, a chunk still covers
# as many pairs as a window one third of its length.
_MIN_CHUNKS_PER_RANGE = 4
_CHUNK_REACH_FRACTION = 1 / 3


def find_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    window: int = 256,
    recall: float = 0.999,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each row of ``vectors``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. ``component_id``
    is the minimum id in the connected component, and rows with that id are kept. The number of passes depends on
    ``recall`` and on vector density; each pass shuffles the sketches once. Regions too dense for the passes are
    compared exactly, at a cost quadratic in the size of the region.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are
    vectors of different dimensions. Each row is a separate vector, so duplicate rows are linked to each other.
    Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window must be positive"
        )
    num_rows = vectors.count()
    min_passes = estimate_required_passes(num_rows, threshold, window, recall)
    sketch_filter = _build_sketch_filter(num_rows, threshold, window, recall)
    input_df = vectors.select(col(id_col).alias("id"), col(vector_col).alias("vector"))
    hashed = _with_hash_codes(input_df, range(min_passes), seed)
    # Materialize the node ids before use so that recomputing a lost task cannot change them.
    nodes = materialize(
        hashed.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    def with_codes(start: int, end: int) -> DataFrame:
        if end > min_passes:
            return _with_hash_codes(nodes, range(start, end), seed)
        return nodes.withColumn("codes", F.slice("codes", start + 1, end - start))

    block_rows = window * _WINDOWS_PER_DENSE_BLOCK
    num_passes, dense_nodes = find_dense_nodes(
        nodes, num_rows, min_passes, sketch_filter, block_rows
    )
    components = _find_components(
        nodes, with_codes, num_rows, num_passes, threshold, sketch_filter
    )
    components = merge_dense_components(
        nodes, dense_nodes, components, threshold, block_rows
    )
    members = materialize(
        nodes.select("node", "id", "vector", "norm").join(components, "node"), "members"
    )
    member_stats = _compute_member_stats(
        members, threshold, window * _WINDOWS_PER_BLOCK // 2
    )
    component_id = coalesce("least_id", "id")
    return (
        nodes.select("node", "id")
        .join(member_stats, "node", "left")
        .select(
            col("id").alias(id_col),
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def estimate_required_passes(
    num_rows: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to find an isolated pair exactly at the threshold with probability ``recall``.

    Assumes the other vectors are uniformly distributed in direction. More similar pairs, and pairs in larger
    groups, have higher recall. ``find_dense_nodes`` identifies the vectors that need more passes.
    """
    sketch_filter = _build_sketch_filter(num_rows, threshold, window, recall)
    p_agree = sign_agreement_probability(threshold)
    p_window = window_collision_probability(p_agree, num_rows, window)
    p_chunk = window_collision_probability(
        p_agree,
        num_rows,
        max(sketch_filter.stretch_rows * _CHUNK_REACH_FRACTION, window),
    )
    # Every re-sort reuses a pair's sketches, so track the miss probability separately for each Hamming distance.
    p_with_resorts = p_window + (p_chunk - p_window) * sketch_filter.resort_chances()
    p_miss = hamming_distance_pmf(threshold)
    num_passes = 0
    while p_miss.sum() > 1 - recall:
        p_miss *= 1 - (p_window if num_passes < _FIRST_ROUND_PASSES else p_with_resorts)
        num_passes += 1
    return num_passes


def _build_sketch_filter(
    num_rows: int, threshold: float, window: int, recall: float
) -> SketchFilter:
    return SketchFilter.for_table(
        num_rows, threshold, window, (1 - recall) * _SKETCH_MISS_FRACTION
    )


def _with_hash_codes(df: DataFrame, pass_ids: range, seed: int) -> DataFrame:
    schema = ", ".join(
        [
            "dims int, norm double, codes array<long>",
            *(f"{name} long" for name in SKETCH_COLUMNS),
        ]
    )
    return add_columns(
        df, lambda batch: _project(batch, pass_ids, seed), [col("vector")], schema
    )


def _project(vectors: pa.Array, pass_ids: range, seed: int) -> list:
    """Compute each vector's dimension, norm, per-pass sign hashes (valid vectors only) and sketch."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    num_passes = len(pass_ids)
    # The sketch uses separate hyperplanes so that its bits are independent of which vectors share a window.
    seeds = [(seed, pass_id) for pass_id in pass_ids] + [
        (seed, i, 1) for i in range(len(SKETCH_COLUMNS))
    ]
    norms = np.zeros(len(vectors))
    hashes = np.zeros((len(vectors), len(seeds)), np.int64)
    for dims in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == dims)
        matrix, exponents = to_scaled_matrix(vectors.take(indices))
        norms[indices] = np.ldexp(np.linalg.norm(matrix, axis=1), exponents)
        hashes[indices] = compute_sign_hashes(matrix, seeds)
    codes = to_list_array(
        hashes[norms > 0, :num_passes].ravel(),
        lengths_to_offsets((norms > 0) * num_passes),
    )
    return [lengths, norms, codes, *np.ascontiguousarray(hashes[:, num_passes:].T)]


def _find_components(
    nodes: DataFrame,
    with_codes: Callable[[int, int], DataFrame],
    num_rows: int,
    num_passes: int,
    threshold: float,
    sketch_filter: SketchFilter,
) -> DataFrame:
    """Return ``node`` and ``component`` for each vector linked to another in at least one pass."""
    components = nodes.select("node", col("node").alias("component")).limit(0)
    for start, end in pairwise(
        [0, *range(_FIRST_ROUND_PASSES, num_passes, _PASSES_PER_ROUND), num_passes]
    ):
        round_codes = (
            with_codes(start, end)
            .join(components, "node", "left")
            .select(
                "node",
                "dims",
                *SKETCH_COLUMNS,
                coalesce("component", "node").alias("cluster"),
                posexplode("codes").alias("pass", "code"),
            )
        )
        num_chunks = num_rows * (end - start) // sketch_filter.stretch_rows
        num_ranges = max(
            min(num_chunks // _MIN_CHUNKS_PER_RANGE, task_count(nodes.sparkSession)), 1
        )
        # Skip re-sorts in the first round: each would emit large duplicate groups again until they are merged.
        round_filter = sketch_filter if start else replace(sketch_filter, resorts=0)
        candidates = round_filter.suspects(
            round_codes, ["pass", "dims", "code", "node"], num_ranges
        )
        links = _window_links(
            materialize(candidates, "suspects"), nodes, threshold, sketch_filter.window
        )
        components = connected_components(links.union(components))
    return components


def _window_links(
    codes: DataFrame, nodes: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Rank the hash codes, then join in the vectors and compare them in rank blocks that overlap by one window.

    Filtering codes out of a pass only reduces rank distances, so remaining pairs that shared a window still do.
    """
    ordering = BlockedWindow.balanced(codes, ["pass", "dims"], ["lane", "code", "node"])
    ranked = ordering.annotate(codes, rank=RunningSum(lit(1), inclusive=False))
    rank = col("rank")
    block_rows = window * _WINDOWS_PER_BLOCK
    blocks = sequence(
        floor_divide(greatest(rank - window, lit(0)), block_rows),
        floor_divide(rank, block_rows),
    )
    assignments = materialize(
        ranked.select("node", "pass", "dims", "rank", explode(blocks).alias("block")),
        "ranks",
    )

    def find_neighbors(matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(matrix), window):
            similar = (
                cosine_similarities(
                    matrix[start : start + window], matrix[start : start + 2 * window]
                )
                >= threshold
            )
            in_window = np.tril(np.triu(similar, 1), window)
            for row in np.flatnonzero(in_window.any(axis=1)):
                yield start + row, start + np.flatnonzero(in_window[row])

    def build_block_links(block: pa.Table) -> pa.Table:
        ordered = block.sort_by("rank")
        return build_spanning_links(
            ordered["node"].to_numpy(),
            find_neighbors(to_scaled_matrix(ordered["vector"])[0]),
        )

    block_vectors = assignments.join(
        nodes.select("node", "vector").hint("shuffle_merge"), "node"
    )
    return block_vectors.groupBy("pass", "dims", "block").applyInArrow(
        build_block_links, LINKS_SCHEMA
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _compute_member_stats(
    members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Compute each member's ``n_links`` and its component's ``least_id``.

    Core members lie within half the threshold angle of their component's centroid. By the triangle inequality they
    are all linked to each other, so they only need to be counted. The rest are compared with every member in blocks.
    """
    unit_vector = transform("vector", lambda x: x / col("norm"))
    centroids = (
        members.select(
            "component", "id", posexplode(unit_vector).alias("axis", "value")
        )
        .groupBy("component", "axis")
        .agg(F.sum("value").alias("value"), F.min("id").alias("id"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"], F.min("id"))
        .toDF("component", "centre", "least_id")
    )
    # The epsilon sends members within rounding error of the boundary to the exact comparison.
    centroid = col("centre")
    core_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    is_core = _dot(unit_vector, centroid) > core_cosine * sqrt(_dot(centroid, centroid))
    classified = join_dimension(
        members, materialize(centroids, "centres"), ["component"]
    ).select(
        col("component").alias("group"),
        "node",
        "least_id",
        lit(1).alias("weight"),
        is_core.alias("settled"),
    )
    classified = materialize(classified, "placed")

    def count_links(cell: pa.Table) -> pa.Table:
        matrix = to_scaled_matrix(cell["vector"])[0]
        nodes = cell["node"].to_numpy()
        is_left = cell["is_left"].to_numpy()
        is_right = cell["is_right"].to_numpy()
        similar = cosine_similarities(matrix[is_left], matrix[is_right]) >= threshold
        if (is_left & is_right).any():
            similar = np.triu(similar, 1)
        counts = np.concatenate([similar.sum(axis=1), similar.sum(axis=0)])
        return pa.table(
            {
                "node": np.concatenate([nodes[is_left], nodes[is_right]]),
                "compared": counts,
            }
        )

    cells = materialize(block_pairs(classified, block_rows), "cells").join(
        members.select("node", "vector"), "node"
    )
    partial_counts = cells.groupBy("cell").applyInArrow(
        count_links, "node long, compared long"
    )
    link_counts = materialize(
        partial_counts.groupBy("node").agg(F.sum("compared").alias("compared")),
        "compared",
    )
    core_sizes = materialize(
        classified.groupBy("group").agg(count_if("settled").alias("core")), "cores"
    )
    n_links = zeroifnull("compared") + when(col("settled"), col("core") - 1).otherwise(
        0
    )
    member_stats = join_dimension(classified, core_sizes, ["group"]).join(
        link_counts, "node", "left"
    )
    return member_stats.select("node", "least_id", n_links.alias("n_links"))
