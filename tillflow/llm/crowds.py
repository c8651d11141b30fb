"""Similarity search for vectors in dense regions, where a sorted-neighborhood window can miss links.

Local density is estimated from the sort codes. Moderate density is handled with extra passes. Vectors that would
need too many passes are split into blocks, and each block is compared exactly with every vector that cannot be
pruned by the triangle inequality.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
    zeroifnull,
)

from tillflow.functions.numbers import floor_divide
from tillflow.llm.batches import add_columns, to_list_array, lengths_to_offsets
from tillflow.llm.blocks import LINKS_SCHEMA, build_spanning_links
from tillflow.llm.sign_sketches import SketchFilter
from tillflow.llm.vectors import cosine_similarities, to_scaled_matrix, normalize_rows
from tillflow.operators.components import connected_components
from tillflow.operators.ordered import BlockedWindow, RunningSum
from tillflow.operators.skew import join_dimension
from tillflow.storage import materialize

_CONES_PER_BLOCK = 32
_CONE_COSINE = 0.5
# Number of blocks whose bounding cones are sent to the tasks at a time.
_BLOCKS_PER_ROUND = 128
_PROBES_PER_MEMBER = 2
_SLICE_ROWS = 256


def find_dense_nodes(
    nodes: DataFrame,
    num_rows: int,
    passes: int,
    sketch_filter: SketchFilter,
    block_rows: int,
) -> tuple[int, DataFrame]:
    """Return the adjusted number of ``passes`` and each ``node`` that would still need more.

    Uniformly distributed vectors would fill one narrow window per code prefix, and each vector is compared with
    one window on either side. If more vectors share its prefix, that pass is weighted by the fraction compared.
    Passes are added while each saves an exact comparison of ``block_rows`` vectors, which costs about the same.
    """
    if num_rows <= sketch_filter.window:
        return passes, nodes.select("node").limit(0)
    prefix_bits = math.ceil(math.log2(num_rows / sketch_filter.narrow_window))
    window_capacity = 2 * num_rows / 2**prefix_bits
    num_neighbors = col("count") - 1
    codes = nodes.select("node", "dims", posexplode("codes").alias("pass", "code"))
    codes = codes.withColumn("code", shiftrightunsigned("code", 64 - prefix_bits))
    bucket_keys = ["pass", "dims", "code"]
    dense_buckets = materialize(
        codes.groupBy(*bucket_keys).count().filter(num_neighbors > window_capacity),
        "overfull",
    )
    effective_passes = passes - count("*") + F.sum(window_capacity / num_neighbors)
    required_passes = (
        join_dimension(codes, dense_buckets, bucket_keys, "inner")
        .groupBy("node")
        .agg(ceil(passes**2 / effective_passes).alias("passes"))
    )
    required_passes = materialize(required_passes, "needs")

    # Beyond this limit, comparing all vectors exactly would be cheaper.
    pass_limit = passes + num_rows // block_rows + 1
    counts = dict(
        required_passes.groupBy(least("passes", lit(pass_limit))).count().collect()
    )
    remaining = sum(counts.values()) - np.cumsum(
        [counts.get(pass_count, 0) for pass_count in range(passes, pass_limit)]
    )
    passes += int(np.argmin(remaining + block_rows * np.arange(len(remaining))))
    return passes, required_passes.filter(col("passes") > passes).select("node")


def merge_dense_components(
    nodes: DataFrame,
    dense_nodes: DataFrame,
    components: DataFrame,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Merge ``components`` using every link with at least one endpoint in ``dense_nodes``."""
    if dense_nodes.isEmpty():
        return components
    codes = materialize(
        nodes.select("node", "dims", get("codes", 0).alias("code")).join(
            dense_nodes, "node"
        ),
        "crowded",
    )
    window = BlockedWindow.balanced(codes, ["dims"], ["code", "node"])
    ranked = window.annotate(codes, rank=RunningSum(lit(1), inclusive=False))
    blocks = materialize(
        ranked.select("node", floor_divide(col("rank"), block_rows).alias("block")),
        "blocks",
    )
    assigned = (
        nodes.filter(col("norm") > 0)
        .join(components, "node", "left")
        .join(blocks, "node", "left")
    )
    assigned = assigned.select(
        "node",
        "dims",
        "vector",
        "block",
        coalesce("component", "node").alias("cluster"),
    )
    for first_block in range(
        0, blocks.agg(F.max("block")).first()[0] + 1, _BLOCKS_PER_ROUND
    ):
        members = assigned.filter(
            col("block").between(first_block, first_block + _BLOCKS_PER_ROUND - 1)
        )
        probes = materialize(
            _find_probe_vectors(assigned, _build_bounding_cones(members, threshold)),
            "visitors",
        )
        links = materialize(
            _find_probe_links(
                members, probes, threshold, block_rows * _PROBES_PER_MEMBER
            ),
            "links",
        )
        if not links.isEmpty():
            components = connected_components(links.union(components))
    return components


def _build_bounding_cones(members: DataFrame, threshold: float) -> pa.Table:
    """Build a few cones per block that together contain every vector that could link to a member.

    A cone contains the vectors whose cosine similarity to its ``centre`` is at least ``reach``. Its ``cluster``
    is the one shared by all the members it covers, or -1 if they differ.
    """

    def build_block_cones(block: pa.Table) -> pa.Table:
        unit_vectors = normalize_rows(to_scaled_matrix(block["vector"])[0])
        clusters = block["cluster"].to_numpy()
        cones = []
        key = block.select(["dims", "block"])[:1].to_pylist()[0]
        while len(unit_vectors):
            is_near = unit_vectors @ unit_vectors[0] >= _CONE_COSINE
            centroid = normalize_rows(unit_vectors[is_near].sum(axis=0, keepdims=True))[
                0
            ]
            # The last cone covers all remaining vectors, however wide that makes it.
            in_cone = is_near | (len(cones) == _CONES_PER_BLOCK - 1)
            angle = math.acos(
                np.clip((unit_vectors[in_cone] @ centroid).min(), -1, 1)
            ) + math.acos(threshold)
            min_cosine = math.cos(min(angle, math.pi)) - 1e-6
            cone_clusters = np.unique(clusters[in_cone])
            cones.append(
                key
                | {
                    "centre": centroid,
                    "reach": min_cosine,
                    "cluster": cone_clusters[0] if len(cone_clusters) == 1 else -1,
                }
            )
            unit_vectors = unit_vectors[~in_cone]
            clusters = clusters[~in_cone]
        return pa.Table.from_pylist(cones)

    schema = "dims long, block long, centre array<double>, reach double, cluster long"
    return (
        members.groupBy("dims", "block")
        .applyInArrow(build_block_cones, schema)
        .toArrow()
    )


def _find_probe_vectors(nodes: DataFrame, cones: pa.Table) -> DataFrame:
    """Return vectors with the ``blocks`` where they may link to another cluster. Members skip earlier blocks."""

    def find_candidate_blocks(vectors: pa.Array, *columns: pa.Array) -> list:
        lengths, clusters, source_blocks = (column.to_numpy() for column in columns)
        blocks = np.unique(cones["block"].to_numpy())
        probe_mask = np.zeros((len(vectors), len(blocks)), bool)
        for dims in np.intersect1d(lengths, cones["dims"].to_numpy()):
            matching_cones, rows = cones.filter(
                cones["dims"].to_numpy() == dims
            ), np.flatnonzero(lengths == dims)
            centroids = to_scaled_matrix(matching_cones["centre"])[0]
            min_cosines, cone_clusters, cone_blocks = (
                matching_cones[name].to_numpy()
                for name in ("reach", "cluster", "block")
            )
            for chunk in np.split(rows, range(_SLICE_ROWS, len(rows), _SLICE_ROWS)):
                in_cone = (
                    cosine_similarities(
                        to_scaled_matrix(vectors.take(chunk))[0], centroids
                    )
                    >= min_cosines
                )
                row_indices, cone_indices = np.nonzero(
                    in_cone
                    & (clusters[chunk, None] != cone_clusters)
                    & (source_blocks[chunk, None] <= cone_blocks)
                )
                probe_mask[
                    chunk[row_indices],
                    np.searchsorted(blocks, cone_blocks)[cone_indices],
                ] = True
        return [
            to_list_array(
                blocks[np.nonzero(probe_mask)[1]],
                lengths_to_offsets(probe_mask.sum(axis=1)),
            )
        ]

    inputs = [col("vector"), col("dims"), col("cluster"), zeroifnull("block")]
    return add_columns(
        nodes, find_candidate_blocks, inputs, "blocks array<long>"
    ).filter(size("blocks") > 0)


def _find_probe_links(
    members: DataFrame, probes: DataFrame, threshold: float, bucket_rows: int
) -> DataFrame:
    """Find links between clusters. Each task compares one block with a bucket of about ``bucket_rows`` probes."""
    join_keys = ["dims", "block"]
    block_probes = probes.withColumn("block", explode("blocks")).drop("blocks")
    bucket_counts = materialize(
        block_probes.groupBy(*join_keys).agg(
            ceil(count("*") / bucket_rows).alias("lots")
        ),
        "lots",
    )
    replicated_members = members.join(broadcast(bucket_counts), join_keys).withColumn(
        "lot", explode(sequence(lit(0), col("lots") - 1))
    )
    salted_probes = block_probes.join(broadcast(bucket_counts), join_keys).withColumn(
        "lot", pmod(xxhash64("node"), col("lots"))
    )

    def find_neighbors(
        matrix: np.ndarray, is_member: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        member_rows = np.flatnonzero(is_member)
        probe_rows = np.flatnonzero(~is_member)
        normalized_f32 = normalize_rows(matrix).astype(np.float32)
        # Prune most probes in single precision, with a margin for rounding error, then verify in double precision.
        prefilter_threshold = (
            threshold - (matrix.shape[1] + 2) * np.finfo(np.float32).eps
        )
        member_matrix = matrix[member_rows]
        members_f32 = normalized_f32[member_rows]
        for chunk in np.split(
            probe_rows, range(_SLICE_ROWS, len(probe_rows), _SLICE_ROWS)
        ):
            if len(
                candidates := chunk[
                    (normalized_f32[chunk] @ members_f32.T).max(axis=1)
                    >= prefilter_threshold
                ]
            ):
                for row, is_match in zip(
                    candidates,
                    cosine_similarities(matrix[candidates], member_matrix) >= threshold,
                ):
                    yield row, member_rows[is_match]

    def find_cell_links(cell: pa.Table) -> pa.Table:
        adjacency = find_neighbors(
            to_scaled_matrix(cell["vector"])[0], cell["is_member"].to_numpy()
        )
        return build_spanning_links(cell["cluster"].to_numpy(), adjacency)

    cells = replicated_members.withColumn("is_member", lit(True)).unionByName(
        salted_probes.withColumn("is_member", lit(False))
    )
    return cells.groupBy(*join_keys, "lot").applyInArrow(find_cell_links, LINKS_SCHEMA)
