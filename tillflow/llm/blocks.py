"""Blockwise comparison within groups, without loading a whole group into one task or materializing all pairs."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillflow.operators.skew import join_dimension
from tillflow.storage import materialize

LINKS_SCHEMA = "a long, b long"


def block_pairs(members: DataFrame, capacity: int) -> DataFrame:
    """Assign ``members`` (``group``, ``node``, ``weight``, ``settled``) to cells of one or two blocks.

    Returns ``node``, ``cell``, ``is_left`` and ``is_right``. Any two members of a group are paired in exactly
    one cell, unless both are ``settled``, meaning their relationship is already known. Each block has a total
    weight of about ``capacity``. Groups with only settled members are skipped.
    """
    is_settled = col("settled")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / capacity)

    counts = members.groupBy("group").agg(
        count_blocks(~is_settled).alias("loose"), count_blocks(is_settled).alias("firm")
    )
    unsettled_blocks = col("loose")
    settled_blocks = col("firm")
    node_hash = xxhash64("node")
    assigned = join_dimension(
        members,
        materialize(counts.filter(unsettled_blocks > 0), "block-counts"),
        ["group"],
        "inner",
    ).select(
        "group",
        "node",
        when(is_settled, unsettled_blocks + pmod(node_hash, settled_blocks))
        .otherwise(pmod(node_hash, unsettled_blocks))
        .alias("own"),
        explode(
            sequence(
                lit(0),
                when(is_settled, unsettled_blocks).otherwise(
                    unsettled_blocks + settled_blocks
                )
                - 1,
            )
        ).alias("other"),
    )
    block, other_block = col("own"), col("other")
    cell = struct(
        "group",
        least(block, other_block).alias("left"),
        greatest(block, other_block).alias("right"),
    )
    return assigned.select(
        "node",
        cell.alias("cell"),
        (block <= other_block).alias("is_left"),
        (block >= other_block).alias("is_right"),
    )


def build_spanning_links(
    nodes: np.ndarray, adjacency: Iterable[tuple[int, np.ndarray]]
) -> pa.Table:
    """Return at most one link per node, preserving the connectivity of ``adjacency`` (indices into ``nodes``)."""
    roots = nodes.copy()
    for index, neighbors in adjacency:
        neighbor_roots = roots[neighbors]
        if (neighbor_roots != roots[index]).any():
            merged_roots = np.unique(np.append(neighbor_roots, roots[index]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    has_parent = roots != nodes
    return pa.table({"a": nodes[has_parent], "b": roots[has_parent]})
