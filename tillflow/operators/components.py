"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tillflow.operators.skew import join_dimension
from tillflow.storage import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by an edge ``(a, b)`` in ``raw_edges``.

    ``component`` is one of the component's nodes. In each pass, every node merges into a low-hash node
    at most two hops away, until no edges remain. A pair, a star or a clique takes one pass. Any other
    graph shrinks by a constant factor on average, so even a long chain takes a logarithmic number of
    passes, each cheaper than the previous one.
    """
    edges = _materialize_edges(raw_edges)
    mappings = []
    while not edges.isEmpty():
        mapping = _find_merge_targets(edges, seed=len(mappings))
        mappings.append(mapping)
        edges = _materialize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", mapping), "b", mapping, sample_from=edges
            )
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        components = materialize(
            _relabel_nodes(mappings.pop(), "component", components), "components"
        )
    return components


def _materialize_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(edges.distinct(), "edges")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's lowest-hash neighbour, whichever hashes lower."""

    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    min_neighbours = materialize(
        symmetric_edges.groupBy("node").agg(
            F.min(build_sort_key("other"))["node"].alias("first")
        ),
        "choices",
    )
    two_hop_paths = join_dimension(
        min_neighbours, min_neighbours.toDF("first", "second"), ["first"], "inner"
    )
    target = least(build_sort_key("first"), build_sort_key("second"))["node"]
    return materialize(
        two_hop_paths.select("node", target.alias("component")), "merges"
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets."""
    joined = join_dimension(
        df, mapping.toDF(column, "_into"), [column], sample_from=sample_from
    )
    return joined.withColumn(column, coalesce("_into", column)).select(*df.columns)
