"""Group near-duplicate documents using min-max hashing, verifying matches on their full shingle sets.

No step enumerates all pairs in a bucket, and no bucket is truncated:

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share an LSH band bucket are candidates. Only their texts are read again.
3. Each candidate is compared with one leader, the most central node of its largest bucket. A leader and
   the nodes linked to it form a cluster, and a bucket within a single cluster needs no further comparisons.
4. In the remaining buckets, the prefix and positional filters (Xiao et al., WWW 2008) prune the nodes
   that cannot match another cluster, such as those that only share a licence text.
5. The remaining nodes are compared block by block, and all links are merged into connected components.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillflow.llm.batches import add_columns, to_list_array, sanitize_utf8
from tillflow.llm.blocks import LINKS_SCHEMA, block_pairs
from tillflow.llm.keys import row_key
from tillflow.llm.shingles import MinMaxHash
from tillflow.operators.components import connected_components
from tillflow.operators.rows import temp_column_name
from tillflow.operators.sieve import sieve
from tillflow.operators.skew import join_dimension, get_min_block_rows
from tillflow.storage import materialize

_FINGERPRINT_COLUMNS = ["set_low", "set_high"]

# By default a block holds half a million shingles, and at most about 4,000 sets however small they are.
_SHINGLES_PER_BLOCK_ROW = 32
_MIN_SET_WEIGHT = 128


def find_near_duplicates(
    docs: DataFrame,
    hashing: MinMaxHash = MinMaxHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and that document is the one kept.

    A null or blank text has no shingles, matches nothing and is kept. Null ids sort last. Duplicate rows get
    identical results; of distinct near-duplicates sharing an id, one is kept. Other columns are ignored, and
    empty input yields empty output.
    """
    sketches, representatives = _find_representatives(docs, hashing, id_col, text_col)
    representative = coalesce("keeper", "key")
    return join_dimension(sketches, representatives, _FINGERPRINT_COLUMNS).select(
        col("key.id").alias(id_col),
        col("size").alias("n_shingles"),
        representative["id"].alias("component_id"),
        (representative == col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    hashing: MinMaxHash = MinMaxHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with all its columns per ``find_near_duplicates`` group.

    Ties between rows with the same id and text are broken arbitrarily. Rows without words are always kept.
    """
    sketches, representatives = _find_representatives(docs, hashing, id_col, text_col)
    grouped = materialize(
        join_dimension(sketches, representatives, _FINGERPRINT_COLUMNS, "inner").select(
            "key", "keeper"
        ),
        "grouped",
    )
    key_col = temp_column_name()
    flag_col = temp_column_name()
    flagged = sieve(
        docs.withColumn(key_col, row_key(id_col, text_col)),
        col(key_col),
        grouped.select("key"),
        flag_col,
    )
    duplicate_keys = (
        grouped.filter(col("key") != col("keeper"))
        .select(col("key").alias(key_col))
        .distinct()
    )
    deduplicated = (
        flagged.filter(col(flag_col))
        .dropDuplicates([key_col])
        .join(duplicate_keys, key_col, "left_anti")
    )
    return (
        flagged.filter(~col(flag_col))
        .drop(key_col, flag_col)
        .union(deduplicated.drop(key_col, flag_col))
    )


def _find_representatives(
    docs: DataFrame, hashing: MinMaxHash, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle-set fingerprint, and the representative key per fingerprint in multi-row groups."""
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), sanitize_utf8(text_col).alias("text")
    )
    sketch_schema = "size long, set_low long, set_high long, buckets array<long>"
    sketches = materialize(
        add_columns(texts, hashing.sketch, [col("text")], sketch_schema).drop("text"),
        "sketches",
    )
    distinct_sets = (
        sketches.filter(col("size") > 0)
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            _min_key().alias("key"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    )
    # Materialize the generated ids before they are used, so a task retry cannot change them.
    nodes = materialize(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    candidates = materialize(
        _with_shingle_sets(_with_leaders(_find_colliding_nodes(nodes)), texts, hashing),
        "candidates",
    )
    clusters = materialize(
        _assign_leader_clusters(candidates, hashing.percent), "clusters"
    )
    unresolved = materialize(
        candidates.select("node", "shingles").join(
            _find_cross_cluster_candidates(clusters), "node"
        ),
        "undecided",
    )
    links = (
        clusters.select("node", "cluster")
        .toDF("a", "b")
        .union(_find_cross_cluster_links(unresolved, hashing))
    )

    with_components = nodes.drop("buckets").join(
        connected_components(links), "node", "left"
    )
    grouped = with_components.filter(col("component").isNotNull() | (col("copies") > 1))
    members = materialize(
        grouped.withColumn("component", coalesce("component", "node")), "members"
    )
    min_keys = materialize(
        members.groupBy("component").agg(_min_key().alias("keeper")), "least-keys"
    )
    representatives = join_dimension(members, min_keys, ["component"]).select(
        *_FINGERPRINT_COLUMNS, "keeper"
    )
    return sketches.drop("buckets"), materialize(representatives, "keepers")


def _min_key() -> Column:
    return F.min(struct(col("key.id").isNull(), "key"))["key"]


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select(*columns, explode("buckets").alias("bucket"))


def _find_colliding_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with those ``buckets``, the largest (``fullest``) and their total size."""
    bucket_sizes = materialize(
        _explode_buckets(nodes).groupBy("bucket").count().filter(col("count") > 1),
        "bucket-sizes",
    )
    flagged = sieve(
        _explode_buckets(nodes, "node", "key"),
        col("bucket"),
        bucket_sizes.select("bucket"),
        "shared",
    )
    colliding = (
        join_dimension(flagged.filter("shared"), bucket_sizes, ["bucket"], "inner")
        .groupBy("node", "key")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.max(struct("count", "bucket"))["bucket"].alias("fullest"),
            F.sum("count").alias("centrality"),
        )
    )
    return materialize(colliding, "colliding")


def _with_leaders(colliding: DataFrame) -> DataFrame:
    most_central = F.max(struct("centrality", "key", "node"))["node"].alias("leader")
    leaders = (
        _explode_buckets(colliding, "node", "key", "centrality")
        .groupBy("bucket")
        .agg(most_central)
    )
    with_leaders = join_dimension(
        colliding,
        materialize(leaders.toDF("fullest", "leader"), "leaders"),
        ["fullest"],
    )
    return materialize(with_leaders.select("key", "node", "buckets", "leader"), "led")


def _with_shingle_sets(
    nodes: DataFrame, texts: DataFrame, hashing: MinMaxHash
) -> DataFrame:
    def compute_shingle_sets(batch: pa.Array) -> list[pa.Array]:
        shingles, offsets = hashing.sets(batch)
        return [to_list_array(shingles.view("int64"), offsets)]

    candidate_texts = (
        sieve(texts, col("key"), nodes.select("key"), "wanted")
        .filter("wanted")
        .drop("wanted")
    )
    with_text = candidate_texts.dropDuplicates(["key"]).join(nodes, "key")
    return add_columns(
        with_text, compute_shingle_sets, [col("text")], "shingles array<long>"
    ).drop("key", "text")


def _assign_leader_clusters(candidates: DataFrame, threshold_pct: int) -> DataFrame:
    """Set each candidate's ``cluster`` to its leader if the pair meets the Jaccard threshold, otherwise to itself."""
    shingle_sets = candidates.select(
        col("node").alias("leader"), col("shingles").alias("leading")
    )
    leader_sets = materialize(
        shingle_sets.join(
            candidates.select("leader").distinct(), "leader", "left_semi"
        ),
        "leading-sets",
    )
    overlap = F.size(array_intersect("shingles", "leading")).cast("long")
    is_similar = (100 + threshold_pct) * overlap >= threshold_pct * (
        F.size("shingles").cast("long") + F.size("leading")
    )
    cluster = when(is_similar, col("leader")).otherwise(col("node"))
    return join_dimension(candidates, leader_sets, ["leader"]).select(
        "node", "buckets", cluster.alias("cluster")
    )


def _spans_clusters() -> Column:
    return (F.min("cluster") != F.max("cluster")).alias("mixed")


def _find_cross_cluster_candidates(clusters: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with a node from another cluster."""
    bucket_members = _explode_buckets(clusters, "node", "cluster")
    mixed_buckets = materialize(
        bucket_members.groupBy("bucket").agg(_spans_clusters()).filter("mixed"),
        "mixed-buckets",
    )
    return (
        join_dimension(bucket_members, mixed_buckets, ["bucket"], "inner")
        .select("node", "cluster")
        .distinct()
    )


def _select_prefix_shingles(candidates: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a match in another cluster.

    ``reach`` is the upper bound on the size of a matching set, given that rarest shared shingle.
    """
    size = F.size("shingles").cast("long").alias("size")
    shingles = candidates.select(
        "node", "cluster", size, explode("shingles").alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("count"), _spans_clusters()
    )
    shared_shingles = materialize(
        shingle_counts.filter("mixed").drop("mixed"), "shared-shingles"
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shared")
    sorted_sets = (
        join_dimension(shingles, shared_shingles, ["shingle"], "inner")
        .groupBy("node", "cluster", "size")
        .agg(rarest_first)
    )

    prefix_length = greatest(
        F.size("shared") - ceil(col("size") * threshold_pct / 100) + 1, lit(0)
    ).cast("int")
    prefix = posexplode(F.slice("shared", 1, prefix_length)).alias("place", "shingle")
    entries = sorted_sets.select(
        "node",
        "cluster",
        "size",
        F.size("shared").cast("long").alias("n_shared"),
        prefix,
    )
    max_match_size = floor(
        (col("n_shared") - col("place")) * (100 + threshold_pct) / threshold_pct
    ) - col("size")
    return entries.select(
        "shingle", "node", "cluster", "size", max_match_size.alias("reach")
    )


def _find_cross_cluster_links(candidates: DataFrame, hashing: MinMaxHash) -> DataFrame:
    """Return links that connect any two ``candidates`` in different clusters that meet the similarity threshold.

    The smaller set of a matching pair has ``reach >= size`` at the pair's rarest shared shingle. Among such
    sets, the one with the largest ``reach`` owns that shingle, and all possible matches are compared in its
    group. Related near-duplicates have few distinct owners, so each set is replicated to few groups.
    """
    prefixes = materialize(
        _select_prefix_shingles(candidates, hashing.percent), "prefixes"
    )
    can_be_smaller = col("reach") >= col("size")
    owners = prefixes.groupBy("shingle").agg(
        F.max(when(can_be_smaller, struct("reach", "node", "cluster"))).alias("owner"),
        F.min(when(can_be_smaller, col("size"))).alias("least_size"),
        _spans_clusters(),
    )
    owners = materialize(
        owners.filter(col("mixed") & col("owner").isNotNull()), "owners"
    )
    within_size_bounds = (col("size") <= col("owner.reach")) & (
        col("least_size") <= col("reach")
    )
    members = (
        join_dimension(prefixes, owners, ["shingle"], "inner")
        .filter(within_size_bounds)
        .select(
            col("owner.node").alias("group"),
            "node",
            greatest("size", lit(_MIN_SET_WEIGHT)).alias("weight"),
            (col("cluster") == col("owner.cluster")).alias("settled"),
        )
    )
    capacity = get_min_block_rows(candidates.sparkSession) * _SHINGLES_PER_BLOCK_ROW
    cells = block_pairs(materialize(members.distinct(), "contenders"), capacity)

    def find_cell_links(cell: pa.Table) -> pa.Table:
        return hashing.link_cell(cell)

    return (
        materialize(cells, "cells")
        .join(candidates, "node")
        .groupBy("cell")
        .applyInArrow(find_cell_links, LINKS_SCHEMA)
    )
