"""Data skew handling: hot key detection, range splitting and salted joins.

Sampling only affects how rows are partitioned. The result is the same for any sample.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillflow.functions.json_values import to_json_object
from tillflow.operators.rows import temp_column_name, with_computed
from tillflow.session import get_setting_bytes, estimate_size_bytes, task_count

BLOCK_ROWS_SETTING = "spark.tillflow.minBlockRows"

# Use several blocks per task to balance the load when blocks are hash-partitioned across tasks.
_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 8192
_SAMPLES_PER_BLOCK = 16


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the minimum block size in rows. One task handles this easily, so further splits are not worthwhile."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, "16384"))


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that span more than one block, and their split points.

    A block is a fraction of one task's share of the table, so the number of split points scales with the
    cluster size (up to a few thousand) rather than with the data volume.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts_per_key_hash: Counter[int]
    places: Sequence[str]

    @classmethod
    def sample(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> HotKeys:
        """Detect hot keys by counting and sampling ``df``, reading only the ``keys`` and ``order`` columns."""
        hashed = df.select(_key_hash(keys), *order)
        row_count = hashed.count()
        block_count = min(task_count(df.sparkSession) * _BLOCKS_PER_TASK, _MAX_BLOCKS)
        rows_per_block = max(
            row_count / block_count, get_min_block_rows(df.sparkSession)
        )
        if row_count < 2 * rows_per_block:
            return cls(keys, order, Counter(), [])

        samples_per_block = min(_SAMPLES_PER_BLOCK, int(rows_per_block))
        row_number = F.row_number().over(
            Window.partitionBy("key_hash").orderBy("key_hash", *order)
        )
        split_points = (
            hashed.sample(fraction=samples_per_block / rows_per_block, seed=0)
            .withColumn("_number", row_number)
            .filter(col("_number") % samples_per_block == 0)
            .select("key_hash", to_json_object("key_hash", *order).alias("place"))
            .collect()
        )
        return cls(
            keys,
            order,
            Counter(row.key_hash for row in split_points),
            [row.place for row in split_points],
        )

    def __bool__(self) -> bool:
        return bool(self.places)

    def is_hot(self) -> Column:
        # Built as a SQL string because the IN list can hold thousands of hashes on a large cluster.
        columns = ", ".join(f"`{key}`" for key in self.keys)
        return expr(
            f"xxhash64({columns}) IN ({', '.join(map(str, self.cuts_per_key_hash))})"
        )

    def cut_count(self) -> Column:
        """Return the number of split points for a row's key, or 0 if the key is not hot."""
        counts_by_hash = from_json(
            lit(json.dumps(self.cuts_per_key_hash)), "map<string, int>"
        )
        split_count = try_element_at(
            counts_by_hash.cast("map<bigint, int>"), _key_hash(self.keys)
        )
        return when(self.is_hot(), split_count).otherwise(0)

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add ``_block``: the number of split points up to the row (by binary search) for hot keys, otherwise 0."""
        with_sort_key = with_computed(
            df, "_place", struct(_key_hash(self.keys), *self.order)
        )
        split_points_json = lit(f"[{','.join(self.places)}]")
        split_points = sort_array(
            from_json(
                split_points_json, ArrayType(with_sort_key.schema["_place"].dataType)
            )
        )
        step_sizes = lit(
            [2**bit for bit in reversed(range(len(self.places).bit_length()))]
        )

        def advance_index(index: Column, step: Column) -> Column:
            return when(
                get(split_points, index + step - 1) <= col("_place"), index + step
            ).otherwise(index)

        block_id = when(
            self.is_hot(), aggregate(step_sizes, lit(0), advance_index)
        ).otherwise(0)
        return with_sort_key.withColumn("_block", block_id).drop("_place")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with one row per join key. ``how`` is ``left`` or ``inner``.

    The dimension is broadcast if it fits within the session's broadcast threshold. Otherwise, hot keys
    (including null) are salted in proportion to their share of the facts, and only the dimension rows
    for those keys are replicated. If the facts are expensive to compute, pass a cheaper DataFrame with
    the same hot keys as ``sample_from``.
    """
    broadcast_threshold = get_setting_bytes(
        facts.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if estimate_size_bytes(dimension) <= broadcast_threshold:
        return facts.join(broadcast(dimension), list(on), how)

    hot_keys = HotKeys.sample(facts if sample_from is None else sample_from, on)
    if not hot_keys:
        return facts.join(dimension, list(on), how)

    # The salt is deterministic, so a retried task sends each row to the same partition. Including the
    # source partition id keeps exact duplicates from all landing in one partition.
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in facts.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salt_col = temp_column_name()
    salted_facts = facts.withColumn(
        salt_col,
        pmod(F.hash(spark_partition_id(), *hashable_cols), hot_keys.cut_count() + 1),
    )
    replicated_dimension = dimension.withColumn(
        salt_col, explode(sequence(lit(0), hot_keys.cut_count()))
    )
    return salted_facts.join(replicated_dimension, [*on, salt_col], how).drop(salt_col)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("key_hash")
