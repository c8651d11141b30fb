"""Helpers for common DataFrame transformations."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    from_json,
    inline_outer,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import StructType


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().int}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames by name, storing each one's key in ``label_col`` and filling missing columns with null."""
    labelled = (df.withColumn(label_col, lit(label)) for label, df in dfs.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, so that it is evaluated only once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every downstream filter that
    references it. Wrapping it in a generator prevents that predicate pushdown.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def with_json_fields(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Add the parsed fields of a trusted JSON column, such as a message or document written by a tillflow job."""
    return df.select("*", inline_outer(array(from_json(column, schema))))


def deduplicate_within_batches(df: DataFrame, id_col: str) -> DataFrame:
    """Drop most duplicates without a shuffle by keeping one row per ID in each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side deduplication and would send all duplicates of an ID to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col], return_index=True)[1])

    return df.mapInArrow(deduplicate, df.schema)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each key, using partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each key, using partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order, max_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*non_key_cols), struct(*order)).alias("_row")
    )
    return aggregated.select(
        *(
            name if name in keys else col("_row")[name].alias(name)
            for name in df.columns
        )
    )
