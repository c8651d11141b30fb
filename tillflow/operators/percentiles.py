"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillflow.operators.ordered import BlockedWindow, RunningSum
from tillflow.operators.skew import join_dimension
from tillflow.storage import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``row_count`` n and, for each named percentile p, the value at rank ceil(p * n / 100).

    Keys and values must not be null. Spark's ``percentile`` collects a whole group in one task's memory, so
    ranks are instead computed with a blocked running sum over the counts of distinct values.
    """
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("_copies")), "value-counts"
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_copies").alias("row_count"))
    window = BlockedWindow.balanced(value_counts, keys, [value_col])
    ranked = window.annotate(
        join_dimension(value_counts, group_sizes, keys), _rank=RunningSum("_copies")
    )
    return ranked.groupBy(*keys, "row_count").agg(
        *(
            F.min(
                when(
                    col("_rank") * 100 >= col("row_count") * percentile, col(value_col)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
