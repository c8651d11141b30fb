"""Rolling sums over a trailing time window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    unix_micros,
    when,
    zeroifnull,
)

from tillflow.functions.times import interval_index, to_micros


def compute_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    **values: Column
) -> DataFrame:
    """Return one row per key and timestamp, summing each value over ``[timestamp - lookback, timestamp]``.

    Time is bucketed into intervals of length ``lookback``, so a rolling sum is a prefix sum of the current
    bucket plus a suffix sum of the previous one. Each window partition holds at most two buckets of a key,
    with one row per timestamp, and both parts are plain running sums. A sliding frame would sort all of
    a key's rows in one task and recompute the sum for every frame.
    """
    per_timestamp = df.groupBy(*keys, time_col).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    replicated = per_timestamp.withColumn(
        "_lent", explode(array(lit(False), lit(True)))
    )

    from_prev_bucket = col("_lent")
    bucket_window = Window.partitionBy(
        *keys, interval_index(time_col, lookback) + from_prev_bucket.cast("int")
    )
    offset = pmod(unix_micros(time_col), lit(to_micros(lookback)))

    def rolling_sum(name: str) -> Column:
        prefix_sum = F.sum(when(~from_prev_bucket, col(name))).over(
            bucket_window.orderBy(offset)
        )
        suffix_sum = F.sum(when(from_prev_bucket, col(name))).over(
            bucket_window.orderBy(offset.desc())
        )
        return (zeroifnull(prefix_sum) + zeroifnull(suffix_sum)).alias(name)

    return (
        replicated.select(*keys, time_col, "_lent", *map(rolling_sum, values))
        .filter(~from_prev_bucket)
        .drop("_lent")
    )
