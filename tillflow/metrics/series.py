"""Time-series aggregations for dashboards. A series consists of the readings of one bean on one host."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnan,
    max_by,
    try_divide,
    when,
)

from tillflow.functions.times import MINUTE, interval_start, micros_between
from tillflow.operators.ordered import BlockedWindow, Lag

SERIES_KEY = ("host", "bean")


def has_value() -> Column:
    return col("sample_value").isNotNull() & ~isnan("sample_value")


def is_counter() -> Column:
    return col("bean").endswith("<>Count")


def compute_counter_rates(samples: DataFrame) -> DataFrame:
    """Compute each counter's increase, reset count and per-second rate for each minute.

    A decrease is treated as a counter reset to 0, so the new value is the increase since the reset.
    """
    counters = samples.filter(is_counter() & has_value())
    lagged = BlockedWindow.balanced(counters, SERIES_KEY, ["scraped_at"]).annotate(
        counters.distinct(),
        time_before=Lag("scraped_at"),
        value_before=Lag("sample_value"),
    )
    value = col("sample_value")
    prev_value = col("value_before")
    increase = F.sum(when(value < prev_value, value).otherwise(value - prev_value))
    elapsed_seconds = F.sum(micros_between("time_before", "scraped_at")) / 1e6
    return (
        lagged.filter(col("time_before").isNotNull())
        .groupBy(
            *SERIES_KEY, interval_start("scraped_at", MINUTE).alias("minute_start")
        )
        .agg(
            increase.alias("increase"),
            count_if(value < prev_value).alias("resets"),
            try_divide(increase, elapsed_seconds).alias("per_second"),
        )
    )


def downsample_gauges(
    samples: DataFrame, interval: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute each gauge's count, min, max, mean and last value per ``interval``. Gaps are not filled."""
    return (
        samples.filter(~is_counter() & has_value())
        .distinct()
        .groupBy(
            *SERIES_KEY, interval_start("scraped_at", interval).alias("interval_start")
        )
        .agg(
            count("*").alias("samples"),
            F.min("sample_value").alias("min_value"),
            F.max("sample_value").alias("max_value"),
            avg("sample_value").alias("mean_value"),
            max_by("sample_value", "scraped_at").alias("last_value"),
        )
    )
