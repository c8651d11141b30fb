"""Topic health metrics: throughput, offset gaps, ingestion latency, storage footprint and field profiling."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    grouping,
    inline,
    lit,
    map_entries,
    octet_length,
    percentile_approx,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.json_values import json_type, parse_json_object
from tillflow.functions.logic import null_as_false
from tillflow.functions.numbers import total
from tillflow.functions.times import (
    DAY,
    HOUR,
    SECOND,
    interval_index,
    interval_start,
    micros_between,
)
from tillflow.operators.ordered import BlockedWindow, Lag, RunningSum
from tillflow.payments.decoding import DECLARED_FIELDS
from tillflow.sinks.warehouse import Table, TableSpec
from tillflow.streaming.runner import StreamRun, upsert_changes

PARTITION_RATES_TABLE = TableSpec(
    "partition_rates",
    "partition_no bigint, interval_start timestamp, records bigint, per_second double",
    ("partition_no", "interval_start"),
)


def compute_overall_throughput(messages: DataFrame) -> DataFrame:
    """Count records per second, with a running total. Seconds with no records are omitted."""
    counts_per_second = messages.groupBy(
        interval_start("received_at", SECOND).alias("second_start")
    ).agg(count("*").alias("records"))
    window = BlockedWindow.in_blocks(
        [], ["second_start"], interval_index("second_start", DAY)
    )
    return window.annotate(counts_per_second, total_records=RunningSum("records"))


def start_partition_rates(
    messages: DataFrame,
    output: Table,
    run: StreamRun,
    *,
    interval: timedelta = 5 * SECOND,
) -> StreamingQuery:
    """Continuously upsert each partition's record count and rate per ``interval``. Late data is never dropped."""
    rates = messages.groupBy(
        "partition_no", interval_start("received_at", interval).alias("interval_start")
    ).agg(
        count("*").alias("records"),
        (count("*") / interval.total_seconds()).alias("per_second"),
    )
    return upsert_changes(rates, output, run)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between each partition's first and last message."""
    offsets = messages.select("partition_no", "offset_no", "received_at")
    window = BlockedWindow.numbered(offsets, ["partition_no"], ["offset_no"])
    with_prev_offset = window.annotate(offsets, before=Lag("offset_no"))
    missing_count = col("offset_no") - col("before") - 1
    return with_prev_offset.filter(missing_count > 0).select(
        "partition_no",
        (col("before") + 1).alias("first_missing"),
        (col("offset_no") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        col("received_at").alias("resumed_at"),
    )


def estimate_delays(payments: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate percentiles of the delay from payment to arrival, per hour and overall (a null ``hour_start``).

    The estimates come from mergeable sketches and have a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    delays = payments.filter(col("transaction_ts").isNotNull()).select(
        interval_start("received_at", HOUR).alias("hour_start"),
        (micros_between("transaction_ts", "received_at") / 1000).alias("delay_ms"),
    )
    # Add an all-null row so that the rollup emits a grand total even if no payment has a timestamp.
    placeholder_row = payments.sparkSession.range(1, numPartitions=1).select()
    rolled_up = (
        delays.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("hour_start")
        .agg(
            grouping("hour_start").alias("overall"),
            count("delay_ms").alias("payments"),
            percentile_approx("delay_ms", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
    )
    percentile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    delay_stats = rolled_up.filter((col("overall") == 1) | (col("payments") > 0))
    return delay_stats.select("hour_start", "payments", *percentile_cols)


def estimate_storage_footprint(
    messages: DataFrame,
    *,
    compression: float = 5,
    replicas: int = 3,
    yearly_growth: float = 0.2,
    years: int = 5,
) -> DataFrame:
    """Compute raw payload bytes per hour, with estimated broker storage now and after ``years`` of growth."""
    hourly_totals = messages.groupBy(
        interval_start("received_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("messages"), total(octet_length("payload")).alias("raw_bytes")
    )
    stored_bytes = col("raw_bytes") / compression * replicas
    return hourly_totals.withColumns(
        {
            "mean_bytes": col("raw_bytes") / col("messages"),
            "stored_bytes": stored_bytes,
            f"stored_bytes_in_{years}_years": stored_bytes
            * (1 + yearly_growth) ** years,
        }
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field and JSON type, and flag whether the field is in the consumer's schema.

    Messages that are not JSON objects are grouped into a single row of type ``invalid``.
    """
    fields = transform(
        map_entries(parse_json_object(messages, "payload")),
        lambda field: struct(
            field["key"].alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        ),
    )
    invalid_marker = array(
        struct(
            lit(None).cast("string").alias("field_name"),
            lit("invalid").alias("json_type"),
        )
    )
    # Producers use few distinct schemas, so pre-aggregating by schema avoids exploding every message's fields.
    schema_counts = messages.groupBy(
        coalesce(fields, invalid_marker).alias("shape")
    ).agg(
        count("*").alias("messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    profile = (
        schema_counts.select("*", inline(array_distinct("shape")))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return profile.withColumn(
        "in_schema", null_as_false(col("field_name").isin(*DECLARED_FIELDS))
    )
