"""Deduplication of payments that producer retries wrote to the topic more than once."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, min_by, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.logic import null_as_false
from tillflow.functions.times import DAY, interval_index, to_micros, micros_between
from tillflow.operators.rows import first_per_key
from tillflow.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from tillflow.sinks.tables import AppendTable
from tillflow.streaming.carry import CrossBatchState
from tillflow.streaming.runner import StreamRun

PAYMENTS_SCHEMA = (
    "partition_no bigint, offset_no bigint, received_at timestamp, transaction_id string, user_id string, "
    "merchant_id string, amount double, transaction_ts timestamp, transaction_type string, location string, "
    "payment_method string, is_international boolean, currency string"
)
SEEN_IDS_SCHEMA = "transaction_id string, seen_at timestamp"

_DEDUP_KEY = ("transaction_id", "_anonymous_position")


def first_attempts(payments: DataFrame) -> DataFrame:
    """Deduplicate payments by transaction id, keeping the first to arrive. Payments with a null id are all kept."""
    return first_per_key(_with_dedup_key(payments), _DEDUP_KEY, ARRIVAL_ORDER).select(
        *payments.columns
    )


def start_payment_deduplication(
    payments: DataFrame,
    output: AppendTable,
    run: StreamRun,
    *,
    retention: timedelta = DAY
) -> StreamingQuery:
    """Append each payment unless its id was seen within the preceding ``retention``, even on a dropped duplicate.

    ``dropDuplicatesWithinWatermark`` is not used because it keeps an arbitrary duplicate and does not
    refresh an id's TTL when a retry arrives.
    """
    state = CrossBatchState(
        payments.sparkSession, run, SEEN_IDS_SCHEMA, ["transaction_id"]
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        # The slowest partition sets the watermark for evicting ids. Computing it first materializes the
        # batch's cache; otherwise each branch of the output plan would decode the batch separately.
        partition_progress = batch.groupBy("partition_no").agg(
            unix_micros(F.max("received_at")).alias("reached")
        )
        watermark_micros = partition_progress.agg(F.min("reached")).first()[0] or 0

        output.append(
            _filter_unseen_payments(
                batch, state.read_for(batch, allow_others=True), retention
            ),
            batch_name,
        )
        by_transaction = batch.dropna(subset=["transaction_id"]).groupBy(
            "transaction_id"
        )
        state.update(
            by_transaction.agg(F.max("received_at").alias("seen_at")),
            batch_name,
            keep=unix_micros("seen_at") >= watermark_micros - to_micros(retention),
        )

    return state.start(payments, process_batch)


def _with_dedup_key(payments: DataFrame) -> DataFrame:
    """Key payments with a null id by partition and offset, so each is treated as a distinct transaction."""
    is_missing_id = col("transaction_id").isNull()
    return payments.withColumn(
        "_anonymous_position", when(is_missing_id, concat_ws(":", *POSITION_COLUMNS))
    )


def _filter_unseen_payments(
    batch: DataFrame, seen_ids: DataFrame, retention: timedelta
) -> DataFrame:
    """Return the payments in ``batch`` whose id was not seen within the preceding ``retention``.

    In a time bucket of length ``retention``, only an id's first payment can qualify. A retry storm is therefore
    reduced to one row per bucket before the shuffle, and only those rows are compared. An id's row in ``seen_ids``
    has a null bucket and sorts first, so it can be unioned in, avoiding the extra shuffle of a join.
    """
    buckets = (
        _with_dedup_key(batch)
        .groupBy(
            *_DEDUP_KEY, interval_index("received_at", retention).alias("interval")
        )
        .agg(
            min_by(struct(*batch.columns), struct(*ARRIVAL_ORDER)).alias("first"),
            F.max("received_at").alias("last_at"),
        )
    )
    history = buckets.unionByName(
        seen_ids.toDF("transaction_id", "last_at"), allowMissingColumns=True
    )
    preceding_window = (
        Window.partitionBy(*_DEDUP_KEY)
        .orderBy("interval")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_retry = micros_between(
        F.max("last_at").over(preceding_window), "first.received_at"
    ) <= to_micros(retention)
    flagged = history.withColumn("is_retry", null_as_false(is_retry))
    return flagged.filter(col("first").isNotNull() & ~col("is_retry")).select("first.*")
