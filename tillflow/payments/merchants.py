"""Batch and streaming aggregation of payments by merchant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.numbers import total
from tillflow.operators.rows import last_per_key, with_json_fields
from tillflow.payments.decoding import decode_payments
from tillflow.payments.retries import first_attempts
from tillflow.sinks.topics import TopicSink, to_keyed_json
from tillflow.streaming.runner import StreamRun, start_foreach_batch


def merchant_totals(payments: DataFrame) -> DataFrame:
    """Sum and count payments per merchant. Refunds, retries and all currencies are added to the same total."""
    return payments.groupBy("merchant_id").agg(
        F.sum("amount").alias("total_amount"), count("*").alias("transaction_count")
    )


def start_merchant_totals(
    messages: DataFrame, topic: TopicSink, run: StreamRun
) -> StreamingQuery:
    """Start the payments job, which publishes all-time totals for the merchants updated in each micro-batch.

    Malformed messages are counted under a null merchant id. State never expires, so late data is never dropped.
    """
    totals = merchant_totals(decode_payments(messages)).toDF(
        "merchantId", "totalAmount", "transactionCount"
    )
    return start_foreach_batch(
        to_keyed_json(totals, "merchantId", keep_nulls=False),
        run,
        topic.publish,
        mode="update",
    )


def get_latest_published_totals(messages: DataFrame) -> DataFrame:
    """Return each merchant's latest message in the output topic and its parsed totals: a consumer's final state."""
    latest_messages = last_per_key(
        messages.select("msg_key", "payload", "offset_no"), ["msg_key"], ["offset_no"]
    )
    return with_json_fields(
        latest_messages, "payload", "totalAmount double, transactionCount bigint"
    ).select(
        "msg_key",
        "payload",
        col("totalAmount").alias("total_amount"),
        col("transactionCount").alias("transaction_count"),
    )


def is_refund() -> Column:
    """Return whether a payment is a refund. Any other type, including null, is treated as a purchase."""
    return lower("transaction_type").eqNullSafe("refund")


def compute_merchant_settlements(payments: DataFrame) -> DataFrame:
    """Compute the amount owed per merchant and currency: purchases minus refunds, after deduplicating retries."""
    amount = col("amount")
    settlements = (
        first_attempts(payments)
        .filter(amount.isNotNull())
        .groupBy("merchant_id", "currency")
        .agg(
            count_if(~is_refund()).alias("purchases"),
            count_if(is_refund()).alias("refunds"),
            total(when(~is_refund(), amount)).alias("purchase_amount"),
            total(when(is_refund(), amount)).alias("refund_amount"),
        )
    )
    return settlements.withColumn(
        "net_amount", col("purchase_amount") - col("refund_amount")
    )
