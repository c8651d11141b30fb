"""Queries on the content and health of the payments topic."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.payments import decoding, merchants, payers, retries, topic_health
from tillflow.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from tillflow.sinks.tables import AppendTable
from tillflow.sinks.topics import FileTopicSink
from tillflow.sources.replay import replay_for_parsing, replay_table
from tillflow.sources.tables import read_for_parsing, read_table
from tillflow.storage import new_work_path
from tillflow.streaming.runner import StreamRun, await_queries

_TOPIC = "payment_messages"


def merchant_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payments job and return the latest published message for each merchant."""
    work_dir = new_work_path(spark, "merchant-totals")
    topic = FileTopicSink(spark, f"{work_dir}/topic")
    messages = replay_for_parsing(spark, data_dir, _TOPIC)
    await_queries(
        merchants.start_merchant_totals(
            messages, topic, StreamRun(f"{work_dir}/checkpoint")
        )
    )
    return merchants.get_latest_published_totals(topic.read())


def merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count payments per merchant across all producer schema variants."""
    return merchants.merchant_totals(
        _payments(spark, data_dir, "merchant_id", "amount")
    )


def merchant_net_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net settlement per merchant and currency, deduplicating retries and subtracting refunds."""
    columns = (
        "transaction_id",
        "merchant_id",
        "amount",
        "transaction_type",
        "currency",
    )
    return merchants.compute_merchant_settlements(_payments(spark, data_dir, *columns))


def decode_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message with the consumer's fixed ten-field schema."""
    return decoding.decode_payments(read_for_parsing(spark, data_dir, _TOPIC))


def normalize_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize producer-specific field names, types and time units into one payments table."""
    return decoding.normalize_payments(read_for_parsing(spark, data_dir, _TOPIC))


def payment_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and types that producers send, flagging those outside the consumer's schema."""
    return topic_health.profile_fields(read_for_parsing(spark, data_dir, _TOPIC))


def dedup_payments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payments stream, dropping retries within a day of the original payment."""
    work_dir = new_work_path(spark, "unique-payments")
    output = AppendTable(spark, f"{work_dir}/payments", retries.PAYMENTS_SCHEMA)
    payments = decoding.normalize_payments(
        replay_for_parsing(spark, data_dir, _TOPIC, ARRIVAL_ORDER)
    )
    await_queries(
        retries.start_payment_deduplication(
            payments, output, StreamRun(f"{work_dir}/checkpoint")
        )
    )
    return output.read().select(
        *POSITION_COLUMNS,
        "transaction_id",
        "user_id",
        "merchant_id",
        "amount",
        "transaction_ts",
    )


def lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps caused by expired or lost messages."""
    return topic_health.find_offset_gaps(read_table(spark, data_dir, _TOPIC))


def throughput_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's records per second and cumulative record count."""
    return topic_health.compute_overall_throughput(read_table(spark, data_dir, _TOPIC))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and overall percentiles of the latency from transaction time to arrival."""
    return topic_health.estimate_delays(_payments(spark, data_dir, "transaction_ts"))


def topic_storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the topic's hourly volume and its storage requirements now and in five years."""
    return topic_health.estimate_storage_footprint(read_table(spark, data_dir, _TOPIC))


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payers per merchant and overall."""
    return payers.estimate_distinct_payers(
        _payments(spark, data_dir, "merchant_id", "user_id")
    )


def _payments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return decoding.normalize_payments(
        read_for_parsing(spark, data_dir, _TOPIC), columns
    )
