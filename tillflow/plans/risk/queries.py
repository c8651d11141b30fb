"""Fraud detection queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.payments.decoding import normalize_payments
from tillflow.risk import accounts, anomalies, fraud, velocity
from tillflow.schemas import ARRIVAL_ORDER
from tillflow.sinks.topics import FileTopicSink
from tillflow.sources.replay import replay_for_parsing
from tillflow.sources.tables import read_for_parsing, read_table
from tillflow.storage import new_work_path
from tillflow.streaming.runner import StreamRun, await_queries

_TOPIC = "payment_messages"


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payments more than three standard deviations from their merchant's mean."""
    topic = FileTopicSink(spark, new_work_path(spark, "anomalies"))
    payments = anomalies.extract_merchant_amounts(
        read_for_parsing(spark, data_dir, _TOPIC)
    )
    anomalies.publish_anomalies(payments, topic, "archive")
    return topic.payloads(anomalies.ANOMALIES_SCHEMA)


def payment_anomalies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish streamed payments that are outliers relative to their merchant's prior payments."""
    work_dir = new_work_path(spark, "live-anomalies")
    topic = FileTopicSink(spark, f"{work_dir}/topic")
    payments = anomalies.extract_merchant_amounts(
        replay_for_parsing(spark, data_dir, _TOPIC, ARRIVAL_ORDER)
    )
    await_queries(
        anomalies.start_anomaly_detection(
            payments, topic, StreamRun(f"{work_dir}/checkpoint")
        )
    )
    return topic.payloads(anomalies.STREAMING_ANOMALIES_SCHEMA)


def payment_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose user has at least five payments in the trailing one-minute window."""
    columns = ["transaction_id", "user_id", "transaction_ts", "amount"]
    return velocity.find_velocity_alerts(
        normalize_payments(read_for_parsing(spark, data_dir, _TOPIC), columns)
    )


def robust_merchant_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's baseline payment amount by sigma clipping until no outliers remain."""
    return anomalies.compute_robust_baselines(
        anomalies.extract_merchant_amounts(read_for_parsing(spark, data_dir, _TOPIC))
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by shared devices."""
    return accounts.link_accounts(read_table(spark, data_dir, "shop_events"))


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every payment with a fraud model trained on labels assigned before 15 March 2025."""
    payments = normalize_payments(read_for_parsing(spark, data_dir, _TOPIC))
    reviews = read_table(spark, data_dir, "payment_reviews")
    test_start = datetime(2025, 3, 15, tzinfo=UTC)
    return fraud.train_and_report(
        payments, reviews, test_start, new_work_path(spark, "fraud-model")
    )
