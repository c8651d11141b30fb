"""CLI jobs for payments."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tillflow.cli.options import (
    OUTPUT,
    SOURCE_TOPIC,
    STREAMING,
    TOPIC,
    WAREHOUSE,
    JobRegistry,
    option,
    build_stream_run,
    utc_time,
    resolve_warehouse,
)
from tillflow.payments import merchants, retries, topic_health
from tillflow.payments.decoding import normalize_payments
from tillflow.risk import anomalies, fraud
from tillflow.sinks.tables import AppendTable
from tillflow.sinks.topics import create_topic_sink
from tillflow.sinks.warehouse import open_table
from tillflow.sources.topics import stream_topic
from tillflow.streaming.runner import await_queries

JOBS = JobRegistry()

_MESSAGES = option("--messages", "Parquet archive of the payments topic")


@JOBS.add(SOURCE_TOPIC, TOPIC, *STREAMING)
def merchant_totals(spark: SparkSession, args: Namespace) -> None:
    """Publish each merchant's running payment total and count whenever they change."""
    messages_df = stream_topic(spark, args.source, skip_lost_offsets=True)
    await_queries(
        merchants.start_merchant_totals(
            messages_df, create_topic_sink(spark, args.topic), build_stream_run(args)
        )
    )


@JOBS.add(SOURCE_TOPIC, OUTPUT, *STREAMING)
def remove_retries(spark: SparkSession, args: Namespace) -> None:
    """Append deduplicated payments, dropping retries within a day of the first attempt."""
    payments_df = normalize_payments(
        stream_topic(spark, args.source, skip_lost_offsets=True)
    )
    output_table = AppendTable(spark, args.output, retries.PAYMENTS_SCHEMA)
    await_queries(
        retries.start_payment_deduplication(
            payments_df, output_table, build_stream_run(args)
        )
    )


@JOBS.add(SOURCE_TOPIC, WAREHOUSE, *STREAMING)
def partition_rates(spark: SparkSession, args: Namespace) -> None:
    """Update the partition_rates table with record counts per partition and five-second window."""
    output_table = open_table(
        spark, resolve_warehouse(args.warehouse), topic_health.PARTITION_RATES_TABLE
    )
    messages_df = stream_topic(spark, args.source, skip_lost_offsets=True)
    await_queries(
        topic_health.start_partition_rates(
            messages_df, output_table, build_stream_run(args)
        )
    )


@JOBS.add(SOURCE_TOPIC, TOPIC, *STREAMING)
def watch_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Publish payments that are anomalous relative to the merchant's payment history."""
    payments_df = anomalies.extract_merchant_amounts(
        stream_topic(spark, args.source, skip_lost_offsets=True)
    )
    await_queries(
        anomalies.start_anomaly_detection(
            payments_df, create_topic_sink(spark, args.topic), build_stream_run(args)
        )
    )


@JOBS.add(
    _MESSAGES,
    option("--reviews", "Parquet table of analysts' verdicts"),
    option(
        "--test-from", "verdicts from this ISO-8601 time on are held out", type=utc_time
    ),
    option("--model", "new folder for the model and its quality report"),
)
def train_fraud_model(spark: SparkSession, args: Namespace) -> None:
    """Train a fraud model on labelled payments, save it and report evaluation metrics."""
    payments_df = normalize_payments(spark.read.parquet(args.messages))
    fraud.train_and_report(
        payments_df, spark.read.parquet(args.reviews), args.test_from, args.model
    )


@JOBS.add(_MESSAGES, option("--model", "folder of a saved model"), OUTPUT)
def score_payments(spark: SparkSession, args: Namespace) -> None:
    """Score payments with a saved fraud model."""
    scored_df = fraud.FraudModel.load(spark, args.model).score(
        normalize_payments(spark.read.parquet(args.messages))
    )
    scored_df.select("transaction_id", "fraud_score").write.parquet(args.output)
