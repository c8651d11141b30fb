"""Queries on the sales topic and its downstream warehouse."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.functions.times import utc_date
from tillflow.operators.rows import union_with_label, with_json_fields
from tillflow.sales import (
    corrections,
    decoding,
    encoding,
    index_sync,
    streams,
    totals,
    validation,
)
from tillflow.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, TABLE_SCHEMAS
from tillflow.sinks.index import BulkFileIndexSink, index_day
from tillflow.sinks.tables import AppendTable
from tillflow.sinks.topics import FileTopicSink
from tillflow.sources.replay import replay_for_parsing
from tillflow.sources.tables import read_for_parsing, read_table, read_tables
from tillflow.storage import materialize, new_work_path
from tillflow.streaming.runner import StreamRun, await_queries

DATABASE_SETTING = "spark.tillflow.database.url"

_STORED_ROW_COLUMNS = ("target", "transaction_id", "period", "category", "amount")


def sales_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored sales as keyed JSON messages, and read the messages back."""
    topic = FileTopicSink(spark, new_work_path(spark, "sales-topic"))
    topic.publish(
        encoding.sale_messages(read_table(spark, data_dir, "stored_sales")),
        "stored-sales",
    )
    payload_schema = "productName string, transactionDate string, totalAmount double"
    return with_json_fields(
        topic.read().select("msg_key", "payload"), "payload", payload_schema
    ).toDF("msg_key", "payload", "product_name", "date_text", "total_amount")


def warehouse_index_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sync sales updated since July 2024 to the daily indices: one quarter first, then the rest."""
    work_dir = new_work_path(spark, "index-sync")
    sales, shoppers = read_tables(spark, data_dir, "stored_sales", "shoppers")
    since = datetime(2024, 7, 1, tzinfo=UTC)
    quarter_end = datetime(2024, 10, 1, tzinfo=UTC)
    for snapshot in (sales.filter(col("updated_at") < quarter_end), sales):
        # Simulate separate job runs: the polls share only persisted state.
        index_sink = BulkFileIndexSink(spark, f"{work_dir}/index")
        index_sync.poll_warehouse(
            snapshot, shoppers, index_sink, f"{work_dir}/mark", since=since
        )

    document_schema = (
        "transaction_id string, poll_no int, transaction_date string, updated_at string, "
        "total_amount double, segment string"
    )
    return with_json_fields(index_sink.read(), "document", document_schema).select(
        "transaction_id",
        "poll_no",
        index_day(index_sync.INDEX_PREFIX).alias("index_day"),
        col("transaction_date").alias("transaction_time"),
        col("updated_at").alias("updated_time"),
        "total_amount",
        "segment",
    )


def decode_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid sale messages into the warehouse's twelve typed columns."""
    return decoding.decode_sales(read_for_parsing(spark, data_dir, "sale_messages"))


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route stored sales to the clean or quarantine table, and return each with its failed validation rules."""
    work_dir = new_work_path(spark, "validation")
    output_paths = (f"{work_dir}/clean", f"{work_dir}/quarantine")
    validation.route_sales(read_table(spark, data_dir, "stored_sales"), *output_paths)
    routed_sales = spark.read.schema(
        f"{TABLE_SCHEMAS['stored_sales']}, reasons string"
    ).parquet(*output_paths)
    return routed_sales.select(
        "transaction_id", col("reasons").isNull().alias("is_valid"), "reasons"
    ).fillna("")


def enrich_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed sales with the customer's segment and location and the product's catalogue category."""
    work_dir = new_work_path(spark, "enriched-sales")
    output = AppendTable(spark, f"{work_dir}/sales", streams.ENRICHED_SALES_SCHEMA)
    sales = _read_sales_stream(spark, data_dir)
    shoppers, products = read_tables(spark, data_dir, "shoppers", "products")
    await_queries(
        streams.start_enrichment(
            sales, shoppers, products, output, StreamRun(f"{work_dir}/checkpoint")
        )
    )
    return output.read()


def corrected_sales_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming totals by day and category, with each corrected sale replacing its earlier version."""
    work_dir = new_work_path(spark, "corrected-totals")
    totals_table = corrections.open_corrected_totals(spark, f"{work_dir}/totals")
    sales = _read_sales_stream(spark, data_dir)
    await_queries(
        corrections.start_corrected_totals(
            sales, totals_table, StreamRun(f"{work_dir}/checkpoint")
        )
    )
    return totals_table.read().select(
        "sales_date", "category", "total_sales", "transactions"
    )


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily streamed totals with the transactions table, breaking down differences by cause."""
    return corrections.reconcile_days(decode_sales(spark, data_dir))


def sales_per_category_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's cumulative total as of every day on which it had sales."""
    return totals.compute_cumulative_category_totals(
        read_table(spark, data_dir, "stored_sales")
    )


def running_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running category total after each stored sale."""
    return totals.compute_running_category_totals(
        read_table(spark, data_dir, "stored_sales")
    )


def running_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running category, day and month totals after each streamed sale."""
    work_dir = new_work_path(spark, "running-totals")
    output = AppendTable(spark, f"{work_dir}/totals", streams.RUNNING_TOTALS_SCHEMA)
    sales = _read_sales_stream(spark, data_dir, ARRIVAL_ORDER)
    await_queries(
        streams.start_running_totals(sales, output, StreamRun(f"{work_dir}/checkpoint"))
    )
    return output.read()


def _read_sales_stream(
    spark: SparkSession, data_dir: str, order_by: Sequence[str] = ()
) -> DataFrame:
    return decoding.decode_sales(
        replay_for_parsing(spark, data_dir, "sale_messages", order_by)
    )
