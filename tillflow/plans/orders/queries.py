"""Queries on orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from tillflow.operators.rows import with_json_fields
from tillflow.orders import attribution, documents, values, warehouse
from tillflow.sinks.index import BulkFileIndexSink
from tillflow.sources.replay import replay_table
from tillflow.sources.tables import read_tables
from tillflow.storage import new_work_path
from tillflow.streaming.runner import StreamRun, await_queries


def transaction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's item count, discount, tax, shipping, total value and margin."""
    return values.compute_order_metrics(
        *read_tables(spark, data_dir, "order_events", "products")
    )


def order_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per customer segment."""
    return values.aggregate_value_by_segment(
        *read_tables(spark, data_dir, "order_events", "shoppers")
    )


def discount_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue lost to discounts by category and discount band."""
    return attribution.aggregate_by_discount_band(
        *read_tables(spark, data_dir, "order_events", "products")
    )


def promotion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order line to its promotion code's campaign as of the order time."""
    tables = read_tables(spark, data_dir, "order_events", "promotions", "products")
    return attribution.attribute_promotions(*tables)


def denormalized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex orders as denormalized documents and read them back through the index alias."""
    index_sink = BulkFileIndexSink(spark, new_work_path(spark, "orders-index"))
    documents.reindex_orders(
        *read_tables(spark, data_dir, "order_events", "shoppers", "products"),
        index_sink,
    )
    document_schema = (
        "order_id bigint, ordered_at string, customer struct<segment: string>, "
        "lines array<struct<product_name: string>>"
    )
    return with_json_fields(index_sink.read(), "document", document_schema).select(
        "order_id",
        "document",
        "ordered_at",
        "customer.segment",
        size("lines").alias("line_count"),
        array_join("lines.product_name", "|", "?").alias("product_names"),
    )


def order_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order events into the orders and order lines tables, and read both back."""
    work_dir = new_work_path(spark, "order-warehouse")
    order_warehouse = warehouse.OrderWarehouse(spark, work_dir)
    await_queries(
        order_warehouse.start(
            replay_table(spark, data_dir, "order_events"),
            StreamRun(f"{work_dir}/checkpoint"),
        )
    )
    return order_warehouse.read()
