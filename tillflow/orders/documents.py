"""Denormalized order documents for the search index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from tillflow.functions.json_values import ISO_MILLIS, to_json_object
from tillflow.orders.lines import current_orders, with_product
from tillflow.sales.enrichment import with_shopper
from tillflow.sinks.index import BulkFileIndexSink, documents

ORDERS_INDEX = "orders"


def build_order_documents(
    order_events: DataFrame, shoppers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one document per order, embedding its customer and its lines enriched with product details."""
    header_cols = ["customer_id", "ordered_at", "currency"]
    exploded_lines = current_orders(order_events, *header_cols).select(
        "order_id",
        *header_cols,
        posexplode_outer("order_lines").alias("line_index", "line")
    )
    enriched_lines = with_product(
        exploded_lines.select("*", "line.product_id"),
        products,
        "product_name",
        "category",
    )

    line = col("line")
    sortable_line = struct(
        line["line_no"].isNull().alias("unnumbered"),
        line["line_no"].alias("line_no"),
        "line_index",
        struct("line.*", "product_name", "category").alias("details"),
    )
    orders = enriched_lines.groupBy("order_id", *header_cols).agg(
        sort_array(collect_list(when(line.isNotNull(), sortable_line)))[
            "details"
        ].alias("lines")
    )
    customer = struct("customer_id", "segment", "country").alias("customer")
    return documents(
        with_shopper(orders, shoppers, "segment", "country"),
        lit(ORDERS_INDEX),
        col("order_id"),
        to_json_object(
            "order_id",
            "ordered_at",
            "currency",
            customer,
            "lines",
            time_format=ISO_MILLIS,
        ),
    )


def reindex_orders(
    order_events: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
    alias: BulkFileIndexSink,
) -> None:
    """Rebuild the index in a new directory. Readers of ``alias`` see the old index until the rebuild completes."""
    alias.replace(build_order_documents(order_events, shoppers, products))
