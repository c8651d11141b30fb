"""Serialization of sales to topic messages and search documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_millis

from tillflow.functions.json_values import to_json_object
from tillflow.sales.decoding import SALE_FIELDS
from tillflow.sinks.index import documents
from tillflow.sinks.topics import to_keyed_json

SALES_INDEX = "transactions"

_COLUMN_TO_FIELD = {column: name for name, column in SALE_FIELDS.items()}


def with_total_amount(sales: DataFrame) -> DataFrame:
    """Set ``total_amount`` to price times quantity, without rounding."""
    return sales.withColumn(
        "total_amount", col("product_price") * col("product_quantity")
    )


def sale_messages(sales: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Serialize sales to the message format that ``decode_sales`` reads, recomputing their totals."""
    return to_keyed_json(
        _rename_to_json_fields(with_total_amount(sales)), _COLUMN_TO_FIELD[key]
    )


def build_sale_documents(sales: DataFrame) -> DataFrame:
    """Build one document per sale, keyed by transaction ID, with the timestamp in epoch milliseconds."""
    renamed = _rename_to_json_fields(
        sales.withColumn("transaction_date", unix_millis("transaction_date"))
    )
    return documents(
        renamed, lit(SALES_INDEX), col("transactionId"), to_json_object(*SALE_FIELDS)
    )


def _rename_to_json_fields(sales: DataFrame) -> DataFrame:
    return sales.select(*SALE_FIELDS.values()).toDF(*SALE_FIELDS)
