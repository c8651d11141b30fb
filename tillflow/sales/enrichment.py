"""Sales enrichment from the customer and product dimensions. Unmatched sales are kept with null attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillflow.operators.skew import join_dimension


def with_shopper(sales: DataFrame, shoppers: DataFrame, *columns: str) -> DataFrame:
    """Add the given customer columns by joining on ``customer_id``."""
    return join_dimension(
        sales, shoppers.select("customer_id", *columns), ["customer_id"]
    )


def enrich_sales(
    sales: DataFrame, shoppers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``known_customer``, ``segment``, ``country``, ``sales_region`` and ``catalog_category``."""
    known_shoppers = shoppers.withColumn("known_customer", lit(True))
    enriched = with_shopper(
        sales, known_shoppers, "known_customer", "segment", "country", "sales_region"
    )
    catalog = products.select("product_id", col("category").alias("catalog_category"))
    return join_dimension(enriched, catalog, ["product_id"]).fillna(
        False, ["known_customer"]
    )
