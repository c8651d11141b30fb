"""Sales search by product name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillflow.functions.words import has_word

FACETS = ("product_category", "product_brand", "payment_method", "currency")


def search_sales(sales: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return the sales whose product name contains all of ``words``."""
    for word in words:
        sales = sales.filter(has_word("product_name", word))
    return sales


def count_facets(hits: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Count ``hits`` per value of each facet column, in one pass."""
    facet_values = hits.unpivot([], list(facets), "facet", "facet_value")
    return facet_values.groupBy("facet", "facet_value").agg(count("*").alias("hits"))
