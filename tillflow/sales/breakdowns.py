"""Sales aggregations by product, currency, location and customer segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    grouping_id,
    row_number,
    trunc,
    try_divide,
)

from tillflow.functions.numbers import total
from tillflow.sales.enrichment import with_shopper
from tillflow.sales.totals import booked_sales, count_and_total


def aggregate_daily_sales_by_dimension(
    sales: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """Aggregate daily sales separately by category, region and customer segment."""
    booked = booked_sales(sales).select(
        "sales_date", "category", "customer_id", "total_amount"
    )
    enriched = with_shopper(
        booked, shoppers, "sales_region", "segment"
    ).withColumnRenamed("sales_region", "region")
    dimensions = ["category", "region", "segment"]
    # Pre-aggregate so that the unpivot triples only the aggregated rows, not the individual sales.
    pre_aggregated = enriched.groupBy("sales_date", *dimensions).agg(*count_and_total())
    by_dimension = pre_aggregated.unpivot(
        ["sales_date", "sale_count", "total_sales"],
        dimensions,
        "dimension",
        "dimension_value",
    )
    return by_dimension.groupBy("sales_date", "dimension", "dimension_value").agg(
        *_measure_sums()
    )


def aggregate_sales_by_currency(sales: DataFrame) -> DataFrame:
    """Aggregate daily sales by currency. Unlike the warehouse totals, these never mix currencies."""
    return booked_sales(sales).groupBy("sales_date", "currency").agg(*count_and_total())


def compute_monthly_rollup(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Roll up sales by month, region, country and category; ``depth`` is the row's number of grouping columns."""
    booked = booked_sales(sales).select(
        trunc("sales_date", "month").alias("month_start"),
        "category",
        "customer_id",
        "total_amount",
    )
    hierarchy = ["month_start", "sales_region", "country", "category"]
    pre_aggregated = (
        with_shopper(booked, shoppers, "sales_region", "country")
        .groupBy(*hierarchy)
        .agg(*count_and_total())
    )
    depth = (len(hierarchy) - bit_count(grouping_id())).alias("depth")
    return (
        pre_aggregated.rollup(*hierarchy)
        .agg(depth, *_measure_sums())
        .select("depth", *hierarchy, "sale_count", "total_sales")
    )


def top_products(sales: DataFrame, count: int = 5) -> DataFrame:
    """Return each category's top ``count`` products by revenue rounded to cents, breaking ties by product ID."""
    product_totals = (
        sales.filter(col("product_id").isNotNull())
        .groupBy(col("product_category").alias("category"), "product_id")
        .agg(
            F.round(total("total_amount"), 2).alias("revenue"),
            total("product_quantity").alias("units"),
        )
    )
    # Spark pushes the rank limit down to each task before shuffling by category.
    rank = row_number().over(
        Window.partitionBy("category").orderBy(desc("revenue"), "product_id")
    )
    ranked = product_totals.select(
        "category", rank.alias("product_rank"), "product_id", "revenue", "units"
    )
    return ranked.filter(col("product_rank") <= count)


def compute_regional_performance(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Compute each country's sale count, distinct buyers, revenue and share of regional revenue."""
    # Pre-aggregate to one row per customer to avoid join skew and replace the distinct count with a plain count.
    customer_totals = sales.groupBy("customer_id").agg(*count_and_total())
    country_totals = (
        customer_totals.join(shoppers, "customer_id", "left")
        .groupBy("sales_region", "country")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.count("customer_id").alias("buyers"),
            F.sum("total_sales").alias("revenue"),
        )
    )
    region_revenue = F.sum("revenue").over(Window.partitionBy("sales_region"))
    return country_totals.withColumn(
        "region_share", try_divide("revenue", region_revenue)
    )


def _measure_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("sale_count", "total_sales")]
