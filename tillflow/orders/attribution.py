"""Discount attribution by discount band and by campaign."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    sort_array,
    struct,
    trim,
    unix_micros,
    upper,
    when,
)

from tillflow.operators.skew import join_dimension
from tillflow.orders.lines import current_orders, priced_lines, with_product


def aggregate_by_discount_band(
    order_events: DataFrame,
    products: DataFrame,
    *,
    medium_from: float = 0.1,
    high_from: float = 0.25
) -> DataFrame:
    """Aggregate line count, order count, gross value and forgone revenue by category and discount band."""
    lines = with_product(
        priced_lines(current_orders(order_events)).filter("counted"),
        products,
        "category",
    )
    rate = col("discount_rate")
    band = (
        when(rate <= 0, "none")
        .when(rate < medium_from, "low")
        .when(rate < high_from, "medium")
    )
    # The rows are already partitioned by order, so this step needs no shuffle.
    per_order = lines.groupBy(
        "order_id", "category", band.otherwise("high").alias("band")
    ).agg(
        count("*").alias("lines"),
        F.sum("gross").alias("gross"),
        F.sum("discount").alias("discount"),
    )
    return per_order.groupBy("category", "band").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("order_count"),
        F.sum("gross").alias("gross"),
        F.sum("discount").alias("revenue_given_up"),
    )


def attribute_promotions(
    order_events: DataFrame, promotions: DataFrame, products: DataFrame
) -> DataFrame:
    """Attribute each counted line to the campaign matching its order's promo code at order time, if any.

    If several campaigns match, pick the latest start time and break ties by lowest id. Each code's campaigns
    are collected into one array in that order, so overlapping campaigns cannot cause join fan-out.
    """
    campaign = struct(
        (-unix_micros("starts_at")).alias("seniority"),
        "promo_id",
        "starts_at",
        "ends_at",
        "category",
    )
    campaigns_by_code = promotions.groupBy(_normalized_promo_code().alias("code")).agg(
        sort_array(collect_list(campaign)).alias("campaigns")
    )
    orders = current_orders(
        order_events.withColumn("code", _normalized_promo_code()), "code", "ordered_at"
    )
    lines = with_product(priced_lines(orders).filter("counted"), products, "category")

    def is_applicable(candidate: Column) -> Column:
        ordered_at = col("ordered_at")
        not_expired = candidate["ends_at"].isNull() | (
            ordered_at < candidate["ends_at"]
        )
        matches_category = candidate["category"].isNull() | (
            candidate["category"] == col("category")
        )
        return (ordered_at >= candidate["starts_at"]) & not_expired & matches_category

    best_match = get(F.filter("campaigns", is_applicable), 0)
    return join_dimension(lines, campaigns_by_code, ["code"]).select(
        "order_id",
        "line_position",
        "product_id",
        best_match["promo_id"].alias("promo_id"),
        "discount",
    )


def _normalized_promo_code() -> Column:
    return upper(trim("promo_code"))
