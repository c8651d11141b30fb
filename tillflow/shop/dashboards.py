"""Metrics for the shop's dashboards. Duplicate deliveries of an event are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, weekday, when

from tillflow.functions.numbers import total
from tillflow.functions.times import (
    HOUR,
    interval_start,
    micros_between,
    utc_date,
    utc_hour,
)
from tillflow.operators.percentiles import exact_percentiles
from tillflow.operators.skew import join_dimension
from tillflow.shop.events import (
    ADD_TO_CART,
    PRODUCT_VIEW,
    PURCHASE,
    deduplicate_events,
    is_event_type,
    purchases,
    revenue,
    filter_visitor_events,
)


def compute_daily_kpis(events: DataFrame) -> DataFrame:
    """Compute revenue, purchases, visitors, buyers and conversion rate per day."""
    is_purchase = is_event_type(PURCHASE)
    # Only purchases keep their id, so a visitor's other events are deduplicated before the shuffle.
    activity = events.filter(col("event_time").isNotNull()).select(
        utc_date("event_time").alias("event_date"),
        "visitor_id",
        when(is_purchase, col("event_id")).alias("purchase_id"),
        when(is_purchase, col("amount")).alias("amount"),
    )
    daily_visitor_totals = (
        activity.distinct()
        .groupBy("event_date", "visitor_id")
        .agg(count("purchase_id").alias("purchases"), F.sum("amount").alias("amount"))
    )
    daily_totals = daily_visitor_totals.groupBy("event_date").agg(
        total("amount").alias("revenue"),
        F.sum("purchases").alias("purchases"),
        count("visitor_id").alias("visitors"),
        count(when(col("purchases") > 0, col("visitor_id"))).alias("buyers"),
    )
    return daily_totals.withColumn("conversion_rate", try_divide("buyers", "visitors"))


def compute_product_engagement(events: DataFrame) -> DataFrame:
    """Compute views, cart additions, purchases and views per purchase for each product."""
    product_events = events.filter(
        col("product_id").isNotNull()
        & is_event_type(PRODUCT_VIEW, ADD_TO_CART, PURCHASE)
    )
    counts = (
        deduplicate_events(product_events, "product_id", "event_type")
        .groupBy("product_id")
        .agg(
            count_if(is_event_type(PRODUCT_VIEW)).alias("views"),
            count_if(is_event_type(ADD_TO_CART)).alias("carts"),
            purchases(),
        )
    )
    return counts.withColumn("views_per_purchase", try_divide("views", "purchases"))


def compute_category_conversion(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the share of each category's viewers who purchased from it after their first view."""
    product_events = filter_visitor_events(events).filter(
        is_event_type(PRODUCT_VIEW, PURCHASE)
    )
    categories = products.filter(col("category").isNotNull()).select(
        "product_id", "category"
    )
    event_time = col("event_time")
    viewers = (
        join_dimension(
            product_events.select("visitor_id", "product_id", "event_type", event_time),
            categories,
            ["product_id"],
            "inner",
        )
        .groupBy("category", "visitor_id")
        .agg(
            F.min(when(is_event_type(PRODUCT_VIEW), event_time)).alias("first_view"),
            F.max(when(is_event_type(PURCHASE), event_time)).alias("last_purchase"),
        )
        .filter(col("first_view").isNotNull())
    )
    counts = viewers.groupBy("category").agg(
        count("*").alias("viewers"),
        count_if(col("last_purchase") > col("first_view")).alias("buyers"),
    )
    return counts.withColumn("conversion_rate", col("buyers") / col("viewers"))


def compute_purchase_heatmap(events: DataFrame) -> DataFrame:
    """Compute purchases and revenue per UTC weekday (1 = Monday) and hour."""
    purchase_events = events.filter(
        is_event_type(PURCHASE) & col("event_time").isNotNull()
    )
    group_columns = [
        (weekday(utc_date("event_time")) + 1).alias("weekday_no"),
        utc_hour("event_time").alias("hour_of_day"),
    ]
    return (
        deduplicate_events(purchase_events, "event_time", "event_type", "amount")
        .groupBy(*group_columns)
        .agg(purchases(), revenue())
    )


def compute_ingestion_lag_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag between event time and arrival time, per hour of arrival."""
    delays = deduplicate_events(
        events.filter(col("event_time").isNotNull()),
        interval_start("received_at", HOUR).alias("hour_start"),
        (micros_between("event_time", "received_at") / 1000).alias("delay_ms"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    hourly_percentiles = exact_percentiles(
        delays, ["hour_start"], "delay_ms", percentiles
    )
    return hourly_percentiles.withColumnRenamed("row_count", "event_count")
