"""Order value metrics. Currencies are not converted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    lit,
    when,
    zeroifnull,
)

from tillflow.functions.numbers import total
from tillflow.orders.lines import current_orders, priced_lines, with_product


def compute_order_metrics(order_events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each order's item count, amounts, total value and margin. The margin is null if any cost is unknown."""
    lines = with_product(
        priced_lines(current_orders(order_events, "shipping_cost")),
        products,
        "unit_cost",
    )
    is_counted = col("counted")
    quantity = col("quantity")
    shipping = zeroifnull(F.max("shipping_cost"))
    total_cost = total(when(is_counted, quantity * col("unit_cost")))
    all_costs_known = bool_and(~is_counted | col("unit_cost").isNotNull())
    return lines.groupBy("order_id").agg(
        total(when(is_counted, quantity)).alias("item_count"),
        *(
            total(amount_col).alias(amount_col)
            for amount_col in ("gross", "discount", "net", "tax")
        ),
        shipping.alias("shipping"),
        (total("net") + total("tax") + shipping).alias("total_value"),
        when(all_costs_known, F.round(total("net") - total_cost, 6)).alias("margin"),
    )


def aggregate_value_by_segment(
    order_events: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """Aggregate order count, net revenue and average net order value by customer segment."""
    lines = priced_lines(current_orders(order_events, "customer_id"))
    is_first_line = coalesce("line_position", lit(1)) == 1
    # Pre-aggregate to one row per customer so that guests and resellers do not skew the join.
    customer_totals = lines.groupBy("customer_id").agg(
        count_if(is_first_line).alias("orders"), total("net").alias("net")
    )
    return (
        customer_totals.join(shoppers, "customer_id", "left")
        .groupBy("segment")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("net").alias("net_revenue"),
            (F.sum("net") / F.sum("orders")).alias("average_order_value"),
        )
    )
