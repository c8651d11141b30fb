"""Sales totals converted to a base currency at the exchange rate in effect at transaction time."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from tillflow.functions.numbers import total
from tillflow.functions.times import DAY, interval_index
from tillflow.operators.ordered import BlockedWindow, Lag
from tillflow.sales.totals import PER_CATEGORY, PER_DAY, PER_MONTH, booked_sales
from tillflow.storage import materialize


def with_exchange_rate(
    sales: DataFrame, rates: DataFrame, base_currency: str = "USD"
) -> DataFrame:
    """Add ``rate``: the latest valid rate for the sale's currency as of its transaction time, or null if none.

    Each rate is exploded to one row per day it covers. This turns the as-of join into an equi-join with a
    materialized table, which Spark broadcasts if it is small enough, avoiding a sort or shuffle of the sales.
    """
    grouped_rates = rates.filter((col("rate") > 0) & (col("rate") < inf)).groupBy(
        "currency", "valid_from"
    )
    quotes = grouped_rates.agg(F.max("rate").alias("rate")).withColumn(
        "newest_first", -unix_micros("valid_from")
    )
    first_day = interval_index("valid_from", DAY)
    # Rates are constant after the last quote, so later days are clamped to that quote's day.
    last_day = lit(quotes.agg(F.max(first_day)).first()[0] or 0).cast("bigint")
    intervals = BlockedWindow.balanced(quotes, ["currency"], ["newest_first"]).annotate(
        quotes, valid_to=Lag("valid_from")
    )
    days = explode(
        sequence(first_day, coalesce(interval_index("valid_to", DAY), last_day))
    )
    daily_rates = intervals.select(
        col("currency").alias("quoted"),
        days.alias("day"),
        "valid_from",
        "valid_to",
        "rate",
    )

    event_time = col("transaction_date")
    keys_match = (col("currency") == col("quoted")) & (
        least(interval_index(event_time, DAY), last_day) == col("day")
    )
    is_effective = (col("valid_from") <= event_time) & (
        col("valid_to").isNull() | (event_time < col("valid_to"))
    )
    rate = when(col("currency") == base_currency, 1.0).otherwise(col("rate"))
    joined = sales.join(
        materialize(daily_rates, "daily-rates"), keys_match & is_effective, "left"
    )
    return joined.select(*sales.columns, rate.alias("rate"))


def compute_converted_totals(
    sales: DataFrame, rates: DataFrame, base_currency: str = "USD"
) -> DataFrame:
    """Compute converted daily category, daily and monthly totals. Sales with no rate are counted but not summed."""
    category_totals = (
        booked_sales(with_exchange_rate(sales, rates, base_currency))
        .groupBy("sales_date", "category")
        .agg(
            count("*").alias("sale_count"),
            count_if(col("rate").isNull()).alias("unconverted_count"),
            total(col("total_amount") * col("rate")).alias("total_sales"),
        )
    )
    day = col("sales_date").cast("string")
    all_categories = lit(None).cast("string")
    levels = {
        PER_CATEGORY: (day, col("category")),
        PER_DAY: (day, all_categories),
        PER_MONTH: (date_format("sales_date", "yyyy-MM"), all_categories),
    }
    grouping_sets = [
        struct(
            lit(level.name).alias("target"),
            period.alias("period"),
            category.alias("category"),
        )
        for level, (period, category) in levels.items()
    ]
    measures = ["sale_count", "unconverted_count", "total_sales"]
    exploded = category_totals.select(inline(array(*grouping_sets)), *measures)
    return exploded.groupBy("target", "period", "category").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
