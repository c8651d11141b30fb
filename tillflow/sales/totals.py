"""Sales totals per day and category, per day and per month. Currencies are not converted; nulls count as 0."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, month, year

from tillflow.functions.numbers import total
from tillflow.functions.times import utc_date
from tillflow.operators.ordered import BlockedWindow, RunningSum
from tillflow.sinks.warehouse import TableSpec

# A sale's booking date can come from any timestamp column, or from processing time.
EVENT_TIME = "transaction_date"
PROCESSING_TIME = "wall_clock"


def resolve_time_column(time_col: str) -> Column:
    return current_timestamp() if time_col == PROCESSING_TIME else col(time_col)


def booked_sales(sales: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """Filter to sales with a non-null ``time_col``, adding ``sales_date`` (its UTC date) and ``category``."""
    timestamp = resolve_time_column(time_col)
    return sales.filter(timestamp.isNotNull()).withColumns(
        {"sales_date": utc_date(timestamp), "category": col("product_category")}
    )


def count_and_total() -> list[Column]:
    return [count("*").alias("sale_count"), total("total_amount").alias("total_sales")]


def compute_category_totals(sales: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """Compute totals per day and category, the finest grain, from which the other levels are rolled up."""
    booked = booked_sales(sales, time_col)
    return booked.groupBy("sales_date", "category").agg(
        total("total_amount").alias("total_sales")
    )


def day_totals(category_totals: DataFrame) -> DataFrame:
    return category_totals.groupBy("sales_date").agg(
        F.sum("total_sales").alias("total_sales")
    )


def month_totals(category_totals: DataFrame) -> DataFrame:
    month_cols = [
        year("sales_date").alias("sales_year"),
        month("sales_date").alias("sales_month"),
    ]
    return category_totals.groupBy(*month_cols).agg(
        F.sum("total_sales").alias("total_sales")
    )


@dataclass(frozen=True)
class TotalsLevel(TableSpec):
    """A warehouse totals table and the function that rolls it up from the totals per day and category."""

    roll_up: Callable[[DataFrame], DataFrame]


PER_CATEGORY = TotalsLevel(
    "sales_per_category",
    "sales_date date, category string, total_sales double",
    ("sales_date", "category"),
    lambda category_totals: category_totals,
)
PER_DAY = TotalsLevel(
    "sales_per_day", "sales_date date, total_sales double", ("sales_date",), day_totals
)
PER_MONTH = TotalsLevel(
    "sales_per_month",
    "sales_year int, sales_month int, total_sales double",
    ("sales_year", "sales_month"),
    month_totals,
)
LEVELS = (PER_CATEGORY, PER_DAY, PER_MONTH)


def compute_cumulative_category_totals(sales: DataFrame) -> DataFrame:
    """Compute each category's cumulative total as of every day it had sales. The window holds one row per day."""
    window = Window.partitionBy("category").orderBy("sales_date")
    return compute_category_totals(sales).withColumn(
        "total_sales", F.sum("total_sales").over(window)
    )


def compute_running_category_totals(sales: DataFrame) -> DataFrame:
    """Compute each dated sale's row number and inclusive running total within its category."""
    booked = booked_sales(sales).select(
        "transaction_id", "category", "transaction_date", "total_amount"
    )
    window = BlockedWindow.balanced(
        booked, ["category"], ["transaction_date", "transaction_id"]
    )
    running_totals = window.annotate(
        booked, sale_number=RunningSum(lit(1)), running_total=RunningSum("total_amount")
    )
    return running_totals.select(
        "transaction_id", "category", "sale_number", "running_total"
    )
