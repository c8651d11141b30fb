"""Streaming queries over decoded sales, other than the warehouse job itself."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.numbers import total
from tillflow.functions.times import utc_date
from tillflow.operators.ordered import BlockedWindow, RunningSum
from tillflow.sales.enrichment import enrich_sales
from tillflow.sales.totals import booked_sales, compute_category_totals
from tillflow.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from tillflow.session import cached
from tillflow.sinks.tables import AppendTable
from tillflow.sinks.warehouse import Table, TableSpec
from tillflow.streaming.carry import CrossBatchState
from tillflow.streaming.runner import StreamRun, start_foreach_batch, upsert_changes

ENRICHED_SALES_SCHEMA = (
    "partition_no bigint, offset_no bigint, transaction_id string, customer_id string, product_id string, "
    "total_amount double, known_customer boolean, segment string, country string, sales_region string, "
    "catalog_category string"
)
LATE_SALES_TABLE = TableSpec(
    "late_sales",
    "sales_date date, sale_count bigint, total_sales double, late_count bigint, late_sales double",
    ("sales_date",),
)
BOOKED_TOTALS_TABLE = TableSpec(
    "booked_totals",
    "booking_date date, category string, total_sales double",
    ("booking_date", "category"),
)
RUNNING_TOTALS_SCHEMA = (
    "partition_no bigint, offset_no bigint, transaction_id string, "
    "category_total double, day_total double, month_total double"
)


def start_enrichment(
    sales: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
    output: AppendTable,
    run: StreamRun,
) -> StreamingQuery:
    """Append each sale once, enriched with the customer's segment and location and the product's catalog category."""

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            output.append(enrich_sales(batch, shoppers, products), batch_name)

    input_stream = sales.select(
        *POSITION_COLUMNS, "transaction_id", "customer_id", "product_id", "total_amount"
    )
    return start_foreach_batch(input_stream, run, write_batch)


def start_late_sales(sales: DataFrame, output: Table, run: StreamRun) -> StreamingQuery:
    """Maintain daily totals, along with the count and amount of sales that arrived on a later day.

    There is deliberately no watermark: late data is accepted indefinitely, at the cost of one state row per day.
    """
    is_late = utc_date("received_at") > col("sales_date")
    daily_totals = (
        booked_sales(sales)
        .groupBy("sales_date")
        .agg(
            count("*").alias("sale_count"),
            total("total_amount").alias("total_sales"),
            count_if(is_late).alias("late_count"),
            total(when(is_late, col("total_amount"))).alias("late_sales"),
        )
    )
    return upsert_changes(daily_totals, output, run)


def start_booked_totals(
    sales: DataFrame, time_col: str, output: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain daily category totals by ``time_col``: a column such as ``received_at``, or ``PROCESSING_TIME``."""
    totals = compute_category_totals(sales, time_col).withColumnRenamed(
        "sales_date", "booking_date"
    )
    return upsert_changes(totals, output, run)


def start_running_totals(
    sales: DataFrame, output: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append the category, day and month running totals up to and including each sale, in arrival order."""
    state = CrossBatchState(
        sales.sparkSession,
        run,
        "scope string, key string, amount double",
        ["scope", "key"],
    )
    key_by_scope = {
        "category_total": col("category"),
        "day_total": col("sales_date").cast("string"),
        "month_total": trunc("sales_date", "month").cast("string"),
    }
    scope_keys = array(
        *(
            struct(lit(scope).alias("scope"), key.alias("key"))
            for scope, key in key_by_scope.items()
        )
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        # Explode each sale to one row per scope. Totals from state have a null arrival time, so they sort first.
        new_entries = batch.select(
            *ARRIVAL_ORDER,
            "transaction_id",
            col("total_amount").alias("amount"),
            inline(scope_keys)
        )
        entries = new_entries.unionByName(state.read(), allowMissingColumns=True)
        window = BlockedWindow.balanced(entries, ["scope", "key"], ARRIVAL_ORDER)
        running_totals = window.annotate(entries, so_far=RunningSum("amount")).dropna(
            subset=["received_at"]
        )
        per_sale = running_totals.groupBy(*POSITION_COLUMNS, "transaction_id").agg(
            *(
                F.max(when(col("scope") == scope, col("so_far"))).alias(scope)
                for scope in key_by_scope
            )
        )
        output.append(per_sale, batch_name)
        state.replace(
            entries.groupBy("scope", "key").agg(F.sum("amount").alias("amount")),
            batch_name,
        )

    input_stream = booked_sales(sales).select(
        *ARRIVAL_ORDER, "transaction_id", "category", "sales_date", "total_amount"
    )
    return state.start(input_stream, process_batch)
