"""Deduplicated totals for resent and corrected sales, and their reconciliation with the raw totals."""

from math import inf

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.numbers import total
from tillflow.sales.totals import booked_sales
from tillflow.sales.versions import latest_sales
from tillflow.schemas import ARRIVAL_ORDER
from tillflow.session import cached
from tillflow.sinks.tables import KeyedTable
from tillflow.streaming.carry import CrossBatchState
from tillflow.streaming.runner import StreamRun

_GROUP_KEY = ("sales_date", "category")
_VERSIONS_SCHEMA = (
    "transaction_id string, received_at timestamp, partition_no bigint, offset_no bigint, "
    "sales_date date, category string, total_amount double"
)
_TOTALS_SCHEMA = (
    "sales_date date, category string, total_sales double, transactions bigint, "
    "exact_part decimal(38, 12), outsize_part double, above_range bigint, below_range bigint"
)


def open_corrected_totals(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _TOTALS_SCHEMA, _GROUP_KEY)


def start_corrected_totals(
    sales: DataFrame, totals: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain totals per day and category, counting only the latest version of each transaction.

    Each micro-batch adds its new versions and subtracts the superseded versions from their previous
    groups. Groups with no remaining transactions are removed.
    """
    state = CrossBatchState(
        sales.sparkSession, run, _VERSIONS_SCHEMA, ["transaction_id"]
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(state.read_for(batch)) as previous, cached(
            latest_sales(batch.unionByName(previous))
        ) as current:
            # The totals table records the last applied batch, so a retry does not apply the deltas twice.
            if totals.marks().get("batch") != batch_name:
                deltas = _to_signed_deltas(current, sign=1).unionByName(
                    _to_signed_deltas(previous, sign=-1)
                )
                if state.last_batch() is not None:
                    deltas = deltas.unionByName(totals.read().drop("total_sales"))
                totals.replace(_aggregate_deltas(deltas), marks={"batch": batch_name})
            state.update(current, batch_name)

    return state.start(
        booked_sales(sales).select(
            "transaction_id", *ARRIVAL_ORDER, *_GROUP_KEY, "total_amount"
        ),
        process_batch,
    )


def _to_signed_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Convert sale versions to signed deltas, using decimals where they fit so that retractions are exact.

    Infinite amounts are counted instead of summed.
    """
    amount = col("total_amount")
    decimal_amount = (amount * sign).try_cast("decimal(28, 12)")
    return versions.select(
        *_GROUP_KEY,
        lit(sign).alias("transactions"),
        decimal_amount.alias("exact_part"),
        when(decimal_amount.isNull() & (F.abs(amount) < inf), amount * sign).alias(
            "outsize_part"
        ),
        when(amount == inf, sign).alias("above_range"),
        when(amount == -inf, sign).alias("below_range"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = [total(name).alias(name) for name in deltas.drop(*_GROUP_KEY).columns]
    totals = deltas.groupBy(*_GROUP_KEY).agg(*sums).filter(col("transactions") > 0)
    pos_overflow, neg_overflow = (
        when(col(name) > 0, inf).otherwise(0) for name in ("above_range", "below_range")
    )
    return totals.withColumn(
        "total_sales",
        col("exact_part").cast("double")
        + col("outsize_part")
        + pos_overflow
        - neg_overflow,
    )


def reconcile_days(sales: DataFrame) -> DataFrame:
    """Split each day's booked total into current sales and sales superseded by a later message.

    The streaming totals count every message, while the transactions table keeps one row per ID.
    """
    arrival = struct(*ARRIVAL_ORDER)
    per_id_and_day = (
        booked_sales(sales)
        .groupBy("transaction_id", "sales_date")
        .agg(
            count("*").alias("messages"),
            F.sum("total_amount").alias("booked"),
            F.max(struct(arrival.alias("arrival"), "total_amount")).alias("last"),
        )
    )
    # Each ID has one row per day at this point, regardless of how many times it was resent.
    is_current = col("last") == F.max("last").over(Window.partitionBy("transaction_id"))
    with_current = per_id_and_day.withColumn(
        "current", when(is_current, col("last.total_amount"))
    )
    return with_current.groupBy("sales_date").agg(
        F.sum("messages").alias("messages"),
        F.sum("booked").alias("booked_sales"),
        count("current").alias("transactions"),
        total("current").alias("current_sales"),
        F.sum(col("booked") - zeroifnull("current")).alias("superseded_sales"),
    )
