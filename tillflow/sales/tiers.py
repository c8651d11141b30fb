"""Partitioning of stored sales by day into hot, warm and cold storage tiers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, datediff, lit, when

from tillflow.functions.times import utc_date
from tillflow.sales.index_sync import index_timestamp
from tillflow.sinks.layout import batched_file_listing, repartition_by_day

WARM_DAYS = 30
COLD_DAYS = 180


def write_tiers(
    sales: DataFrame,
    path: str,
    as_of: date,
    *,
    warm_days: int = WARM_DAYS,
    cold_days: int = COLD_DAYS
) -> None:
    """Write full sale records to the new directory ``path``, partitioned as ``tier=<tier>/index_date=<day>``.

    The tier depends on a day's age on ``as_of``: hot below ``warm_days``, warm below ``cold_days``, otherwise cold.
    """
    if warm_days > cold_days:
        raise ValueError("a day must turn warm before it turns cold")
    day = utc_date(index_timestamp())
    age_days = datediff(lit(as_of), day)
    tier = (
        when(age_days < warm_days, "hot")
        .when(age_days < cold_days, "warm")
        .otherwise("cold")
    )
    tiered_sales = repartition_by_day(sales, day, "transaction_id").withColumns(
        {"tier": tier, "index_date": day}
    )
    tiered_sales.write.partitionBy("tier", "index_date").parquet(path)


def read_tier_inventory(spark: SparkSession, path: str, as_of: date) -> DataFrame:
    """Return the age, tier and row count of each daily partition under ``path``."""
    with batched_file_listing(spark):
        tiered_sales = spark.read.schema(
            "transaction_id string, tier string, index_date date"
        ).parquet(path)
    age_days = datediff(lit(as_of), "index_date").alias("age_days")
    return tiered_sales.groupBy("index_date", age_days, "tier").agg(
        count("*").alias("row_count")
    )
