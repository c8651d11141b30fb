"""Helpers for tables partitioned by day."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from tillflow.session import default_settings, task_count


def repartition_by_day(df: DataFrame, day_column: Column, id_column: str) -> DataFrame:
    """Range-partition ``df`` so that a low-volume day becomes one file and a high-volume day is split across tasks."""
    return df.repartitionByRange(task_count(df.sparkSession), day_column, id_column)


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which readers list many folders per task instead of one task per folder."""
    return default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                task_count(spark)
            )
        },
    )
