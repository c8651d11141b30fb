"""Replay a stored table as a stream for backfills."""

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import TABLE_KEYS, TABLE_SCHEMAS
from tillflow.session import get_setting_bytes, estimate_size_bytes, task_count
from tillflow.sources.tables import read_table, repartition_for_parsing
from tillflow.storage import Location, new_work_path

BATCHES_SETTING = "spark.tillflow.replay.batches"


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Stream a table's files directly, in micro-batches of about one input split per task.

    If ``order_by`` is given or ``spark.tillflow.replay.batches`` sets a batch count, stream a
    sorted copy instead; see ``replay_in_order``.
    """
    if order_by or _get_requested_batch_count(spark):
        return replay_in_order(
            read_table(spark, data_dir, table_name), order_by or TABLE_KEYS[table_name]
        )
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", _get_target_batch_bytes(spark)
    )
    # The braces make the path a glob, which lets the file stream source accept a single file too.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def replay_for_parsing(
    spark: SparkSession, data_dir: str, table_name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Replay messages or log lines like ``replay_table``, repartitioning unordered streams for parsing if needed."""
    stream = replay_table(spark, data_dir, table_name, order_by)
    return stream if order_by else repartition_for_parsing(stream, data_dir, table_name)


def replay_in_order(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Stream ``df`` so that rows are ordered by ``order_by`` across micro-batches.

    Rows with equal sort keys share a batch, and rows within a batch are unordered. This writes a copy
    range-partitioned by ``order_by``, so pass only the rows and columns that the job needs.
    """
    spark = df.sparkSession
    num_batches = _get_requested_batch_count(spark) or 1 + math.ceil(
        estimate_size_bytes(df) / _get_target_batch_bytes(spark)
    )
    num_files = num_batches * task_count(spark)
    replay_dir = Location(spark, new_work_path(spark, "replay"))
    df.repartitionByRange(num_files, *order_by).write.option(
        "maxRecordsPerFile", 0
    ).parquet(replay_dir.uri)

    # The file stream source reads the oldest file first, so set modification times in partition order.
    sorted_names = sorted(replay_dir.names(), key=lambda name: int(name.split("-")[1]))
    for epoch_seconds, name in enumerate(sorted_names, int(time.time()) - num_files):
        (replay_dir / name).set_modified(1000 * epoch_seconds)
    reader = spark.readStream.schema(df.schema).options(
        maxFilesPerTrigger=task_count(spark), maxFileAge=f"{num_files}s"
    )
    return reader.parquet(replay_dir.uri)


def _get_requested_batch_count(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCHES_SETTING, "0"))


def _get_target_batch_bytes(spark: SparkSession) -> int:
    return get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes") * task_count(
        spark
    )
