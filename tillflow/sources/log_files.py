"""Read plain-text log files with per-file line numbers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, substring_index

from tillflow.operators.ordered import BlockedWindow, RunningSum

LOG_FILE_PATTERN = "*.log"


def read_log_files(
    spark: SparkSession, directories: Sequence[str], pattern: str = LOG_FILE_PATTERN
) -> DataFrame:
    """Read the lines of files matching ``pattern`` in ``directories``, with the ``LOG_LINES_SCHEMA`` columns.

    Directory paths may contain wildcards. ``host`` is the name of the file's parent directory, and
    ``read_at`` is the file's modification time.
    """
    return number_lines(
        _with_file_metadata(spark.read.text(list(directories), pathGlobFilter=pattern))
    )


def stream_log_files(
    spark: SparkSession, directories: Sequence[str], pattern: str = LOG_FILE_PATTERN
) -> DataFrame:
    """Stream each file once from the start. Callers should apply ``number_lines`` to every micro-batch.

    Spark does not pick up lines appended later. For files still being written, see ``read_new_lines``.
    """
    streams = (
        _with_file_metadata(spark.readStream.text(path, pathGlobFilter=pattern))
        for path in directories
    )
    return reduce(DataFrame.unionByName, streams)


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file. ``lines`` must still be in read order.

    A large file is read as multiple splits. Each task reads its split's lines in order, so the splits
    serve as the blocks of a running count.
    """
    in_read_order = lines.withColumn("read_no", monotonically_increasing_id())
    window = BlockedWindow.in_blocks(["log_file"], ["read_no"], col("split_start"))
    return window.annotate(in_read_order, line_no=RunningSum(lit(1))).select(
        "log_file",
        "line_no",
        substring_index(substring_index("log_file", "/", -2), "/", 1).alias("host"),
        "line_text",
        "read_at",
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("log_file"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("read_at"),
        col("value").alias("line_text"),
    )
