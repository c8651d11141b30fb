"""Read input tables stored as Parquet under a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import TABLE_KEYS, TABLE_SCHEMAS
from tillflow.session import get_setting_bytes, estimate_size_bytes

# Below this size, decoding a table on one core is faster than shuffling it.
_MIN_REPARTITION_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or directory, with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of messages or log lines, repartitioning it for parsing if needed."""
    return repartition_for_parsing(
        read_table(spark, data_dir, table_name), data_dir, table_name
    )


def repartition_for_parsing(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    """Repartition ``df`` across all cores if its source table has too few input splits to use them.

    Parsing costs far more than reading, so the shuffle pays off for a table with few files. Large tables
    are returned unchanged.
    """
    spark = df.sparkSession
    if should_repartition(read_table(spark, data_dir, table_name)):
        return df.repartition(
            spark.sparkContext.defaultParallelism, *TABLE_KEYS[table_name]
        )
    return df


def should_repartition(df: DataFrame, min_bytes: int = _MIN_REPARTITION_BYTES) -> bool:
    """Return whether a stored table exceeds ``min_bytes`` but has too few input splits to keep the cores busy."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    has_few_splits = (
        size_bytes
        < get_setting_bytes(df.sparkSession, "spark.sql.files.maxPartitionBytes")
        * num_cores
        / 2
    )
    return (
        size_bytes > min_bytes
        and has_few_splits
        and len(df.inputFiles()) < num_cores / 2
    )


def read_parquet_dir(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read the Parquet files under ``path``."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_parquet_dir(
    spark: SparkSession, path: str, schema: str, *, skip_lost_files: bool = False
) -> DataFrame:
    """Recursively stream existing and new Parquet files under ``path``, which may also be a single file."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, ignoreMissingFiles=skip_lost_files)
        .parquet(f"{parent}{slash}{{{name}}}")
    )
