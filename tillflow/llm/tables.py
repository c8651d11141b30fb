"""Read Parquet corpus tables from a data directory and locate vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.tables import should_repartition

# Below this size, reading a table on one core is faster than shuffling it.
_MIN_REPARTITION_BYTES = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a few small files across all cores by the first column."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if should_repartition(df, _MIN_REPARTITION_BYTES):
        return df.repartition(spark.sparkContext.defaultParallelism, df[0])
    return df


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
