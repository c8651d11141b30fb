"""Build row keys and drop a small set of rows by key without shuffling the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from tillflow.operators.rows import temp_column_name
from tillflow.operators.sieve import sieve
from tillflow.operators.skew import join_dimension


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null composite key of document id and text hash, distinguishing texts that share an id."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` on ``key`` against ``excluded_keys``, a materialized table of distinct keys.

    Only rows flagged by the ``sieve`` prefilter can be shuffled, so most of the text avoids a shuffle.
    """
    key_col = temp_column_name()
    flag_col = temp_column_name()
    match_col = temp_column_name()
    flagged = sieve(df.withColumn(key_col, key), col(key_col), excluded_keys, flag_col)
    joined = join_dimension(
        flagged.filter(col(flag_col)),
        excluded_keys.toDF(key_col).withColumn(match_col, lit(True)),
        [key_col],
    )
    false_positives = joined.filter(col(match_col).isNull()).drop(
        key_col, flag_col, match_col
    )
    return flagged.filter(~col(flag_col)).drop(key_col, flag_col).union(false_positives)
