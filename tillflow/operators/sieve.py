"""Bloom-style prefiltering of a large table by key, without shuffling the non-matching rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillflow.operators.rows import temp_column_name

# Maximum number of 64-bit words (one per row) in the bitset, regardless of the number of keys.
_SLOTS = 1 << 19


def sieve(
    df: DataFrame, key: Column, lookup_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for rows whose ``key`` may be in the single-column ``lookup_keys``.

    The keys are hashed into a fixed-size bitset, and only the bitset is broadcast. There are no false negatives,
    but false positives occur and become common beyond roughly ten million keys, so the flagged rows must still
    go through an exact join.
    """

    def slot_index(value: Column) -> Column:
        return pmod(shiftright(xxhash64(value), 6), lit(_SLOTS))

    def bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(xxhash64(value), lit(64)).cast("int")
        )

    slot_col = temp_column_name()
    mask_col = temp_column_name()
    lookup_key = col("listed")
    bitset = (
        lookup_keys.toDF("listed")
        .groupBy(slot_index(lookup_key).alias(slot_col))
        .agg(bit_or(bit_mask(lookup_key)).alias(mask_col))
    )
    joined = df.join(broadcast(bitset), slot_index(key) == col(slot_col), "left")
    return joined.withColumn(
        flag_col, coalesce(col(mask_col).bitwiseAND(bit_mask(key)) != 0, lit(False))
    ).drop(slot_col, mask_col)
