"""Approximate distinct payer counts in bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from tillflow.functions.numbers import total


def estimate_distinct_payers(
    payments: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count payments and estimate distinct users per merchant. A null ``merchant_id`` marks the grand total row.

    A HyperLogLog sketch has a standard error of about ``1.04 / sqrt(2 ** precision_bits)``, under 1% by
    default. It takes a few bytes for a small merchant and at most 16 KB for the largest. The grand total
    comes from the union of the per-merchant sketches, so the payments are read only once.
    """
    merchant_sketches = (
        payments.dropna(subset=["merchant_id", "user_id"])
        .groupBy("merchant_id")
        .agg(
            count("*").alias("payments"),
            # Hash the id first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("user_id"), precision_bits).alias("users"),
        )
    )
    grand_total = merchant_sketches.agg(
        total("payments").alias("payments"), hll_union_agg("users").alias("users")
    )
    return merchant_sketches.unionByName(grand_total, allowMissingColumns=True).select(
        "merchant_id", "payments", hll_sketch_estimate("users").alias("payers")
    )
