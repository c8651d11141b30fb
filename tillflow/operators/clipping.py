"""Sigma clipping per key: iteratively remove outliers until none remain.

The retained values of a key always form a range, and each round only trims the tails. A task therefore needs
only the individual tail values, plus summary statistics for the bulk between them. A small key fits in one
task and converges in the first pass. If a round for a hot key clips into the bulk, the task returns the
remaining range and the next pass resumes from there.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    percentile_approx,
    var_pop,
    when,
    zeroifnull,
)

from tillflow.operators.skew import join_dimension, get_min_block_rows
from tillflow.session import register_module_by_value
from tillflow.storage import materialize

_CLIP_RESULT_SCHEMA = (
    "key string, row_count bigint, kept bigint, rounds int, mean double, stddev double, "
    "low double, high double, settled boolean"
)
# Initial values of the per-key state kept between passes.
_INITIAL_STATE = {"row_count": 0, "rounds": 0, "low": -np.inf, "high": np.inf}
# Maximum number of blocks of one key's values sent to a task: 4 MB with the default block size.
_MAX_DETAIL_BLOCKS = 32
# Candidate fractions of a large key's values to collect for each tail, largest first.
_TAIL_FRACTIONS = (1 / 4, 1 / 16, 1 / 64, 1 / 256, 1 / 1024, 0.0)

register_module_by_value(__name__)


def compute_sigma_clipped_stats(
    df: DataFrame, key_col: str, value_col: str, deviations: float
) -> DataFrame:
    """Return ``row_count``, ``removed``, ``rounds``, ``mean`` and ``stddev`` per string key after sigma clipping.

    Each round removes values more than ``deviations`` sample standard deviations from the mean of the
    remaining values. ``mean`` and ``stddev`` describe the final retained values. Keys and values must not be null.
    """
    if deviations < 1:
        raise ValueError(
            "with less than one deviation a round could remove every value"
        )
    values = materialize(
        df.select(
            col(key_col).alias("key"), col(value_col).cast("double").alias("value")
        ),
        "values",
    )
    key_counts = values.groupBy("key").agg(count("*").alias("row_count"))
    max_values = _MAX_DETAIL_BLOCKS * get_min_block_rows(df.sparkSession)

    large_keys = materialize(
        key_counts.where(col("row_count") > max_values).select("key"), "large-keys"
    )
    remaining = values.withColumns(
        {name: lit(initial) for name, initial in _INITIAL_STATE.items()}
    )
    large_key_values = join_dimension(values, large_keys, ["key"], "inner")
    converged = []
    while True:
        aggregated = _aggregate_tails_and_bulk(
            remaining, _compute_bulk_ranges(large_key_values, max_values)
        )
        results = materialize(
            aggregated.mapInPandas(
                partial(_clip_batches, deviations), _CLIP_RESULT_SCHEMA
            ),
            "clipped",
        )
        converged.append(results.where("settled"))
        unconverged = results.where(~col("settled")).select("key", *_INITIAL_STATE)
        if unconverged.isEmpty():
            break
        in_range = col("value").between(col("low"), col("high"))
        remaining = large_key_values = join_dimension(
            values, unconverged, ["key"], "inner"
        ).where(in_range)

    removed_count = (col("row_count") - col("kept")).alias("removed")
    return reduce(DataFrame.unionByName, converged).select(
        col("key").alias(key_col),
        "row_count",
        removed_count,
        "rounds",
        "mean",
        "stddev",
    )


def _compute_bulk_ranges(values: DataFrame, max_values: int) -> DataFrame:
    """Compute each key's bulk range, using the largest tails that fit within ``max_values``."""
    candidate_indices = (
        when(count("*") * 2 * fraction <= max_values, i)
        for i, fraction in enumerate(_TAIL_FRACTIONS)
    )
    tail_index = coalesce(*candidate_indices)
    quantiles = percentile_approx(
        "value", [*_TAIL_FRACTIONS, *(1 - fraction for fraction in _TAIL_FRACTIONS)]
    )
    ranges = values.groupBy("key").agg(
        get(quantiles, tail_index).alias("bulk_from"),
        get(quantiles, tail_index + len(_TAIL_FRACTIONS)).alias("bulk_to"),
    )
    return materialize(ranges, "bulk-ranges")


def _aggregate_tails_and_bulk(
    remaining: DataFrame, bulk_ranges: DataFrame
) -> DataFrame:
    """Return one row per key, with summary statistics for its bulk range, if any, and a list of all other values."""
    bulk_value = when(
        col("value").between(col("bulk_from"), col("bulk_to")), col("value")
    )
    return (
        join_dimension(remaining, bulk_ranges, ["key"])
        .groupBy("key", *_INITIAL_STATE)
        .agg(
            collect_list(when(bulk_value.isNull(), col("value"))).alias("ends"),
            count(bulk_value).alias("bulk_count"),
            # Averaging offsets keeps the mean of equal values exact, so rounding error cannot make them outliers.
            zeroifnull(F.min("bulk_from") + avg(bulk_value - col("bulk_from"))).alias(
                "bulk_mean"
            ),
            zeroifnull(var_pop(bulk_value)).alias("bulk_variance"),
            coalesce(F.min(bulk_value), lit(np.inf)).alias("bulk_min"),
            coalesce(F.max(bulk_value), lit(-np.inf)).alias("bulk_max"),
        )
    )


def _clip_batches(
    deviations: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        with np.errstate(divide="ignore", invalid="ignore"):
            yield _clip_keys(batch, deviations)


def _clip_keys(batch: pd.DataFrame, deviations: float) -> pd.DataFrame:
    """Run vectorized sigma clipping on a batch of keys until each converges or clips into its bulk range."""
    values = np.concatenate(batch["ends"].to_list())
    key_indices = np.repeat(np.arange(len(batch)), batch["ends"].map(len))
    bulk_count, bulk_mean, bulk_variance, bulk_min, bulk_max = (
        batch[f"bulk_{stat}"].to_numpy()
        for stat in ("count", "mean", "variance", "min", "max")
    )
    bincount = partial(np.bincount, minlength=len(batch))

    row_count = np.maximum(batch["row_count"], bulk_count + bincount(key_indices))
    rounds, low, high = (
        batch[name].to_numpy(copy=True) for name in ("rounds", "low", "high")
    )
    bulk_intact = np.ones(len(batch), dtype=bool)
    while True:
        kept_count = bulk_count + bincount(key_indices)
        mean = (bulk_count * bulk_mean + bincount(key_indices, values)) / kept_count
        bulk_sum_squares = bulk_count * (bulk_variance + (bulk_mean - mean) ** 2)
        stddev = np.sqrt(
            (
                bulk_sum_squares
                + bincount(key_indices, (values - mean[key_indices]) ** 2)
            )
            / (kept_count - 1)
        )
        low = np.where(bulk_intact, np.fmax(low, mean - deviations * stddev), low)
        high = np.where(bulk_intact, np.fmin(high, mean + deviations * stddev), high)

        is_outlier = (values < low[key_indices]) | (values > high[key_indices])
        clips_bulk = bulk_intact & ((bulk_min < low) | (bulk_max > high))
        rounds += clips_bulk | (bincount(key_indices[is_outlier]) > 0)
        bulk_intact &= ~clips_bulk
        if not is_outlier.any():
            break
        values = values[~is_outlier]
        key_indices = key_indices[~is_outlier]

    min_value = bulk_min.copy()
    max_value = bulk_max.copy()
    np.minimum.at(min_value, key_indices, values)
    np.maximum.at(max_value, key_indices, values)
    all_equal = (min_value == max_value) & (kept_count > 1)
    return batch[["key"]].assign(
        row_count=row_count,
        kept=kept_count,
        rounds=rounds,
        mean=np.where(all_equal, min_value, mean),
        stddev=np.where(all_equal, 0.0, stddev),
        low=low,
        high=high,
        settled=bulk_intact,
    )
