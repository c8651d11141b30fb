"""Skew-resistant running sums, running maxima and lags that split large keys across tasks.

A standard window sorts all rows of a key in one task. Here, a key's rows are split into consecutive blocks.
Each block is windowed independently, and a table with one summary row per block supplies the state from
preceding blocks. The rows are shuffled once, as they would be for a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tillflow.functions.numbers import floor_divide
from tillflow.operators.skew import HotKeys, get_min_block_rows


class WindowMeasure(Protocol):
    """A window function that computes each row's value from the preceding rows."""

    def within_block(self, window: WindowSpec, carry_in: Column) -> Column:
        """Compute the row's value from its own block and the carry-in from preceding blocks."""

    def block_summary(self, sort_key: Column) -> Column:
        """Return the aggregate that summarizes a whole block."""

    def carried_in(self, window: WindowSpec, summary: Column) -> Column:
        """Compute a block's carry-in value from the summaries of preceding blocks."""


def _cumulative_frame(window: WindowSpec, inclusive: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum, including the current row if ``inclusive``. Nulls count as 0."""

    value: Column | str
    inclusive: bool = True

    def within_block(self, window: WindowSpec, carry_in: Column) -> Column:
        local_sum = F.sum(self.value).over(_cumulative_frame(window, self.inclusive))
        return zeroifnull(carry_in) + zeroifnull(local_sum)

    def block_summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried_in(self, window: WindowSpec, summary: Column) -> Column:
        return F.sum(summary).over(_cumulative_frame(window, inclusive=False))


@dataclass(frozen=True)
class RunningMax:
    """The cumulative maximum, including the current row if ``inclusive``."""

    value: Column | str
    inclusive: bool = True

    def within_block(self, window: WindowSpec, carry_in: Column) -> Column:
        return greatest(
            carry_in, F.max(self.value).over(_cumulative_frame(window, self.inclusive))
        )

    def block_summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carried_in(self, window: WindowSpec, summary: Column) -> Column:
        return F.max(summary).over(_cumulative_frame(window, inclusive=False))


@dataclass(frozen=True)
class Lag:
    """The previous row's value, or null for a key's first row."""

    value: Column | str

    def within_block(self, window: WindowSpec, carry_in: Column) -> Column:
        return when(row_number().over(window) == 1, carry_in).otherwise(
            lag(self.value).over(window)
        )

    def block_summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carried_in(self, window: WindowSpec, summary: Column) -> Column:
        return lag(summary).over(window)


@dataclass(frozen=True)
class BlockedWindow:
    """A window partitioned by ``keys``, sorted ascending by ``order`` and split into blocks.

    Null is treated as a regular key, and ties in ``order`` are broken arbitrarily. ``with_block`` adds the
    ``_block`` column. ``is_cut`` is a predicate for keys that may span several blocks, or None if there are none.
    """

    keys: Sequence[str]
    order: Sequence[str]
    with_block: Callable[[DataFrame], DataFrame]
    is_cut: Column | None

    @classmethod
    def balanced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> BlockedWindow:
        """Split the hot keys detected by sampling ``df``, which should be cheap to scan."""
        hot_keys = HotKeys.sample(df, keys, order)
        return cls(
            keys, order, hot_keys.with_block, hot_keys.is_hot() if hot_keys else None
        )

    @classmethod
    def in_blocks(
        cls, keys: Sequence[str], order: Sequence[str], block_id: Column
    ) -> BlockedWindow:
        """Split by ``block_id``, which must produce small blocks and be non-decreasing in ``order``."""
        return cls(keys, order, lambda df: df.withColumn("_block", block_id), lit(True))

    @classmethod
    def numbered(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> BlockedWindow:
        """Split into fixed-size ranges without sampling. ``order`` must start with a line number or offset."""
        return cls.in_blocks(
            keys,
            order,
            floor_divide(col(order[0]), get_min_block_rows(df.sparkSession)),
        )

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        if self.is_cut is None:
            key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {
                    name: measure.within_block(key_window, lit(None))
                    for name, measure in measures.items()
                }
            )

        blocked_df = self.with_block(df)
        block_window = Window.partitionBy("_cell").orderBy(*self.order)
        # A struct join key is null-safe and lets the join and the window share one shuffle.
        keyed_df = blocked_df.withColumn("_cell", struct(*self.keys, "_block")).drop(
            *self.keys
        )
        joined = keyed_df.join(self._carried(blocked_df, measures), "_cell", "left")
        return joined.withColumns(
            {name: col("_cell")[name] for name in self.keys}
        ).select(
            *df.columns,
            *(
                measure.within_block(block_window, col(name)).alias(name)
                for name, measure in measures.items()
            ),
        )

    def _carried(
        self, blocked_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        summaries = (
            blocked_df.filter(self.is_cut)
            .groupBy(*self.keys, "_block")
            .agg(
                *(
                    measure.block_summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy("_block")
        return summaries.select(
            struct(*self.keys, "_block").alias("_cell"),
            *(
                measure.carried_in(summary_window, col(name)).alias(name)
                for name, measure in measures.items()
            ),
        )
