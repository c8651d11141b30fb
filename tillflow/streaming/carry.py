"""Cross-batch state for order-dependent streams that may have hot keys.

Spark's custom stateful operators send all of a key's rows in a micro-batch to one task. Streams built
on this module instead process each micro-batch with regular, load-balanced DataFrame operators, and
persist state for the next batch in a table inside the checkpoint directory.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.logic import null_as_false
from tillflow.operators.skew import join_dimension
from tillflow.session import cached
from tillflow.sinks.tables import KeyedTable
from tillflow.streaming.runner import StreamRun, start_foreach_batch

log = logging.getLogger(__name__)

_CLOSING_SUFFIX = "-closing"


class CrossBatchState:
    """Keyed state persisted between micro-batches. Saving the state commits the batch."""

    def __init__(
        self, spark: SparkSession, run: StreamRun, schema: str, keys: Sequence[str]
    ):
        self._run = run
        self._table = KeyedTable(spark, f"{run.checkpoint}/carried", schema, keys)
        self._pending_notes = {}

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        *,
        cache_rows: bool = True,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch(batch_df, batch_name)`` for every uncommitted micro-batch.

        The callback must write its outputs first and save the state last. If it fails in between, it is rerun
        with the same rows and state, so idempotent sinks get each result exactly once.
        """

        def process_if_uncommitted(batch_df: DataFrame, batch_name: str) -> None:
            if self.last_batch() != batch_name:
                with cached(batch_df) if cache_rows else nullcontext():
                    process_batch(batch_df, batch_name)

        return start_foreach_batch(stream, self._run, process_if_uncommitted)

    def finish(self, finalize: Callable[[str], None]) -> None:
        """Call ``finalize(batch_name)`` as an empty closing batch, if a batch was committed since the last close."""
        last_batch_name = self.last_batch()
        if last_batch_name is not None and not last_batch_name.endswith(
            _CLOSING_SUFFIX
        ):
            finalize(last_batch_name + _CLOSING_SUFFIX)

    def last_batch(self) -> str | None:
        """Return the name of the last committed batch."""
        return self._table.marks().get("batch")

    def read(self) -> DataFrame:
        return self._table.read()

    def read_for(self, df: DataFrame, *, allow_others: bool = False) -> DataFrame:
        """Read the state for the non-null keys in ``df``. With ``allow_others``, extra keys may be included."""
        return self._table.read_for(
            df.select(*self._table.keys), allow_others=allow_others
        )

    def beyond(
        self, df: DataFrame, column: str, high_water_marks: DataFrame
    ) -> DataFrame:
        """Drop rows whose ``column`` is at or below their key's entry in ``high_water_marks`` (keys, then value).

        Dropped rows are duplicates or arrived out of order. They are logged and counted in ``notes()["skipped_rows"]``.
        """
        if self.last_batch() is None:
            return df
        joined_df = join_dimension(
            df, high_water_marks.toDF(*self._table.keys, "_reached"), self._table.keys
        )
        is_stale = null_as_false(col(column) <= col("_reached"))
        if skipped_count := joined_df.filter(is_stale).count():
            log.warning(
                "%s: skipped %d repeated or out-of-order rows",
                self._run.checkpoint,
                skipped_count,
            )
            self._pending_notes = {
                "skipped_rows": self.notes().get("skipped_rows", 0) + skipped_count
            }
        return joined_df.filter(~is_stale).select(*df.columns)

    def notes(self) -> dict:
        """Return the latest metadata committed with the state."""
        return self._table.marks()

    def update(
        self,
        updates_df: DataFrame,
        batch_name: str | None,
        keep: Column | None = None,
        **metadata: str,
    ) -> None:
        """Upsert the state of changed keys. Rows that fail ``keep`` are evicted as the table is rewritten."""
        self._table.upsert(
            updates_df, marks=self._next_notes(batch_name) | metadata, keep=keep
        )

    def replace(self, state_df: DataFrame, batch_name: str) -> None:
        """Overwrite the entire state."""
        self._table.replace(state_df, marks=self._next_notes(batch_name))

    def _next_notes(self, batch_name: str | None) -> dict:
        return self.notes() | self._pending_notes | {"batch": batch_name}
