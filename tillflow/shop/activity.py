"""Real-time activity metrics: sliding windows and visitor sessions, backed by Spark's state store.

Events arrive in ``received_at`` order, and those whose ``event_time`` is more than ``max_drift`` from that
go to a side output. A valid event can then be at most ``2 * max_drift`` behind an earlier one, so a
slightly longer watermark delay drops nothing, and a bad client clock cannot advance the watermark too far.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, session_window, window
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import HOUR, MINUTE, SECOND, format_interval, shift_time
from tillflow.operators.rows import deduplicate_within_batches
from tillflow.shop.events import SESSION_GAP, is_within_max_drift, purchases, revenue
from tillflow.sinks.tables import AppendTable
from tillflow.sinks.warehouse import Table, TableSpec
from tillflow.streaming.runner import StreamRun, start_foreach_batch, upsert_changes

ACTIVITY_WINDOWS_TABLE = TableSpec(
    "shop_activity",
    "window_start timestamp, window_end timestamp, event_count bigint, purchases bigint, revenue double",
    ("window_start",),
)
SESSIONS_SCHEMA = "visitor_id string, session_start timestamp, session_end timestamp, event_count bigint, purchases bigint"


def start_sliding_windows(
    events: DataFrame,
    output_table: Table,
    rejected_table: AppendTable,
    run: StreamRun,
    *,
    length: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    max_drift: timedelta = 10 * MINUTE,
) -> list[StreamingQuery]:
    """Upsert the event count, purchases and revenue per window, evicting the state of finalized windows."""
    is_valid = is_within_max_drift(max_drift)
    windows = (
        _deduplicate_events(events.filter(is_valid), max_drift, "event_type", "amount")
        .groupBy(window("event_time", format_interval(length), format_interval(slide)))
        .agg(count("*").alias("event_count"), purchases(), revenue())
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return [
        upsert_changes(windows, output_table, run.branch("windows")),
        _start_side_output(events, is_valid, rejected_table, run),
    ]


class SessionTracker:
    """Sessionizes visitor events, appending each session to a table and evicting its state once it closes."""

    def __init__(
        self,
        spark: SparkSession,
        closed_sessions_table: AppendTable,
        run: StreamRun,
        *,
        gap: timedelta = SESSION_GAP,
        max_drift: timedelta = 2 * HOUR,
    ):
        self._spark = spark
        self._closed = closed_sessions_table
        self._run = run
        self._sessions_run = run.branch("sessions")
        self._gap = gap
        self._max_drift = max_drift

    def start(
        self, events: DataFrame, rejected_table: AppendTable
    ) -> list[StreamingQuery]:
        is_valid = col("visitor_id").isNotNull() & is_within_max_drift(self._max_drift)
        sessions = (
            _deduplicate_events(
                events.filter(is_valid), self._max_drift, "visitor_id", "event_type"
            )
            .groupBy(
                "visitor_id", session_window("event_time", format_interval(self._gap))
            )
            .agg(count("*").alias("event_count"), purchases())
        )
        return [
            start_foreach_batch(
                self._as_sessions(sessions), self._sessions_run, self._closed.append
            ),
            _start_side_output(events, is_valid, rejected_table, self._run),
        ]

    def open_sessions(self) -> DataFrame:
        """Read the open sessions from the checkpoint of the last completed batch."""
        state = self._spark.read.format("statestore").load(
            self._sessions_run.checkpoint
        )
        return self._as_sessions(
            state.select("value.*").toDF(
                "visitor_id", "session_window", "event_count", "purchases"
            )
        )

    def all_sessions(self) -> DataFrame:
        """Return both closed and open sessions. Stop the stream first, or a session could appear twice."""
        if not self._closed.batch_names():
            return self._closed.read()
        return self._closed.read().unionByName(self.open_sessions())

    def _as_sessions(self, aggregated: DataFrame) -> DataFrame:
        return aggregated.select(
            "visitor_id",
            col("session_window.start").alias("session_start"),
            shift_time("session_window.end", -self._gap).alias("session_end"),
            "event_count",
            "purchases",
        )


def _deduplicate_events(
    events: DataFrame, max_drift: timedelta, *columns: str
) -> DataFrame:
    return (
        deduplicate_within_batches(
            events.select("event_id", "event_time", *columns), "event_id"
        )
        .withWatermark("event_time", format_interval(2 * max_drift + SECOND))
        .dropDuplicates(["event_id", "event_time"])
    )


def _start_side_output(
    events: DataFrame, is_valid: Column, rejected_table: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append invalid events to ``rejected_table`` unchanged."""
    return start_foreach_batch(
        events.filter(~is_valid), run.branch("set_aside"), rejected_table.append
    )
