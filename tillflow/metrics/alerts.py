"""Threshold alerting on metric series, for both historical and streaming data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.logic import null_as_false
from tillflow.functions.times import MINUTE, SECOND, to_micros, micros_between
from tillflow.metrics.series import SERIES_KEY, has_value
from tillflow.operators.ordered import BlockedWindow, Lag, RunningMax
from tillflow.operators.rows import last_per_key
from tillflow.session import cached
from tillflow.sinks.topics import TopicSink, to_keyed_json
from tillflow.storage import discarding_intermediates
from tillflow.streaming.carry import CrossBatchState
from tillflow.streaming.runner import StreamRun

NOTIFICATIONS_SCHEMA = "host string, bean string, pending_since timestamp, status string, notified_at timestamp, severity string"


@dataclass(frozen=True)
class AlertCondition:
    """The string key columns of a series, a breach predicate, and per-sample ``hold`` and ``max_gap`` in microseconds."""

    series: Sequence[str]
    breached: Column
    hold: Column
    max_gap: Column

    def held(self, start_col: str, end_col: str) -> Column:
        """Return whether a breach run starting at ``start_col`` has fired by ``end_col``; false if either is null."""
        return null_as_false(micros_between(start_col, end_col) >= self.hold)


@dataclass(frozen=True)
class AlertRule:
    """Fires when a series whose bean fully matches ``bean_pattern`` has been above ``limit`` for ``hold``.

    A breach run is a sequence of consecutive samples above the limit. It ends on a sample at or below the
    limit, a sample with no value, or a gap between samples longer than ``max_gap``.
    """

    bean_pattern: str
    limit: float
    hold: timedelta = MINUTE
    max_gap: timedelta = 30 * SECOND
    severity: str = "warning"

    def watches(self) -> Column:
        return col("bean").rlike(rf"(?d)^(?:{self.bean_pattern})\z")

    def breached(self) -> Column:
        return has_value() & (col("sample_value") > self.limit)

    def watch(self) -> AlertCondition:
        return AlertCondition(
            SERIES_KEY,
            self.breached(),
            lit(to_micros(self.hold)),
            lit(to_micros(self.max_gap)),
        )


REQUEST_LATENCY = AlertRule(
    r"kafka[.]request<type=Latency, name=Ms(, .+)?><>Value", limit=100
)


def filter_breaching_samples(samples: DataFrame, rule: AlertRule) -> DataFrame:
    """Return the distinct samples that match the rule and exceed its limit."""
    return samples.filter(rule.breached() & rule.watches()).distinct()


def find_breach_runs(samples: DataFrame, rule: AlertRule) -> DataFrame:
    """Return each historical breach run with its firing and end times, which are null if it never fired or ended."""
    monitored = samples.filter(rule.watches()).withColumn(
        "pending_at", lit(None).cast("timestamp")
    )
    with_runs = _assign_breach_runs(monitored, rule.watch())
    # After a long gap, one sample can both end the previous run and start the next.
    run_memberships = array(
        struct(col("pending_at").alias("run"), lit(True).alias("member")),
        struct(col("ends_run").alias("run"), lit(False).alias("member")),
    )
    is_member = col("member")
    scraped_at = col("scraped_at")
    return (
        with_runs.select(
            *SERIES_KEY, "scraped_at", "sample_value", inline(run_memberships)
        )
        .filter(col("run").isNotNull())
        .groupBy(*SERIES_KEY, col("run").alias("pending_at"))
        .agg(
            F.min(
                when(is_member & rule.watch().held("run", "scraped_at"), scraped_at)
            ).alias("fired_at"),
            F.max(when(is_member, scraped_at)).alias("last_breach_at"),
            F.max(when(~is_member, scraped_at)).alias("ended_at"),
            count_if(is_member).alias("samples"),
            F.max(when(is_member, col("sample_value"))).alias("peak_value"),
        )
    )


def start_alerting(
    samples: DataFrame, rule: AlertRule, topic: TopicSink, run: StreamRun
) -> StreamingQuery:
    """Publish a ``firing`` notification when a breach run has lasted for ``hold``, and ``resolved`` when it ends."""

    def publish(changes: DataFrame, batch_name: str) -> None:
        topic.publish(
            to_keyed_json(changes.withColumn("severity", lit(rule.severity)), "host"),
            batch_name,
        )

    return start_alert_evaluation(
        samples.filter(rule.watches()), rule.watch(), publish, run
    )


def start_alert_evaluation(
    stream: DataFrame,
    condition: AlertCondition,
    publish: Callable[[DataFrame, str], None],
    run: StreamRun,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Call ``publish(changes, batch_name)`` with the breach runs that fire or resolve in each micro-batch.

    ``prepare`` maps a batch to the series key columns, ``scraped_at`` and ``sample_value``. The latest sample
    of each series and the start of its breach run are stored as state for the next batch. Samples that are
    no newer than the stored one are skipped and counted.
    """
    key_schema = ", ".join(f"{name} string" for name in condition.series)
    state_schema = (
        f"{key_schema}, scraped_at timestamp, sample_value double, pending_at timestamp"
    )
    state = CrossBatchState(stream.sparkSession, run, state_schema, condition.series)

    def evaluate_samples(
        samples: DataFrame, state_df: DataFrame, batch_name: str
    ) -> None:
        new_samples = state.beyond(
            samples, "scraped_at", state_df.select(*condition.series, "scraped_at")
        )
        combined = new_samples.withColumn("is_new", lit(True)).unionByName(
            state_df, allowMissingColumns=True
        )
        with cached(_assign_breach_runs(combined, condition)) as with_runs:
            publish(
                _get_status_changes(with_runs.filter("is_new"), condition), batch_name
            )
            state.update(
                last_per_key(
                    with_runs.select(*state_df.columns),
                    condition.series,
                    ["scraped_at"],
                ),
                batch_name,
            )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with discarding_intermediates(), cached(prepare(batch)) as samples, cached(
            state.read_for(samples)
        ) as state_df:
            evaluate_samples(samples, state_df, batch_name)

    return state.start(stream, process_batch, cache_rows=False)


def _assign_breach_runs(samples: DataFrame, condition: AlertCondition) -> DataFrame:
    """Deduplicate samples and add the start times of the run each belongs to and the run it ends, if any.

    The columns are ``pending_at`` and ``ends_run`` respectively. An existing ``pending_at`` is preserved.
    """
    window = BlockedWindow.balanced(samples, condition.series, ["scraped_at"])
    lagged = window.annotate(
        samples.distinct(),
        breach_before=Lag(when(condition.breached, col("scraped_at"))),
    )
    continues_run = condition.breached & null_as_false(
        micros_between("breach_before", "scraped_at") <= condition.max_gap
    )
    new_run_start = when(
        condition.breached & ~continues_run, coalesce("pending_at", "scraped_at")
    )
    with_prev_start = window.annotate(
        lagged, start_before=RunningMax(new_run_start, inclusive=False)
    )
    return with_prev_start.withColumns(
        {
            "pending_at": when(continues_run, col("start_before")).otherwise(
                new_run_start
            ),
            "ends_run": when(
                col("breach_before").isNotNull() & ~continues_run, col("start_before")
            ),
        }
    )


def _get_status_changes(samples: DataFrame, condition: AlertCondition) -> DataFrame:
    fires = condition.held("pending_at", "scraped_at") & ~condition.held(
        "pending_at", "breach_before"
    )
    resolves = condition.held("ends_run", "breach_before")
    changes = array(
        struct(
            when(fires, col("pending_at")).alias("pending_since"),
            lit("firing").alias("status"),
        ),
        struct(
            when(resolves, col("ends_run")).alias("pending_since"),
            lit("resolved").alias("status"),
        ),
    )
    exploded = samples.select(
        *condition.series, inline(changes), col("scraped_at").alias("notified_at")
    )
    return exploded.filter(col("pending_since").isNotNull())
