"""Named alert rules, evaluated on the exported metric series."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import MINUTE, SECOND, to_micros
from tillflow.metrics.alerts import AlertCondition, start_alert_evaluation
from tillflow.metrics.export import map_beans_to_metrics
from tillflow.metrics.rules import SERVER_RULES, NamingRule
from tillflow.metrics.series import has_value
from tillflow.metrics.targets import SCRAPE_JOBS, ScrapeJob, with_target
from tillflow.operators.rows import first_per_key
from tillflow.operators.skew import join_dimension
from tillflow.sinks.topics import TopicSink, to_keyed_json
from tillflow.streaming.runner import StreamRun

NAMED_NOTIFICATIONS_SCHEMA = (
    "alert_name string, job string, instance string, metric_name string, labels string, pending_since timestamp, "
    "status string, notified_at timestamp, severity string, summary string, description string"
)

_ALERT_SERIES_KEY = ("alert_name", "host", "labels")


@dataclass(frozen=True)
class MetricAlert:
    """Fires when a series of ``metric_name`` has been strictly above ``limit`` (below, if ``below``) for ``hold``."""

    name: str
    metric_name: str
    limit: float
    below: bool = False
    hold: timedelta = MINUTE
    max_gap: timedelta = 30 * SECOND
    severity: str = "warning"
    summary: str | None = None
    description: str | None = None


# Default alerts for Kafka servers.
SERVER_ALERTS = (
    MetricAlert(
        "KafkaHighRequestLatency",
        "kafka_request_latency_ms",
        limit=100,
        summary="High Request Latency in Kafka",
        description="Request latency is above 100ms for more than 1 minute.",
    ),
    MetricAlert(
        "WorkersBusy",
        "kafka_server_workerpool_idle_percent",
        limit=0.5,
        below=True,
        hold=20 * SECOND,
        severity="critical",
        summary="Few idle workers",
    ),
)


def parse_alerts(text: str) -> list[MetricAlert]:
    """Parse alerts from a JSON list of objects with the fields of ``MetricAlert``. Durations are in seconds."""
    return [
        MetricAlert(
            **entry
            | {
                field: entry[field] * SECOND
                for field in ("hold", "max_gap")
                if field in entry
            }
        )
        for entry in json.loads(text)
    ]


def watched_readings(
    readings: DataFrame, alerts: Sequence[MetricAlert], naming: Sequence[NamingRule]
) -> DataFrame:
    """Return the raw readings monitored by at least one alert, with their ``metric_name`` and ``labels``."""
    bean_metrics = map_beans_to_metrics(readings, naming).filter(
        col("metric_name").isin([alert.metric_name for alert in alerts])
    )
    return join_dimension(readings, bean_metrics.drop("metric_type"), ["bean"], "inner")


def start_named_alerts(
    readings: DataFrame,
    topic: TopicSink,
    run: StreamRun,
    *,
    alerts: Sequence[MetricAlert] = SERVER_ALERTS,
    naming: Sequence[NamingRule] = SERVER_RULES,
    jobs: Sequence[ScrapeJob] = SCRAPE_JOBS,
) -> StreamingQuery:
    """Map streaming readings to metrics and publish a notification when an alert fires or resolves for a series.

    If several beans produce a sample for the same series and timestamp, the bean that sorts first is used.
    """
    if not alerts or len({alert.name for alert in alerts}) < len(alerts):
        raise ValueError("give at least one alert, each under a name of its own")

    def get_alert_field(field: str, dtype: str = "string") -> Column:
        values = (getattr(alert, field) for alert in alerts)
        literals = (
            lit(to_micros(value) if isinstance(value, timedelta) else value).cast(dtype)
            for value in values
        )
        return map_from_arrays(lit([alert.name for alert in alerts]), array(*literals))[
            col("alert_name")
        ]

    def prepare_samples(batch: DataFrame) -> DataFrame:
        alert_names = array(
            *(
                when(col("metric_name") == alert.metric_name, alert.name)
                for alert in alerts
            )
        )
        samples = watched_readings(batch, alerts, naming).withColumn(
            "alert_name", explode(array_compact(alert_names))
        )
        return first_per_key(
            samples, [*_ALERT_SERIES_KEY, "scraped_at"], ["bean"]
        ).drop("bean", "metric_name")

    def publish(changes: DataFrame, batch_name: str) -> None:
        metadata = {
            field: get_alert_field(field)
            for field in ("metric_name", "severity", "summary", "description")
        }
        topic.publish(
            to_keyed_json(with_target(changes, jobs).withColumns(metadata), "host"),
            batch_name,
        )

    value = col("sample_value")
    limit = get_alert_field("limit", "double")
    breached = has_value() & when(
        get_alert_field("below", "boolean"), value < limit
    ).otherwise(value > limit)
    condition = AlertCondition(
        _ALERT_SERIES_KEY,
        breached,
        get_alert_field("hold", "bigint"),
        get_alert_field("max_gap", "bigint"),
    )
    return start_alert_evaluation(
        readings, condition, publish, run, prepare=prepare_samples
    )
