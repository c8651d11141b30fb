"""Queries over server metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.metrics import alerts, export, named_alerts, rules, series, targets
from tillflow.sinks.topics import FileTopicSink
from tillflow.sources.replay import replay_in_order
from tillflow.sources.tables import read_table
from tillflow.storage import materialize, new_work_path
from tillflow.streaming.runner import StreamRun, await_queries

# The cluster's scrape configuration: each job with its port and hosts.
_CLUSTER_SCRAPE_JOBS = (
    targets.ScrapeJob(
        "kafka-controllers",
        9300,
        [*(f"kafka-controller-{n}" for n in (1, 2, 3)), "controller*"],
    ),
    targets.ScrapeJob(
        "kafka-brokers", 9300, [*(f"kafka-broker-{n}" for n in (1, 2, 3)), "broker1*"]
    ),
    targets.ScrapeJob("standby", 9400, ["broker2*"]),
)


def latency_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the request latency alert on streamed samples and return the notifications that were sent."""
    work_dir = new_work_path(spark, "latency-alerts")
    topic = FileTopicSink(spark, f"{work_dir}/topic")
    sample_stream = replay_in_order(
        _read_samples(spark, data_dir).filter(alerts.REQUEST_LATENCY.watches()),
        ["scraped_at"],
    )
    await_queries(
        alerts.start_alerting(
            sample_stream,
            alerts.REQUEST_LATENCY,
            topic,
            StreamRun(f"{work_dir}/checkpoint"),
        )
    )
    return topic.payloads(alerts.NOTIFICATIONS_SCHEMA)


def alert_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the named server alerts on streamed samples and return the notifications that were sent."""
    work_dir = new_work_path(spark, "named-alerts")
    samples = _read_samples(spark, data_dir)
    topic = FileTopicSink(spark, f"{work_dir}/topic")
    monitored_samples = named_alerts.watched_readings(
        samples, named_alerts.SERVER_ALERTS, rules.SERVER_RULES
    )
    sample_stream = replay_in_order(
        materialize(monitored_samples.select(*samples.columns), "watched-readings"),
        ["scraped_at"],
    )
    await_queries(
        named_alerts.start_named_alerts(
            sample_stream, topic, StreamRun(f"{work_dir}/checkpoint")
        )
    )
    return topic.payloads(named_alerts.NAMED_NOTIFICATIONS_SCHEMA)


def target_uptime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up and down periods for all configured targets, even those with no samples, and unconfigured hosts."""
    return targets.target_uptime(_read_samples(spark, data_dir), _CLUSTER_SCRAPE_JOBS)


def metrics_client_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-client and coordinator samples as labelled gauges."""
    return export.map_samples_to_metrics(
        _read_samples(spark, data_dir), rules.CLIENT_GAUGES
    )


def metrics_rate_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the counts of per-second rate metrics as cumulative counters."""
    return export.map_samples_to_metrics(
        _read_samples(spark, data_dir), rules.RATE_COUNTERS
    )


def metrics_quota_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export quota samples as gauges labelled by resource, user and client."""
    return export.map_samples_to_metrics(
        _read_samples(spark, data_dir), rules.QUOTA_GAUGES
    )


def metrics_generic_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export plain value samples as gauges, excluding those matched by the per-client rules."""
    return export.map_samples_to_metrics(
        _read_samples(spark, data_dir),
        rules.GENERIC_GAUGES,
        taken_by=rules.CLIENT_GAUGES,
    )


def metrics_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export histogram samples as summaries: a count and one gauge per quantile."""
    return export.map_samples_to_metrics(
        _read_samples(spark, data_dir), rules.SUMMARIES, taken_by=rules.RATE_COUNTERS
    )


def metrics_percent_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export percentage samples as percent gauges, including those that the full export maps to plain gauges."""
    return export.map_samples_to_metrics(
        _read_samples(spark, data_dir), rules.PERCENT_GAUGES
    )


def scrape_target_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the job, instance, series and missed scrapes for each scrape target."""
    return targets.compute_target_health(_read_samples(spark, data_dir))


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request latency samples that exceed the alert threshold."""
    return alerts.filter_breaching_samples(
        _read_samples(spark, data_dir), alerts.REQUEST_LATENCY
    )


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical runs of high request latency, reporting whether each fired an alert and when it ended."""
    return alerts.find_breach_runs(
        _read_samples(spark, data_dir), alerts.REQUEST_LATENCY
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute throughput from server counters, handling counter resets caused by restarts."""
    return series.compute_counter_rates(_read_samples(spark, data_dir))


def metric_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample gauges to five-minute aggregates."""
    return series.downsample_gauges(_read_samples(spark, data_dir))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
