"""CLI jobs for server logs and metrics."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillflow.cli.options import (
    ECHO,
    FINISH,
    INDEX,
    OUTPUT,
    STREAMING,
    TOPIC,
    JobRegistry,
    key_value,
    option,
    seconds,
    build_stream_run,
)
from tillflow.logs import indexing
from tillflow.logs.events import LOG_EVENTS_SCHEMA, EventAssembler, distinct_lines
from tillflow.metrics import export, targets
from tillflow.metrics.alerts import REQUEST_LATENCY, AlertRule, start_alerting
from tillflow.metrics.named_alerts import (
    SERVER_ALERTS,
    parse_alerts,
    start_named_alerts,
)
from tillflow.metrics.rules import SERVER_RULES, NamingRule, parse_rules
from tillflow.schemas import LOG_LINES_SCHEMA, METRIC_SAMPLES_SCHEMA
from tillflow.sinks.index import create_index_sink
from tillflow.sinks.tables import AppendTable
from tillflow.sinks.topics import create_topic_sink
from tillflow.sinks.warehouse import open_table
from tillflow.sources.log_files import (
    LOG_FILE_PATTERN,
    number_lines,
    read_log_files,
    stream_log_files,
)
from tillflow.sources.tables import read_parquet_dir, stream_parquet_dir
from tillflow.storage import Location
from tillflow.streaming.runner import await_queries

JOBS = JobRegistry()

_LOG_SOURCE = (
    option(
        "--source",
        "Parquet table of log lines, or with --files a pattern for the folders of text files",
    ),
    option(
        "--files", "read text files with names like this, e.g. '*.log'", default=None
    ),
)
_LIVE_READINGS = option("--source", "Parquet folder in which readings arrive")
_RULES = option(
    "--rules",
    "JSON file with the ordered naming rules, in place of the standard ones",
    default=None,
)
_TARGETS = option(
    "--targets",
    "JSON file with the scrape jobs, their ports and their hosts",
    default=None,
)


@JOBS.add(
    *_LOG_SOURCE,
    INDEX,
    option(
        "--tag",
        "further constant fields, as name=value",
        type=key_value,
        nargs="+",
        default=(),
    ),
    option(
        "--drop", "fields to leave out; absent ones are ignored", nargs="+", default=()
    ),
)
def ship_logs(spark: SparkSession, args: Namespace) -> None:
    """Group log lines into multiline events and write them to daily indices."""
    if args.files:
        lines_df = read_log_files(spark, [args.source], args.files)
    else:
        lines_df = read_parquet_dir(spark, args.source, LOG_LINES_SCHEMA)
    tags = indexing.DEFAULT_TAGS | dict(args.tag)
    indexing.ship_events(
        lines_df, create_index_sink(spark, args.index), tags=tags, drop=args.drop
    )


@JOBS.add(*_LOG_SOURCE, INDEX, *STREAMING, ECHO)
def parse_logs(spark: SparkSession, args: Namespace) -> None:
    """Parse log lines and write them to daily indices."""
    if args.files:
        lines_df = stream_log_files(spark, [args.source], args.files)
        prepare = number_lines
    else:
        lines_df = stream_parquet_dir(spark, args.source, LOG_LINES_SCHEMA)
        prepare = distinct_lines
    sink = create_index_sink(spark, args.index)
    await_queries(
        indexing.start_line_parsing(
            lines_df, sink, build_stream_run(args), prepare=prepare, echo=args.echo
        )
    )


@JOBS.add(
    option("--source", "Parquet folder in which log lines arrive"),
    OUTPUT,
    *STREAMING,
    FINISH,
)
def assemble_logs(spark: SparkSession, args: Namespace) -> None:
    """Assemble streaming log lines into complete events and append them to the output table."""
    assembler = EventAssembler(
        spark,
        AppendTable(spark, args.output, LOG_EVENTS_SCHEMA),
        build_stream_run(args),
    )
    await_queries(
        assembler.start(stream_parquet_dir(spark, args.source, LOG_LINES_SCHEMA))
    )
    if args.finish:
        assembler.finish()


@JOBS.add(
    option("--source", "pattern for the folders of the log files"),
    option(
        "--files",
        "names of the active files; rotated ones add .1, .2 and so on",
        default=LOG_FILE_PATTERN,
    ),
    INDEX,
    option("--state", "folder for each file's position; reuse it for every poll"),
)
def follow_logs(spark: SparkSession, args: Namespace) -> None:
    """Index lines appended to log files since the last poll, handling log rotation."""
    indexing.poll_log_files(
        spark,
        [args.source],
        create_index_sink(spark, args.index),
        args.state,
        args.files,
    )


@JOBS.add(
    option(
        "--readings",
        "Parquet tables of raw readings, e.g. one per scrape target",
        nargs="+",
    ),
    option("--store", "folder that holds the table time_series"),
    _RULES,
    _TARGETS,
)
def export_metrics(spark: SparkSession, args: Namespace) -> None:
    """Convert raw metric samples to named, typed and labelled time series."""
    sample_dfs = [
        read_parquet_dir(spark, path, METRIC_SAMPLES_SCHEMA) for path in args.readings
    ]
    output_table = open_table(spark, args.store, export.TIME_SERIES_TABLE)
    export.export_metrics(
        sample_dfs,
        output_table,
        _load_naming_rules(spark, args),
        _load_scrape_jobs(spark, args),
    )


@JOBS.add(
    option("--readings", "Parquet table of raw readings"),
    _TARGETS,
    option(
        "--every",
        "seconds between scrapes",
        type=seconds,
        default=targets.SCRAPE_INTERVAL,
    ),
    OUTPUT,
)
def target_uptime(spark: SparkSession, args: Namespace) -> None:
    """Write uptime and downtime intervals for each scrape target."""
    samples_df = read_parquet_dir(spark, args.readings, METRIC_SAMPLES_SCHEMA)
    targets.target_uptime(
        samples_df, _load_scrape_jobs(spark, args), args.every
    ).write.parquet(args.output)


@JOBS.add(
    _LIVE_READINGS,
    TOPIC,
    *STREAMING,
    option(
        "--alerts",
        "JSON file with the named alerts, in place of the standard ones",
        default=None,
    ),
    _RULES,
    _TARGETS,
)
def watch_alerts(spark: SparkSession, args: Namespace) -> None:
    """Evaluate named alerts on the exported series, and notify when one fires or resolves."""
    alerts = (
        parse_alerts(Location(spark, args.alerts).read_text())
        if args.alerts
        else SERVER_ALERTS
    )
    samples_df = stream_parquet_dir(spark, args.source, METRIC_SAMPLES_SCHEMA)
    sink = create_topic_sink(spark, args.topic)
    naming_rules = _load_naming_rules(spark, args)
    scrape_jobs = _load_scrape_jobs(spark, args)
    await_queries(
        start_named_alerts(
            samples_df,
            sink,
            build_stream_run(args),
            alerts=alerts,
            naming=naming_rules,
            jobs=scrape_jobs,
        )
    )


@JOBS.add(
    _LIVE_READINGS,
    TOPIC,
    *STREAMING,
    option(
        "--metric",
        "pattern for the whole bean; request latency by default",
        default=REQUEST_LATENCY.bean_pattern,
    ),
    option(
        "--limit",
        "alert on values above this",
        type=float,
        default=REQUEST_LATENCY.limit,
    ),
    option(
        "--hold",
        "seconds for which a breach must last",
        type=seconds,
        default=REQUEST_LATENCY.hold,
    ),
)
def watch_metric(spark: SparkSession, args: Namespace) -> None:
    """Send an alert when a metric stays above its threshold, and a notification when the alert resolves."""
    samples_df = stream_parquet_dir(spark, args.source, METRIC_SAMPLES_SCHEMA)
    rule = AlertRule(args.metric, args.limit, args.hold)
    await_queries(
        start_alerting(
            samples_df,
            rule,
            create_topic_sink(spark, args.topic),
            build_stream_run(args),
        )
    )


def _load_naming_rules(spark: SparkSession, args: Namespace) -> Sequence[NamingRule]:
    return (
        parse_rules(Location(spark, args.rules).read_text())
        if args.rules
        else SERVER_RULES
    )


def _load_scrape_jobs(
    spark: SparkSession, args: Namespace
) -> Sequence[targets.ScrapeJob]:
    return (
        targets.parse_scrape_jobs(Location(spark, args.targets).read_text())
        if args.targets
        else targets.SCRAPE_JOBS
    )
