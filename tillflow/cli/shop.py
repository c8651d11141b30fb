"""CLI jobs for shop events."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tillflow.cli.options import (
    FINISH,
    OUTPUT,
    STREAMING,
    TOPIC,
    WAREHOUSE,
    JobRegistry,
    option,
    build_stream_run,
    resolve_warehouse,
)
from tillflow.schemas import SHOP_EVENTS_SCHEMA
from tillflow.shop import activity
from tillflow.shop.carts import AbandonedCartDetector
from tillflow.sinks.tables import AppendTable
from tillflow.sinks.topics import create_topic_sink
from tillflow.sinks.warehouse import open_table
from tillflow.sources.tables import stream_parquet_dir
from tillflow.streaming.runner import await_queries

JOBS = JobRegistry()

_EVENTS = option("--source", "Parquet folder in which shop events arrive")
_SET_ASIDE = option(
    "--set-aside", "folder for the events that cannot be placed in time"
)


@JOBS.add(_EVENTS, WAREHOUSE, _SET_ASIDE, *STREAMING)
def sliding_windows(spark: SparkSession, args: Namespace) -> None:
    """Maintain the shop_activity table: events and revenue in sliding five-minute windows."""
    table = open_table(
        spark, resolve_warehouse(args.warehouse), activity.ACTIVITY_WINDOWS_TABLE
    )
    quarantine = AppendTable(spark, args.set_aside, SHOP_EVENTS_SCHEMA)
    events = stream_parquet_dir(spark, args.source, SHOP_EVENTS_SCHEMA)
    await_queries(
        *activity.start_sliding_windows(
            events, table, quarantine, build_stream_run(args)
        )
    )


@JOBS.add(_EVENTS, OUTPUT, _SET_ASIDE, *STREAMING)
def track_sessions(spark: SparkSession, args: Namespace) -> None:
    """Append each visitor session once it has closed."""
    tracker = activity.SessionTracker(
        spark,
        AppendTable(spark, args.output, activity.SESSIONS_SCHEMA),
        build_stream_run(args),
    )
    quarantine = AppendTable(spark, args.set_aside, SHOP_EVENTS_SCHEMA)
    await_queries(
        *tracker.start(
            stream_parquet_dir(spark, args.source, SHOP_EVENTS_SCHEMA), quarantine
        )
    )


@JOBS.add(_EVENTS, TOPIC, *STREAMING, FINISH)
def watch_carts(spark: SparkSession, args: Namespace) -> None:
    """Publish an abandoned-cart event for each product left in a cart for an hour."""
    detector = AbandonedCartDetector(
        spark, create_topic_sink(spark, args.topic), build_stream_run(args)
    )
    await_queries(
        detector.start(stream_parquet_dir(spark, args.source, SHOP_EVENTS_SCHEMA))
    )
    if args.finish:
        detector.finish()
