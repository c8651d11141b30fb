"""CLI jobs for sales data."""

from argparse import Namespace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillflow.cli.options import (
    ECHO,
    INDEX,
    OUTPUT,
    SOURCE_TOPIC,
    STREAMING,
    TOPIC,
    WAREHOUSE,
    JobRegistry,
    option,
    build_stream_run,
    utc_time,
    resolve_warehouse,
)
from tillflow.orders.warehouse import OrderWarehouse
from tillflow.sales import (
    corrections,
    index_sync,
    streams,
    tiers,
    validation,
    warehouse,
)
from tillflow.sales.decoding import SALE_COLUMNS, decode_sales
from tillflow.sales.encoding import sale_messages
from tillflow.sales.totals import EVENT_TIME, PROCESSING_TIME
from tillflow.schemas import TABLE_SCHEMAS
from tillflow.sinks.index import create_index_sink
from tillflow.sinks.tables import AppendTable
from tillflow.sinks.topics import create_topic_sink
from tillflow.sinks.warehouse import open_table
from tillflow.sources.database import Database
from tillflow.sources.tables import stream_parquet_dir
from tillflow.sources.topics import stream_topic
from tillflow.streaming.runner import StreamRun, await_queries

JOBS = JobRegistry()

_SALES = option("--sales", "Parquet table of stored sales")
_SHOPPERS = option("--shoppers", "Parquet table of customer accounts")
_DEAD_LETTERS = option("--dead-letters", "folder for rejected messages")
_CLOCK = option(
    "--clock",
    "the time by which sales are booked",
    choices=[EVENT_TIME, "received_at", PROCESSING_TIME],
    default=EVENT_TIME,
)
_SALES_STREAM = (
    SOURCE_TOPIC,
    option(
        "--strict",
        "stop at a rejected message instead of skipping it",
        action="store_true",
        default=False,
    ),
    *STREAMING,
)


@JOBS.add(SOURCE_TOPIC, WAREHOUSE, INDEX, _DEAD_LETTERS, *STREAMING, _CLOCK, ECHO)
def sales_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Stream sales into the transactions table, the three totals tables and the document index."""
    messages = stream_topic(spark, args.source)
    stores = _open_sales_stores(spark, args)
    await_queries(
        warehouse.start_warehouse(
            messages, stores, build_stream_run(args), clock=args.clock, echo=args.echo
        )
    )


@JOBS.add(
    WAREHOUSE,
    INDEX,
    _DEAD_LETTERS,
    option("--checkpoint", "checkpoint of the stopped sales job"),
    _CLOCK,
)
def replay_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Repair dead-lettered sale messages and merge them into the warehouse, its totals and its index."""
    warehouse.replay_dead_letters(
        _open_sales_stores(spark, args), StreamRun(args.checkpoint), clock=args.clock
    )


@JOBS.add(
    option("--source", "Parquet folder in which order revisions arrive"),
    OUTPUT,
    *STREAMING
)
def order_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Stream order revisions into the orders and order_lines tables."""
    revisions = stream_parquet_dir(spark, args.source, TABLE_SCHEMAS["order_events"])
    await_queries(
        OrderWarehouse(spark, args.output).start(revisions, build_stream_run(args))
    )


@JOBS.add(SOURCE_TOPIC, WAREHOUSE, _DEAD_LETTERS, *STREAMING)
def load_sales(spark: SparkSession, args: Namespace) -> None:
    """Stream sales into the transactions table only."""
    table = open_table(spark, resolve_warehouse(args.warehouse), warehouse.TRANSACTIONS)
    dead_letters = warehouse.open_dead_letters(spark, args.dead_letters)
    messages = stream_topic(spark, args.source)
    await_queries(
        warehouse.start_transactions_load(
            messages, table, dead_letters, build_stream_run(args)
        )
    )


@JOBS.add(
    _SALES,
    TOPIC,
    option("--key", "message key", choices=SALE_COLUMNS, default="transaction_id"),
)
def publish_sales(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of sales as keyed JSON messages."""
    create_topic_sink(spark, args.topic).publish(
        sale_messages(spark.read.parquet(args.sales), args.key), uuid4().hex
    )


@JOBS.add(
    option(
        "--sales",
        "stored sales with an updated_at column: a Parquet table or a jdbc: URL",
    ),
    option("--table", "the table to poll in a database", default="transactions"),
    _SHOPPERS,
    INDEX,
    option("--state", "folder for the high-water mark"),
    option(
        "--since",
        "the mark of the first poll, in ISO-8601",
        type=utc_time,
        default=index_sync.EPOCH,
    ),
)
def sync_index(spark: SparkSession, args: Namespace) -> None:
    """Write the sales that changed since the last poll to daily search indices."""
    source = resolve_warehouse(args.sales)
    if isinstance(source, Database):
        sales = source.read(spark, args.table, "transaction_id")
    else:
        sales = spark.read.parquet(source)
    shoppers = spark.read.parquet(args.shoppers)
    index_sync.poll_warehouse(
        sales,
        shoppers,
        create_index_sink(spark, args.index),
        args.state,
        since=args.since,
    )


@JOBS.add(_SALES, OUTPUT, option("--quarantine", "new folder for the invalid sales"))
def validate_sales(spark: SparkSession, args: Namespace) -> None:
    """Validate stored sales against the business rules and quarantine invalid rows."""
    validation.route_sales(spark.read.parquet(args.sales), args.output, args.quarantine)


@JOBS.add(
    _SALES,
    OUTPUT,
    option("--as-of", "the day from which ages are counted", type=date.fromisoformat),
    option(
        "--warm-days",
        "age at which a day turns warm",
        type=int,
        default=tiers.WARM_DAYS,
    ),
    option(
        "--cold-days",
        "age at which a day turns cold",
        type=int,
        default=tiers.COLD_DAYS,
    ),
)
def tier_sales(spark: SparkSession, args: Namespace) -> None:
    """Partition stored sales by storage tier and day."""
    sales = spark.read.parquet(args.sales)
    tiers.write_tiers(
        sales,
        args.output,
        args.as_of,
        warm_days=args.warm_days,
        cold_days=args.cold_days,
    )


@JOBS.add(
    *_SALES_STREAM,
    _SHOPPERS,
    option("--products", "Parquet table of the catalogue"),
    OUTPUT
)
def enrich_sales(spark: SparkSession, args: Namespace) -> None:
    """Enrich each sale with customer and catalogue details and append it to the output table."""
    shoppers = spark.read.parquet(args.shoppers)
    products = spark.read.parquet(args.products)
    output = AppendTable(spark, args.output, streams.ENRICHED_SALES_SCHEMA)
    await_queries(
        streams.start_enrichment(
            _read_sales_stream(spark, args),
            shoppers,
            products,
            output,
            build_stream_run(args),
        )
    )


@JOBS.add(*_SALES_STREAM, OUTPUT)
def running_totals(spark: SparkSession, args: Namespace) -> None:
    """Append running totals by category, day and month after every sale."""
    output = AppendTable(spark, args.output, streams.RUNNING_TOTALS_SCHEMA)
    await_queries(
        streams.start_running_totals(
            _read_sales_stream(spark, args), output, build_stream_run(args)
        )
    )


@JOBS.add(*_SALES_STREAM, OUTPUT)
def corrected_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain day and category totals, with each correction replacing the earlier sale."""
    table = corrections.open_corrected_totals(spark, args.output)
    await_queries(
        corrections.start_corrected_totals(
            _read_sales_stream(spark, args), table, build_stream_run(args)
        )
    )


@JOBS.add(*_SALES_STREAM, WAREHOUSE)
def late_sales(spark: SparkSession, args: Namespace) -> None:
    """Maintain the late_sales table: daily totals and the late-arriving portion of each."""
    table = open_table(
        spark, resolve_warehouse(args.warehouse), streams.LATE_SALES_TABLE
    )
    await_queries(
        streams.start_late_sales(
            _read_sales_stream(spark, args), table, build_stream_run(args)
        )
    )


def _open_sales_stores(spark: SparkSession, args: Namespace) -> warehouse.SalesStores:
    index = create_index_sink(spark, args.index)
    return warehouse.SalesStores.open(
        spark, resolve_warehouse(args.warehouse), index, args.dead_letters
    )


def _read_sales_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return decode_sales(stream_topic(spark, args.source), strict=args.strict)
