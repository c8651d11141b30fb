"""Queries over server logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, map_entries, transform

from tillflow.logs import analysis, indexing
from tillflow.logs.events import LOG_EVENTS_SCHEMA, EventAssembler
from tillflow.metrics.alerts import REQUEST_LATENCY, find_breach_runs
from tillflow.operators.rows import with_json_fields
from tillflow.sinks.index import BulkFileIndexSink, index_day
from tillflow.sinks.tables import AppendTable
from tillflow.sources.replay import replay_for_parsing
from tillflow.sources.tables import read_for_parsing, read_table
from tillflow.storage import new_work_path
from tillflow.streaming.runner import StreamRun, await_queries


def log_shipping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship assembled log events to daily indices and read them back."""
    index = BulkFileIndexSink(spark, new_work_path(spark, "log-events"))
    indexing.ship_events(_read_log_lines(spark, data_dir), index)
    document_schema = (
        "log_file string, first_line bigint, line_count bigint, message string, log_type string, "
        "parsed struct<timestamp: string, log_level: string, raft_manager: string, message: string>"
    )
    return with_json_fields(index.read(), "document", document_schema).select(
        "log_file",
        "first_line",
        "line_count",
        "message",
        "log_type",
        col("parsed.timestamp").alias("parsed_timestamp"),
        "parsed.log_level",
        "parsed.raft_manager",
        col("parsed.message").alias("parsed_message"),
        index_day(indexing.EVENT_INDEX_PREFIX).alias("index_day"),
    )


def log_parsing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streamed log lines, write them to daily indices and read them back."""
    work_dir = new_work_path(spark, "log-lines")
    index = BulkFileIndexSink(spark, f"{work_dir}/index")
    lines = replay_for_parsing(spark, data_dir, "log_lines")
    await_queries(
        indexing.start_line_parsing(lines, index, StreamRun(f"{work_dir}/checkpoint"))
    )
    document_schema = (
        "log_file string, line_no bigint, event_time timestamp, log_level string, component string, "
        "attributes string, log_message string, metadata map<string, string>"
    )
    metadata_pairs = transform(
        map_entries("metadata"),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )
    return (
        with_json_fields(index.read(), "document", document_schema)
        .withColumns(
            {
                "metadata": array_join(metadata_pairs, ","),
                "index_day": index_day(indexing.LINE_INDEX_PREFIX),
            }
        )
        .drop(*index.schema.names)
    )


def assemble_logs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble streamed log lines into multiline events, including stack traces."""
    work_dir = new_work_path(spark, "assembled-logs")
    output = AppendTable(spark, f"{work_dir}/events", LOG_EVENTS_SCHEMA)
    assembler = EventAssembler(spark, output, StreamRun(f"{work_dir}/checkpoint"))
    await_queries(
        assembler.start(replay_for_parsing(spark, data_dir, "log_lines", ["line_no"]))
    )
    assembler.finish()
    return output.read().select(
        "log_file", "first_line", "last_line", "line_count", "message"
    )


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log events per host, hour and level."""
    return analysis.count_events_by_level(_read_log_lines(spark, data_dir))


def exception_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged stack traces by exception and root cause."""
    return analysis.summarize_exceptions(_read_log_lines(spark, data_dir))


def log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log events that contain both "timeout" and "peer", not necessarily on the same line."""
    return analysis.search_events(_read_log_lines(spark, data_dir), ["timeout", "peer"])


def alert_log_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warnings and errors logged by the affected host around the time of each latency alert."""
    breach_runs = find_breach_runs(
        read_table(spark, data_dir, "metric_samples"), REQUEST_LATENCY
    )
    return analysis.get_alert_context(breach_runs, _read_log_lines(spark, data_dir))


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "log_lines")
