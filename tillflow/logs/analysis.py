"""Analytical queries over stored log lines."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    nullif,
    regexp_extract,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillflow.functions.times import HOUR, MINUTE, interval_start, to_micros
from tillflow.functions.words import count_word, has_word
from tillflow.logs.events import get_marked_lines, is_event_start
from tillflow.logs.lines import event_time, with_header
from tillflow.operators.ordered import BlockedWindow, RunningMax, RunningSum
from tillflow.storage import materialize

# Captures the exception class name from a line of a Java stack trace.
_EXCEPTION_PATTERN = r"^(?:Caused by: )?([A-Za-z0-9_.$]+(?:Exception|Error))(?::|\z)"


def count_events_by_level(lines: DataFrame) -> DataFrame:
    """Count events per host, hour and log level, with each level's share of the host's hourly total."""
    counts = (
        _parse_distinct_headers(lines)
        .groupBy(
            "host", interval_start(event_time(), HOUR).alias("hour_start"), "log_level"
        )
        .agg(F.count("*").alias("event_count"))
    )
    hourly_total = F.sum("event_count").over(Window.partitionBy("host", "hour_start"))
    return counts.withColumn("share", col("event_count") / hourly_total)


def summarize_exceptions(lines: DataFrame) -> DataFrame:
    """Aggregate stack traces by their first exception and their root cause (the last exception in the trace)."""
    exception_name = when(
        ~is_event_start(col("line_text")),
        nullif(regexp_extract("line_text", _EXCEPTION_PATTERN, 1), lit("")),
    )
    traces = (
        get_marked_lines(lines, exception_name, "host", "read_at")
        .groupBy("log_file", "head")
        .agg(
            min_by("mark", "line_no").alias("exception_name"),
            max_by("mark", "line_no").alias("root_cause"),
        )
    )
    return traces.groupBy("exception_name", "root_cause").agg(
        F.count("*").alias("event_count"),
        count_distinct("head.host").alias("host_count"),
        F.min("head.read_at").alias("first_seen"),
        F.max("head.read_at").alias("last_seen"),
    )


def search_events(lines: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return events that contain all ``words`` across any of their lines, with the total number of occurrences."""
    words = sorted({word.lower() for word in words})
    if not words:
        raise ValueError("give at least one word to search for")
    text = col("line_text")
    has_any_word = reduce(or_, (has_word(text, word) for word in words))
    counts = when(has_any_word, array(*(count_word(text, word) for word in words)))
    totals = array(*(F.sum(col("mark")[i]) for i in range(len(words))))
    events = (
        get_marked_lines(lines, counts, "host", "line_text")
        .groupBy("log_file", "head")
        .agg(totals.alias("counts"))
    )
    return events.filter(array_min("counts") > 0).select(
        "log_file",
        col("head.line_no").alias("first_line"),
        "head.host",
        col("head.line_text").alias("headline"),
        aggregate(
            "counts", lit(0).cast("bigint"), lambda acc, count: acc + count
        ).alias("hits"),
    )


def get_alert_context(
    breach_runs: DataFrame, lines: DataFrame, lookback: timedelta = MINUTE
) -> DataFrame:
    """Count the host's warnings and errors for each fired breach run, from ``lookback`` before its start to its end.

    Alerts overlap, so a range join would fan out a busy host's log lines. Instead, each interval's start and end
    are unioned into the host's timeline, and running counts are computed in reverse time order. An interval's count
    is the difference between the running counts at its boundaries, and its first error is the last one scanned.
    """
    level = col("log_level")
    # Negate timestamps to sort in descending order. On ties, log lines sort between the end and start boundaries.
    log_counts = (
        _parse_distinct_headers(lines)
        .filter(level.isin("WARN", "ERROR", "FATAL") & col("logged_at").isNotNull())
        .groupBy("host", (-unix_micros("logged_at")).alias("age"), lit(0).alias("side"))
        .agg(
            count_if(level == "WARN").alias("warned"),
            count_if(level != "WARN").alias("failed"),
        )
    )
    interval_bounds = array(
        struct((-unix_micros("last_breach_at")).alias("age"), lit(-1).alias("side")),
        struct(
            (to_micros(lookback) - unix_micros("pending_at")).alias("age"),
            lit(1).alias("side"),
        ),
    )
    boundaries = breach_runs.filter(col("fired_at").isNotNull()).select(
        "host", "bean", "pending_at", inline(interval_bounds)
    )

    timeline = materialize(
        log_counts.unionByName(boundaries, allowMissingColumns=True), "timeline"
    )
    running_totals = BlockedWindow.balanced(
        timeline, ["host"], ["age", "side"]
    ).annotate(
        timeline,
        warned_since=RunningSum("warned"),
        failed_since=RunningSum("failed"),
        error_age=RunningMax(when(col("failed") > 0, col("age"))),
    )
    error_count = F.sum(col("side") * col("failed_since"))
    return (
        running_totals.filter(col("side") != 0)
        .groupBy("host", "bean", "pending_at")
        .agg(
            F.sum(col("side") * col("warned_since")).alias("warnings"),
            error_count.alias("errors"),
            when(error_count > 0, timestamp_micros(-F.max("error_age"))).alias(
                "first_error_at"
            ),
        )
    )


def _parse_distinct_headers(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate lines that have a header, dropping ``line_text`` before the shuffle."""
    header_lines = with_header(lines.filter(is_event_start(col("line_text")))).filter(
        col("log_level").isNotNull()
    )
    return header_lines.drop("line_text").distinct()
