"""Assemble log lines into multiline events.

A line beginning with ``[`` starts an event, and any other line continues the preceding event. Lines
before a file's first start line form a single event. Events never span files, and lines collected
more than once are deduplicated.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    get,
    inline,
    inline_outer,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.numbers import floor_divide
from tillflow.operators.ordered import BlockedWindow, RunningMax
from tillflow.operators.rows import with_computed
from tillflow.operators.skew import get_min_block_rows
from tillflow.session import cached
from tillflow.sinks.tables import AppendTable
from tillflow.streaming.carry import CrossBatchState
from tillflow.streaming.runner import StreamRun

# The host and read_at columns come from the event's first line.
LOG_EVENTS_SCHEMA = (
    "log_file string, first_line bigint, last_line bigint, line_count bigint, message string, "
    "host string, read_at timestamp"
)

_LINES_PER_PAGE = 2048


def is_event_start(text: Column) -> Column:
    return text.startswith("[")


def pages(lines: DataFrame) -> DataFrame:
    """Group each file into pages of consecutive line numbers, each with a sorted array of its distinct ``lines``.

    A single shuffle deduplicates lines, distributes large files evenly and colocates adjacent lines.
    """
    return _group_by_page(lines).agg(
        sort_array(
            collect_set(struct("line_no", "host", "line_text", "read_at"))
        ).alias("lines")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, keeping adjacent lines colocated so that each task writes to only a few daily indices."""
    return pages(lines).select("log_file", inline("lines"))


def assemble_events(lines: DataFrame) -> DataFrame:
    """Return one ``LOG_EVENTS_SCHEMA`` row per event, with its lines joined by newlines.

    Events are assembled within each page. Only fragments at page boundaries are shuffled again.
    """
    fragments = _split_into_fragments(lines)
    return (
        fragments.filter("is_whole")
        .drop("is_whole")
        .unionByName(_merge_fragments(fragments.filter("NOT is_whole")))
    )


def get_marked_lines(lines: DataFrame, mark: Column, *head_columns: str) -> DataFrame:
    """Return distinct lines with a non-null ``mark``, as ``log_file``, ``line_no``, ``mark`` and ``head``.

    ``head`` is a struct of ``line_no`` and ``head_columns`` from the first line of the enclosing event. Events are
    not assembled: only event start lines, marks and each page's first line are shuffled.
    """
    is_start = is_event_start(col("line_text"))
    is_marked = col("mark").isNotNull()
    head = struct("line_no", *head_columns)
    entry = struct("line_no", "mark", when(is_start, head).alias("opener"))
    paged = _group_by_page(with_computed(lines, "mark", mark)).agg(
        sort_array(collect_set(when(is_start | is_marked, entry))).alias("entries"),
        F.min(head).alias("top"),
    )

    def should_keep(current: Column, index: Column) -> Column:
        return (
            current["mark"].isNotNull() | get("entries", index + 1)["opener"].isNull()
        )

    entries = paged.select(
        "log_file", "top", inline_outer(F.filter("entries", should_keep))
    )
    entries = entries.withColumn("line_no", coalesce("line_no", "top.line_no"))
    annotated = BlockedWindow.numbered(entries, ["log_file"], ["line_no"]).annotate(
        entries,
        last_opener=RunningMax("opener"),
        earliest=RunningMax(struct(-col("top.line_no"), "top")),
    )
    event_head = coalesce("last_opener", "earliest.top").alias("head")
    return annotated.filter(is_marked).select("log_file", "line_no", "mark", event_head)


class EventAssembler:
    """Assembles events from a stream in which each file's lines arrive in order.

    Each file's last event stays open in checkpointed state until the next event starts, with no timeout.
    """

    def __init__(self, spark: SparkSession, output: AppendTable, run: StreamRun):
        self._output = output
        self._state = CrossBatchState(spark, run, LOG_EVENTS_SCHEMA, ["log_file"])

    def start(self, lines: DataFrame) -> StreamingQuery:
        return self._state.start(lines, self._step, cache_rows=False)

    def finish(self) -> None:
        """Flush all open events. Call this once the input has ended and the stream has stopped."""
        self._state.finish(self._close_all)

    def _step(self, lines: DataFrame, batch_name: str) -> None:
        with (
            cached(self._state.read_for(lines)) as state,
            cached(
                _split_into_fragments(
                    self._state.beyond(
                        lines, "line_no", state.select("log_file", "last_line")
                    )
                )
            ) as fragments,
        ):
            boundary_fragments = (
                fragments.filter("NOT is_whole")
                .drop("is_whole")
                .unionByName(state.dropna(subset=["message"]))
            )
            with cached(_merge_fragments(boundary_fragments)) as merged:
                last_lines = merged.groupBy("log_file").agg(
                    F.max("last_line").alias("last_line")
                )
                closed_events = merged.join(last_lines, last_lines.columns, "left_anti")
                self._output.append(
                    fragments.filter("is_whole")
                    .drop("is_whole")
                    .unionByName(closed_events),
                    batch_name,
                )
                self._state.update(
                    merged.join(last_lines, last_lines.columns, "left_semi"), batch_name
                )

    def _close_all(self, batch_name: str) -> None:
        state = self._state.read()
        self._output.append(state.dropna(subset=["message"]), batch_name)
        # Keep each file's position so that redelivered lines are still detected as duplicates.
        self._state.replace(
            state.withColumn("message", lit(None).cast("string")), batch_name
        )


def _group_by_page(lines: DataFrame) -> GroupedData:
    page_size = min(_LINES_PER_PAGE, get_min_block_rows(lines.sparkSession))
    return lines.groupBy(
        "log_file", floor_divide(col("line_no"), page_size).alias("page_no")
    )


def _split_into_fragments(lines: DataFrame) -> DataFrame:
    """Split each page at event start lines. ``is_whole`` is false if a fragment's event may span another page."""
    page, starts = col("lines"), col("starts")

    def is_fragment_start(position: Column) -> Column:
        return (position == 1) | is_event_start(element_at(page, position)["line_text"])

    def build_fragment(start: Column, index: Column) -> Column:
        next_start = get(starts, index + 1)
        fragment = F.slice(page, start, coalesce(next_start - start, size(page)))
        return struct(
            fragment.alias("piece"), next_start.isNotNull().alias("has_ended")
        )

    fragments = (
        pages(lines)
        .withColumn("starts", F.filter(sequence(lit(1), size(page)), is_fragment_start))
        .select("log_file", inline(transform(starts, build_fragment)))
    )
    head = col("piece")[0]
    return fragments.select(
        "log_file",
        head["line_no"].alias("first_line"),
        array_max("piece.line_no").alias("last_line"),
        size("piece").cast("bigint").alias("line_count"),
        array_join("piece.line_text", "\n").alias("message"),
        head["host"].alias("host"),
        head["read_at"].alias("read_at"),
        (is_event_start(head["line_text"]) & col("has_ended")).alias("is_whole"),
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each fragment that does not start an event into the preceding fragment."""
    event_start_line = RunningMax(
        when(is_event_start(col("message")), col("first_line"))
    )
    annotated = BlockedWindow.numbered(
        fragments, ["log_file"], ["first_line"]
    ).annotate(fragments, opener=event_start_line)
    head_columns = ["first_line", "host", "read_at"]
    events = annotated.groupBy("log_file", "opener").agg(
        F.max("last_line").alias("last_line"),
        F.sum("line_count").alias("line_count"),
        sort_array(collect_list(struct(*head_columns, "message"))).alias("pieces"),
    )
    return events.select(
        "log_file",
        "last_line",
        "line_count",
        array_join("pieces.message", "\n").alias("message"),
        *(col("pieces")[0][name].alias(name) for name in head_columns),
    )
