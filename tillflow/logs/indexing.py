"""Jobs that write logs to search indices: shipping multiline events, parsing single lines and tailing files.

Document ids are derived from the file and line number, so reruns overwrite existing documents instead of
creating duplicates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, position, struct, substr, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.json_values import to_json_object
from tillflow.logs.events import assemble_events, distinct_lines, is_event_start
from tillflow.logs.lines import parse_lines
from tillflow.sinks import console
from tillflow.sinks.index import IndexSink, build_daily_index_name, documents
from tillflow.sinks.tables import KeyedTable
from tillflow.sources.growing_logs import (
    GENERATION_KEY,
    POSITION_SCHEMA,
    read_new_lines,
)
from tillflow.sources.log_files import LOG_FILE_PATTERN
from tillflow.storage import discarding_intermediates
from tillflow.streaming.runner import StreamRun, start_foreach_batch

EVENT_INDEX_PREFIX = "log-events"
LINE_INDEX_PREFIX = "log-lines"
TAILED_LINES_INDEX = "followed-log-lines"
DEFAULT_TAGS = {"log_type": "kafka"}

_DAY_FORMAT = "yyyy.MM.dd"
# Closing delimiter for each field but the last in the event format "[timestamp] log_level [raft_manager] message".
_FIELD_DELIMITERS = {"timestamp": "] ", "log_level": " [", "raft_manager": "] "}


def dissect_events(events: DataFrame) -> DataFrame:
    """Add a ``parsed`` struct with the four fields of each message, or null if the format does not match.

    Each field ends at the first occurrence of its delimiter, so parsing time is linear in the message length.
    """
    message = col("message")
    start = lit(2)
    fields = []
    with_positions = events
    matches_format = is_event_start(message)
    for name, delimiter in _FIELD_DELIMITERS.items():
        with_positions = with_positions.withColumn(
            f"_{name}", position(lit(delimiter), message, start)
        )
        end = col(f"_{name}")
        fields.append(substr(message, start, end - start).alias(name))
        start = end + len(delimiter)
        matches_format = matches_format & (end > 0)
    parsed = when(
        matches_format, struct(*fields, substr(message, start).alias("message"))
    )
    return with_positions.select(*events.columns, parsed.alias("parsed"))


def add_and_drop_fields(
    events: DataFrame, tags: Mapping[str, str], drop: Sequence[str]
) -> DataFrame:
    """Add ``tags`` as constant columns, then remove any ``drop`` fields present, e.g. ``host`` or ``parsed.message``."""
    events = events.withColumns({name: lit(value) for name, value in tags.items()})
    for name in drop:
        column, _, nested = name.partition(".")
        if nested and dict(events.dtypes).get(column, "").startswith("struct"):
            events = events.withColumn(column, col(column).dropFields(nested))
        else:
            events = events.drop(name)
    return events


def ship_events(
    lines: DataFrame,
    index: IndexSink,
    *,
    tags: Mapping[str, str] = DEFAULT_TAGS,
    drop: Sequence[str] = (),
) -> None:
    """Assemble, dissect and tag the events in ``lines``, then write them to daily indices by ingestion date."""
    events = dissect_events(assemble_events(lines))
    routed = events.withColumns(
        {
            "_index": build_daily_index_name(
                EVENT_INDEX_PREFIX, "read_at", _DAY_FORMAT
            ),
            "_id": concat_ws(":", "log_file", "first_line"),
        }
    )
    transformed = add_and_drop_fields(routed, tags, drop)
    document = to_json_object(
        *transformed.drop("_index", "_id").columns, keep_nulls=False
    )
    index.refresh(documents(transformed, col("_index"), col("_id"), document))


def start_line_parsing(
    lines: DataFrame,
    index: IndexSink,
    run: StreamRun,
    *,
    prepare: Callable[[DataFrame], DataFrame] = distinct_lines,
    echo: bool = False,
) -> StreamingQuery:
    """Start a streaming query that parses each line and upserts it into a daily index by event time.

    ``prepare`` converts a micro-batch to distinct ``LOG_LINES_SCHEMA`` rows; use ``number_lines`` for text files.
    """

    def write_batch(batch: DataFrame, _: str) -> None:
        parsed = parse_lines(prepare(batch))
        if echo:
            console.echo(parsed)
        index.upsert(
            documents(
                parsed,
                build_daily_index_name(LINE_INDEX_PREFIX, "event_time", _DAY_FORMAT),
                concat_ws(":", "log_file", "line_no"),
                to_json_object(*parsed.columns, keep_nulls=False),
            )
        )

    return start_foreach_batch(lines, run, write_batch)


def poll_log_files(
    spark: SparkSession,
    log_dirs: Sequence[str],
    index: IndexSink,
    state_dir: str,
    pattern: str = LOG_FILE_PATTERN,
) -> None:
    """Parse and index the complete lines appended to the log files in ``log_dirs`` since the last poll.

    A rotated file is read to the end under its new name. Document ids include the file's generation, so lines
    from a new active file never overwrite those from the previous one. Positions are committed only after the
    documents are written, so the next poll reprocesses the lines from a failed one.
    """
    positions = KeyedTable(spark, state_dir, POSITION_SCHEMA, GENERATION_KEY)
    poll_no = positions.marks().get("polls", 0) + 1
    with discarding_intermediates():
        lines, updated_positions = read_new_lines(positions.read(), log_dirs, pattern)
        parsed = parse_lines(lines.withColumn("poll_no", lit(poll_no)))
        doc_id = concat_ws(":", *GENERATION_KEY, "line_no")
        document = to_json_object(*parsed.columns, keep_nulls=False)
        if not updated_positions.isEmpty():
            index.upsert(documents(parsed, lit(TAILED_LINES_INDEX), doc_id, document))
        positions.upsert(updated_positions, marks={"polls": poll_no})
