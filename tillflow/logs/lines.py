"""Parse single log lines of the form ``[time] LEVEL [Component key=value, ...] message``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    instr,
    lit,
    map_from_entries,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from tillflow.functions.logic import let

# The line header (timestamp and log level) and the expected timestamp format. Timestamps are in UTC.
_HEADER_PATTERN = r"^\[([^\]]*)\] ([A-Z]+) "
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}\z"
# Captures the component and attributes in the first brackets after the header, and the message that follows.
_COMPONENT_PATTERN = r"(?d)\[(.*?)(?:\s+(.*?))?\] (.*)"


def with_header(lines: DataFrame) -> DataFrame:
    """Add ``log_level`` and ``logged_at``. Both are null without a header; an invalid timestamp parses to null."""
    timestamp_str = regexp_extract("line_text", _HEADER_PATTERN, 1)
    iso_timestamp = concat(translate(timestamp_str, ",", "."), lit("Z"))
    return lines.withColumns(
        {
            "log_level": _extract_group("line_text", _HEADER_PATTERN, 2),
            "logged_at": when(
                timestamp_str.rlike(_TIMESTAMP_PATTERN),
                iso_timestamp.try_cast("timestamp"),
            ),
        }
    )


def event_time() -> Column:
    """Return the header timestamp ``logged_at``, falling back to the ingestion time ``read_at``."""
    return coalesce("logged_at", "read_at")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``event_time``, ``log_level``, ``component``, ``attributes``, ``log_message`` and ``metadata``.

    Malformed lines are kept, with nulls for the fields that could not be parsed.
    """
    body = regexp_replace("line_text", _HEADER_PATTERN, "")
    # Skip bodies with no closing bracket, since long ones cause excessive backtracking in the component pattern.
    with_body = with_header(lines).withColumn("_body", when(body.contains("] "), body))
    parsed = with_body.select(
        *lines.columns,
        event_time().alias("event_time"),
        "log_level",
        *(
            _extract_group("_body", _COMPONENT_PATTERN, group).alias(name)
            for group, name in enumerate(
                ("component", "attributes", "log_message"), start=1
            )
        ),
    )
    return parsed.withColumn("metadata", parse_key_value_pairs(col("attributes")))


def parse_key_value_pairs(attributes: Column) -> Column:
    """Parse comma- or space-separated ``key=value`` pairs into a map, or null if there are none.

    Keys are sorted. A duplicate key keeps its last value, whereas ``str_to_map`` would fail.
    """

    def get_key(pair: Column) -> Column:
        return substring_index(pair, "=", 1)

    def to_map(pairs: Column) -> Column:
        keys = transform(pairs, get_key)
        deduplicated = F.filter(
            pairs, lambda pair, i: array_position(keys, get_key(pair)) == i + 1
        )
        entries = transform(
            deduplicated,
            lambda pair: struct(get_key(pair), substr(pair, instr(pair, "=") + 1)),
        )
        return when(size(pairs) > 0, map_from_entries(sort_array(entries)))

    reversed_pairs = reverse(
        regexp_extract_all(attributes, lit(r"(?<![^, ])[^, =]+=[^, ]+"), 0)
    )
    return let(reversed_pairs, to_map)


def _extract_group(text_col: str, pattern: str, group: int) -> Column:
    return nullif(regexp_extract(text_col, pattern, group), lit(""))
