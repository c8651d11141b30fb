"""Match captured URLs against block and allow lists as of fetch time, using only DataFrame functions.

List entries have these columns:

* ``list_name``
* ``pattern``: a host (also matches its subdomains) with an optional path (also matches its subpaths)
* ``action``: ``block``, ``allow``, or ``remove`` to remove the pattern from that list
* ``dated``: when the entry takes effect, inclusive
* ``expires``: when the entry expires, exclusive; null if it never expires
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    trim,
    try_url_decode,
    unix_micros,
    when,
)

from tillflow.operators.ordered import BlockedWindow, Lag, RunningMax
from tillflow.operators.rows import temp_column_name, with_computed
from tillflow.operators.sieve import sieve
from tillflow.operators.skew import join_dimension
from tillflow.storage import materialize

ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated timestamp, expires timestamp"

# Captures the host and path, excluding the scheme, user, port, query and fragment.
_URL_PATTERN = r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)(?::\d*+)?+(/[^?#\s]*+)?"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"
_NO_EXPIRY_MICROS = 2**63 - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each ``action`` per ``list_name`` and ``pattern``, with ``valid_from`` and an exclusive ``valid_to``.

    An entry is valid until it expires or the list's next entry for the pattern supersedes it; ``valid_to`` is null
    if neither happens. Ties on ``dated`` are broken by action (``remove``, then ``block``, then ``allow``), then by
    latest expiry. Entries without a host, date or known action are ignored. Null is a valid list name.
    """
    intervals = _build_intervals(entries)
    valid_to = timestamp_micros(nullif(col("valid_to"), lit(_NO_EXPIRY_MICROS)))
    return intervals.withColumns(
        {"valid_from": timestamp_micros("valid_from"), "valid_to": valid_to}
    )


def filter_urls(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url_col: str = "url",
    time_col: str = "fetched_at"
) -> DataFrame:
    """Add ``blocked`` and the best matching entry's ``list_name``, ``pattern``, ``action`` and ``listed_since``.

    Matching entries active at capture time are ranked by most host labels, then longest path, then ``block``
    over ``allow``, then the list name that sorts last. Matching ignores case, scheme, user, port, query and
    fragment, and decodes percent escapes in the path.

    A capture without a parseable host, a timestamp or an active entry is not blocked, and its other new columns
    are null. Duplicate captures are preserved and get the same result. Other columns pass through, but existing
    columns with the output names are overwritten. See ``build_validity_intervals`` for invalid or tied entries.
    """
    key_col = temp_column_name()
    match_col = temp_column_name()
    keyed = captures.withColumn(
        key_col, struct(col(url_col).alias("url"), _to_micros(time_col).alias("time"))
    )
    intervals = materialize(_build_intervals(entries), "list-intervals")
    candidates = materialize(
        _match_candidate_patterns(
            keyed.select(col(key_col).alias("capture")), intervals
        ),
        "list-probes",
    )

    precedence = struct(
        *_pattern_depths(), "action", "list_name", "pattern", "valid_from"
    )
    best_matches = (
        _join_active_intervals(candidates, intervals)
        .groupBy("capture")
        .agg(F.max(precedence))
        .toDF(key_col, match_col)
    )
    joined = join_dimension(
        keyed, materialize(best_matches, "list-verdicts"), [key_col]
    )
    entry = col(match_col)
    return joined.withColumns(
        {
            "blocked": entry["action"].eqNullSafe("block"),
            **{name: entry[name] for name in ("list_name", "pattern", "action")},
            "listed_since": timestamp_micros(entry["valid_from"]),
        }
    ).drop(key_col, match_col)


def _to_micros(column: str) -> Column:
    return unix_micros(col(column).cast("timestamp"))


def _address(url: Column) -> Column:
    """Parse a URL into a struct of host ``labels`` and path ``segments``. An IP address is a single label."""
    host, path = (regexp_extract(lower(url), _URL_PATTERN, group) for group in (1, 2))
    decoded = coalesce(lower(try_url_decode(replace(path, lit("+"), lit("%2b")))), path)
    labels = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
        array_remove(split(host, r"\."), "")
    )
    return struct(
        labels.alias("labels"), array_remove(split(decoded, "/"), "").alias("segments")
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _pattern_depths() -> list[Column]:
    """Return the number of host labels and the number of path segments in ``pattern``."""
    parts = split("pattern", "/")
    return [
        size(split(parts[0], r"\.")).alias("labels"),
        (size(parts) - 1).alias("segments"),
    ]


def _build_intervals(entries: DataFrame) -> DataFrame:
    address = _address(col("pattern"))
    normalized = entries.filter(size(address["labels"]) > 0).select(
        "list_name",
        _build_pattern(address["labels"], address["segments"]).alias("pattern"),
        lower(trim("action")).alias("action"),
        _to_micros("dated").alias("valid_from"),
        coalesce(_to_micros("expires"), lit(_NO_EXPIRY_MICROS)).alias("expires"),
    )
    changes = (
        normalized.filter(
            col("action").isin("allow", "block", "remove")
            & col("valid_from").isNotNull()
        )
        .groupBy("list_name", "pattern", "valid_from")
        .agg(F.max(struct("action", "expires")).alias("entry"))
    )
    changes = materialize(
        changes.withColumn("newest_first", -col("valid_from")), "list-changes"
    )
    descending_window = BlockedWindow.balanced(
        changes, ["list_name", "pattern"], ["newest_first"]
    )
    intervals = descending_window.annotate(
        changes, next_change=Lag("valid_from")
    ).select(
        "list_name",
        "pattern",
        "entry.action",
        "valid_from",
        least("entry.expires", "next_change").alias("valid_to"),
    )
    return intervals.filter(
        (col("action") != "remove") & (col("valid_from") < col("valid_to"))
    )


def _match_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each distinct capture with every listed pattern that matches its URL, regardless of validity interval."""
    listed_patterns = materialize(
        intervals.select("pattern", "list_name").distinct(), "listed-patterns"
    )
    max_labels, max_segments = (
        listed_patterns.select(*_pattern_depths())
        .agg(F.max("labels"), F.max("segments"))
        .first()
    )
    labels = col("address.labels")
    segments = col("address.segments")
    parsed = with_computed(
        captures.filter(col("capture.time").isNotNull()),
        "address",
        _address(col("capture.url")),
    )
    pattern = _build_pattern(
        F.slice(labels, -col("tail"), col("tail")), F.slice(segments, 1, col("head"))
    )
    candidates = (
        parsed.filter(size(labels) > 0)
        .withColumn(
            "tail", explode(sequence(lit(1), least(size(labels), lit(max_labels or 1))))
        )
        .withColumn(
            "head",
            explode(sequence(lit(0), least(size(segments), lit(max_segments or 0)))),
        )
        .select("capture", pattern.alias("pattern"))
    )
    prefiltered = (
        sieve(candidates, col("pattern"), listed_patterns.select("pattern"), "likely")
        .filter("likely")
        .drop("likely")
    )
    return join_dimension(
        materialize(prefiltered.distinct(), "likely-patterns"),
        listed_patterns,
        ["pattern"],
        "inner",
    )


def _join_active_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each capture to the most recently started interval of each pattern, if it is still active.

    A skewed host's timeline is split into blocks, and captures are never joined to the rest of a pattern's history.
    """
    interval = struct("valid_from", "valid_to", "action").alias("interval")
    starts = intervals.select(
        "list_name", "pattern", col("valid_from").alias("time"), interval
    )
    timeline = starts.unionByName(
        candidates.withColumn("time", col("capture.time")), allowMissingColumns=True
    )
    # On equal timestamps, intervals sort before captures. The URL hash lets a burst of captures span several blocks.
    timeline = timeline.withColumn(
        "turn", when(col("capture").isNotNull(), crc32("capture.url")).otherwise(-1)
    )
    window = BlockedWindow.balanced(
        timeline, ["list_name", "pattern"], ["time", "turn"]
    )
    matched = window.annotate(timeline, latest=RunningMax("interval"))
    is_active = col("capture").isNotNull() & (col("time") < col("latest.valid_to"))
    return matched.filter(is_active).select(
        "capture", "list_name", "pattern", "latest.action", "latest.valid_from"
    )
