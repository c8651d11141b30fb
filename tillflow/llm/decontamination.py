"""Detect benchmark contamination with a prefix-filtered set similarity join, using only DataFrame functions.

Each window of benchmark words is a set of positional shingles. A document span that matches enough of them
must match at least one of the window's rarest shingles, called its prefix (Chaudhuri, Ganti and Kaushik,
ICDE 2006). Only prefixes are joined, so phrases that are common in the corpus generate very few candidates.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillflow.llm.keys import row_key, exclude_keys
from tillflow.operators.sieve import sieve
from tillflow.operators.skew import join_dimension
from tillflow.storage import materialize

# Applied to lowercased text: matches runs of ASCII digits, ASCII letters and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SHINGLE_WORDS = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id of each row in ``docs`` and its overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of a benchmark item; a shorter item forms a single window.
    It matches a document span of the same length if at least a ``containment`` fraction of its shingles appear
    at the same offsets. The default requires all shingles, which is an exact word-for-word match.

    The result has ``n_words``, ``n_hit`` (the number of words covered by a match), ``spans`` (those words as
    zero-based, end-exclusive ranges), the sorted ``item_ids`` and ``contaminated``.

    A null text has no words, and an item with no words has no windows. Items with a null id produce matches
    but are omitted from ``item_ids``, and duplicate item ids are listed once. Rows with null or duplicate ids
    are each evaluated on their own text. Other columns are ignored. An empty benchmark flags no documents.
    """
    word_counts, hits = _find_hits(
        docs, benchmark, window_words, containment, id_col, text_col
    )
    n_hit = zeroifnull("n_hit")
    return join_dimension(word_counts, hits, ["key"]).select(
        col("key.id").alias(id_col),
        col("n_words").cast("long"),
        n_hit.cast("long").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, preserving all columns."""
    _, hits = _find_hits(docs, benchmark, window_words, containment, id_col, text_col)
    return exclude_keys(
        docs, row_key(id_col, text_col), materialize(hits.select("key"), "contaminated")
    )


def _find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    containment: float,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows and hits for matching documents, scanning the corpus only once."""
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window_words must be positive, and containment above 0 and at most 1"
        )
    item_windows = materialize(
        _build_item_windows(benchmark, window_words), "item-windows"
    )
    shingles = materialize(
        _build_window_shingles(item_windows.select("window").distinct()),
        "window-shingles",
    )
    tokenized = docs.select(
        row_key(id_col, text_col).alias("key"), _extract_words(text_col).alias("words")
    )
    scanned = materialize(
        _scan_candidate_positions(tokenized, shingles, window_words), "sightings"
    )

    shingle_hits = scanned.filter("sighted")
    prefixes = materialize(
        _select_prefix_shingles(shingles, shingle_hits, containment), "prefixes"
    )
    matches = _verify_candidates(
        join_dimension(shingle_hits, prefixes, ["shingle"], "inner"), containment
    )
    item_matches = join_dimension(
        materialize(matches, "occurrences"), item_windows, ["window"], "inner"
    )
    return scanned.filter("is_first").select("key", "n_words"), materialize(
        _aggregate_by_document(item_matches), "hits"
    )


def _extract_words(text_col: str) -> Column:
    text = coalesce(col(text_col).cast("string"), lit(""))
    # lower() is many times faster than translate(), but would also lowercase non-ASCII characters.
    is_ascii = octet_length(text) == F.length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _hash_shingle(words_col: str, start: Column, width: Column) -> Column:
    return xxhash64(
        *(when(width > i, get(words_col, start + i)) for i in range(_SHINGLE_WORDS))
    )


def _shingle_width() -> Column:
    return least(size("window"), lit(_SHINGLE_WORDS))


def _shingle_positions() -> Column:
    return sequence(lit(0), size("window") - _shingle_width())


def _max_missing_shingles(containment: float) -> Column:
    """Return the maximum number of a window's shingles that can be missing from a match."""
    num_shingles = size(_shingle_positions())
    return num_shingles - ceil(num_shingles * lit(containment).cast("decimal(10, 9)"))


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _extract_words("text").alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = F.slice("words", col("start"), window_words)
    return (
        items.withColumn("start", explode(starts))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    exploded = windows.select(
        "window",
        _shingle_width().alias("width"),
        explode(_shingle_positions()).alias("place"),
    )
    return exploded.withColumn(
        "shingle", _hash_shingle("window", col("place"), col("width"))
    )


def _scan_candidate_positions(
    docs: DataFrame, shingles: DataFrame, window_words: int
) -> DataFrame:
    """Return positions that may start a benchmark shingle, with context words, plus each document's first position."""
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [
        _SHINGLE_WORDS
    ]
    position = col("position")
    width = col("width")
    doc_shingles = (
        docs.withColumn(
            "position",
            explode_outer(sequence(lit(0), greatest(size("words") - 1, lit(0)))),
        )
        .withColumn("width", explode(lit(widths)))
        .withColumn("shingle", _hash_shingle("words", position, width))
        .withColumn("is_first", (position == 0) & (width == widths[0]))
    )
    flagged = sieve(doc_shingles, col("shingle"), shingles.select("shingle"), "sighted")
    context_start = greatest(position + width - window_words, lit(0))
    return flagged.filter(col("sighted") | col("is_first")).select(
        "key",
        size("words").alias("n_words"),
        "is_first",
        "sighted",
        "position",
        "shingle",
        context_start.alias("context_start"),
        when(
            col("sighted"),
            F.slice("words", context_start + 1, 2 * window_words - width),
        ).alias("context"),
    )


def _select_prefix_shingles(
    shingles: DataFrame, shingle_hits: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, taking one more than a match may be missing."""
    frequencies = materialize(shingle_hits.groupBy("shingle").count(), "shingle-counts")
    rarest_first = Window.partitionBy("window").orderBy(
        zeroifnull("count"), "shingle", "place"
    )
    ranked = join_dimension(shingles, frequencies, ["shingle"]).withColumn(
        "rank", row_number().over(rarest_first)
    )
    is_observed_prefix = (col("rank") <= _max_missing_shingles(containment) + 1) & col(
        "count"
    ).isNotNull()
    return ranked.filter(is_observed_prefix).select("shingle", "window", "place")


def _verify_candidates(candidates: DataFrame, containment: float) -> DataFrame:
    """Align each window with the document at its prefix shingle and verify the match against the actual words."""
    start = col("position") - col("place")
    length = size("window")
    in_bounds = candidates.filter((start >= 0) & (start + length <= col("n_words")))
    doc_span = F.slice(
        "context", greatest(start - col("context_start"), lit(0)) + 1, length
    )

    def is_mismatch(offset: Column) -> Column:
        return F.slice(doc_span, offset + 1, _shingle_width()) != F.slice(
            "window", offset + 1, _shingle_width()
        )

    is_near_match = size(
        F.filter(_shingle_positions(), is_mismatch)
    ) <= _max_missing_shingles(containment)
    return in_bounds.filter((doc_span == col("window")) | is_near_match).select(
        "key", start.alias("start"), "window"
    )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    match_spans = collect_set(struct("start", size("window").alias("length")))
    positions = flatten(
        transform(
            match_spans, lambda span: sequence(span.start, span.start + span.length - 1)
        )
    )
    doc_hits = matches.groupBy("key").agg(
        sort_array(array_distinct(positions)).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    run_starts = F.filter("hit", lambda pos, i: ~get("hit", i - 1).eqNullSafe(pos - 1))
    run_ends = F.filter("hit", lambda pos, i: ~get("hit", i + 1).eqNullSafe(pos + 1))
    spans = zip_with(
        run_starts,
        run_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
    return doc_hits.select(
        "key", size("hit").alias("n_hit"), spans.alias("spans"), "item_ids"
    )
