"""Visitor journey analysis. Events may be arbitrarily skewed towards one visitor, such as a crawler."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    lag,
    lit,
    posexplode,
    row_number,
    struct,
    substring_index,
    try_divide,
    when,
)

from tillflow.functions.logic import null_as_false
from tillflow.functions.times import interval_index, to_micros, micros_between, utc_date
from tillflow.operators.ordered import BlockedWindow, Lag
from tillflow.operators.rows import union_with_label
from tillflow.operators.skew import join_dimension
from tillflow.shop.events import (
    ADD_TO_CART,
    CHECKOUT,
    EVENT_ORDER,
    PRODUCT_VIEW,
    PURCHASE,
    SESSION_GAP,
    deduplicate_events,
    is_event_type,
    filter_visitor_events,
)

PURCHASE_FUNNEL = (PRODUCT_VIEW, ADD_TO_CART, CHECKOUT, PURCHASE)


def cart_abandonment(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the daily abandonment rate: the share of cart sessions with no purchase after the last addition.

    A visitor's events within an interval of length ``gap`` always share a session. So they are pre-aggregated
    to one row per visitor and interval, leaving only a few rows per visitor and day to sessionize.
    """
    sort_key = struct(*EVENT_ORDER)
    intervals = (
        filter_visitor_events(events)
        .groupBy("visitor_id", interval_index("event_time", gap))
        .agg(
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            F.max(when(is_event_type(ADD_TO_CART), sort_key)).alias("last_addition"),
            F.max(when(is_event_type(PURCHASE), sort_key)).alias("last_purchase"),
        )
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("first_at")
    is_same_session = micros_between(
        lag("last_at").over(visitor_window), "first_at"
    ) <= to_micros(gap)
    sessions = (
        intervals.withColumn(
            "starts_at", when(~null_as_false(is_same_session), col("first_at"))
        )
        .withColumn("session_start", F.max("starts_at").over(visitor_window))
        .groupBy("visitor_id", "session_start")
        .agg(
            F.max("last_addition").alias("last_addition"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )
    is_abandoned = ~null_as_false(col("last_purchase") > col("last_addition"))
    daily_counts = (
        sessions.filter(col("last_addition").isNotNull())
        .groupBy(utc_date("session_start").alias("session_date"))
        .agg(
            F.count("*").alias("cart_sessions"),
            count_if(is_abandoned).alias("abandoned_sessions"),
        )
    )
    return daily_counts.withColumn(
        "abandonment_rate", col("abandoned_sessions") / col("cart_sessions")
    )


def get_top_page_transitions(
    events: DataFrame, count: int = 20, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the ``count`` most frequent transitions between different pages within a session."""
    page_events = filter_visitor_events(events).filter(col("page_path").isNotNull())
    normalized_path = substring_index(substring_index("page_path", "?", 1), "#", 1)
    transitions = BlockedWindow.balanced(
        page_events, ["visitor_id"], EVENT_ORDER
    ).annotate(
        deduplicate_events(
            page_events, "visitor_id", "event_time", normalized_path.alias("to_page")
        ),
        from_page=Lag("to_page"),
        left_at=Lag("event_time"),
    )
    is_same_session = micros_between("left_at", "event_time") <= to_micros(gap)
    transition_counts = (
        transitions.filter(is_same_session & (col("from_page") != col("to_page")))
        .groupBy("from_page", "to_page")
        .agg(
            F.count("*").alias("moves"), count_distinct("visitor_id").alias("visitors")
        )
    )
    by_frequency = [desc("moves"), "from_page", "to_page"]
    top_transitions = transition_counts.orderBy(*by_frequency).limit(count)
    return top_transitions.select(
        row_number().over(Window.orderBy(*by_frequency)).alias("path_rank"), "*"
    )


def compute_funnel(
    events: DataFrame, steps: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count the visitors who completed each event type in ``steps`` in order, and the drop-off per step."""
    completions = union_with_label(
        dict(enumerate(_iter_step_completions(filter_visitor_events(events), steps))),
        "place",
    )
    # Count the same column that later steps read, so that each step's shuffle can be reused for both.
    step_counts = (
        F.count(when(col("place") == step_index, col("reached_at")))
        for step_index in range(len(steps))
    )
    counts_df = completions.agg(array(*step_counts).alias("reached"))
    steps_df = counts_df.select(
        "reached", posexplode(lit(list(steps))).alias("place", "step_name")
    )
    visitors = get("reached", "place")
    previous_visitors = get("reached", col("place") - 1)
    return steps_df.select(
        (col("place") + 1).alias("step_no"),
        "step_name",
        visitors.alias("visitors"),
        (previous_visitors - visitors).alias("dropped"),
        try_divide(visitors, previous_visitors).alias("step_rate"),
    )


def _iter_step_completions(
    events: DataFrame, steps: Sequence[str]
) -> Iterator[DataFrame]:
    """For each step, yield the visitors who completed it, with their earliest qualifying event.

    Taking the earliest event leaves the most candidates for later steps. It only needs a minimum per
    visitor, so a visitor's history is never collected or sorted in a single partition.
    """
    sort_key = struct(*EVENT_ORDER)
    completions = None
    for step in steps:
        candidates = events.filter(is_event_type(step)).select(
            "visitor_id", *EVENT_ORDER
        )
        if completions is not None:
            joined = join_dimension(
                candidates.distinct(),
                completions,
                ["visitor_id"],
                "inner",
                sample_from=candidates,
            )
            candidates = joined.filter(sort_key > col("reached_at"))
        completions = candidates.groupBy("visitor_id").agg(
            F.min(sort_key).alias("reached_at")
        )
        yield completions
