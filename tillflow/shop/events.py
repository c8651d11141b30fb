"""Shared constants, filters and aggregates for shop events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillflow.functions.logic import null_as_false
from tillflow.functions.numbers import total
from tillflow.functions.times import MINUTE, to_micros, micros_between

PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
CHECKOUT = "checkout"
PURCHASE = "purchase"

# Inactivity longer than this ends a session.
SESSION_GAP = 30 * MINUTE
EVENT_ORDER = ("event_time", "event_id")


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def purchases() -> Column:
    # Use sum because Spark's state reader cannot distinguish two counts in the same aggregation.
    return F.sum(when(is_event_type(PURCHASE), 1).otherwise(0)).alias("purchases")


def revenue() -> Column:
    return total(when(is_event_type(PURCHASE), col("amount"))).alias("revenue")


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate events, selecting only ``event_id`` and ``columns`` to keep the shuffle small."""
    return events.select("event_id", *columns).distinct()


def filter_visitor_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null ``visitor_id`` and ``event_time``."""
    return events.filter(col("visitor_id").isNotNull() & col("event_time").isNotNull())


def is_within_max_drift(max_drift: timedelta) -> Column:
    """Check that ``event_time`` is non-null and within ``max_drift`` of ``received_at``, in either direction."""
    return null_as_false(
        F.abs(micros_between("event_time", "received_at")) <= to_micros(max_drift)
    )
