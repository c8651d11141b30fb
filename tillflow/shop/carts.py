"""Abandoned cart detection: publishes an event for every product left in a cart."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.logic import null_as_false
from tillflow.functions.times import HOUR, interval_index, to_micros, shift_time
from tillflow.operators.skew import join_dimension
from tillflow.shop.events import (
    ADD_TO_CART,
    PURCHASE,
    REMOVE_FROM_CART,
    is_within_max_drift,
    is_event_type,
    filter_visitor_events,
)
from tillflow.sinks.topics import TopicSink, to_keyed_json
from tillflow.streaming.carry import CrossBatchState
from tillflow.streaming.runner import StreamRun

ABANDONED_CARTS_SCHEMA = (
    "event_id bigint, visitor_id string, product_id string, abandoned_at timestamp"
)

_CART_ITEM_KEY = ("visitor_id", "product_id")
_CART_EVENTS_SCHEMA = (
    "event_id bigint, visitor_id string, product_id string, event_time timestamp, received_at timestamp, "
    "is_addition boolean"
)


class AbandonedCartDetector:
    """Publishes each cart addition whose product is not purchased or removed within ``timeout``.

    An event may arrive up to ``max_drift`` from its event time, so an addition is evaluated only once the
    stream is ``timeout + max_drift`` past it. Cart events are retained in state for only that long.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: TopicSink,
        run: StreamRun,
        *,
        timeout: timedelta = HOUR,
        max_drift: timedelta = 2 * HOUR,
    ):
        self._topic = topic
        self._patience = timeout
        self._max_drift = max_drift
        self._state = CrossBatchState(spark, run, _CART_EVENTS_SCHEMA, ["event_id"])

    def start(self, events: DataFrame) -> StreamingQuery:
        relevant_events = filter_visitor_events(events).filter(
            is_event_type(ADD_TO_CART, PURCHASE, REMOVE_FROM_CART)
            & col("product_id").isNotNull()
            & is_within_max_drift(self._max_drift)
        )
        cart_events = relevant_events.select(
            "event_id",
            *_CART_ITEM_KEY,
            "event_time",
            "received_at",
            is_event_type(ADD_TO_CART).alias("is_addition"),
        )
        return self._state.start(cart_events, self._step)

    def finish(self) -> None:
        """Evaluate all pending additions. Call this only when no more input will arrive."""
        self._state.finish(self._judge_all)

    def _step(self, batch_df: DataFrame, batch_name: str) -> None:
        max_received_micros = batch_df.agg(unix_micros(F.max("received_at"))).first()[0]
        if max_received_micros is None:
            return
        events = batch_df.unionByName(self._state.read())
        is_expired = unix_micros("event_time") < max_received_micros - to_micros(
            self._patience + self._max_drift
        )
        self._publish(events.filter(is_expired), events, batch_name)
        self._state.replace(events.filter(~is_expired).distinct(), batch_name)

    def _judge_all(self, batch_name: str) -> None:
        events = self._state.read()
        self._publish(events, events, batch_name)
        self._state.replace(events.filter(~col("is_addition")), batch_name)

    def _publish(
        self, expired_events: DataFrame, events: DataFrame, batch_name: str
    ) -> None:
        abandoned = get_abandoned_cart_additions(
            expired_events.filter("is_addition"),
            events.filter(~col("is_addition")),
            self._patience,
        )
        self._topic.publish(to_keyed_json(abandoned, "visitor_id"), batch_name)


def get_abandoned_cart_additions(
    additions: DataFrame, closing_events: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return distinct additions with no closing event for the same visitor and product within ``timeout``.

    Closing events are purchases and removals. With time bucketed into intervals of length ``timeout``, only
    two can matter to an addition: the last in its own interval and the first in the next. So each addition
    joins to one summary row rather than to every closing event of a high-volume visitor.
    """
    event_time = col("event_time")
    event_interval = interval_index(event_time, timeout)
    interval_summaries = (
        closing_events.withColumn(
            "interval", explode(array(event_interval, event_interval - 1))
        )
        .groupBy(*_CART_ITEM_KEY, "interval")
        .agg(
            F.max(when(col("interval") == event_interval, event_time)).alias(
                "last_within"
            ),
            F.min(when(col("interval") < event_interval, event_time)).alias(
                "first_after"
            ),
        )
    )
    pending_additions = additions.select(
        "event_id", *_CART_ITEM_KEY, event_time, event_interval.alias("interval")
    ).distinct()
    deadline = shift_time(event_time, timeout)
    is_closed = (col("last_within") >= event_time) | (col("first_after") <= deadline)
    return (
        join_dimension(
            pending_additions, interval_summaries, [*_CART_ITEM_KEY, "interval"]
        )
        .filter(~null_as_false(is_closed))
        .select("event_id", *_CART_ITEM_KEY, deadline.alias("abandoned_at"))
    )
