import pytest

from tests.building import StreamSource, at
from tests.comparing import collect_sorted_rows
from tests.domain.failures import run_batch_with_crashes
from tillflow.schemas import SHOP_EVENTS_SCHEMA
from tillflow.shop.activity import (
    SESSIONS_SCHEMA,
    ACTIVITY_WINDOWS_TABLE,
    SessionTracker,
    start_sliding_windows,
)
from tillflow.shop.carts import ABANDONED_CARTS_SCHEMA, AbandonedCartDetector
from tillflow.sinks.tables import AppendTable
from tillflow.streaming.runner import await_queries


@pytest.fixture
def feed(spark, tmp_path):
    return StreamSource(spark, tmp_path / "events", SHOP_EVENTS_SCHEMA)


@pytest.fixture
def set_aside(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "set_aside"), SHOP_EVENTS_SCHEMA)


def make_event(event_id, minute, *, delay=0, kind="page_view", visitor="v"):
    return (
        event_id,
        at(minutes=minute),
        at(minutes=minute + delay),
        visitor,
        None,
        kind,
        "p",
        "/",
        2.5,
    )


def test_late_event_merges_two_open_sessions(spark, feed, set_aside, run, output_path):
    closed_sessions = AppendTable(spark, output_path, SESSIONS_SCHEMA)
    tracker = SessionTracker(spark, closed_sessions, run)

    await_queries(
        *tracker.start(
            feed.deliver(
                [make_event(1, 0), make_event(2, 60), make_event(3, 0, visitor=None)]
            ),
            set_aside,
        )
    )
    assert tracker.open_sessions().count() == 2
    await_queries(
        *tracker.start(
            feed.deliver(
                [make_event(4, 30, delay=120, kind="purchase"), make_event(5, 900)]
            ),
            set_aside,
        )
    )

    assert collect_sorted_rows(closed_sessions.read()) == [
        ("v", at(), at(minutes=60), 3, 1)
    ]
    assert collect_sorted_rows(tracker.open_sessions()) == [
        ("v", at(minutes=900), at(minutes=900), 1, 0)
    ]
    assert collect_sorted_rows(set_aside.read(), "event_id") == [(3,)]


def test_abandoned_cart_is_emitted_only_after_allowed_lateness(spark, feed, topic, run):
    def start_query():
        return AbandonedCartDetector(spark, topic, run).start(feed.stream())

    def collect_published():
        return collect_sorted_rows(
            topic.payloads(ABANDONED_CARTS_SCHEMA), "visitor_id", "abandoned_at"
        )

    feed.deliver(
        [
            make_event(1, 0, kind="add_to_cart", visitor="just in time"),
            make_event(2, 0, kind="add_to_cart", visitor="too slow"),
            make_event(3, 61, kind="purchase", visitor="too slow"),
            make_event(4, 60, delay=120, kind="remove_from_cart", visitor="overtaken"),
        ]
    )
    await_queries(start_query())
    assert collect_published() == []

    feed.deliver(
        [
            make_event(5, 60, delay=120, kind="purchase", visitor="just in time"),
            make_event(6, 60, delay=120, kind="add_to_cart", visitor="overtaken"),
            make_event(7, 500, kind="add_to_cart", visitor="waiting"),
        ]
    )
    run_batch_with_crashes(start_query, run)
    assert collect_published() == [("too slow", at(minutes=60))]

    AbandonedCartDetector(spark, topic, run).finish()
    assert collect_published() == [
        ("too slow", at(minutes=60)),
        ("waiting", at(minutes=560)),
    ]
