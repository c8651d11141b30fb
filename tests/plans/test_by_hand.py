"""Boundary-case tests with manually calculated expected results."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.building import make_arrow_table, at
from tests.comparing import collect_sorted_rows
from tests.messages import messages, make_payment_message
from tillflow.plans.catalog import discover_queries
from tillflow.schemas import TABLE_SCHEMAS


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, **tables):
        for table, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(table, [])),
                tmp_path / f"{table}.parquet",
            )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def sales(*timestamps, **fields):
    """Build sales rows with power-of-two amounts, so each total identifies the rows it includes."""
    return [
        {
            "transaction_id": ts,
            "transaction_date": datetime.fromisoformat(f"{ts}Z"),
            "total_amount": 2**n,
        }
        | fields
        for n, ts in enumerate(timestamps)
    ]


def events(**events_by_visitor):
    rows = [
        (visitor_id, *event)
        for visitor_id, history in events_by_visitor.items()
        for event in history
    ]
    return [
        {
            "event_id": event_id,
            "visitor_id": visitor_id,
            "event_time": at(seconds),
            "event_type": event_type,
        }
        for event_id, (visitor_id, seconds, event_type) in enumerate(rows)
    ]


def test_business_days_span_23_and_25_hours_across_dst_transitions(query):
    dst_start = [
        "2024-03-09T10:59:59",
        "2024-03-09T11:00:00",
        "2024-03-10T09:59:59",
        "2024-03-10T10:00:00",
    ]
    dst_end = ["2024-11-02T10:00:00", "2024-11-03T10:59:59", "2024-11-03T11:00:00"]
    assert collect_sorted_rows(
        query("business_day_sales", stored_sales=sales(*dst_start, *dst_end))
    ) == [
        (date(2024, 3, 8), 1, 1),
        (date(2024, 3, 9), 2, 2 + 4),
        (date(2024, 3, 10), 1, 8),
        (date(2024, 11, 2), 2, 16 + 32),
        (date(2024, 11, 3), 1, 64),
    ]


def test_leap_day_compares_to_february_28_of_prior_year(query):
    days = [
        "2023-02-28",
        "2023-03-01",
        "2024-02-22",
        "2024-02-29",
        "2024-03-01",
        "2025-02-28",
    ]
    comparison_df = query(
        "period_comparison", stored_sales=sales(*(f"{day}T12:00" for day in days))
    )
    assert collect_sorted_rows(
        comparison_df, "sales_date", "prior_day", "prior_week", "prior_year"
    )[3:] == [
        (date(2024, 2, 29), None, 4, 1),
        (date(2024, 3, 1), 8, None, 2),
        (date(2025, 2, 28), None, None, None),
    ]


def test_overlapping_promotions_resolve_by_latest_start_then_lowest_id(query):
    promotions = [
        (1, "SAVE", None, at(0), None),
        (3, "SAVE", None, at(10), at(20)),
        (2, "SAVE", "Tea", at(10), at(20)),
    ]
    lines = [
        {"product_id": product, "quantity": 2, "unit_price": 5.0, "discount_rate": 0.25}
        for product in ("t", "u")
    ]
    orders = [
        {
            "order_id": seconds,
            "revision": 1,
            "ordered_at": at(seconds),
            "promo_code": " save ",
            "order_lines": lines,
        }
        for seconds in (-1, 10, 20)
    ]
    products = [{"product_id": "t", "category": "Tea"}]
    attributed_df = query(
        "promotion_attribution",
        order_events=orders,
        promotions=promotions,
        products=products,
    )
    assert [row[3:] for row in collect_sorted_rows(attributed_df)] == [
        (promo_id, 2.5) for promo_id in (None, None, 2, 3, 1, 1)
    ]


def test_funnel_breaks_timestamp_ties_by_event_id(query):
    event_rows = events(
        in_order=[(0, "product_view"), (0, "add_to_cart"), (0, "checkout")],
        backwards=[
            (0, "add_to_cart"),
            (0, "product_view"),
            (0, "checkout"),
            (0, "purchase"),
        ],
    )
    funnel_df = query("conversion_funnel", shop_events=event_rows)
    assert collect_sorted_rows(funnel_df, "step_no", "visitors", "dropped") == [
        (1, 2, None),
        (2, 1, 1),
        (3, 1, 0),
        (4, 0, 1),
    ]


def test_gap_of_exactly_thirty_minutes_does_not_split_session(query):
    event_rows = events(
        in_time=[(0, "add_to_cart"), (1800, "purchase")],
        too_late=[(0, "add_to_cart"), (1800.000001, "purchase")],
    )
    assert collect_sorted_rows(query("cart_abandonment", shop_events=event_rows)) == [
        (date(2025, 3, 1), 2, 1, 0.5)
    ]


def test_currency_conversion_uses_latest_valid_rate_as_of_sale_time(query):
    times = [
        "2025-02-28T23:59:59",
        "2025-03-01T00:00",
        "2025-03-01T05:59:59",
        "2025-03-01T06:00",
        "2031-01-01T00:00",
    ]
    rates = [
        ("EUR", at(), 10.0),
        ("EUR", at(), 10.0),
        ("EUR", at(hours=3), float("nan")),
        ("EUR", at(hours=6), 1000.0),
    ]
    totals_df = query(
        "sales_in_base_currency",
        stored_sales=sales(*times, currency="EUR"),
        exchange_rates=rates,
    )
    assert collect_sorted_rows(
        totals_df.filter("target = 'sales_per_month'").drop("target", "category")
    ) == [
        ("2025-02", 1, 1, 0),
        ("2025-03", 3, 0, 20 + 40 + 8000),
        ("2031-01", 1, 0, 16_000),
    ]


def test_overall_latency_row_is_returned_when_all_timestamps_are_missing(query):
    latency_df = query(
        "approx_latency_percentiles", payment_messages=messages(make_payment_message())
    )
    assert collect_sorted_rows(latency_df) == [(None, 0, None, None, None)]
