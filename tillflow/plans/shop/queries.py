"""Queries on browsing, cart and purchase events."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import SHOP_EVENTS_SCHEMA
from tillflow.shop import activity, carts, dashboards, journeys
from tillflow.sinks.tables import AppendTable
from tillflow.sinks.topics import FileTopicSink
from tillflow.sources.replay import replay_table
from tillflow.sources.tables import read_table
from tillflow.storage import new_work_path
from tillflow.streaming.runner import StreamRun, await_queries


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed events per visitor, including sessions still open when the stream ends."""
    work_dir = new_work_path(spark, "sessions")
    closed_sessions = AppendTable(
        spark, f"{work_dir}/sessions", activity.SESSIONS_SCHEMA
    )
    excluded_events = AppendTable(spark, f"{work_dir}/set_aside", SHOP_EVENTS_SCHEMA)
    tracker = activity.SessionTracker(
        spark, closed_sessions, StreamRun(f"{work_dir}/checkpoint")
    )
    await_queries(*tracker.start(_read_events_stream(spark, data_dir), excluded_events))
    return tracker.all_sessions()


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return abandonment events for products left in a cart for an hour."""
    work_dir = new_work_path(spark, "abandoned-carts")
    topic = FileTopicSink(spark, f"{work_dir}/topic")
    detector = carts.AbandonedCartDetector(
        spark, topic, StreamRun(f"{work_dir}/checkpoint")
    )
    await_queries(detector.start(_read_events_stream(spark, data_dir)))
    detector.finish()
    return topic.payloads(carts.ABANDONED_CARTS_SCHEMA)


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly percentiles of the latency from event time to arrival."""
    return dashboards.compute_ingestion_lag_percentiles(_read_events(spark, data_dir))


def conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each category's viewers who later purchased in that category."""
    return dashboards.compute_category_conversion(
        _read_events(spark, data_dir), read_table(spark, data_dir, "products")
    )


def view_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions and purchases per product."""
    return dashboards.compute_product_engagement(_read_events(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs for revenue, purchases, visitors and conversion."""
    return dashboards.compute_daily_kpis(_read_events(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of purchases and revenue by weekday and hour."""
    return dashboards.compute_purchase_heatmap(_read_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of sessions with a cart that ended without a purchase."""
    return journeys.cart_abandonment(_read_events(spark, data_dir))


def user_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common page transitions."""
    return journeys.get_top_page_transitions(_read_events(spark, data_dir), count=20)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors who reach each funnel step from product view to purchase."""
    return journeys.compute_funnel(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def _read_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "shop_events", ["received_at", "event_id"])
