"""Reports and models over the stored sales."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sales import breakdowns, currencies, forecast, periods, search, tiers
from tillflow.sinks.quality import report_quality_metrics
from tillflow.sources.tables import read_table
from tillflow.storage import materialize, new_work_path


def business_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by business day, starting at 06:00 New York time."""
    return periods.business_day_sales(
        _read_sales(spark, data_dir), "America/New_York", time(6)
    )


def fiscal_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by fiscal period, with the fiscal year starting in April."""
    return periods.aggregate_sales_by_fiscal_period(
        _read_sales(spark, data_dir), first_month=4
    )


def sales_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day, category and month totals in US dollars, using the exchange rate as of each sale."""
    return currencies.compute_converted_totals(
        _read_sales(spark, data_dir), read_table(spark, data_dir, "exchange_rates")
    )


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales day over day, week over week and year over year."""
    return periods.compare_periods(_read_sales(spark, data_dir))


def target_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily sales with its target, flagging variances of more than ten percent."""
    return periods.compute_target_variance(
        _read_sales(spark, data_dir), read_table(spark, data_dir, "sales_targets")
    )


def month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's month-to-date sales with its monthly budget."""
    return periods.compute_month_to_date(
        _read_sales(spark, data_dir), read_table(spark, data_dir, "sales_targets")
    )


def month_end_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project month-end sales as of each day."""
    return periods.project_month_end(_read_sales(spark, data_dir))


def daily_sales_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales separately by category, region and customer segment."""
    return breakdowns.aggregate_daily_sales_by_dimension(
        _read_sales(spark, data_dir), read_table(spark, data_dir, "shoppers")
    )


def sales_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by currency."""
    return breakdowns.aggregate_sales_by_currency(_read_sales(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales with subtotals by month, region, country and category."""
    return breakdowns.compute_monthly_rollup(
        _read_sales(spark, data_dir), read_table(spark, data_dir, "shoppers")
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    return breakdowns.top_products(_read_sales(spark, data_dir), count=5)


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's revenue, distinct buyers and share of regional revenue."""
    return breakdowns.compute_regional_performance(
        _read_sales(spark, data_dir), read_table(spark, data_dir, "shoppers")
    )


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales matching "compact" and "lamp" per category, brand, payment method and currency facet."""
    return search.count_facets(
        search.search_sales(_read_sales(spark, data_dir), ["compact", "lamp"])
    )


def age_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales partitioned by storage tier and day as of 1 January 2025, and list the daily partitions."""
    work_dir = new_work_path(spark, "tiers")
    as_of = date(2025, 1, 1)
    tiers.write_tiers(_read_sales(spark, data_dir), work_dir, as_of)
    return tiers.read_tier_inventory(spark, work_dir, as_of)


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily sales for October 2024 from earlier sales."""
    start_date = date(2024, 10, 1)
    actuals = forecast.compute_daily_actuals(_read_sales(spark, data_dir))
    forecasts = materialize(
        forecast.forecast_categories(actuals, start_date, days=31), "forecasts"
    )
    report_quality_metrics(
        spark,
        new_work_path(spark, "forecast-quality"),
        forecast.compute_forecast_errors(forecasts, actuals, start_date),
    )
    return forecasts


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_sales")
