"""Calendar-based sales reports: business days, fiscal periods, comparisons, targets and projections.

Every report first aggregates sales to one row per day (and category), so its joins and windows scale
with the number of days rather than the number of sales.
"""

from datetime import time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    from_utc_timestamp,
    last_day,
    month,
    quarter,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillflow.functions.numbers import total
from tillflow.functions.times import shift_time, utc_date
from tillflow.sales.totals import booked_sales, compute_category_totals, count_and_total

# Derived metrics are rounded to this many decimals, so floating-point error cannot flip a threshold check.
_DECIMALS = 6


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    return (
        booked_sales(sales)
        .groupBy("sales_date")
        .agg(total("total_amount").alias("total_sales"))
    )


def business_day_sales(sales: DataFrame, time_zone: str, opens_at: time) -> DataFrame:
    """Compute totals per business day, where each day starts at ``opens_at`` local time in ``time_zone``."""
    local_time = from_utc_timestamp("transaction_date", time_zone)
    opening_offset = timedelta(
        hours=opens_at.hour, minutes=opens_at.minute, seconds=opens_at.second
    )
    business_date = utc_date(shift_time(local_time, -opening_offset)).alias(
        "business_date"
    )
    return booked_sales(sales).groupBy(business_date).agg(*count_and_total())


def aggregate_sales_by_fiscal_period(sales: DataFrame, first_month: int) -> DataFrame:
    """Compute totals per fiscal month. A fiscal year is named after the calendar year in which it starts."""
    if not 1 <= first_month <= 12:
        raise ValueError(f"first_month runs from 1 to 12, not {first_month}")
    fiscal_date = add_months("sales_date", 1 - first_month)
    period_cols = [
        year(fiscal_date).alias("fiscal_year"),
        quarter(fiscal_date).alias("fiscal_quarter"),
        month(fiscal_date).alias("fiscal_period"),
    ]
    return booked_sales(sales).groupBy(*period_cols).agg(*count_and_total())


def compare_periods(sales: DataFrame) -> DataFrame:
    """Compare each day's total with a day, a week and a year earlier. Prior dates with no sales yield null."""
    prior_dates = {
        "day": date_sub("sales_date", 1),
        "week": date_sub("sales_date", 7),
        "year": add_months("sales_date", -12),
    }
    daily_totals = aggregate_daily_sales(sales)
    comparison = daily_totals
    for period, prior_date in prior_dates.items():
        prior_totals = daily_totals.toDF("earlier_date", f"prior_{period}")
        # Null-safe equality adds no not-null filter to the right side, so all sides share one scan of the sales.
        comparison = comparison.join(
            prior_totals, prior_date.eqNullSafe(col("earlier_date")), "left"
        )
        comparison = comparison.drop("earlier_date")
    return comparison.withColumns(
        {
            f"{period}_ratio": try_divide("total_sales", f"prior_{period}")
            for period in prior_dates
        }
    )


def compute_target_variance(
    sales: DataFrame, targets: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compare daily category sales with targets, flagging relative deviations over ``tolerance`` as ``breached``."""
    actuals = compute_category_totals(sales).withColumnRenamed("total_sales", "actual")
    daily_targets = _filter_targets_by_kind(targets, "day").withColumnRenamed(
        "period_start", "sales_date"
    )
    joined = actuals.join(daily_targets, ["sales_date", "category"], "full").withColumn(
        "actual", zeroifnull("actual")
    )

    attainment = try_divide("actual", "target_amount")
    lower_bound = round(1 - tolerance, _DECIMALS)
    upper_bound = round(1 + tolerance, _DECIMALS)
    return joined.withColumns(
        {
            "variance": F.round(col("actual") - col("target_amount"), _DECIMALS),
            "attainment": attainment,
            "breached": ~F.round(attainment, _DECIMALS).between(
                lower_bound, upper_bound
            ),
        }
    )


def compute_month_to_date(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each category's month-to-date sales and their share of the monthly budget."""
    daily_totals = compute_category_totals(sales).withColumn(
        "period_start", trunc("sales_date", "month")
    )
    month_to_date = F.sum("total_sales").over(
        Window.partitionBy("period_start", "category").orderBy("sales_date")
    )
    return daily_totals.join(
        _filter_targets_by_kind(targets, "month"), ["period_start", "category"], "left"
    ).select(
        "sales_date",
        "category",
        col("total_sales").alias("day_sales"),
        month_to_date.alias("month_to_date_sales"),
        col("target_amount").alias("budget"),
        try_divide(month_to_date, "target_amount").alias("budget_share"),
    )


def project_month_end(sales: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Project month-end sales as of each day: month-to-date sales plus the run rate times the remaining days."""
    # Replicate each day into any later month whose lookback windows include it.
    affected_months = sequence(
        trunc("sales_date", "month"),
        date_add("sales_date", lookback_days - 1),
        expr("INTERVAL 1 MONTH"),
    )
    daily_totals = aggregate_daily_sales(sales).withColumn(
        "month", explode(affected_months)
    )
    in_month = col("sales_date") >= col("month")
    month_window = Window.partitionBy("month").orderBy(unix_date("sales_date"))
    run_rates = daily_totals.select(
        "month",
        "sales_date",
        F.sum(when(in_month, col("total_sales")))
        .over(month_window)
        .alias("month_to_date_sales"),
        (
            F.sum("total_sales").over(month_window.rangeBetween(1 - lookback_days, 0))
            / lookback_days
        ).alias("daily_pace"),
        datediff(last_day("sales_date"), "sales_date").alias("days_left"),
    )
    projected = col("month_to_date_sales") + col("days_left") * col("daily_pace")
    return (
        run_rates.filter(in_month)
        .drop("month")
        .withColumn("projected_sales", projected)
    )


def _filter_targets_by_kind(targets: DataFrame, kind: str) -> DataFrame:
    return targets.filter(col("period_kind") == kind).select(
        "period_start", "category", "target_amount"
    )
