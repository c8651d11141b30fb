"""Daily sales forecasts per category, based on trend, day of week and seasonality."""

from datetime import date
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    datediff,
    lit,
    sort_array,
    unix_date,
)

from tillflow.functions.numbers import total
from tillflow.sales.totals import compute_category_totals
from tillflow.session import register_module_by_value
from tillflow.storage import materialize

_FIT_ITERATIONS = 20
# Ridge penalty: shrinks each coefficient towards zero, as if this many days had shown no effect.
_PRIOR_DAYS = 3.0
# Daily totals are capped at this multiple of the 90th percentile, so one outlier cannot distort the fit.
_OUTLIER_FACTOR = 3.0

register_module_by_value(__name__)


def compute_daily_actuals(sales: DataFrame) -> DataFrame:
    """Compute totals per day and non-null category, materialized because forecasting and evaluation both read them."""
    return materialize(
        compute_category_totals(sales).dropna(subset=["category"]), "actuals"
    )


def forecast_categories(actuals: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each category, using all its actuals before ``start``.

    A separate Poisson regression is fitted per category, so a task holds one row per day. Days with no
    sales in any category are treated as closures and excluded from the fit, and the trend resumes from
    the last open day.
    """
    history = actuals.where(col("sales_date") < start)
    epoch_days = history.agg(sort_array(collect_set(unix_date("sales_date")))).first()[
        0
    ]
    open_days = pd.DatetimeIndex(np.array(epoch_days, "datetime64[D]"))
    forecast_fn = partial(
        _forecast_category, open_days, pd.date_range(start, periods=days)
    )
    return history.groupBy("category").applyInPandas(
        lambda series: forecast_fn(series),
        "category string, forecast_date date, forecast_sales double",
    )


def compute_forecast_errors(
    forecasts: DataFrame, actuals: DataFrame, start: date
) -> dict:
    """Return the total absolute error of ``forecasts`` and of a baseline that repeats the week before ``start``."""
    baseline_date = date_add(lit(start), datediff("forecast_date", lit(start)) % 7 - 7)
    joined = (
        forecasts.withColumn("repeated_date", baseline_date)
        .join(
            actuals.toDF("forecast_date", "category", "actual"),
            ["forecast_date", "category"],
            "left",
        )
        .join(
            actuals.toDF("repeated_date", "category", "repeated"),
            ["repeated_date", "category"],
            "left",
        )
        .fillna(0, ["actual", "repeated"])
    )
    errors = joined.agg(
        total(F.abs(col("forecast_sales") - col("actual"))).alias("model_error"),
        total(F.abs(col("repeated") - col("actual"))).alias("last_week_error"),
    )
    return errors.first().asDict()


def _forecast_category(
    open_days: pd.DatetimeIndex, horizon: pd.DatetimeIndex, series: pd.DataFrame
) -> pd.DataFrame:
    daily_sales = series.set_index(
        pd.DatetimeIndex(series["sales_date"].to_numpy("datetime64[D]"))
    )["total_sales"]
    observed = np.nan_to_num(
        daily_sales.reindex(open_days).to_numpy(), posinf=0.0
    ).clip(min=0.0)
    forecast = np.zeros(len(horizon))
    if observed.any():
        observed = observed.clip(
            max=_OUTLIER_FACTOR * np.quantile(observed[observed > 0], 0.9)
        )
        mean_sales = observed.mean()
        coefficients = _fit_poisson_regression(
            _build_calendar_features(open_days, open_days[-1]), observed / mean_sales
        )
        forecast = mean_sales * np.exp(
            _build_calendar_features(horizon, horizon[0]) @ coefficients
        )
    return pd.DataFrame(
        {
            "category": series["category"].iloc[0],
            "forecast_date": horizon.date,
            "forecast_sales": forecast,
        }
    )


def _build_calendar_features(
    days: pd.DatetimeIndex, origin: pd.Timestamp
) -> np.ndarray:
    years = (days - origin).days / 365.25
    return np.column_stack(
        [np.ones(len(days)), years, np.eye(7)[days.weekday], np.eye(12)[days.month - 1]]
    )


def _fit_poisson_regression(features: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Fit a ridge Poisson regression using damped Newton steps. Assumes ``observed`` has a mean of 1."""
    penalty = np.diag([0.0, *[_PRIOR_DAYS] * (features.shape[1] - 1)])
    coefficients = np.zeros(features.shape[1])
    for _ in range(_FIT_ITERATIONS):
        expected = np.exp(features @ coefficients)
        gradient = features.T @ (observed - expected) - penalty @ coefficients
        step = np.linalg.solve((features.T * expected) @ features + penalty, gradient)
        coefficients += step / max(1.0, (features @ step).max())
    return coefficients
