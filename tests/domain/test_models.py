from datetime import date, timedelta
from math import log
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.building import at, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.messages import messages, make_payment_message
from tillflow.payments.decoding import normalize_payments
from tillflow.risk.fraud import FraudModel, train_and_report
from tillflow.sales.forecast import forecast_categories
from tillflow.schemas import MESSAGES_SCHEMA, TABLE_SCHEMAS

PURCHASES_SCHEMA = "customer_id string, product_id string"
ACTUALS_SCHEMA = "sales_date date, category string, total_sales double"
OCTOBER = date(2024, 10, 1)


def test_holdout_labels_do_not_leak_and_saved_model_reproduces_scores(spark, tmp_path):
    payloads = [
        make_payment_message(f"t-{n}", 500 if n % 4 == 0 else 5, userId=f"u-{n % 7}")
        for n in range(40)
    ]
    payments = normalize_payments(
        make_df(spark, MESSAGES_SCHEMA, messages(*payloads, '{"transactionId":"bare"}'))
    )

    def train_and_score(model_name, holdout_label):
        train_rows = [(n, f"t-{n}", at(0), n % 4 == 0) for n in range(20)]
        holdout_rows = [(n, f"t-{n}", at(1), holdout_label) for n in range(20, 30)]
        reviews = make_df(
            spark, TABLE_SCHEMAS["payment_reviews"], train_rows + holdout_rows
        )
        scored = train_and_report(payments, reviews, at(1), str(tmp_path / model_name))
        return collect_sorted_rows(scored, "transaction_id", "fraud_score")

    baseline_scores = train_and_score("first", True)
    rescored = FraudModel.load(spark, str(tmp_path / "first")).score(payments)

    assert dict(baseline_scores)["t-36"] > 0.5 > dict(baseline_scores)["t-37"]
    assert 0 < dict(baseline_scores)["bare"] < 1
    assert_same_rows(train_and_score("second", False), baseline_scores)
    assert_same_rows(
        collect_sorted_rows(rescored, "transaction_id", "fraud_score"), baseline_scores
    )


def test_scoring_single_payment_uses_saved_feature_statistics(spark, tmp_path):
    def make_payments(*payloads):
        return normalize_payments(make_df(spark, MESSAGES_SCHEMA, messages(*payloads)))

    baseline_payments = make_payments(
        *(make_payment_message(f"t-{n}", 9, userId="u") for n in range(20))
    )
    train_and_report(
        baseline_payments,
        make_df(spark, TABLE_SCHEMAS["payment_reviews"], []),
        at(),
        str(tmp_path / "model"),
    )

    scored = FraudModel.load(spark, str(tmp_path / "model")).score(
        make_payments(make_payment_message("outsize", 999, userId="u"))
    )

    assert_same_rows(
        collect_sorted_rows(scored, "above_merchant", "above_user", "user_activity"),
        [(log(100), log(100), log(20))],
    )


def get_shuffle_bytes(plan):
    """Return the total uncompressed shuffle size of an executed plan, in bytes."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return get_shuffle_bytes(plan.executedPlan())
    if name.endswith("QueryStage"):
        return get_shuffle_bytes(plan.plan())
    node_bytes = plan.metrics().apply("dataSize").value() if name == "Exchange" else 0
    return node_bytes + sum(
        get_shuffle_bytes(children.apply(n)) for n in range(children.size())
    )


def test_forecast_fits_trend_and_weekly_seasonality_and_ignores_future_data(spark):
    def true_sales(day):
        return (
            1000
            * 1.2 ** ((day - OCTOBER).days / 365)
            * (2 if day.weekday() == 5 else 1)
        )

    days = [
        OCTOBER - timedelta(days_ago) for days_ago in range(1, 700) if days_ago % 50
    ]
    rows = [(day, "steady", true_sales(day)) for day in days]
    edge_cases = [
        (OCTOBER, "steady", 1e9),
        (OCTOBER, "new", 1.0),
        (days[9], "refunds", -5.0),
        (days[0], "once", 7.0),
    ]

    forecasts = forecast_categories(
        make_df(spark, ACTUALS_SCHEMA, rows + edge_cases), OCTOBER, days=31
    )

    for day, forecast in collect_sorted_rows(
        forecasts.filter(col("category") == "steady"), "forecast_date", "forecast_sales"
    ):
        assert forecast == pytest.approx(true_sales(day), rel=0.04)
    assert collect_sorted_rows(forecasts.groupBy("category").count()) == [
        ("once", 31),
        ("refunds", 31),
        ("steady", 31),
    ]
    assert all(
        0 <= sales < 7
        for (sales,) in collect_sorted_rows(
            forecasts.filter("category != 'steady'"), "forecast_sales"
        )
    )


def test_forecast_has_no_lookback_limit(spark):
    days = [date(1, 1, 1), *(date(2021, 1, 1) + timedelta(n) for n in range(200))]
    forecasts = forecast_categories(
        make_df(spark, ACTUALS_SCHEMA, [(day, "old", 100.0) for day in days]),
        OCTOBER,
        days=3,
    )
    assert_same_rows(collect_sorted_rows(forecasts, "forecast_sales"), [(100.0,)] * 3)
