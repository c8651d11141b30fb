"""Test approximate and ML queries, which have no reference SQL, against exact results and held-out data."""

from math import ceil, floor

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.plans.awkward_tables import write_tables
from tillflow.plans.catalog import expand_sql
from tillflow.plans.payments.queries import (
    approx_distinct_payers,
    approx_latency_percentiles,
)
from tillflow.plans.reports.queries import sales_forecast
from tillflow.plans.risk.queries import fraud_scores


@pytest.fixture
def large_sample(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["sample", "awkward"])
def tables(request, large_sample, tmp_path):
    return large_sample if request.param == "sample" else write_tables(tmp_path, seed=2)


def run_sql(data_dir, sql, result_df=None):
    """Run SQL on the input tables in DuckDB, registering ``result_df`` as the ``result`` view if given."""
    with connect_duckdb(data_dir) as connection:
        if result_df is not None:
            connection.register("result", result_df.toArrow())
        return connection.sql(expand_sql(sql)).fetchall()


def test_approx_latency_percentiles_rank_error_is_within_half_percent(spark, tables):
    exact_sql = """-- uses: normalize_payments
        SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
            list_sort(list((epoch_us(received_at) - epoch_us(transaction_ts)) / 1000))
        FROM normalize_payments WHERE transaction_ts IS NOT NULL GROUP BY ROLLUP (hour_start)
    """
    latencies_by_hour = dict(run_sql(tables, exact_sql))

    for hour, payment_count, *estimates in collect_sorted_rows(
        approx_latency_percentiles(spark, tables)
    ):
        latencies = latencies_by_hour.pop(hour)
        assert payment_count == len(latencies)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(floor((quantile - 0.005) * payment_count), 1)
            max_rank = min(ceil((quantile + 0.005) * payment_count) + 1, payment_count)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]
    assert not latencies_by_hour


def test_approx_distinct_payers_error_is_within_five_percent(spark, tables):
    exact_sql = """-- uses: normalize_payments
        SELECT merchant_id, [count(*), count(DISTINCT user_id)] FROM normalize_payments
        WHERE merchant_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ROLLUP (merchant_id)
    """
    counts_by_merchant = dict(run_sql(tables, exact_sql))

    for merchant_id, payment_count, payer_count in collect_sorted_rows(
        approx_distinct_payers(spark, tables)
    ):
        exact_payment_count, exact_payer_count = counts_by_merchant.pop(merchant_id)
        assert payment_count == exact_payment_count
        assert payer_count == pytest.approx(exact_payer_count, rel=0.05)
    assert not counts_by_merchant


def test_fraud_scores_exceed_auc_threshold_on_test_set(spark, large_sample):
    scored_df = fraud_scores(spark, large_sample)
    labels_sql = """-- uses: first_attempts
        SELECT transaction_id,
            CASE WHEN reviewed_at < '2025-03-15' THEN 'train' WHEN is_fraud IS NULL THEN 'unlabelled' ELSE 'test' END
                AS data_split,
            is_fraud
        FROM first_attempts LEFT JOIN (FROM payment_reviews WHERE is_fraud IS NOT NULL) USING (transaction_id)
        WHERE transaction_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
    """
    assert_matches_sql(
        scored_df.drop("fraud_score"), expand_sql(labels_sql), large_sample
    )

    scores_pdf = scored_df.toArrow().to_pandas()
    test_scores = scores_pdf[scores_pdf["data_split"] == "test"].groupby("is_fraud")[
        "fraud_score"
    ]
    positive_scores = test_scores.get_group(True).to_numpy()
    negative_scores = test_scores.get_group(False).to_numpy()
    assert scores_pdf["fraud_score"].between(0, 1).all()
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.8


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_sample):
    errors_sql = """-- uses: sales_per_category
        SELECT sum(abs(forecast_sales - coalesce(actual.total_sales, 0))),
            sum(abs(coalesce(last_week.total_sales, 0) - coalesce(actual.total_sales, 0)))
        FROM result
        LEFT JOIN sales_per_category actual ON (actual.category, actual.sales_date) = (result.category, forecast_date)
        LEFT JOIN sales_per_category last_week
            ON (last_week.category, isodow(last_week.sales_date)) = (result.category, isodow(forecast_date))
            AND last_week.sales_date BETWEEN '2024-09-24' AND '2024-09-30'
    """
    ((model_error, baseline_error),) = run_sql(
        large_sample, errors_sql, sales_forecast(spark, large_sample)
    )

    assert model_error < 0.9 * baseline_error
