"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import pytest

from tillflow.plans.catalog import discover_queries

QUERIES = discover_queries()


@pytest.fixture
def final_plan(spark, data_root):
    def get_final_plan(name):
        result_df = QUERIES[name](spark, f"{data_root}/sf0.001")
        result_df.collect()
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )

    return get_final_plan


@pytest.mark.parametrize(
    "name", ["merchant_totals", "merchant_net_by_currency", "approx_distinct_payers"]
)
def test_payload_is_parsed_once_without_python_udfs(final_plan, name):
    plan = final_plan(name)
    assert plan.count("from_json") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["period_comparison", "log_search", "exception_summary", "throughput_overall"],
)
def test_query_branches_share_one_file_scan(final_plan, name):
    assert final_plan(name).count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_sales", 0),
        ("merchant_totals", 1),
        ("transaction_metrics", 1),
        ("discount_attribution", 2),
    ],
)
def test_no_unnecessary_shuffles(final_plan, name, shuffles):
    assert final_plan(name).count("- Exchange ") == shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(final_plan):
    plan = final_plan("peak_hours")
    assert "EqualTo(event_type,purchase)" in plan
    assert "page_path" not in plan


def test_top_products_applies_window_group_limit_before_shuffle(final_plan):
    assert "row_number(), 5, Partial" in final_plan("top_products")
