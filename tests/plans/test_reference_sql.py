"""Check each built-in query against its reference SQL, where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import STRESS_SETTINGS, create_session
from tests.comparing import assert_matches_sql
from tests.plans.awkward_tables import write_tables
from tillflow.plans.catalog import discover_queries, load_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = sorted(
    name for name in QUERIES if load_reference_sql(name)
)
ESTIMATES_AND_MODELS = {
    "approx_distinct_payers",
    "approx_latency_percentiles",
    "fraud_scores",
    "sales_forecast",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because each small query uses only one core."""
    datasets = {
        "sample": (f"{data_root}/sf0.01", {}),
        "awkward": (
            write_tables(tmp_path_factory.mktemp("awkward"), seed=1),
            STRESS_SETTINGS,
        ),
    }

    def compare(name: str, tables: str) -> None:
        data_dir, spark_conf = datasets[tables]
        assert_matches_sql(
            QUERIES[name](create_session(spark, spark_conf), data_dir),
            load_reference_sql(name),
            data_dir,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
