"""End-to-end tests for the CLI subcommands, using the smallest sample dataset."""

import json

import pytest

from tests.comparing import assert_matches_sql
from tillflow.cli import main
from tillflow.metrics.export import TIME_SERIES_TABLE
from tillflow.plans.catalog import load_reference_sql
from tillflow.sinks.index import BulkFileIndexSink

# In commands, @name expands to a sample table path and ~name to a path in the test's temporary directory.
JOBS_WITH_FOLDER_OUTPUT = [
    "merchant-totals --source @payment_messages --topic ~out --checkpoint ~c",
    "remove-retries --source @payment_messages --output ~out --checkpoint ~c",
    "partition-rates --source @payment_messages --warehouse ~out --checkpoint ~c",
    "watch-anomalies --source @payment_messages --topic ~out --checkpoint ~c",
    "validate-sales --sales @stored_sales --output ~out --quarantine ~q",
    "tier-sales --sales @stored_sales --output ~out --as-of 2025-01-01 --warm-days 7",
    "enrich-sales --source @sale_messages --shoppers @shoppers --products @products --output ~out --checkpoint ~c",
    "running-totals --source @sale_messages --output ~out --checkpoint ~c",
    "corrected-totals --source @sale_messages --output ~out --checkpoint ~c",
    "late-sales --source @sale_messages --warehouse ~out --checkpoint ~c",
    "assemble-logs --source @log_lines --output ~out --checkpoint ~c --finish",
    "watch-metric --source @metric_samples --topic ~out --checkpoint ~c --limit 1 --hold 20",
    "watch-alerts --source @metric_samples --topic ~out --checkpoint ~c",
    "target-uptime --readings @metric_samples --output ~out --every 30",
    "order-warehouse --source @order_events --output ~out --checkpoint ~c",
    "sliding-windows --source @shop_events --warehouse ~out --set-aside ~aside --checkpoint ~c",
    "track-sessions --source @shop_events --output ~out --set-aside ~aside --checkpoint ~c",
    "watch-carts --source @shop_events --topic ~out --checkpoint ~c --finish",
]


@pytest.fixture
def sample(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def run_job(spark, sample, tmp_path):
    def expand_placeholder(arg):
        if arg.startswith("@"):
            return f"{sample}/{arg[1:]}.parquet"
        return f"{tmp_path}/{arg[1:]}" if arg.startswith("~") else arg

    return lambda command: main([expand_placeholder(arg) for arg in command.split()])


@pytest.mark.parametrize(
    "command", JOBS_WITH_FOLDER_OUTPUT, ids=lambda command: command.split()[0]
)
def test_job_writes_rows(spark, run_job, tmp_path, command):
    run_job(command)
    output_df = spark.read.parquet(
        f"{tmp_path}/out", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    assert not output_df.isEmpty()


@pytest.mark.parametrize(
    ("job", "documents"),
    [
        ("ship-logs --tag site=north", 1),
        ("parse-logs --checkpoint ~c", 2),
        ("follow-logs --state ~s", 2),
    ],
)
def test_log_jobs_read_text_files(spark, run_job, tmp_path, job, documents):
    (tmp_path / "broker-1").mkdir()
    (tmp_path / "broker-1" / "server.log").write_text(
        "[noon] ERROR [Shelf] full\n\tat somewhere\n"
    )

    run_job(f"{job} --source ~broker-* --files *.log --index ~index")

    assert BulkFileIndexSink(spark, f"{tmp_path}/index").read().count() == documents


def test_trained_model_scores_payments(spark, run_job, tmp_path):
    review_args = "--reviews @payment_reviews --test-from 2025-03-15"
    run_job(f"train-fraud-model --messages @payment_messages {review_args} --model ~m")
    run_job("score-payments --messages @payment_messages --model ~m --output ~scores")

    assert "test_auc" in json.loads((tmp_path / "m" / "quality.json").read_text())
    assert not spark.read.parquet(f"{tmp_path}/scores").isEmpty()


def test_builtin_query_runs_by_name(spark, run_job, sample, tmp_path):
    run_job(f"query --name processing_latency --data {sample} --output ~result")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        load_reference_sql("processing_latency"),
        sample,
    )
