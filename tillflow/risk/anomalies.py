"""Detect anomalous payment amounts per merchant. Retries, refunds and all currencies are included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnan,
    lit,
    min_by,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.clipping import compute_sigma_clipped_stats
from tillflow.operators.ordered import BlockedWindow, RunningSum
from tillflow.operators.skew import join_dimension
from tillflow.payments.decoding import normalize_payments
from tillflow.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from tillflow.session import cached
from tillflow.sinks.topics import TopicSink, to_keyed_json
from tillflow.streaming.carry import CrossBatchState
from tillflow.streaming.runner import StreamRun

_PAYMENT_SCHEMA = "partition_no bigint, offset_no bigint, transaction_id string, merchant_id string, amount double"
_PAYMENT_COLUMNS = (*POSITION_COLUMNS, "transaction_id", "merchant_id", "amount")
ANOMALIES_SCHEMA = f"{_PAYMENT_SCHEMA}, merchant_mean double, z_score double"
STREAMING_ANOMALIES_SCHEMA = f"{_PAYMENT_SCHEMA}, history_count bigint, z_score double"

# Amounts are shifted by the merchant's first amount (origin) before summing. This keeps the variance
# numerically stable when amounts are large and close together, and exactly 0 when they are all equal.
_HISTORY_SCHEMA = "merchant_id string, origin double, payments bigint, distances double, squares double"


def extract_merchant_amounts(messages: DataFrame) -> DataFrame:
    """Normalize ``messages`` and keep payments with a non-null merchant and amount."""
    payments = normalize_payments(messages, ["transaction_id", "merchant_id", "amount"])
    return payments.filter(col("merchant_id").isNotNull() & col("amount").isNotNull())


def find_anomalies(payments: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Return payments more than ``z_threshold`` sample standard deviations from their merchant's mean."""
    merchant_stats = payments.groupBy("merchant_id").agg(
        avg("amount").alias("merchant_mean"),
        when(F.min("amount") < F.max("amount"), stddev_samp("amount")).alias(
            "deviation"
        ),
    )
    z_score = try_divide(col("amount") - col("merchant_mean"), "deviation")
    return (
        join_dimension(
            payments,
            merchant_stats.dropna(subset=["deviation"]),
            ["merchant_id"],
            "inner",
        )
        .select(*_PAYMENT_COLUMNS, "merchant_mean", z_score.alias("z_score"))
        .filter(_is_outlier(z_threshold))
    )


def publish_anomalies(
    payments: DataFrame, topic: TopicSink, batch_name: str, z_threshold: float = 3
) -> None:
    """Publish the anomalies in ``payments``, keyed by merchant."""
    with cached(payments):
        topic.publish(
            to_keyed_json(find_anomalies(payments, z_threshold), "merchant_id"),
            batch_name,
        )


def start_anomaly_detection(
    payments: DataFrame,
    topic: TopicSink,
    run: StreamRun,
    *,
    z_threshold: float = 3,
    min_history: int = 30,
) -> StreamingQuery:
    """Start a query that scores each payment against only its merchant's prior payments and publishes outliers."""
    state = CrossBatchState(
        payments.sparkSession, run, _HISTORY_SCHEMA, ["merchant_id"]
    )
    shifted_amount = col("amount") - col("origin")
    sum_terms = {
        "payments": lit(1),
        "distances": shifted_amount,
        "squares": shifted_amount * shifted_amount,
    }

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(
            _get_initial_histories(batch, state.read_for(batch))
        ) as initial_state:
            batch_with_state = join_dimension(batch, initial_state, ["merchant_id"])
            prefix_sums = BlockedWindow.balanced(
                batch, ["merchant_id"], ARRIVAL_ORDER
            ).annotate(
                batch_with_state,
                **{
                    f"{name}_ahead": RunningSum(term, inclusive=False)
                    for name, term in sum_terms.items()
                },
            )
            histories = prefix_sums.withColumns(
                {name: col(name) + col(f"{name}_ahead") for name in sum_terms}
            )
            anomalies = _compute_z_scores(
                histories.filter(col("payments") >= min_history)
            ).filter(_is_outlier(z_threshold))
            topic.publish(to_keyed_json(anomalies, "merchant_id"), batch_name)

            updated_state = batch_with_state.groupBy("merchant_id", "origin").agg(
                *(
                    (F.max(name) + F.sum(term)).alias(name)
                    for name, term in sum_terms.items()
                )
            )
            state.update(updated_state, batch_name)

    return state.start(payments, process_batch)


def compute_robust_baselines(payments: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Compute each merchant's mean and standard deviation after sigma clipping until no outliers remain."""
    return compute_sigma_clipped_stats(
        payments, "merchant_id", "amount", z_threshold
    ).withColumnsRenamed(
        {"row_count": "payments", "mean": "mean_amount", "stddev": "stddev_amount"}
    )


def _get_initial_histories(batch: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Return the starting state for each merchant in the batch, initializing it for new merchants."""
    first_amounts = batch.groupBy("merchant_id").agg(
        min_by("amount", struct(*ARRIVAL_ORDER)).alias("first_amount")
    )
    return first_amounts.join(previous_state, "merchant_id", "left").select(
        "merchant_id",
        coalesce("origin", "first_amount").alias("origin"),
        *(
            zeroifnull(name).alias(name)
            for name in ("payments", "distances", "squares")
        ),
    )


def _compute_z_scores(histories: DataFrame) -> DataFrame:
    count = col("payments")
    shifted_mean = try_divide("distances", count)
    variance = try_divide(col("squares") - col("distances") * shifted_mean, count - 1)
    z_score = try_divide(col("amount") - col("origin") - shifted_mean, sqrt(variance))
    return histories.select(
        *_PAYMENT_COLUMNS, count.alias("history_count"), z_score.alias("z_score")
    )


def _is_outlier(z_threshold: float) -> Column:
    return (F.abs("z_score") > z_threshold) & ~isnan("z_score")
