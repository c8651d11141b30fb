"""Per-user payment velocity checks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillflow.functions.times import MINUTE
from tillflow.operators.skew import join_dimension
from tillflow.operators.trailing import compute_rolling_sums
from tillflow.payments.retries import first_attempts
from tillflow.storage import materialize

USER_TIME_KEY = ("user_id", "transaction_ts")


def compute_rolling_activity(
    transactions: DataFrame, window_duration: timedelta = MINUTE
) -> DataFrame:
    """Count and sum payments over the trailing ``window_duration`` for each user and transaction timestamp."""
    valid_transactions = transactions.dropna(subset=USER_TIME_KEY)
    return compute_rolling_sums(
        valid_transactions,
        ["user_id"],
        "transaction_ts",
        window_duration,
        recent_count=lit(1),
        recent_amount=col("amount"),
    )


def find_velocity_alerts(
    payments: DataFrame, window_duration: timedelta = MINUTE, min_count: int = 5
) -> DataFrame:
    """Find transactions where the user's rolling payment count is at least ``min_count``. Retries are deduplicated."""
    deduplicated = first_attempts(payments.dropna(subset=["transaction_id"]))
    transactions = materialize(
        deduplicated.select("transaction_id", *USER_TIME_KEY, "amount"), "transactions"
    )
    bursts = compute_rolling_activity(transactions, window_duration).filter(
        col("recent_count") >= min_count
    )
    return join_dimension(
        transactions.drop("amount"), bursts, USER_TIME_KEY, "inner"
    ).select("transaction_id", *USER_TIME_KEY, "recent_count", "recent_amount")
