"""Fraud scoring with logistic regression trained on analyst labels."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from tillflow.functions.times import utc_hour
from tillflow.operators.rows import last_per_key
from tillflow.operators.skew import join_dimension
from tillflow.payments.merchants import is_refund
from tillflow.payments.retries import first_attempts
from tillflow.risk.velocity import USER_TIME_KEY, compute_rolling_activity
from tillflow.sinks.quality import report_quality_metrics
from tillflow.storage import materialize

FEATURES = (
    "magnitude",
    "above_merchant",
    "above_user",
    "velocity",
    "burst_share",
    "user_activity",
    "lacks_amount",
    "is_refund",
    "day_part",
    "is_international",
    "payment_method",
    "currency",
)

_ENTITY_TYPES = ("merchant", "user")
_NUM_HASHED_FEATURES = 1 << 12
_HOURS_PER_DAY_PART = 6


def prepare_transactions(payments: DataFrame) -> DataFrame:
    """Keep the first message per transaction ID and add ``magnitude``, the log-scaled absolute amount."""
    deduplicated = first_attempts(payments.dropna(subset=["transaction_id"]))
    log_amount = log1p(F.abs("amount"))
    return materialize(
        deduplicated.withColumn(
            "magnitude", when(log_amount < float("inf"), log_amount)
        ),
        "transactions",
    )


def compute_entity_profiles(transactions: DataFrame) -> dict[str, DataFrame]:
    """Compute the mean ``magnitude`` and transaction count per merchant and per user."""

    def compute_profile(entity_type: str) -> DataFrame:
        aggregates = avg("magnitude").alias(f"{entity_type}_magnitude"), count(
            "*"
        ).alias(f"{entity_type}_payments")
        return materialize(
            transactions.groupBy(f"{entity_type}_id").agg(*aggregates),
            f"{entity_type}-habits",
        )

    return {entity_type: compute_profile(entity_type) for entity_type in _ENTITY_TYPES}


def build_payment_features(
    transactions: DataFrame, profiles: Mapping[str, DataFrame]
) -> DataFrame:
    """Build features for each transaction without using fraud labels.

    Features cover the payment's own fields, its amount relative to the merchant and user ``profiles``,
    and the user's payment count in ``transactions`` over the trailing minute.
    """
    enriched = join_dimension(
        transactions,
        compute_rolling_activity(transactions).filter("recent_count > 1"),
        USER_TIME_KEY,
    )
    for entity_type in _ENTITY_TYPES:
        enriched = join_dimension(
            enriched,
            profiles[entity_type],
            [f"{entity_type}_id"],
            sample_from=transactions,
        )

    def to_numeric_feature(value: Column) -> Column:
        return zeroifnull(value).cast("double")

    hour = utc_hour(coalesce("transaction_ts", "received_at"))
    return enriched.select(
        "transaction_id",
        to_numeric_feature(col("magnitude")).alias("magnitude"),
        to_numeric_feature(col("magnitude") - col("merchant_magnitude")).alias(
            "above_merchant"
        ),
        to_numeric_feature(col("magnitude") - col("user_magnitude")).alias(
            "above_user"
        ),
        to_numeric_feature(log("recent_count")).alias("velocity"),
        to_numeric_feature(
            col("recent_count") / greatest("user_payments", "recent_count")
        ).alias("burst_share"),
        to_numeric_feature(log("user_payments")).alias("user_activity"),
        col("amount").isNull().alias("lacks_amount"),
        is_refund().alias("is_refund"),
        floor(hour / _HOURS_PER_DAY_PART).cast("string").alias("day_part"),
        "is_international",
        "payment_method",
        "currency",
    )


def with_fraud_labels(
    features: DataFrame, reviews: DataFrame, test_start: datetime
) -> DataFrame:
    """Add each transaction's latest non-null ``is_fraud`` label and its ``data_split``.

    Labels assigned before ``test_start`` go to the training set and the rest to the test set.
    """
    resolved_reviews = reviews.dropna(subset=["is_fraud"])
    labels = last_per_key(
        resolved_reviews, ["transaction_id"], ["reviewed_at", "review_id"]
    ).select(
        "transaction_id",
        when(col("reviewed_at") < test_start, "train")
        .otherwise("test")
        .alias("data_split"),
        "is_fraud",
    )
    return features.join(labels, "transaction_id", "left").fillna(
        "unlabelled", ["data_split"]
    )


class FraudModel:
    """A logistic regression model and the training-time entity profiles used to score new payments."""

    def __init__(
        self, regression: LogisticRegressionModel, profiles: Mapping[str, DataFrame]
    ):
        self._regression = regression
        self._habits = profiles

    @classmethod
    def train(
        cls, labelled: DataFrame, profiles: Mapping[str, DataFrame]
    ) -> FraudModel:
        """Fit a model on the ``train`` split of the output of ``with_fraud_labels``."""
        training_set = _with_feature_vector(
            labelled.filter(col("data_split") == "train")
        ).select("features", col("is_fraud").cast("double").alias("label"))
        # Add one all-zero example per class so the fit is defined with few labels or only one class.
        zero_rows = labelled.sparkSession.range(2, numPartitions=1).withColumn(
            "blank", lit(0.0)
        )
        pseudo_examples = (
            _create_hasher(["blank"])
            .transform(zero_rows)
            .select("features", col("id").cast("double"))
        )
        estimator = LogisticRegression(
            regParam=0.01, maxIter=30, tol=1e-4, family="binomial"
        )
        return cls(estimator.fit(training_set.union(pseudo_examples)), profiles)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        profiles = {
            entity_type: spark.read.parquet(f"{path}/{entity_type}_habits")
            for entity_type in _ENTITY_TYPES
        }
        return cls(LogisticRegressionModel.load(path), profiles)

    def save(self, path: str) -> None:
        self._regression.save(path)
        for entity_type, profile in self._habits.items():
            profile.write.parquet(f"{path}/{entity_type}_habits")

    def score(self, payments: DataFrame) -> DataFrame:
        """Return features and a ``fraud_score`` from 0 to 1 for each transaction in the normalized ``payments``."""
        return self.score_features(
            build_payment_features(prepare_transactions(payments), self._habits)
        )

    def score_features(self, features: DataFrame) -> DataFrame:
        predictions = self._regression.transform(_with_feature_vector(features))
        return predictions.select(
            *features.columns, vector_to_array("probability")[1].alias("fraud_score")
        )


def train_and_report(
    payments: DataFrame, reviews: DataFrame, test_start: datetime, model_dir: str
) -> DataFrame:
    """Train a model, save it and its holdout metrics to a new ``model_dir``, and score every transaction."""
    transactions = prepare_transactions(payments)
    profiles = compute_entity_profiles(transactions)
    labelled = materialize(
        with_fraud_labels(
            build_payment_features(transactions, profiles), reviews, test_start
        ),
        "features",
    )
    model = FraudModel.train(labelled, profiles)
    model.save(model_dir)
    predictions = model.score_features(labelled).select(
        "transaction_id", "data_split", "is_fraud", "fraud_score"
    )
    report_quality_metrics(
        payments.sparkSession, model_dir, evaluate_holdout(predictions)
    )
    return predictions


def evaluate_holdout(predictions: DataFrame) -> dict:
    """Return the test set's class counts and ROC AUC. The AUC is None unless both classes are present."""
    test_set = predictions.filter(col("data_split") == "test").select(
        "fraud_score", col("is_fraud").cast("double").alias("label")
    )
    fraud_count, non_fraud_count = test_set.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", numBins=0)
    auc = evaluator.evaluate(test_set) if fraud_count and non_fraud_count else None
    return {
        "test_frauds": fraud_count,
        "test_non_frauds": non_fraud_count,
        "test_auc": auc,
    }


def _create_hasher(columns: list[str]) -> FeatureHasher:
    return FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=columns, outputCol="features"
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    """Add the hashed feature vector. Hashing needs no vocabulary, so it handles payment methods unseen in training."""
    return _create_hasher(list(FEATURES)).transform(features)
