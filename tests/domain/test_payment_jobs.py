from statistics import mean, stdev
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import udf

from tests.building import at, delete_last_commit
from tests.comparing import collect_sorted_rows
from tests.domain.failures import run_batch_with_crashes
from tests.messages import messages, make_payment_message
from tillflow.payments.decoding import normalize_payments
from tillflow.payments.merchants import start_merchant_totals
from tillflow.payments.retries import (
    PAYMENTS_SCHEMA,
    SEEN_IDS_SCHEMA,
    start_payment_deduplication,
)
from tillflow.payments.topic_health import PARTITION_RATES_TABLE, start_partition_rates
from tillflow.risk.anomalies import (
    STREAMING_ANOMALIES_SCHEMA,
    extract_merchant_amounts,
    start_anomaly_detection,
)
from tillflow.sinks.tables import AppendTable
from tillflow.streaming.carry import CrossBatchState
from tillflow.streaming.runner import await_queries


def test_only_updated_merchants_are_republished_after_restart(source, topic, run):
    first_batch = messages(
        make_payment_message(amount=1, merchant="busy"),
        make_payment_message(amount=2, merchant="quiet"),
        None,
    )
    await_queries(start_merchant_totals(source.deliver(first_batch), topic, run))
    second_batch = messages(
        make_payment_message(amount=4, merchant="busy"), first_offset=3
    )
    await_queries(start_merchant_totals(source.deliver(second_batch), topic, run))
    delete_last_commit(run.checkpoint)
    for _ in range(2):
        await_queries(start_merchant_totals(source.stream(), topic, run))

    assert collect_sorted_rows(topic.read(), "msg_key", "payload") == [
        (None, '{"transactionCount":1}'),
        ("busy", '{"merchantId":"busy","totalAmount":1.0,"transactionCount":1}'),
        ("busy", '{"merchantId":"busy","totalAmount":5.0,"transactionCount":2}'),
        ("quiet", '{"merchantId":"quiet","totalAmount":2.0,"transactionCount":1}'),
    ]


def test_retry_refreshes_ttl_and_inactive_ids_expire(spark, source, run, output_path):
    output = AppendTable(spark, output_path, PAYMENTS_SCHEMA)

    def write_payments(*records):
        source.deliver(
            [
                (0, offset, at(hours=hours), None, make_payment_message(transaction_id))
                for offset, hours, transaction_id in records
            ]
        )

    def start_query():
        return start_payment_deduplication(
            normalize_payments(source.stream()), output, run
        )

    write_payments(
        (0, 0, "chain"), (1, 0, "silent"), (2, 0, "back"), (3, 0, None), (4, 0, None)
    )
    await_queries(start_query())
    write_payments(
        (5, 24, "chain"), (6, 24.001, "back"), (7, 48, "chain"), (8, 72.001, "chain")
    )
    run_batch_with_crashes(start_query, run)

    assert collect_sorted_rows(output.read(), "offset_no") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
        (6,),
        (8,),
    ]
    assert collect_sorted_rows(
        CrossBatchState(spark, run, SEEN_IDS_SCHEMA, ["transaction_id"]).read(),
        "transaction_id",
    ) == [("chain",)]


def test_deduplication_decodes_batch_once_and_avoids_anti_and_semi_joins(
    spark, source, run
):
    decode_count = spark.sparkContext.accumulator(0)
    append_calls = []

    @udf("double")
    def count_decodes(amount):
        decode_count.add(1)
        return amount

    def record_append(df, _):
        plan = df._jdf.queryExecution().executedPlan().toString()
        append_calls.append(
            (
                decode_count.value,
                "LeftAnti" in plan or "LeftSemi" in plan,
                collect_sorted_rows(df, "transaction_id"),
            )
        )

    for batch in (
        messages(make_payment_message("a"), make_payment_message("a")),
        messages(make_payment_message("a"), make_payment_message("b"), first_offset=2),
    ):
        payments = normalize_payments(source.deliver(batch)).withColumn(
            "amount", count_decodes("amount")
        )
        await_queries(
            start_payment_deduplication(payments, Mock(append=record_append), run)
        )

    assert append_calls == [(2, False, [("a",)]), (4, False, [("b",)])]
    assert decode_count.value == 4


@pytest.mark.parametrize("merging", [True, False])
def test_deduplication_handles_late_duplicate_and_malformed_messages(
    spark, source, run, output_path, monkeypatch, merging
):
    monkeypatch.setattr(
        "tillflow.sinks.tables.segments_to_keep",
        lambda sizes, *_: 0 if merging else len(sizes),
    )
    output = AppendTable(spark, output_path, PAYMENTS_SCHEMA)

    def make_record(partition, offset, hours, transaction_id):
        return (
            partition,
            offset,
            None if hours is None else at(hours=hours),
            None,
            make_payment_message(transaction_id),
        )

    batches = [
        [
            make_record(0, 0, 100, "ahead"),
            make_record(0, 1, 100, "untimed"),
            make_record(0, 2, 100, ""),
            *[make_record(0, 3, 100, None)] * 2,
        ],
        # These malformed payloads are synthetic.
        messages("{", "", None, first_offset=4),
        [
            *(
                make_record(1, offset, hours, "ahead")
                for offset, hours in enumerate([0, 50, 124, 149], 10)
            ),
            *(
                make_record(1, offset, hours, "untimed")
                for offset, hours in enumerate([None, None, 101], 20)
            ),
            make_record(1, 30, 101, ""),
            make_record(1, 31, 101, None),
            *[make_record(1, 32, 101, "copied")] * 2,
        ],
    ]
    for batch in batches:
        await_queries(
            start_payment_deduplication(
                normalize_payments(source.deliver(batch)), output, run
            )
        )

    assert collect_sorted_rows(output.read(), "offset_no") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (13,),
        (20,),
        (31,),
        (32,),
    ]


def test_anomaly_detection_requires_minimum_history_and_nonzero_variance(
    source, topic, run
):
    history = [1e9 + n % 3 for n in range(30)]
    histories = {"judged": history, "too few": history[1:], "all equal": [0.1] * 40}
    history_payloads = [
        make_payment_message(None, amount, merchant)
        for merchant in histories
        for amount in histories[merchant]
    ]

    def start_query():
        return start_anomaly_detection(
            extract_merchant_amounts(source.stream()), topic, run
        )

    source.deliver(messages(*history_payloads))
    await_queries(start_query())
    source.deliver(
        messages(
            *(make_payment_message(None, 1e9 + 9, merchant) for merchant in histories),
            first_offset=100
        )
    )
    run_batch_with_crashes(start_query, run)

    assert collect_sorted_rows(
        topic.payloads(STREAMING_ANOMALIES_SCHEMA),
        "merchant_id",
        "history_count",
        "z_score",
    ) == [
        (
            "judged",
            30,
            pytest.approx((1e9 + 9 - mean(history)) / stdev(history), rel=1e-12),
        )
    ]
