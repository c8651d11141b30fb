"""Tests for sale and payment decoding. The malformed messages are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from tests.building import at, make_df
from tests.comparing import collect_sorted_rows
from tests.messages import messages, make_payment_message, sale
from tillflow.payments.decoding import decode_payments, normalize_payments
from tillflow.payments.topic_health import profile_fields
from tillflow.sales.decoding import SALE_COLUMNS, decode_sales, inspect_messages
from tillflow.sales.encoding import sale_messages
from tillflow.schemas import MESSAGES_SCHEMA, SALES_SCHEMA


def decode_payloads(decode, spark, payloads, *columns):
    """Decode the payloads and return the selected columns in offset order."""
    rows = collect_sorted_rows(
        decode(make_df(spark, MESSAGES_SCHEMA, messages(*payloads))),
        "offset_no",
        *columns,
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def test_rejected_sale_reports_first_failed_validation(spark):
    expected_reasons = {
        None: "empty",
        "": "empty",
        " ": "not_object",
        f"[{sale()}]": "not_object",
        sale() + " trailing": "not_object",
        sale() + sale(): "not_object",
        sale()[:-1] + ",}": "not_object",
        sale().replace("10.0", "010.0"): "not_object",
        sale().replace("10.0", "NaN"): "not_object",
        sale(TransactionId="x", productPrice="1"): "unknown_field",
        sale(None, productPrice="1"): "wrong_type",
        sale(productQuantity=1.0): "wrong_type",
        sale(productQuantity=2**31): "wrong_type",
        sale(currency=True): "wrong_type",
        sale(7): "wrong_type",
        sale(None, day="never"): "missing_id",
        "{}": "missing_id",
        sale(day="2025-02-29"): "bad_time",
        sale(transactionDate="2025-01-01T10:00:60Z"): "bad_time",
        sale(transactionDate="2025-01-01T10:00:00.1234567Z"): "bad_time",
        sale(transactionDate="2025-01-01T10:00:00Z\n"): "bad_time",
        sale(productQuantity=-(2**31), productPrice=1e21): None,
        f"\n {sale('')} \n": None,
        sale().replace("totalAmount", "\\u0074otalAmount"): None,
    }
    assert decode_payloads(inspect_messages, spark, expected_reasons, "reason") == list(
        expected_reasons.values()
    )


def test_parses_sale_timestamps_with_utc_offsets_or_missing_minutes(strained):
    cases = {
        "2025-03-01T05:30:00.5+05:30": (at(0.5), False),
        "2025-03-01T12:34.549000": (at(34.549, hours=12), True),
        "2025-03-01T12:34:549000+0000": (at(34.549, hours=12), True),
    }
    payloads = [sale(transactionDate=text) for text in cases]
    assert decode_payloads(
        decode_sales, strained, payloads, "transaction_date", "minute_missing"
    ) == list(cases.values())


def test_strict_decoding_raises_on_rejected_message(spark):
    assert (
        decode_sales(
            make_df(spark, MESSAGES_SCHEMA, messages(sale())), strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="offset 1 was rejected: missing_id"):
        decode_sales(
            make_df(spark, MESSAGES_SCHEMA, messages(sale(), "{}")), strict=True
        ).count()


def test_sale_encoding_round_trips(strained):
    row = (
        "t",
        None,
        '24" \\ é\n🫖',
        " Tea ",
        0.1,
        3,
        "",
        0.1 * 3,
        "USD",
        None,
        at(0.000001),
        "card",
    )
    ((key, payload),) = collect_sorted_rows(
        sale_messages(make_df(strained, SALES_SCHEMA, [row]), key="currency")
    )

    assert key == "USD"
    assert json.loads(payload)["transactionDate"] == "2025-03-01T00:00:00.000001Z"
    assert decode_payloads(decode_sales, strained, [payload], *SALE_COLUMNS) == [row]


def test_declared_payment_schema_decodes_fields_independently(spark):
    payloads = [
        make_payment_message(
            amount="12.5", transactionTime=1500.9, isInternational=True
        ),
        '{"merchant_id": "m", "amount": 3, "transactionTime": "5", "terminal": {"merchantId": "inner"}}',
        make_payment_message()[:-1],
    ]
    columns = ("merchant_id", "amount", "transaction_ts", "is_international")
    assert decode_payloads(decode_payments, spark, payloads, *columns) == [
        ("m", None, datetime.fromtimestamp(1.5, UTC), "true"),
        (None, 3.0, None, None),
        (None, None, None, None),
    ]


def test_amount_normalization_accepts_only_numbers_and_decimal_strings(spark):
    expected_amounts = {
        "-1.50": -1.5,
        1e21: 1e21,
        "1e3": None,
        " 1": None,
        "1.": None,
        "NaN": None,
        True: None,
    }
    payloads = [
        make_payment_message(amount=raw_amount) for raw_amount in expected_amounts
    ]
    assert decode_payloads(normalize_payments, spark, payloads, "amount") == list(
        expected_amounts.values()
    )


def test_uses_first_non_null_field_alias_even_if_invalid(spark):
    epoch_seconds = int(at().timestamp())
    payloads = [
        make_payment_message(
            transactionTime=None,
            transaction_time=str(epoch_seconds),
            IsInternational="True",
        ),
        make_payment_message(
            transactionTime=epoch_seconds * 1000 + 250,
            isInternational=False,
            IsInternational="True",
        ),
        make_payment_message(
            transactionTime="soon",
            transaction_time=epoch_seconds,
            international=1,
            is_international_txn=True,
        ),
    ]
    assert decode_payloads(
        normalize_payments, spark, payloads, "transaction_ts", "is_international"
    ) == [
        (at(), True),
        (at(0.25), False),
        (None, None),
    ]


def test_field_profile_counts_duplicate_keys_once_per_message(spark):
    profile = profile_fields(
        make_df(
            spark, MESSAGES_SCHEMA, messages('{"amount": 1, "amount": 2}', "{}", None)
        )
    )
    assert collect_sorted_rows(profile, "field_name", "json_type", "messages") == [
        (None, "invalid", 1),
        ("amount", "number", 1),
    ]


def test_json_injection_cannot_escape_payload_envelope(spark):
    malicious_payloads = [
        '{"merchantId":"m","amount":5}],"x":[1',
        '{"merchantId":"a","amount":1}],"body":[{"merchantId":"b","amount":9}',
        '{"merchantId":"a"},{"merchantId":"b"}],"x":[1',
        '{"merchantId":"a"},{}]}',
        sale(productPrice="cheap", colour="red") + '],"body":[{}',
    ]
    assert decode_payloads(
        decode_payments, spark, malicious_payloads, "merchant_id", "amount"
    ) == [(None, None)] * len(malicious_payloads)
    assert (
        decode_payloads(normalize_payments, spark, malicious_payloads, "merchant_id")
        == []
    )
    assert decode_payloads(inspect_messages, spark, malicious_payloads, "reason") == [
        "not_object"
    ] * len(malicious_payloads)
    assert collect_sorted_rows(
        profile_fields(make_df(spark, MESSAGES_SCHEMA, messages(*malicious_payloads))),
        "json_type",
    ) == [("invalid",)]


def test_nested_duplicate_keys_are_allowed_in_new_session(spark):
    session = spark.newSession()
    payloads = ['{"merchantId":"m","amount":{"a":1,"a":2}}']
    assert decode_payloads(
        decode_payments, session, payloads, "merchant_id", "amount"
    ) == [("m", None)]
    assert decode_payloads(
        normalize_payments, session, payloads, "merchant_id", "amount"
    ) == [("m", None)]
    assert decode_payloads(
        lambda df: normalize_payments(df, ["merchant_id"]),
        session,
        payloads,
        "merchant_id",
    ) == ["m"]
    with_sale_field = [*payloads, '{"totalAmount":{"a":1,"a":2}}']
    assert decode_payloads(inspect_messages, session, with_sale_field, "reason") == [
        "unknown_field",
        "wrong_type",
    ]
    profile = profile_fields(make_df(session, MESSAGES_SCHEMA, messages(*payloads)))
    assert collect_sorted_rows(profile, "field_name", "json_type") == [
        ("amount", "object"),
        ("merchantId", "string"),
    ]


def test_parses_integral_epoch_timestamps_in_any_notation(spark):
    epoch_literals = [
        "1740787200000.0",
        "1.7407872E12",
        '"1740787200.0"',
        "1740787200.5",
        "1e999",
        "-1",
    ]
    payloads = [f'{{"transactionTime":{literal}}}' for literal in epoch_literals]
    assert decode_payloads(normalize_payments, spark, payloads, "transaction_ts") == [
        at(),
        at(),
        at(),
        None,
        None,
        None,
    ]
