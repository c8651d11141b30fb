"""Lenient decoding of payment messages. A missing or invalid field becomes null without affecting other fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lower,
    regexp_extract,
    timestamp_millis,
    to_json,
    when,
)

from tillflow.functions.json_values import (
    build_struct_type,
    json_number,
    parse_json_object,
)
from tillflow.functions.logic import let
from tillflow.operators.rows import with_computed
from tillflow.schemas import POSITION_COLUMNS

# Maps the ten fields declared in the consumer's schema to their output columns.
DECLARED_FIELDS = {
    "transactionId": "transaction_id",
    "userId": "user_id",
    "merchantId": "merchant_id",
    "amount": "amount",
    "transactionTime": "transaction_ts",
    "transactionType": "transaction_type",
    "location": "location",
    "paymentMethod": "payment_method",
    "isInternational": "is_international",
    "currency": "currency",
}

# The field names that producers actually use for each column, in order of precedence.
FIELD_ALIASES = {
    "transaction_id": ("transactionId", "transaction_id"),
    "user_id": ("userId", "user_id"),
    "merchant_id": ("merchantId", "merchant_id"),
    "amount": ("amount",),
    "transaction_ts": ("transactionTime", "transaction_time"),
    "transaction_type": ("transactionType", "transaction_type"),
    "location": ("location",),
    "payment_method": ("paymentMethod", "payment_method"),
    "is_international": (
        "isInternational",
        "international",
        "IsInternational",
        "is_international_txn",
    ),
    "currency": ("currency",),
}

# Epoch values below the first limit are treated as seconds; values at or above the second limit are invalid.
_EPOCH_SECONDS_LIMIT = 10**11
_EPOCH_MILLIS_LIMIT = 10**13


def decode_payments(messages: DataFrame) -> DataFrame:
    """Decode every message using only the declared schema. Field aliases and other time units are not detected."""
    field_types = dict.fromkeys(DECLARED_FIELDS, "string") | {
        "amount": "variant",
        "transactionTime": "variant",
    }
    parsed = with_computed(
        messages, "sent", parse_json_object(messages, "payload", field_types)
    )
    flattened = parsed.select(*POSITION_COLUMNS, "sent.*").withColumnsRenamed(
        DECLARED_FIELDS
    )
    typed = flattened.withColumns(
        {name: json_number(col(name)) for name in ("amount", "transaction_ts")}
    )
    millis = col("transaction_ts")
    in_range = (millis >= 0) & (millis < _EPOCH_MILLIS_LIMIT)
    return typed.withColumn(
        "transaction_ts", when(in_range, timestamp_millis(floor(millis)))
    )


def normalize_payments(
    messages: DataFrame, columns: Sequence[str] = tuple(FIELD_ALIASES)
) -> DataFrame:
    """Normalize field names, types and time units across producers, dropping messages that are not JSON objects.

    Only the source fields for ``columns`` are decoded, so request just the columns that the job needs.
    """
    field_names = [name for column in columns for name in FIELD_ALIASES[column]]
    field_types = {
        name: "variant" if name == "amount" else "string" for name in field_names
    }
    # Two aliases differ only in case and Spark column names are case-insensitive, so name the fields by position.
    positional_types = {
        f"field_{field_names.index(name)}": dtype for name, dtype in field_types.items()
    }
    parsed = with_computed(
        messages,
        "sent",
        parse_json_object(messages, "payload", field_types).cast(
            build_struct_type(positional_types)
        ),
    )

    def normalize_column(column: str) -> Column:
        sent = coalesce(
            *(f"sent.field_{field_names.index(name)}" for name in FIELD_ALIASES[column])
        )
        return (
            _FIELD_PARSERS[column](sent) if column in _FIELD_PARSERS else sent
        ).alias(column)

    return parsed.filter(col("sent").isNotNull()).select(
        *POSITION_COLUMNS, "received_at", *map(normalize_column, columns)
    )


def _parse_amount(sent: Column) -> Column:
    quoted_number = regexp_extract(to_json(sent), r'^"(-?\d+(?:\.\d+)?)"\z', 1)
    return coalesce(json_number(sent), quoted_number.try_cast("double"))


def _parse_epoch_time(text: Column) -> Column:
    def to_millis(epoch: Column) -> Column:
        millis = when(epoch < _EPOCH_SECONDS_LIMIT, epoch * 1000).when(
            epoch < _EPOCH_MILLIS_LIMIT, epoch
        )
        return when(epoch % 1 == 0, millis.cast("bigint"))

    is_number = text.rlike(r"^\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z")
    return timestamp_millis(let(when(is_number, text.try_cast("double")), to_millis))


def _parse_boolean(text: Column) -> Column:
    return when(lower(text) == "true", True).when(lower(text) == "false", False)


_FIELD_PARSERS = {
    "amount": _parse_amount,
    "transaction_ts": _parse_epoch_time,
    "is_international": _parse_boolean,
}
