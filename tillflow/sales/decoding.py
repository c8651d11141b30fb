"""Strict decoding of sale messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    format_string,
    from_json,
    greatest,
    length,
    lit,
    map_entries,
    raise_error,
    regexp_replace,
    struct,
    transform,
    when,
)

from tillflow.functions.json_values import (
    build_struct_type,
    json_int,
    json_type,
    parse_json_object,
)
from tillflow.operators.rows import with_computed
from tillflow.schemas import MESSAGES_SCHEMA

# Maps the twelve JSON fields of a sale message to their warehouse columns.
SALE_FIELDS = {
    "transactionId": "transaction_id",
    "productId": "product_id",
    "productName": "product_name",
    "productCategory": "product_category",
    "productPrice": "product_price",
    "productQuantity": "product_quantity",
    "productBrand": "product_brand",
    "totalAmount": "total_amount",
    "currency": "currency",
    "customerId": "customer_id",
    "transactionDate": "transaction_date",
    "paymentMethod": "payment_method",
}
SALE_COLUMNS = tuple(SALE_FIELDS.values())

DEAD_LETTERS_SCHEMA = f"{MESSAGES_SCHEMA}, reason string"

_FIELD_TYPES = dict.fromkeys(SALE_FIELDS, "string") | {
    "productPrice": "double",
    "productQuantity": "int",
    "totalAmount": "double",
}
NUMBER_FIELDS = [name for name, dtype in _FIELD_TYPES.items() if dtype != "string"]
# Regexes for the common JSON representations of each type.
_JSON_VALUE_PATTERNS = {
    "string": r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"',
    "double": r"-?(?:0|[1-9]\d{0,20})(?:\.\d{1,20})?",
    "int": r"-?(?:0|[1-9]\d{0,8})",
}

_DATE_HOUR_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d"
_FULL_TIME_PATTERN = (
    rf"^{_DATE_HOUR_PATTERN}:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)\z"
)
# Some POS terminals omit the minutes: 12:34.549000 and 12:34:549000+0000 both mean hour 12, second 34.549.
_TIME_WITHOUT_MINUTES_PATTERN = (
    rf"^({_DATE_HOUR_PATTERN}):(\d\d)(?:\.(\d{{6}})|:(\d{{6}})\+0000)\z"
)


def decode_sales(messages: DataFrame, *, strict: bool = False) -> DataFrame:
    """Decode valid messages into typed sales. If ``strict``, an invalid message fails the job."""
    return get_accepted_sales(inspect_messages(messages), strict=strict)


def inspect_messages(
    messages: DataFrame, max_text_length: int | None = None
) -> DataFrame:
    """Decode and validate each message, adding a rejection ``reason`` that is null for valid messages.

    A valid message is a single JSON object containing only correctly typed sale fields, with an ID, a
    valid timestamp and no string longer than ``max_text_length``. Only rejected messages keep their
    ``payload``, which halves the size of a cached batch.
    """
    parsed = with_computed(
        messages, "sale", from_json("payload", build_struct_type(_FIELD_TYPES))
    )
    sale = col("sale")
    with_timestamp = with_computed(parsed, "time", _parse_time(sale["transactionDate"]))

    # Fast path: one regex validates almost all payloads, so only the rest need field-by-field checks.
    checks = [
        when(col("payload").isNull() | (col("payload") == ""), "empty"),
        when(
            ~col("payload").rlike(_build_fast_path_pattern()),
            _schema_violation(parse_json_object(messages, "payload")),
        ),
        when(sale["transactionId"].isNull(), "missing_id"),
        when(col("time.instant").isNull(), "bad_time"),
    ]
    if max_text_length is not None:
        lengths = [length(sale[name]) for name in _fields_of_type("string")]
        checks.append(when(greatest(*lengths) > max_text_length, "too_long"))
    return (
        with_computed(with_timestamp, "reason", coalesce(*checks))
        .select(*messages.columns, "sale.*", "time.*", "reason")
        .withColumns(
            {
                "transactionDate": col("instant"),
                "payload": when(col("reason").isNotNull(), col("payload")),
            }
        )
        .drop("instant")
        .fillna(0, NUMBER_FIELDS)
        .withColumnsRenamed(SALE_FIELDS)
    )


def get_accepted_sales(inspected: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the accepted sales from inspected messages, with their topic partition and offset."""
    is_accepted = col("reason").isNull()
    if strict:
        error_message = format_string(
            "sale message at partition %d, offset %d was rejected: %s",
            "partition_no",
            "offset_no",
            "reason",
        )
        is_accepted = when(is_accepted, True).otherwise(raise_error(error_message))
    return inspected.filter(is_accepted).select(
        "partition_no", "offset_no", "received_at", *SALE_COLUMNS, "minute_missing"
    )


def get_rejected_messages(inspected: DataFrame) -> DataFrame:
    """Return rejected messages with their original payload and reason, so they can be fixed and replayed."""
    return inspected.filter(col("reason").isNotNull()).select(
        "partition_no", "offset_no", "received_at", "msg_key", "payload", "reason"
    )


def _fields_of_type(*dtypes: str) -> list[str]:
    return [name for name, dtype in _FIELD_TYPES.items() if dtype in dtypes]


def _build_fast_path_pattern() -> str:
    """Build a regex that matches only payloads conforming to the schema, though not all of them."""
    member_pattern = "|".join(
        f'"(?:{"|".join(_fields_of_type(dtype))})": ?(?:{pattern}|null)'
        for dtype, pattern in _JSON_VALUE_PATTERNS.items()
    )
    comma_or_end = r', ?(?=")|(?=\})'
    return rf"^\{{(?:(?:{member_pattern})(?:{comma_or_end}))*+\}}\z"


def _schema_violation(fields: Column) -> Column:
    """Return a parsed payload's schema error, or null if it is an object of correctly typed sale fields."""

    def validate_field(field: Column) -> Column:
        name = field["key"]
        actual_type = json_type(field["value"])
        type_matches = (
            when(
                name.isin(_fields_of_type("int")), json_int(field["value"]).isNotNull()
            )
            .when(name.isin(_fields_of_type("double")), actual_type == "number")
            .otherwise(actual_type == "string")
        )
        is_wrong_type = ~type_matches & (actual_type != "null")
        return when(~name.isin(*SALE_FIELDS), "unknown_field").when(
            is_wrong_type, "wrong_type"
        )

    errors = transform(map_entries(fields), validate_field)
    # The alphabetical order of the error codes happens to match their precedence.
    return array_min(coalesce(errors, array(lit("not_object"))))


def _parse_time(text: Column) -> Column:
    is_full_format = text.rlike(_FULL_TIME_PATTERN)
    with_minutes = regexp_replace(text, _TIME_WITHOUT_MINUTES_PATTERN, "$1:00:$2.$3$4Z")
    iso_text = when(is_full_format, text).when(
        text.rlike(_TIME_WITHOUT_MINUTES_PATTERN), with_minutes
    )
    return struct(
        iso_text.try_cast("timestamp").alias("instant"),
        (~is_full_format).alias("minute_missing"),
    )
