"""Strict parsing and consistent serialization of JSON objects."""

from collections.abc import Mapping
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    when,
)

from tillflow.functions.logic import let

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Field name for the envelope around the input. It is random so that a producer cannot forge the end sentinel.
_END_SENTINEL = f"end_{token_hex(8)}"


def build_struct_type(fields: Mapping[str, str]) -> str:
    """Return the DDL string for a struct with the given field names and types."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def parse_json_object(
    df: DataFrame, text: Column | str, fields: Mapping[str, str] | None = None
) -> Column:
    """Parse the ``text`` column of ``df`` into a struct of ``fields``, or a map of variants if omitted.

    Returns null unless the text is exactly one well-formed JSON object. ``from_json`` alone ignores trailing
    content and returns partial results for malformed input, so the text is wrapped in a two-element array whose
    second element is a sentinel that must parse intact. Use ``string`` and ``variant`` as field types: they
    accept any value, so a type mismatch in one field does not invalidate the others.

    JSON allows duplicate keys but Spark variants reject them by default, so this enables them for the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    element_type = (
        build_struct_type({**fields, _END_SENTINEL: "string"})
        if fields is not None
        else "map<string, variant>"
    )
    wrapped_text = concat(
        lit(f'{{"{_END_SENTINEL}":['), text, lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )
    envelope = from_json(
        wrapped_text,
        f"{_END_SENTINEL} array<{element_type}>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_value(parsed: Column) -> Column:
        value = get(parsed[_END_SENTINEL], 0)
        sentinel = get(parsed[_END_SENTINEL], 1)[_END_SENTINEL]
        is_valid = (
            parsed["fault"].isNull()
            & (size(parsed[_END_SENTINEL]) == 2)
            & sentinel.isNotNull()
        )
        return when(
            is_valid, value if fields is None else value.dropFields(_END_SENTINEL)
        )

    return let(envelope, extract_value)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(value.isNull() | is_variant_null(value), "null")
        .when(
            variant_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"),
            lower(variant_type),
        )
        .otherwise("number")
    )


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Serializing it first makes other types cast to null."""
    return to_json(value).try_cast("double")


def json_int(value: Column) -> Column:
    """Cast a variant to int if it is a 32-bit number with no decimal point or exponent; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def to_json_object(
    *fields: Column | str, time_format: str = ISO_MICROS, keep_nulls: bool = True
) -> Column:
    """Serialize the fields as a single-line JSON object with UTC timestamps."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": time_format,
        "ignoreNullFields": str(not keep_nulls).lower(),
    }
    return to_json(struct(*fields), options)
