"""Strictly typed JSON parsing and serialization.

`from_json` parses numbers strictly, but coerces any value to a string for string fields and does not accept 1 or 0 as
a boolean. Those fields are therefore read as `variant`, which preserves the JSON type, and validated afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillflow.functions.times import epoch_millis, from_epoch_millis
from tillflow.schema import Field

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_SENTINEL_FIELD = "_digest"
_NUMBER_TYPES = {"int": "int", "bigint": "bigint", "timestamp_ntz": "bigint"}


def _wrap_with_sentinels(text: Column) -> Column:
    # Spark's parsers stop after the first value, so wrap it in an array between two sentinels to detect trailing data.
    # The sentinels hold a hash of the input, so input that closes the array and opens another cannot forge one.
    sentinel = concat(
        lit(f'{{"{_SENTINEL_FIELD}":'), xxhash64(text).cast("string"), lit("}")
    )
    return concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse `text` in a single pass, reading only the struct fields in `fields_ddl`. See `get_valid_object`."""
    return from_json(
        _wrap_with_sentinels(text),
        f"items array<struct<{_SENTINEL_FIELD}: bigint, {fields_ddl}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def get_valid_object(parsed: Column, text: Column) -> Column:
    """Return the struct parsed by `parse_object`, or null unless `text` is exactly one valid JSON object.

    The parser flags both type mismatches and syntax errors as corrupt, so the few flagged records are parsed again to
    check only their syntax.
    """
    syntax_check = from_json(
        _wrap_with_sentinels(text), "absent boolean, fault string", _STRICT_JSON_OPTIONS
    )
    is_valid = parsed["fault"].isNull() | syntax_check["fault"].isNull()
    items, digest = parsed["items"], xxhash64(text)
    is_single_value = (
        (size(items) == 3)
        & (get(items, 0)[_SENTINEL_FIELD] == digest)
        & (get(items, 2)[_SENTINEL_FIELD] == digest)
    )
    return when(is_single_value & is_valid, get(items, 1).dropFields(_SENTINEL_FIELD))


def mentions(text: Column, value: str) -> Column:
    """Check whether JSON `text` may contain the string `value`. Much cheaper than parsing, but misses escaped forms."""
    # Omit the opening quote, because the substring search stops at every match of the pattern's first character.
    return text.contains(f'{value}"')


def has_member(text: Column, name: str) -> Column:
    """Check whether the JSON object `text` has the key `name`, even if its value is null. Parses only likely matches."""
    return mentions(text, name) & array_contains(json_object_keys(text), name)


def wire_type(*data_types: str) -> str:
    """Return the type used to parse a JSON field whose target column has any of `data_types`."""
    first, *others = set(data_types)
    return "variant" if others else _NUMBER_TYPES.get(first, "variant")


def cast_wire_value(value: Column, parsed_type: str, data_type: str) -> Column:
    """Cast a field parsed as its `wire_type` to `data_type`, returning null if the JSON type does not match.

    Timestamps are epoch milliseconds, and booleans may be 1 or 0.
    """
    if data_type == "timestamp_ntz":
        return from_epoch_millis(cast_wire_value(value, parsed_type, "bigint"))
    if parsed_type != "variant":
        return value
    json_type = schema_of_variant(value)
    if data_type == "boolean":
        is_boolean = (json_type == "BOOLEAN") | cast_wire_value(
            value, parsed_type, "bigint"
        ).isin(0, 1)
        return when(is_boolean, value.try_cast("boolean"))
    return when(
        json_type == ("STRING" if data_type == "string" else "BIGINT"),
        value.try_cast(data_type),
    )


def to_compact_json(*columns: Column | str) -> Column:
    """Serialize `columns` as a compact JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def row_to_json(row: Column, fields: Iterable[Field]) -> Column:
    """Serialize a row struct as JSON using the source database's column names. Return null for a null row."""

    def to_source_column(field: Field) -> Column:
        value = row[field.name]
        return (
            epoch_millis(value) if field.data_type == "timestamp_ntz" else value
        ).alias(field.source_name)

    return when(row.isNotNull(), to_compact_json(*map(to_source_column, fields)))
