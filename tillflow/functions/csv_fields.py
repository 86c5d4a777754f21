"""Column expressions for parsing a single line of an input CSV file.

Fields are comma-separated and may be enclosed in double quotes, with embedded quotes doubled. Backslash is not an
escape character. `from_csv` is unsuitable because it needs a fixed field count, which input lines don't guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

NULL_MARKER = "\\N"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers prevent backtracking, keeping match time linear and stack depth constant for any field length.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = f"({_QUOTED_FIELD}|[^,]*+),"
_WELL_FORMED_FIELD = f'(?:{_QUOTED_FIELD}|[^,"]*+)'
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = (
    rf'\A{BYTE_ORDER_MARK}?(?:{_WELL_FORMED_FIELD},)*+"{_QUOTED_CONTENT}\z'
)
_STARTS_IN_QUOTES = rf'\A{_QUOTED_CONTENT}"(?:,{_WELL_FORMED_FIELD})*+\r?\z'
_STAYS_IN_QUOTES = (
    rf'\A{_QUOTED_CONTENT}(?:",(?:{_WELL_FORMED_FIELD},)*+"{_QUOTED_CONTENT})?\z'
)
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_PATTERN), lit(1)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ",", -1))


def is_multiline_start(line: Column) -> Column:
    """Return whether the line is a well-formed first line of a multiline record, ending inside a quoted field."""
    return line.rlike(_ENDS_IN_QUOTES)


def is_multiline_end(line: Column) -> Column:
    """Return whether the line is a well-formed last line of a multiline record, starting inside a quoted field."""
    return line.rlike(_STARTS_IN_QUOTES)


def is_multiline_continuation(line: Column) -> Column:
    """Return whether the line is a well-formed middle line of a multiline record, starting and ending inside quotes."""
    return line.rlike(_STAYS_IN_QUOTES)


def unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"')
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(field)


def field_value(field: Column) -> Column:
    """Return the unquoted field, or null if it is empty or the null marker. Whitespace is not trimmed."""
    text = unquote_field(field)
    return when(~text.isin("", NULL_MARKER), text)


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the value of the field at the zero-based `index`, or null if the index is out of range."""
    return field_value(get(fields, index))


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, stripping any leading byte order mark."""
    return transform(
        split_fields(regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")), field_value
    )


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign as `data_type`, returning null for anything else.

    A plain cast would also accept surrounding whitespace and a plus sign.
    """
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def is_decimal(text: Column) -> Column:
    return text.rlike(_DECIMAL_PATTERN)
