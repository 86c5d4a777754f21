"""Time-zone-independent arithmetic on `timestamp_ntz` columns.

`date_trunc`, `date_format`, `unix_micros` and `timestampdiff` all cast a `timestamp_ntz` through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. Interval arithmetic does not, so it is used throughout.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    datediff,
    expr,
    lit,
    lpad,
    pmod,
    sequence,
    transform,
    trunc,
    when,
)

from tillflow.functions.numbers import floor_div, trunc_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
# Inclusive range of epoch milliseconds for the years 1 to 9999.
_MIN_MILLIS = -62_135_596_800_000
_MAX_MILLIS = 253_402_300_799_999


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `lit` would interpret a naive datetime in the Python process's time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def resolve_load_time(load_time: datetime | None = None) -> datetime:
    """Return `load_time`, defaulting to the current time truncated to seconds."""
    return load_time or datetime.now().replace(microsecond=0)


def seconds_interval(seconds: int) -> Column:
    return expr(f"INTERVAL '{seconds}' SECOND")


def epoch_micros(ts: Column | str) -> Column:
    ts = col(ts) if isinstance(ts, str) else ts
    return trunc_div(ts - expr(_EPOCH), expr(_MICROSECOND))


def epoch_millis(ts: Column | str) -> Column:
    return floor_div(epoch_micros(ts), 1000)


def from_epoch_micros(micros: Column) -> Column:
    return expr(_EPOCH) + micros * expr(_MICROSECOND)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return when(
        millis.between(_MIN_MILLIS, _MAX_MILLIS), from_epoch_micros(millis * 1000)
    )


def slot(ts: Column | str, width_seconds: int) -> Column:
    """Return the index of the `width_seconds` time bucket containing `ts`, counted from the epoch."""
    return floor_div(epoch_micros(ts), width_seconds * MICROS_PER_SECOND)


def slot_start(slot_index: Column, width_seconds: int) -> Column:
    return from_epoch_micros(slot_index * (width_seconds * MICROS_PER_SECOND))


def truncate_timestamp(ts: Column | str, width_seconds: int) -> Column:
    return slot_start(slot(ts, width_seconds), width_seconds)


def round_to_second(ts: Column) -> Column:
    """Round half up to the nearest second, matching how the source database stores timestamps."""
    return truncate_timestamp(ts + expr("INTERVAL '0.5' SECOND"), 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(trunc_div(end - start, expr(_MICROSECOND)), MICROS_PER_SECOND)


def as_date(ts: Column | str) -> Column:
    return (col(ts) if isinstance(ts, str) else ts).cast("date")


def truncate_to_month(ts: Column | str) -> Column:
    return trunc(as_date(ts), "month")


def date_sequence(start_date: Column | date, end_date: Column | date) -> Column:
    """Return an array of all dates from `start_date` to `end_date`, inclusive."""
    start = lit(start_date)
    return transform(
        sequence(lit(0), datediff(lit(end_date), start)),
        lambda days: date_add(start, days),
    )


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS`."""
    fraction = pmod(epoch_micros(ts), lit(MICROS_PER_SECOND)).cast("string")
    return concat(
        truncate_timestamp(ts, 1).cast("string"), lit("."), lpad(fraction, 6, "0")
    )
