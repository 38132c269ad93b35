"""Arithmetic on wall-clock timestamps (``timestamp_ntz``), independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_add,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def to_epoch_seconds(timestamp: Column) -> Column:
    return (timestamp - expr(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    return add_seconds(expr(_EPOCH), seconds)


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    return timestamp_add("SECOND", seconds, timestamp)


def period_index(timestamp: Column, length_s: int) -> Column:
    """Return the index of the ``length_s``-second period containing ``timestamp``, counted from the Unix epoch."""
    return floor(to_epoch_seconds(timestamp) / length_s)


def period_start(period: Column, length_s: int) -> Column:
    return from_epoch_seconds(period * length_s)


def slot_of_day(timestamp: Column, slot_s: int) -> Column:
    """Return the index of the time-of-day slot containing ``timestamp``, starting from 0 at midnight."""
    return pmod(period_index(timestamp, slot_s), lit(SECONDS_PER_DAY // slot_s))


def slot_label(slot: Column, slot_s: int) -> Column:
    """Format the start of a time-of-day slot as ``HH:MM:00``."""
    minutes = slot * (slot_s // 60)
    return format_string("%02d:%02d:00", floor(minutes / 60), minutes % 60)


def parse_timestamp(text: Column) -> Column:
    """Parse ``text`` strictly as ``YYYY-MM-DD HH:MM:SS``, returning null for malformed or invalid timestamps."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
