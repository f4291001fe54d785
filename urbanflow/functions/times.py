"""Time parsing and UTC bucketing that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a 'Z' suffix or a +hh:mm / -hh:mm offset.
ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
_OFFSET = r"([+-])([0-9]{2}):([0-9]{2})\z"


def iso_instant(text: Column) -> Column:
    """UTC instant denoted by ISO-8601 text with 'Z' or an offset; null otherwise."""
    return F.when(F.regexp_like(text, F.lit(ISO_INSTANT)), text.try_cast("timestamp"))


def offset_minutes(text: Column) -> Column:
    """Written offset east of UTC in minutes (0 for 'Z'); null for non ISO-8601 text."""
    sign = F.when(F.regexp_extract(text, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    mins = F.regexp_extract(text, _OFFSET, 2).cast("int") * 60 + F.regexp_extract(text, _OFFSET, 3).cast("int")
    valid = iso_instant(text).isNotNull()
    return F.when(valid & text.endswith("Z"), F.lit(0)).when(valid, (sign * mins).cast("int"))


def utc_bucket(ts: Column, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` width (aligned to the epoch) holding ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)


def utc_hour(ts: Column) -> Column:
    return utc_bucket(ts, 3600)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def whole_minutes_between(later: Column, earlier: Column) -> Column:
    """Whole minutes from ``earlier`` to ``later``, truncated toward zero."""
    d = F.unix_micros(later) - F.unix_micros(earlier)
    return (d / F.lit(60_000_000)).cast("bigint")


def utc_text(clock: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` rendering of an instant in UTC, whatever the session zone."""
    # Counted from the epoch without a zone: local time would be ambiguous when clocks go back.
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(clock).cast("decimal(18,6)"))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")


def clock_column(clock: Column | _dt.datetime | None) -> Column:
    """Processing clock: ``current_timestamp()`` by default, or an injected instant."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, _dt.datetime):
        if clock.tzinfo is None:
            clock = clock.replace(tzinfo=_dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(clock.timestamp() * 1_000_000)))
    return clock
