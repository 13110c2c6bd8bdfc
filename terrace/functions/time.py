"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(utc_day(ts))


def calendar_date(text: Column) -> Column:
    """The date that a text in the form yyyy-MM-dd names; null for other texts and days that do not exist."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def week_start_day(day: Column) -> Column:
    """The Monday on or before ``day`` (both as days since 1970-01-01, a Thursday)."""
    return day - F.pmod(day + F.lit(3), F.lit(7))


def day_start(day: Column) -> Column:
    """Midnight UTC of a day given as days since 1970-01-01, as a timestamp."""
    return F.timestamp_seconds(day.cast("bigint") * F.lit(86_400))


def utc_week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``."""
    return day_start(week_start_day(utc_day(ts)))


def to_utc(at: datetime | str) -> datetime:
    """A parameter time as an aware UTC datetime; naive values and strings are read as UTC."""
    if isinstance(at, str):
        at = datetime.fromisoformat(at.replace("Z", "+00:00"))
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return at.astimezone(timezone.utc)


def at_literal(at: datetime | str) -> Column:
    """A parameter time as a timestamp literal."""
    return F.lit(to_utc(at)).cast("timestamp")


def iso_utc(at: datetime | str) -> str:
    """ISO-8601 text with offset ('2026-12-21T00:00:00+00:00'); fractions only when present."""
    return to_utc(at).isoformat()


def relative_age(ts: Column, as_of: datetime | str) -> Column:
    """'Just now' under a minute (future times included), '<m>m ago' under an hour, else the UTC date."""
    seconds = (F.unix_micros(at_literal(as_of)) - F.unix_micros(ts)) / F.lit(1_000_000)
    return (F.when(seconds < 60, F.lit("Just now"))
            .when(seconds < 3600, F.concat(F.floor(seconds / 60).cast("string"), F.lit("m ago")))
            .otherwise(utc_date(ts).cast("string")))
