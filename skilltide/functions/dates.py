"""UTC date and timestamp helpers that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
PERIOD_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}

ISO_DATE = r"\d{4}-\d\d-\d\d"
ISO_MINUTE = rf"{ISO_DATE}[T ]\d\d:\d\d"
ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def utc_instant(moment: str | date | datetime) -> datetime:
    """Convert a date, datetime or ISO string to a timezone-aware datetime, assuming UTC if it has no zone."""
    parsed = datetime.fromisoformat(str(moment))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO date or datetime as a timestamp, assuming UTC if it has no offset. Return null if invalid."""
    datetime_pattern = rf"{ISO_MINUTE}:\d\d(?:\.\d+)?"
    fast_path = F.when(
        F.rlike(text, F.lit(rf"^{datetime_pattern}\z")), F.concat(text, F.lit("Z"))
    )
    padded = F.regexp_replace(
        F.regexp_replace(text, rf"^({ISO_DATE})\z", "$1T00:00"),
        rf"^({ISO_MINUTE})(?!:)",
        "$1:00",
    )
    # Append Z as the default zone. The pattern drops it if the value already has a zone.
    fallback = F.regexp_extract(
        F.concat(padded, F.lit("Z")), rf"^({datetime_pattern}{ISO_ZONE})Z?\z", 1
    )
    return F.coalesce(fast_path, fallback).try_cast("timestamp")


def format_iso_time(moment: Column | str) -> Column:
    """Format a timestamp as an ISO string in UTC, with microseconds and no zone suffix."""
    return F.to_csv(
        F.struct(moment),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )


def utc_date(moment: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded down."""
    return F.floor(
        (F.unix_micros(end) - F.unix_micros(start)) / (SECONDS_PER_DAY * 1e6)
    ).cast("int")


def period_label(date_col: Column | str, period: str) -> Column:
    """Format a date as a ``day``, ``month`` or ``year`` label."""
    if period not in PERIOD_FORMATS:
        raise ValueError(
            f"period must be one of {sorted(PERIOD_FORMATS)}, not {period!r}"
        )
    return F.date_format(date_col, PERIOD_FORMATS[period])


def time_range_conditions(
    moment: Column, boundaries: Sequence[str | date | datetime]
) -> list[Column]:
    """Split time at ``boundaries`` and return one predicate per range, oldest first. Lower bounds are inclusive."""
    instants = sorted(map(utc_instant, boundaries))
    start_conditions = [F.lit(True), *[moment >= instant for instant in instants]]
    end_conditions = [*[moment < instant for instant in instants], F.lit(True)]
    return [start & end for start, end in zip(start_conditions, end_conditions)]
