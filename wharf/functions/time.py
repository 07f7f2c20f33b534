"""Time parsing and calendar arithmetic.

All jobs run in a UTC session (``wharf.session.DEFAULT_CONF``); text timestamps from
the sources are ISO-8601 with a trailing ``Z`` and so name their own zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp; text that does not parse becomes null."""
    return F.try_to_timestamp(_c(c))


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC of a timestamp or ISO text."""
    return F.unix_seconds(_ts(c))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC of a timestamp or ISO text."""
    return F.unix_micros(_ts(c))


def _ts(c: Column | str) -> Column:
    c = _c(c)
    return F.coalesce(F.try_to_timestamp(c.cast("string")), c.cast("timestamp_ntz").cast("timestamp"))


def month_end(c: Column | str, offset_months: int = 0) -> Column:
    """Last day of the month ``offset_months`` away from the date ``c``."""
    return F.last_day(F.add_months(_c(c).cast("date"), offset_months))


def shift_format_date(c: Column | str, days: int = 0, fmt: str = "yyyy-MM-dd") -> Column:
    """The date ``days`` after ``c``, formatted as text."""
    return F.date_format(F.date_add(_c(c).cast("date"), days), fmt)
