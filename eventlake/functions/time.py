"""Timestamp parsing and UTC calendar helpers.

Jobs pin the session time zone to UTC (``eventlake.session.ensure_utc``), so
``to_date`` and ``date_format`` below work on UTC days and UTC text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601: date, 'T' or space, HH:MM:SS, optional fraction, optional Z or +-HH:MM.
ISO_TIMESTAMP = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Fixed-width text of a timestamp, so text order equals time order.
FIXED_WIDTH_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; anything else (or an impossible date) is NULL.

    The pattern guard comes first because a bare cast also accepts partial forms such
    as ``2026`` or a lone time of day. Zoneless text is read in the session zone, UTC.
    """
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp"))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC."""
    return F.to_date(ts)


def utc_text(ts: Column) -> Column:
    """Fixed-width UTC text of a timestamp, used inside tie-break keys."""
    return F.date_format(ts, FIXED_WIDTH_FORMAT)


def week_start(day: Column) -> Column:
    """The Monday on or before a date (ISO week start)."""
    return F.date_trunc("week", day).cast("date")
