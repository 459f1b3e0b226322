"""Date handling for record dates and cursors.

Record dates arrive as text ``yyyy/MM/dd HH:mm:ss`` without a zone. Cursors
are text ``yyyyMMdd``, which sorts in date order, so they stay strings.
Parsing is strict: impossible days (``02/30``), hour 24, single-digit
fields and surrounding spaces give NULL instead of being adjusted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of dates inside records, and of stored cursors.
RECORD_DATE_FORMAT = "yyyy/MM/dd HH:mm:ss"
CURSOR_FORMAT = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_record_date(c: Column | str) -> Column:
    """Timestamp of a ``yyyy/MM/dd HH:mm:ss`` text, NULL when not a real time."""
    return F.try_to_timestamp(_col(c), F.lit(RECORD_DATE_FORMAT))


def record_day(c: Column | str) -> Column:
    """The calendar day of a ``yyyy/MM/dd HH:mm:ss`` text, NULL when the text
    is not a real time. The whole text is validated, time included; no
    time zone is involved, so the day never shifts with the session zone."""
    return F.try_to_date(_col(c), RECORD_DATE_FORMAT)


def date_key(c: Column | str) -> Column:
    """Record date text to its ``yyyyMMdd`` cursor key, NULL when unreadable."""
    return F.date_format(record_day(c), CURSOR_FORMAT)


def record_year(c: Column | str) -> Column:
    """Calendar year of a record date text, NULL when unreadable."""
    return F.year(record_day(c))


def cursor_to_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` cursor as a DATE, NULL when it is not a real day."""
    return F.try_to_date(_col(c), CURSOR_FORMAT)


def previous_day_key(ts: Column | str) -> Column:
    """The calendar day before the timestamp's date, as ``yyyyMMdd``."""
    return F.date_format(F.date_sub(F.to_date(_col(ts)), 1), CURSOR_FORMAT)


def stamp(as_of) -> Column:
    """A run time as a zone-less timestamp literal, like the stored audit
    columns; ``as_of`` is a naive datetime (UTC by convention) or its text."""
    text = as_of if isinstance(as_of, str) else as_of.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")
