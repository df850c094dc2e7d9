"""Date and time expressions.

Instants are ``TimestampType`` values.  The calendar date of an instant in a
given zone is computed with ``convert_timezone`` so that the result does not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"

# Start date stored for an interval whose opening is unknown.
UNKNOWN_START = _dt.date(1900, 1, 1)

# Validity end of a vintage that is still current.
OPEN_VINTAGE_END = _dt.date(9999, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant as seen in ``zone``."""
    # wall time in the session zone, then moved to ``zone``
    wall = F.convert_timezone(F.current_timezone(), F.lit(zone), _col(ts).cast("timestamp_ntz"))
    return F.to_date(wall)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return local_date(ts, "UTC")


def iso_date(c: Column | str) -> Column:
    """Date from ISO ``YYYY-MM-DD`` text (surrounding blanks allowed); else NULL."""
    return F.try_to_date(F.trim(_col(c)), "yyyy-MM-dd")


def instant(c: Column | str) -> Column:
    """Instant from ISO-8601 text with an offset or ``Z``; else NULL."""
    return F.trim(_col(c)).try_cast("timestamp")


def release_id(d: Column | str) -> Column:
    """Date as the integer yyyymmdd."""
    return F.date_format(_col(d), "yyyyMMdd").cast("bigint")
