"""Content hashes used as natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_hash(index_code, action, symbol, company_name, effective_date, source_url) -> Column:
    """SHA-256 hex of the identifying fields of a change event.

    The fields are joined by '|' with NULL written as empty text, so two
    scrapes of the same event from one source share a hash while sector,
    session and notes never affect it.
    """
    parts = [
        _col(index_code),
        _col(action),
        _col(symbol),
        _col(company_name),
        F.date_format(_col(effective_date), "yyyy-MM-dd"),
        _col(source_url),
    ]
    return F.sha2(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256)


def text_checksum(text: Column | str) -> Column:
    """SHA-256 hex of UTF-8 text; NULL for NULL or empty text."""
    t = _col(text)
    return F.when(F.length(t) > 0, F.sha2(t, 256))
