"""Column expressions shared by every operator.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from tidemark.functions.text import (
    blank_to_null,
    clean_symbol,
    is_ticker,
    strip_ws,
    TICKER_PATTERN,
)
from tidemark.functions.numbers import parse_double, parse_whole
from tidemark.functions.dates import (
    NEW_YORK,
    UNKNOWN_START,
    iso_date,
    local_date,
    release_id,
    utc_date,
)
from tidemark.functions.hashing import event_hash, text_checksum

__all__ = [
    "blank_to_null",
    "clean_symbol",
    "is_ticker",
    "strip_ws",
    "TICKER_PATTERN",
    "parse_double",
    "parse_whole",
    "NEW_YORK",
    "UNKNOWN_START",
    "iso_date",
    "local_date",
    "release_id",
    "utc_date",
    "event_hash",
    "text_checksum",
]
