"""String cleaning: white space, symbols and empty values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A listed ticker: one to six capital letters or dots, nothing else.
TICKER_PATTERN = r"\A[A-Z.]{1,6}\z"

# Unicode white space.  By default Spark's trim functions only remove spaces, and
# landed files carry tabs and non-breaking spaces too.
WHITE_SPACE = " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, with an empty result turned into NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def clean_symbol(c: Column | str) -> Column:
    """Symbol as stored: stripped, upper-cased, NULL when empty."""
    return F.upper(blank_to_null(c))


def is_ticker(c: Column | str, pattern: str = TICKER_PATTERN) -> Column:
    """True when the value is a well-formed ticker (NULL gives false)."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))
