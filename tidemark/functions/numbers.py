"""Lenient number parsing for text landed by vendors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip_ws


def parse_double(c: Column | str) -> Column:
    """Trimmed text as a double; empty, 'n/a', 'NaN', '.' or bad text give NULL."""
    raw = F.col(c) if isinstance(c, str) else c
    raw = raw.cast("string")
    # A cast would also take type suffixes and hexadecimal numbers, such as '12f' and '0x1p3'.  With an exponent
    # appended these don't parse, and plain numbers keep their value.  Only the few texts that this rejects, such as
    # numbers with an exponent or with white space behind them, are cleaned letter by letter.
    cleaned = strip_ws(F.translate(raw, "dDfFxX", "::::::"))
    v = F.coalesce(F.concat(raw, F.lit("e0")).try_cast("double"), cleaned.try_cast("double"))
    # nanvl names ``v`` once; a CASE WHEN repeating it doubles the generated
    # code of wide projections, past the size the JIT compiles.
    return F.nanvl(v, F.lit(None).cast("double"))


def parse_whole(c: Column | str) -> Column:
    """Whole part of a number written as text ('1200.0' gives 1200) as a long."""
    return parse_double(c).try_cast("bigint")
