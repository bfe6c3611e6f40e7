"""Strict, never-failing parsers for the raw string columns.

Spark's own casts accept more than the export's formats (exponents, 'NaN',
'Infinity', type suffixes, lenient date layouts), and under ANSI mode they throw
on bad input. These parsers validate the text with one regular expression and
only then cast, so bad values become NULL and good values are read exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space around numbers: the characters Java's \s matches.
_SPACE = " \t\n\u000b\f\r"
# A plain decimal number of ASCII digits with optional sign and fraction.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: Column) -> Column:
    return F.trim(c, F.lit(_SPACE))


def parse_invoice_time(c: Column | str) -> Column:
    """Timestamp if the whole string is 'yyyy-MM-dd HH:mm:ss' with a valid date and time, else NULL.

    The layout is checked by a regular expression; the value then goes through
    Spark's own string-to-timestamp cast, which rejects impossible dates and
    times ('2024-02-30', '24:00:00') and is several times faster than a
    pattern-based parser. The session time zone (UTC) applies.
    """
    c = _as_col(c)
    return F.when(c.rlike(_TIME_SHAPE), c.try_cast("timestamp"))


def parse_truncated_int(c: Column | str) -> Column:
    """32-bit integer from a decimal string, truncated toward zero; NULL if it does not read or overflows.

    The text before the decimal point is the truncated value ('-0.5' -> 0,
    '17850.0' -> 17850); one regular expression validates the whole string.
    """
    t = _trimmed(_as_col(c))
    whole = F.substring_index(t, ".", 1)
    digits = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(t.rlike(_NUMBER), digits.try_cast("int"))


def parse_decimal_double(c: Column | str) -> Column:
    """Double from a plain decimal string ('2.55', '-0.5', ' 3 '); NULL for anything else ('2,55', '1e3')."""
    t = _trimmed(_as_col(c))
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))
