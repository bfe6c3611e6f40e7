"""Exact money arithmetic.

Amounts are doubles on the line. Totals round each amount half-up to a fixed
number of decimals and add them as decimals, so a total is the same whatever
the partitioning or the order in which Spark combines partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import MONEY_SCALE


def money(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """The amount rounded half-up to `scale` decimals, as a decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(f"decimal({18 + scale},{scale})")


def exact_sum(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Sum of amounts rounded half-up to `scale` decimals, added exactly; NULLs skipped, NULL if all NULL."""
    return F.sum(money(c, scale))


def to_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")
