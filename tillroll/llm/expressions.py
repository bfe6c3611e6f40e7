"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often `body` uses it, also inside functions over arrays."""
    return F.transform(F.array(value), body).getItem(0)


def place_among(bounds: Sequence[tuple], key: Sequence[Column]) -> Column:
    """How many of the sorted `bounds` are at most `key`, both compared field by field. A binary search in each row."""
    if not bounds:
        return F.lit(0)
    lists = [F.array(*[F.lit(b[k]) for b in bounds]) for k in range(len(key))]

    def reached(at: Column) -> Column:
        bound = [F.get(values, at) for values in lists]
        test = bound[-1] <= key[-1]
        for b, value in list(zip(bound, key, strict=True))[-2::-1]:
            test = (b < value) | ((b == value) & test)
        return test

    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    forward = lambda at, step: F.when((at + step <= len(bounds)) & reached(at + step - 1), at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), forward)
