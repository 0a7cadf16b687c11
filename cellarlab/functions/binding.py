"""Name an intermediate value within an expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda parameter is never substituted back by the optimizer, whereas a
    projected alias is copied into every use when a filter is pushed below it
    (a join's inferred null check is enough).
    """
    return F.get(F.transform(F.array(value), body), 0)
