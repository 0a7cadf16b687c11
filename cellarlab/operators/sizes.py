"""Joins with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, counted first and marked for broadcast within ``most_rows``, so that rows with a frequent key aren't shuffled to one task.

    Beyond that Spark shuffles both sides as usual. Meant for tables of a few narrow columns.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
