"""Collapse repeated rows.

``dropDuplicates`` plans a hash aggregate with a map-side partial step, so a key
repeated a billion times is reduced inside each input task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def once_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies."""
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as one skew-safe aggregate.

    ``max_by`` over a struct keeps a single candidate per key in each partial
    aggregate, unlike a ``row_number`` window that sorts a hot key in one task.
    """
    picked = F.max_by(F.struct(*columns), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_row")[c].alias(c) for c in columns])
