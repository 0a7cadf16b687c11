"""Append-only versioned Parquet tables: each write lands in a new ``version=N`` folder.

A job never overwrites the folder it reads from, so a merge can read version N and
write version N+1 safely; readers take the latest complete version.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from .storage import children, exists

_VERSION = re.compile(r"^version=(\d+)$")


def versions(spark: SparkSession, root: str) -> list[int]:
    found = []
    for name in children(spark, root):
        m = _VERSION.match(name)
        if m and exists(spark, os.path.join(root, name, "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def write_next(df: DataFrame, root: str, partition_by: list[str] = ()) -> str:
    """Write ``df`` as the next version under ``root`` and return its folder."""
    have = versions(df.sparkSession, root)
    path = os.path.join(root, f"version={(have[-1] + 1) if have else 1:06d}")
    w = df.write.mode("error")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest complete version, or None when the table has none yet."""
    have = versions(spark, root)
    if not have:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(os.path.join(root, f"version={have[-1]:06d}"))
