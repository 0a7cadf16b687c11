"""Look at folders through Spark's file systems, so that any shared store works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def is_folder(spark: SparkSession, path: str) -> bool:
    files, where = _located(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _located(spark, path)
    return files.exists(where)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what is in the folder ``path``; none if there is no such folder."""
    if not is_folder(spark, path):
        return []
    files, where = _located(spark, path)
    return [x.getPath().getName() for x in files.listStatus(where)]
