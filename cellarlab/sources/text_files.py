"""CSV and JSON files as typed rows under a required schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: How both kinds of file are written and read. In CSV, quotes are doubled, an empty field is null
#: and a quoted empty one is the empty text, and values may hold line breaks.
OPTIONS = {
    "csv": {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "enforceSchema": "false", "timestampFormat": TIMESTAMPS},
    "json": {"timestampFormat": TIMESTAMPS},
}
#: The reader takes fields that equal its null value for null; with one that no field holds, a quoted empty field stays a text.
READING = {"csv": {"nullValue": "\0no value\0"}, "json": {}}
ORIGINAL = "_original"


def load_text_files(spark: SparkSession, path: str, file_format: str, schema: StructType, target: str) -> tuple[DataFrame, DataFrame]:
    """Load the files under ``path`` into ``target``: typed rows, and rejected ones as they were written.

    A row with a value that does not fit its type is rejected whole. The files are parsed once:
    ``target`` is a new Parquet table with a folder each for accepted and rejected rows, and
    the two frames returned read these. Rejected rows have one column, ``_original``.
    """
    if file_format not in OPTIONS:
        raise ValueError(f"no text format: {file_format}")
    if not schema or not schema.fields:
        raise ValueError("text files need a schema")
    parsed = spark.read.format(file_format).options(**OPTIONS[file_format], **READING[file_format]).option(
        "columnNameOfCorruptRecord", ORIGINAL).schema(StructType([*schema.fields]).add(ORIGINAL, StringType())).load(path)
    parsed.withColumn("_rejected", F.col(ORIGINAL).isNotNull()).write.partitionBy("_rejected").parquet(target)
    stored = spark.read.schema(f"{ORIGINAL} string, _rejected boolean").parquet(target)
    accepted = spark.read.schema(StructType([*schema.fields]).add("_rejected", "boolean")).parquet(target)
    return accepted.where(~F.col("_rejected")).drop("_rejected"), stored.where("_rejected").select(ORIGINAL)


def import_deliveries(spark: SparkSession, paths: dict[str, str], schema: StructType, target: str) -> DataFrame:
    """Accepted rows of the files in ``paths``, by format, with their ``format`` as the first column.

    Typed and rejected rows of each format are kept in a folder of that name under ``target``.
    """
    loaded = None
    for file_format, path in paths.items():
        rows, _ = load_text_files(spark, path, file_format, schema, f"{target}/{file_format}")
        rows = rows.select(F.lit(file_format).alias("format"), "*")
        loaded = rows if loaded is None else loaded.unionByName(rows)
    return loaded
