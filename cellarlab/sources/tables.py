"""Explicit schemas and readers for the lab, tracking and serving tables.

Files store timestamps without a zone; they are read as UTC instants, which
requires the session time zone to be UTC (see :func:`cellarlab.session.use_utc`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "wineries": _schema(("winery_id", _L), ("winery_name", _S), ("region", _S), ("country", _S),
                        ("is_cooperative", _B), ("registered_on", _DATE)),
    "wine_samples": _schema(("sample_id", _L), ("winery_id", _L), ("color", _S), ("grape_variety", _S),
                            ("vintage", _I), ("lot_code", _S), ("remarks", _S), ("received_at", _TS),
                            ("updated_at", _TS), ("source_file", _S)),
    "lab_readings": _schema(("reading_id", _L), ("sample_id", _L), ("analyte", _S), ("value", _D),
                            ("unit", _S), ("replicate", _I), ("instrument_id", _L), ("status", _S),
                            ("measured_at", _TS), ("exported_at", _TS)),
    "tastings": _schema(("tasting_id", _L), ("sample_id", _L), ("taster_id", _L), ("grade", _I),
                        ("tasted_at", _TS), ("notes", _S)),
    "runs": _schema(("run_id", _S), ("experiment_id", _L), ("run_name", _S), ("user_name", _S),
                    ("status", _S), ("start_time", _TS), ("end_time", _TS), ("lifecycle_stage", _S),
                    ("parent_run_id", _S)),
    "run_params": _schema(("run_id", _S), ("param_key", _S), ("param_value", _S)),
    "run_metrics": _schema(("run_id", _S), ("metric_key", _S), ("value", _D), ("step", _L),
                           ("logged_at", _TS)),
    "registry_events": _schema(("event_id", _L), ("model_name", _S), ("version", _I), ("event_type", _S),
                               ("from_stage", _S), ("to_stage", _S), ("run_id", _S), ("event_time", _TS),
                               ("actor", _S)),
    "score_requests": _schema(("request_id", _L), ("client_id", _L), ("endpoint", _S), ("sent_at", _TS),
                              ("received_at", _TS), ("content_type", _S), ("payload", _S)),
    "served_predictions": _schema(("response_id", _L), ("request_id", _L), ("model_name", _S),
                                  ("model_version", _I), ("traffic_role", _S), ("served_at", _TS),
                                  ("status_code", _I), ("latency_ms", _D),
                                  ("predictions", T.ArrayType(_D, True))),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: a ``<name>.parquet`` file or folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its explicit schema (no inference, no footer merging)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Open ``path`` (a folder of Parquet files) as a streaming source with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, base).lab_readings``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
