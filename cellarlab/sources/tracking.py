"""A Parquet run log and model registry in the same layout as the tracking tables.

``log_run`` appends one row to ``runs`` and rows to ``run_params`` / ``run_metrics``;
``register_version`` appends a ``created`` event to ``registry_events`` and stores
the model's coefficients (or MLlib pipeline) beside it.  All writes are appends of
small rows, so concurrent jobs never rewrite each other's files.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import is_folder
from .tables import SCHEMAS

TRACKING_CONF = "cellarlab.tracking.dir"


def tracking_dir(spark: SparkSession) -> str | None:
    """The run log folder named by the session setting ``cellarlab.tracking.dir``, if any."""
    return spark.conf.get(TRACKING_CONF, None)


def _append(spark: SparkSession, rows: list[tuple], name: str, root: str) -> None:
    if rows:
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(os.path.join(root, name))


def log_runs(spark: SparkSession, root: str, runs: list[tuple[str, dict, dict]], experiment_id: int = 0, user_name: str = "cellarlab") -> list[str]:
    """Record finished runs, each a name with parameters and final metrics, in one write per table; returns their run_ids."""
    ids = [uuid.uuid4().hex for _ in runs]
    now = dt.datetime.now(dt.timezone.utc)
    named = list(zip(ids, runs, strict=True))
    _append(spark, [(i, experiment_id, name, user_name, "FINISHED", now, now, "active", None) for i, (name, _, _) in named], "runs", root)
    _append(spark, [(i, str(k), str(v)) for i, (_, params, _) in named for k, v in params.items()], "run_params", root)
    _append(spark, [(i, str(k), float(v), 0, now) for i, (_, _, metrics) in named for k, v in metrics.items() if v is not None], "run_metrics", root)
    return ids


def log_run(spark: SparkSession, root: str, run_name: str, params: dict, metrics: dict,
            experiment_id: int = 0, user_name: str = "cellarlab") -> str:
    """Record a finished run with its parameters and final metrics; returns its run_id."""
    return log_runs(spark, root, [(run_name, params, metrics)], experiment_id, user_name)[0]


def register_version(spark: SparkSession, root: str, model_name: str, run_id: str,
                     coefficients: DataFrame | None = None, pipeline=None) -> int:
    """Append a ``created`` event for the next version of ``model_name`` and store the model."""
    events_path = os.path.join(root, "registry_events")
    version, event_id = 1, 1
    if is_folder(spark, events_path):
        last = spark.read.parquet(events_path).agg(
            F.max(F.when(F.col("model_name") == model_name, F.col("version"))).alias("v"),
            F.max("event_id").alias("e")).first()
        version, event_id = (last["v"] or 0) + 1, (last["e"] or 0) + 1
    now = dt.datetime.now(dt.timezone.utc)
    model_dir = os.path.join(root, "models", model_name, str(version))
    if coefficients is not None:
        coefficients.write.mode("error").parquet(os.path.join(model_dir, "coefficients"))
    if pipeline is not None:
        pipeline.write().save(os.path.join(model_dir, "pipeline"))
    _append(spark, [(event_id, model_name, version, "created", None, "None", run_id, now, "cellarlab")],
            "registry_events", root)
    return version
