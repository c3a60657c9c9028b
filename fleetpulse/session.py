"""Session helpers: a configured local session and the shared work folder.

Jobs never choose a machine-local scratch folder on a cluster. Side outputs and
checkpoints live under the folder named by ``spark.checkpoint.dir``; only a local
session that leaves it unset gets a folder under the system's temporary one.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

_local_roots: dict[str, str] = {}


def local_session(app: str = "fleetpulse", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with UTC time, AQE and no web UI, for tests and small runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job side outputs.

    Reads ``spark.checkpoint.dir`` from the session. Where it is unset, a local
    session gets one temporary folder per application; a cluster session is
    refused, because its executors would each write to a disk of their own.
    """
    named = spark.conf.get(CHECKPOINT_KEY, None)
    if named:
        return named.rstrip("/")
    context = spark.sparkContext
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(f"{CHECKPOINT_KEY} must name a folder that all executors share")
    if context.applicationId not in _local_roots:
        _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="fleetpulse-")
    return _local_roots[context.applicationId]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
