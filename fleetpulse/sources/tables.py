"""Loading the fleet tables.

All tables are Parquet with fixed schemas, one folder per table named
``<root>/<table>.parquet``. Loaders never infer: a schema mismatch fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.columns import READING_COLUMNS

TABLES = (
    "atm_registry",
    "telemetry_readings",
    "telemetry_payloads",
    "alert_log",
    "alert_updates",
    "rule_overrides",
    "device_patches",
    "device_imports",
    "api_requests",
    "metric_samples",
    "prediction_log",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The landed readings store (at-least-once: rows may repeat in full)."""
    return read_table(spark, root, "telemetry_readings").select(*READING_COLUMNS)


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "atm_registry")


def distinct_readings(tel: DataFrame) -> DataFrame:
    """Readings once each.

    Rows that share ``(atm_id, time)`` are full copies, so dropping repeats on
    the key is exact. Filter ``tel`` on time before calling this so the
    de-duplication shuffle only moves the rows a job needs.
    """
    return tel.dropDuplicates(["atm_id", "time"])
