"""Registry jobs: device checks, imports, registration, patches, deletion, lookups and sync.

Jobs that change the registry write the new registry as a snapshot (and any
rejects) under ``out``, by default a new run folder under the work root, and
return the new registry read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import registry as reg
from fleetpulse.plans.defaults import REPORT_AS_OF
from fleetpulse.session import run_folder
from fleetpulse.sources.store import with_date, write_snapshot
from fleetpulse.sources.tables import read_table, readings, registry

LOOKUP_IDS = ["ATM-KVO-0000", "ATM-TRM-0000", "atm-zel-0000", "ATM-ABC-9999"]
MAINTENANCE_IDS = ["ATM-KVO-0000", "ATM-TRM-0000", "ATM-ZEL-0000", "ATM-ABC-9999"]


def validate_devices(spark: SparkSession, root: str) -> DataFrame:
    return reg.validate_devices(read_table(spark, root, "device_imports"))


def device_batch_check(spark: SparkSession, root: str) -> DataFrame:
    return reg.device_batch_check(read_table(spark, root, "device_imports"))


def device_import(spark: SparkSession, root: str, as_of=REPORT_AS_OF, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "device_import")
    new, outcome, counts = reg.import_devices(read_table(spark, root, "device_imports"), registry(spark, root), as_of)
    write_snapshot(outcome, f"{out}/outcome")
    write_snapshot(counts, f"{out}/report")
    return write_snapshot(new, f"{out}/registry")


def register_devices(spark: SparkSession, root: str, as_of=REPORT_AS_OF, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "register_devices")
    new, rejected = reg.register_devices(read_table(spark, root, "device_imports"), registry(spark, root), as_of)
    write_snapshot(rejected, f"{out}/rejected")
    return write_snapshot(new, f"{out}/registry")


def update_devices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "update_devices")
    new, rejected = reg.update_devices(registry(spark, root), read_table(spark, root, "device_patches"))
    write_snapshot(rejected, f"{out}/rejected")
    return write_snapshot(new, f"{out}/registry")


def delete_devices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "delete_devices")
    report, new_registry, new_readings = reg.delete_devices(
        registry(spark, root), readings(spark, root), read_table(spark, root, "alert_log")
    )
    report = write_snapshot(report, f"{out}/report")
    write_snapshot(new_registry, f"{out}/registry")
    write_snapshot(with_date(new_readings), f"{out}/readings", ["date"])
    return report


def search_devices(spark: SparkSession, root: str, status="active", region="AIRPORT", search="kvo", page=0, limit=10) -> DataFrame:
    return reg.search_devices(registry(spark, root), status, region, search, page, limit)


def lookup_devices(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return reg.lookup_devices(registry(spark, root), ids or LOOKUP_IDS)


def sync_device_status(spark: SparkSession, root: str, as_of=REPORT_AS_OF, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "sync_device_status")
    return write_snapshot(reg.sync_device_status(registry(spark, root), readings(spark, root), as_of), f"{out}/registry")


def mark_for_maintenance(spark: SparkSession, root: str, ids=None, as_of=REPORT_AS_OF, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "mark_for_maintenance")
    return write_snapshot(reg.mark_for_maintenance(registry(spark, root), ids or MAINTENANCE_IDS, as_of), f"{out}/registry")


def filter_devices(
    spark: SparkSession,
    root: str,
    statuses=("active", "maintenance"),
    regions=("AIRPORT", "MALL", "HOSPITAL"),
    manufacturers=None,
    models=None,
    created_from="2024-01-01 00:00:00",
    created_to="2026-01-01 00:00:00",
    has_recent=True,
    as_of=REPORT_AS_OF,
) -> DataFrame:
    return reg.filter_devices(
        registry(spark, root), readings(spark, root), as_of, statuses, regions, manufacturers, models,
        created_from, created_to, has_recent,
    )
