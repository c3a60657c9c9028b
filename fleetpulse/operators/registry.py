"""Device registry: validation, import, registration, patches, deletion and lookups.

The registry is a dimension table that changes by whole tables of changes:
every operator returns a new registry snapshot (``REGISTRY_COLUMNS``) built
with joins and aggregates, never by updating rows in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import MICROS_PER_HOUR, REGISTRY_COLUMNS, has_nonempty_code, to_micros, ts_lit
from fleetpulse.functions.sequence import with_neighbour
from fleetpulse.operators.timeseries import between, upto

SITE_TYPES = ["AIRPORT", "SUPERMARKET", "MALL", "HOSPITAL", "UNIVERSITY"]
REGISTRY_STATUSES = ["active", "inactive", "maintenance", "decommissioned"]


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _blank(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (strip_ws(col) == "")


def device_checks() -> list[tuple[str, Column]]:
    """Create-device rules per field, as (field, fails) pairs in field-name order."""
    atm = F.col("atm_id")
    return [
        ("atm_id", atm.isNull() | (F.length(atm) > 20) | _blank(atm) | ~atm.rlike(r"^[A-Za-z0-9_-]+\z")),
        ("manufacturer", F.coalesce(F.length("manufacturer") > 50, F.lit(False))),
        ("model", F.coalesce(F.length("model") > 50, F.lit(False))),
        ("name", F.col("name").isNull() | (F.length("name") > 100) | _blank("name")),
        ("region", ~F.coalesce(F.col("region").isin(SITE_TYPES), F.lit(False))),
        ("status", F.col("status").isNotNull() & ~F.coalesce(F.lower("status").isin(REGISTRY_STATUSES), F.lit(False))),
    ]


def validate_devices(rows: DataFrame) -> DataFrame:
    """Check device rows against the create-device rules and normalise the valid ones."""
    bad = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in device_checks()]))
    d = rows.withColumn("bad_fields", bad).withColumn("valid", F.size("bad_fields") == 0)
    ok = F.col("valid")
    return d.select(
        "line_no",
        "valid",
        "bad_fields",
        F.when(ok, F.upper(strip_ws("atm_id"))).alias("atm_id"),
        F.when(ok, strip_ws("name")).alias("name"),
        F.when(ok, F.coalesce(F.lower("status"), F.lit("active"))).alias("status"),
        "region",
    )


def device_batch_check(rows: DataFrame) -> DataFrame:
    """Stricter bulk check reporting the first failure of each row."""
    norm = F.upper(strip_ws("atm_id"))
    name = strip_ws("name")
    reason = (
        F.when(_blank("atm_id"), "empty_id")
        .when(F.length(norm) > 20, "id_length")
        .when(~norm.rlike(r"^ATM-[A-Za-z0-9]+-[0-9]{3,4}$"), "id_pattern")
        .when(F.col("name").isNull() | (name == "") | (F.length(name) > 100), "name")
        .when(
            F.col("status").isNotNull() & ~F.coalesce(F.lower("status").isin(REGISTRY_STATUSES), F.lit(False)),
            "status",
        )
    )
    return rows.select(
        F.col("line_no").alias("row_number"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(F.col("atm_id").isNotNull(), norm).alias("normalized_id"),
    )


def _new_rows(df: DataFrame, as_of) -> DataFrame:
    t = ts_lit(as_of)
    return df.select(
        "atm_id",
        "name",
        "location_address",
        "region",
        "model",
        "manufacturer",
        "status",
        F.lit(None).cast("string").alias("last_error_code"),
        F.lit(None).cast("string").alias("last_error_message"),
        F.lit(None).cast("timestamp").alias("last_error_time"),
        t.alias("created_at"),
        t.alias("updated_at"),
    )


def _first_per_id(df: DataFrame) -> DataFrame:
    """Keep the lowest ``line_no`` row of each ``atm_id``; the others are repeats."""
    first = df.groupBy("atm_id").agg(F.min("line_no").alias("line_no"))
    return df.join(first, ["atm_id", "line_no"], "left_semi")


def import_devices(rows: DataFrame, dev: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Import device CSV rows: (new registry, row outcomes, one-row counts).

    A row without id or name is an error; a known or already imported id is
    skipped; the rest are added trimmed, with ``DEFAULT`` for a missing region.
    """
    missing = (F.col("atm_id").isNull() | (F.col("atm_id") == "") | F.col("name").isNull() | (F.col("name") == ""))
    d = rows.withColumn("_error", missing).withColumn("_id", F.upper(strip_ws("atm_id")))
    ok = d.filter(~F.col("_error")).select(
        "line_no",
        F.col("_id").alias("atm_id"),
        strip_ws("name").alias("name"),
        F.coalesce(strip_ws("location_address"), F.lit("")).alias("location_address"),
        F.coalesce(strip_ws("model"), F.lit("")).alias("model"),
        F.coalesce(strip_ws("manufacturer"), F.lit("")).alias("manufacturer"),
        F.coalesce(F.lower("status"), F.lit("active")).alias("status"),
        F.when(F.coalesce(F.col("region"), F.lit("")) == "", F.lit("DEFAULT")).otherwise(F.col("region")).alias("region"),
    )
    fresh = _first_per_id(ok.join(dev.select("atm_id"), "atm_id", "left_anti"))
    added = _new_rows(fresh, as_of)
    registry = dev.select(*REGISTRY_COLUMNS).unionByName(added)
    outcome = d.join(fresh.select("line_no", F.lit(True).alias("_added")), "line_no", "left").select(
        "line_no",
        F.when(F.col("_error"), "error").when(F.col("_added"), "imported").otherwise("skipped").alias("outcome"),
    )
    counts = outcome.agg(
        F.count_if(F.col("outcome") == "imported").alias("imported"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
    )
    return registry, outcome, counts


def register_devices(rows: DataFrame, dev: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Register validated new machines: (new registry, conflicts and invalid rows with reasons)."""
    checked = validate_devices(rows)
    valid = checked.filter("valid").join(
        rows.select("line_no", "location_address", "model", "manufacturer"), "line_no", "inner"
    )
    fresh = _first_per_id(valid.join(dev.select("atm_id"), "atm_id", "left_anti"))
    registry = dev.select(*REGISTRY_COLUMNS).unionByName(_new_rows(fresh, as_of))
    invalid = checked.filter(~F.col("valid")).select("line_no", F.concat_ws(",", "bad_fields").alias("reason"))
    conflicts = valid.join(fresh.select("line_no"), "line_no", "left_anti").select(
        "line_no", F.lit("conflict").alias("reason")
    )
    return registry, invalid.unionByName(conflicts)


PATCHABLE = ["name", "location_address", "region", "model", "manufacturer", "status"]


def update_devices(dev: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply validated partial updates in ``patch_id`` order: (new registry, rejected patches).

    Patch validity does not depend on earlier patches, so each field takes
    its value from the last accepted patch that lists it: one aggregate per
    machine, then one join.
    """
    def lists(f: str) -> Column:
        return F.array_contains("set_fields", f)

    fails = {
        "name": F.col("name").isNull() | _blank("name") | (F.length("name") > 100),
        "region": ~F.coalesce(F.col("region").isin(SITE_TYPES), F.lit(False)),
        "model": F.coalesce(F.length("model") > 50, F.lit(False)),
        "manufacturer": F.coalesce(F.length("manufacturer") > 50, F.lit(False)),
        "status": F.col("status").isNotNull() & ~F.coalesce(F.lower("status").isin(REGISTRY_STATUSES), F.lit(False)),
    }
    bad = F.array_compact(F.array(*[F.when(lists(f) & c, F.lit(f)) for f, c in fails.items()]))
    p = patches.join(dev.select("atm_id", F.lit(True).alias("_known")), "atm_id", "left").withColumn("_bad", bad)
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_atm")).when(
        F.size("_bad") > 0, F.concat(F.lit("invalid:"), F.concat_ws(",", "_bad"))
    )
    p = p.withColumn("_reason", reason)
    rejected = p.filter(F.col("_reason").isNotNull()).select("patch_id", "atm_id", F.col("_reason").alias("reason"))
    ok = p.filter(F.col("_reason").isNull())
    value = {
        "name": strip_ws("name"),
        "location_address": F.col("location_address"),
        "region": F.col("region"),
        "model": F.col("model"),
        "manufacturer": F.col("manufacturer"),
        "status": F.lower("status"),
    }
    aggs = []
    for f in PATCHABLE:
        aggs.append(F.max(F.when(lists(f), F.col("patch_id"))).alias(f"_{f}_at"))
        aggs.append(F.max_by(value[f], F.when(lists(f), F.col("patch_id"))).alias(f"_{f}_v"))
    aggs.append(F.max_by(F.col("submitted_at"), F.col("patch_id")).alias("_updated"))
    folded = ok.groupBy("atm_id").agg(*aggs)
    d = dev.join(folded, "atm_id", "left")
    out = []
    for c in REGISTRY_COLUMNS:
        if c in PATCHABLE:
            out.append(F.when(F.col(f"_{c}_at").isNotNull(), F.col(f"_{c}_v")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("_updated"), F.col("updated_at")).alias(c))
        else:
            out.append(F.col(c))
    return d.select(*out), rejected


def delete_devices(dev: DataFrame, tel: DataFrame, alerts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete decommissioned machines without alerts: (report, new registry, new readings)."""
    requested = dev.filter(F.col("status") == "decommissioned").select("atm_id")
    alerted = alerts.select("atm_id").distinct().withColumn("_blocked", F.lit(True))
    counts = tel.groupBy("atm_id").agg(F.count(F.lit(1)).alias("_n"))
    r = requested.join(alerted, "atm_id", "left").join(counts, "atm_id", "left")
    blocked = F.coalesce(F.col("_blocked"), F.lit(False))
    report = r.select(
        "atm_id",
        F.when(blocked, "blocked").otherwise("deleted").alias("outcome"),
        F.when(blocked, F.lit(0)).otherwise(F.coalesce(F.col("_n"), F.lit(0))).cast("long").alias("readings_removed"),
    )
    deleted = report.filter(F.col("outcome") == "deleted").select("atm_id")
    return report, dev.join(deleted, "atm_id", "left_anti"), tel.join(deleted, "atm_id", "left_anti")


def search_devices(dev: DataFrame, status=None, region=None, search=None, page: int = 0, limit: int = 10) -> DataFrame:
    """Equality filters plus a case-insensitive pattern search; one ordered page and the total."""
    d = dev
    if status is not None:
        d = d.filter(F.col("status") == status)
    if region is not None:
        d = d.filter(F.col("region") == region)
    if search:
        pat = f"%{search}%"
        d = d.filter(
            F.coalesce(F.col("name").ilike(pat), F.lit(False))
            | F.coalesce(F.col("location_address").ilike(pat), F.lit(False))
            | F.coalesce(F.col("atm_id").ilike(pat), F.lit(False))
        )
    cols = ["atm_id", "name", "location_address", "region", "model", "manufacturer", "status", "created_at", "updated_at"]
    total = d.agg(F.count(F.lit(1)).alias("total"))
    top = d.orderBy("atm_id").limit((page + 1) * limit)
    ranked = top.withColumn("_pos", F.row_number().over(Window.orderBy("atm_id")))
    page_rows = ranked.filter(F.col("_pos") > page * limit).select(*cols)
    return page_rows.crossJoin(total)


def lookup_devices(dev: DataFrame, ids: list[str]) -> DataFrame:
    """Registry rows for requested ids (exact match), marking ids not registered."""
    spark = dev.sparkSession
    wanted = spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], "requested_id string")
    known = dev.withColumnRenamed("atm_id", "requested_id").withColumn("found", F.lit(True))
    d = wanted.join(known, "requested_id", "left").withColumn("found", F.coalesce("found", F.lit(False)))
    return d.select(
        "requested_id", "found", "name", "location_address", "region", "model", "manufacturer", "status", "created_at", "updated_at"
    )


def sync_device_status(dev: DataFrame, tel: DataFrame, as_of) -> DataFrame:
    """Carry each machine's newest notable reading into registry status and last-error fields."""
    t = upto(tel, as_of).select("atm_id", "time", "status", "error_code", "error_message")
    d = with_neighbour(t.join(dev.select("atm_id"), "atm_id", "left_semi"), ["atm_id"], "time", ["status"], dedup=True)
    changed = F.col("prev").isNotNull() & (F.col("prev.status") != F.col("status"))
    coded = has_nonempty_code("error_code")
    notable = d.filter(changed | coded)
    last = notable.groupBy("atm_id").agg(
        F.max_by(F.struct("time", "status"), "time").alias("_n"),
        F.max_by(F.struct("time", "error_code", "error_message"), F.when(coded, F.col("time"))).alias("_e"),
    )
    r = dev.join(last, "atm_id", "left")
    has_err = F.col("_e").isNotNull() & F.col("_e.time").isNotNull()
    out = []
    for c in REGISTRY_COLUMNS:
        if c == "status":
            out.append(F.coalesce(F.col("_n.status"), F.col("status")).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("_n.time"), F.col("updated_at")).alias(c))
        elif c == "last_error_code":
            out.append(F.when(has_err, F.col("_e.error_code")).otherwise(F.col(c)).alias(c))
        elif c == "last_error_message":
            out.append(F.when(has_err, F.col("_e.error_message")).otherwise(F.col(c)).alias(c))
        elif c == "last_error_time":
            out.append(F.when(has_err, F.col("_e.time")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return r.select(*out)


def mark_for_maintenance(dev: DataFrame, ids: list[str], as_of) -> DataFrame:
    """Listed machines (exact ids) get status maintenance and ``updated_at = as_of``."""
    hit = F.col("atm_id").isin(list(ids))
    out = [
        F.when(hit, F.lit("maintenance")).otherwise(F.col(c)).alias(c)
        if c == "status"
        else F.when(hit, ts_lit(as_of)).otherwise(F.col(c)).alias(c)
        if c == "updated_at"
        else F.col(c)
        for c in REGISTRY_COLUMNS
    ]
    return dev.select(*out)


def filter_devices(
    dev: DataFrame,
    tel: DataFrame,
    as_of,
    statuses=None,
    regions=None,
    manufacturers=None,
    models=None,
    created_from=None,
    created_to=None,
    has_recent: bool | None = None,
) -> DataFrame:
    """Registry machines matching value lists, a creation range and recent-reading presence."""
    d = dev
    for col, values in (("status", statuses), ("region", regions), ("manufacturer", manufacturers), ("model", models)):
        if values is not None:
            d = d.filter(F.col(col).isin(list(values)))
    if created_from is not None:
        d = d.filter(F.col("created_at") >= ts_lit(created_from))
    if created_to is not None:
        d = d.filter(F.col("created_at") <= ts_lit(created_to))
    if has_recent is not None:
        end = to_micros(as_of)
        recent = between(tel, end - MICROS_PER_HOUR, end).select("atm_id")
        d = d.join(recent, "atm_id", "left_semi" if has_recent else "left_anti")
    return d.select("atm_id", "name", "region", "model", "manufacturer", "status", "created_at")

