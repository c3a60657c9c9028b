"""Live streams over files that arrive in parts, with late rows, repeats and a restart. All readings are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from fleetpulse.sources.tables import read_table
from fleetpulse.streaming import breaches

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
READING = (
    "atm_id string, time timestamp, status string, uptime_seconds int, cash_level_percent double, temperature_celsius double, "
    "cpu_usage_percent double, memory_usage_percent double, disk_usage_percent double, network_status string, "
    "network_latency_ms int, error_code string, error_message string"
)
MACHINES = ("ATM-T-0001", "ATM-T-0002", "ATM-T-0003")


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


@pytest.fixture(scope="module")
def parts():
    """Four files of readings: up to 20 hours late, some of them twice."""
    rng = random.Random(4)
    rows = []
    for atm in MACHINES:
        at = 0
        while at < 5 * 24 * 60:
            at += rng.choice((4, 9, 10, 11, 45, 90))
            status = rng.choices(("online", "offline", "error", "maintenance"), (30, 4, 3, 1))[0]
            code = rng.choices((None, "", "E002", "E005"), (12, 1, 1, 1))[0]
            row = (atm, minutes(at), status, 5, rng.uniform(0, 60), rng.uniform(0, 42), None, 50.0, 50.0, rng.choice(("connected", "disconnected")), 9, code, None)
            rows.append((at + rng.randrange(20 * 60) * (rng.random() < 0.1), row))
    rows.sort(key=lambda x: x[0])
    rows = [row for _, row in rows]
    size = len(rows) // 4 + 1
    return [rows[k : k + size] + rows[k : k + 5] for k in range(0, len(rows), size)]


@pytest.fixture
def root(spark, tmp_path):
    registry = [(atm, status, minutes(-200_000)) for atm, status in zip(MACHINES, ("active", "active", "inactive"))]
    spark.createDataFrame(registry, "atm_id string, status string, created_at timestamp").write.parquet(f"{tmp_path}/atm_registry.parquet")
    alerts = [("old", MACHINES[0], "network_issues", "active", minutes(-10)), ("done", MACHINES[1], "network_issues", "resolved", minutes(-10))]
    alerts = spark.createDataFrame(alerts, "alert_id string, atm_id string, rule_type string, status string, triggered_at timestamp")
    alerts.write.parquet(f"{tmp_path}/alert_log.parquet")
    return str(tmp_path)


def add(spark, root, rows):
    spark.createDataFrame(rows, READING).coalesce(1).write.mode("append").parquet(f"{root}/telemetry_readings.parquet")


def once(spark, root):
    rows = {(r.atm_id, r.time): r for r in read_table(spark, root, "telemetry_readings").collect()}
    return {atm: [rows[k] for k in sorted(rows) if k[0] == atm] for atm in MACHINES}


def stop_and_go_on(spark, root, parts, job, out):
    """The job's result after a run over the first files and one over all."""
    for rows in parts[:2]:
        add(spark, root, rows)
    job(spark, root, out=out).count()
    for rows in parts[2:]:
        add(spark, root, rows)
    return job(spark, root, out=out)


def live_id(c):
    import hashlib

    at = int((c.time - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    code = hashlib.sha256(f"{c.atm_id}|{c.rule_type}|{at}".encode()).hexdigest()
    return "-".join(code[a:b] for a, b in ((0, 8), (8, 12), (12, 16), (16, 20), (20, 32)))


def test_monitoring_alerts(spark, tmp_path):
    # One instance fills its memory for 8 minutes, the other one is busy from minute 3 on and goes down at the end.
    rows = []
    for minute in range(30):
        at = minutes(minute)
        free = 5.0 if 10 <= minute <= 18 else 50.0
        rows += [("m1", "node_memory_MemAvailable_bytes", {}, at, free), ("m1", "node_memory_MemTotal_bytes", {}, at, 100.0)]
        for cpu in ("0", "1"):
            rows.append(("m2", "node_cpu_seconds_total", {"cpu": cpu, "mode": "idle"}, at, 60.0 * min(minute, 3)))
        rows.append(("m2", "up", {}, at, float(minute < 28)))
    schema = "instance string, metric string, labels map<string,string>, time timestamp, value double"
    got = []
    for part in (rows[:70], rows[66:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/metric_samples.parquet")
        got = breaches.sustained_breaches_stream(spark, str(tmp_path), out=f"{tmp_path}/out").collect()
    naive = lambda n: minutes(n).replace(tzinfo=None)
    want = [("high_cpu", "m2", 8, 29, 13), ("high_memory", "m1", 10, 18, 15), ("target_down", "m2", 28, 29, 29)]
    assert sorted((r.alert, r.instance, r.start, r.end, r.fired_at) for r in got) == [(a, i, *map(naive, times)) for a, i, *times in want]
