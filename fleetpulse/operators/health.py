"""Device health: scores, maintenance candidates, silence checks and snapshots.

Readings are aggregated per machine first (partial aggregation absorbs hot
machines) and only then joined to the registry, one row per machine each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    MICROS_PER_MINUTE,
    count_when,
    has_code,
    round_half_up,
    to_micros,
    ts_lit,
)
from fleetpulse.operators.timeseries import between, latest_readings, lookback, today, upto
from fleetpulse.sources.tables import distinct_readings


def health_score(online_share, error_share, cpu, mem):
    """Weighted 0..100 score: availability 40, error-free 30, CPU and memory headroom 15 each."""
    cpu0 = F.coalesce(cpu, F.lit(0.0))
    mem0 = F.coalesce(mem, F.lit(0.0))
    raw = (
        F.lit(40.0) * online_share
        + F.greatest(F.lit(0.0), F.lit(30.0) - F.lit(30.0) * error_share)
        + F.greatest(F.lit(0.0), F.lit(15.0) - F.lit(0.75) * F.greatest(F.lit(0.0), cpu0 - F.lit(80.0)))
        + F.greatest(F.lit(0.0), F.lit(15.0) - F.lit(0.75) * F.greatest(F.lit(0.0), mem0 - F.lit(80.0)))
    )
    return F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw))


def _health_inputs(tel: DataFrame, as_of, hours: float) -> DataFrame:
    t = distinct_readings(lookback(tel, as_of, hours).select("atm_id", "time", "status", "error_code", "cpu_usage_percent", "memory_usage_percent"))
    n = F.count(F.lit(1))
    return t.groupBy("atm_id").agg(
        n.alias("readings"),
        (count_when(F.col("status") == "online") / n).alias("online_share"),
        (count_when(has_code()) / n).alias("error_share"),
        F.avg("cpu_usage_percent").alias("cpu"),
        F.avg("memory_usage_percent").alias("mem"),
    )


def health_scores(dev: DataFrame, tel: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """A 0..100 health score per registered machine from its look-back; 50 without data."""
    stats = _health_inputs(tel, as_of, hours)
    d = dev.select("atm_id").join(stats, "atm_id", "left")
    score = F.when(F.col("readings").isNull(), F.lit(50.0)).otherwise(
        health_score(F.col("online_share"), F.col("error_share"), F.col("cpu"), F.col("mem"))
    )
    return d.select("atm_id", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), score.alias("health_score"))


def maintenance_candidates(dev: DataFrame, tel: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Active machines whose last ``days`` of readings call for service, first reason wins."""
    end = to_micros(as_of)
    t = distinct_readings(
        lookback(tel, as_of, days * 24).select(
            "atm_id", "time", "error_code", "cpu_usage_percent", "memory_usage_percent", "cash_level_percent"
        )
    )
    stats = t.groupBy("atm_id").agg(
        count_when(has_code()).alias("error_count"),
        F.avg("cpu_usage_percent").alias("cpu"),
        F.avg("memory_usage_percent").alias("mem"),
        F.avg("cash_level_percent").alias("cash"),
        F.max("time").alias("last_seen"),
    )
    active = dev.filter(F.col("status") == "active").select("atm_id", "name", "location_address")
    d = active.join(stats, "atm_id", "inner")
    stale = F.col("last_seen") < F.timestamp_micros(F.lit(end - 120 * MICROS_PER_MINUTE))
    reason = (
        F.when(F.col("error_count") > 5, "High Error Rate")
        .when(F.col("cpu") > 80, "High CPU Usage")
        .when(F.col("mem") > 85, "High Memory Usage")
        .when(F.col("cash") < 20, "Low Cash Level")
        .when(stale, "No Recent Data")
    )
    d = d.withColumn("maintenance_reason", reason).filter(F.col("maintenance_reason").isNotNull())
    rank = (
        F.when(F.col("maintenance_reason") == "High Error Rate", 1)
        .when(F.col("maintenance_reason") == "No Recent Data", 2)
        .when(F.col("maintenance_reason") == "High CPU Usage", 3)
        .when(F.col("maintenance_reason") == "High Memory Usage", 4)
        .otherwise(5)
    )
    priority = (
        F.when((F.col("maintenance_reason") == "High Error Rate") & (F.col("error_count") > 10), "URGENT")
        .when(F.col("maintenance_reason") == "No Recent Data", "HIGH")
        .when(F.col("maintenance_reason").isin("High CPU Usage", "High Memory Usage"), "MEDIUM")
        .otherwise("LOW")
    )
    return d.select(
        "atm_id",
        "name",
        "location_address",
        "maintenance_reason",
        rank.cast("int").alias("reason_rank"),
        priority.alias("priority"),
        "error_count",
        F.coalesce(round_half_up(F.col("cpu"), 1), F.lit(0.0)).alias("avg_cpu"),
        F.coalesce(round_half_up(F.col("mem"), 1), F.lit(0.0)).alias("avg_memory"),
        F.coalesce(round_half_up(F.col("cash"), 1), F.lit(0.0)).alias("avg_cash_level"),
        "last_seen",
    )


def silent_devices(dev: DataFrame, tel: DataFrame, as_of, minutes: float = 10) -> DataFrame:
    """Active machines with no reading in the last ``minutes``, never-reporting ones included."""
    end = to_micros(as_of)
    recent = between(tel, end - int(minutes * MICROS_PER_MINUTE), end).select("atm_id")
    last_seen = upto(tel, as_of).groupBy("atm_id").agg(F.max("time").alias("last_seen"))
    active = dev.filter(F.col("status") == "active").select("atm_id", "name")
    quiet = active.join(recent, "atm_id", "left_anti")
    return quiet.join(last_seen, "atm_id", "left").select("atm_id", "name", "last_seen")


def monitoring_health(dev: DataFrame, tel: DataFrame, pred_log: DataFrame, as_of) -> DataFrame:
    """One-row pipeline check: recent volume, silent machines, freshness of scoring."""
    end = to_micros(as_of)
    recent = distinct_readings(between(tel, end - 5 * MICROS_PER_MINUTE, end).select("atm_id", "time")).agg(
        F.count(F.lit(1)).alias("recent_readings")
    )
    silent = silent_devices(dev, tel, as_of, 10).agg(F.count(F.lit(1)).alias("silent_atms"))
    last = pred_log.filter(F.col("scored_at") <= ts_lit(as_of)).agg(F.max("scored_at").alias("last_prediction_at"))
    row = recent.crossJoin(silent).crossJoin(last)
    fresh = F.col("last_prediction_at") > F.timestamp_micros(F.lit(end - 30 * MICROS_PER_MINUTE))
    return row.select(
        "recent_readings",
        "silent_atms",
        (F.col("silent_atms") > 10).alias("too_many_silent"),
        "last_prediction_at",
        F.coalesce(fresh, F.lit(False)).alias("predictions_healthy"),
    )


def device_snapshot(dev: DataFrame, tel: DataFrame, as_of) -> DataFrame:
    """Each registered machine with its newest reading, today's volume and health score."""
    latest = latest_readings(tel, as_of, ["status", "cash_level_percent", "temperature_celsius", "error_code"]).select(
        "atm_id",
        F.col("time").alias("last_seen"),
        F.col("status").alias("latest_status"),
        F.col("cash_level_percent").alias("latest_cash_level"),
        F.col("temperature_celsius").alias("latest_temperature"),
        F.col("error_code").alias("latest_error_code"),
    )
    todays = distinct_readings(today(tel, as_of).select("atm_id", "time")).groupBy("atm_id").agg(
        F.count(F.lit(1)).alias("readings_today")
    )
    scores = health_scores(dev, tel, as_of, 24).select("atm_id", "health_score")
    d = dev.select("atm_id", "name", "region", "status")
    d = d.join(latest, "atm_id", "left").join(todays, "atm_id", "left").join(scores, "atm_id", "left")
    return d.select(
        "atm_id",
        "name",
        "region",
        "status",
        "last_seen",
        "latest_status",
        "latest_cash_level",
        "latest_temperature",
        "latest_error_code",
        F.coalesce("readings_today", F.lit(0)).cast("long").alias("readings_today"),
        "health_score",
    )
