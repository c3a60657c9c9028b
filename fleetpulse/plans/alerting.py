"""Alerting jobs: rule inputs, candidates, cooldown replay, alert store upkeep, notifications.

Jobs that own side outputs (alert store, snapshots, outbox) write them under
``out`` (default: a new run folder under the session's work root) and return
the job's main result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.columns import MICROS_PER_DAY, MICROS_PER_MINUTE, micros, to_micros
from fleetpulse.operators import alerts as al
from fleetpulse.operators import rules
from fleetpulse.plans.defaults import REPORT_AS_OF
from fleetpulse.session import run_folder
from fleetpulse.sources.store import append_new, write_snapshot
from fleetpulse.sources.tables import read_table, readings, registry


def derived_rule_inputs(spark: SparkSession, root: str) -> DataFrame:
    return rules.derived_rule_inputs(readings(spark, root), registry(spark, root))


def alert_candidates(spark: SparkSession, root: str) -> DataFrame:
    return rules.alert_candidates(readings(spark, root), registry(spark, root))


def rule_config_candidates(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_config_candidates(
        readings(spark, root), registry(spark, root), read_table(spark, root, "rule_overrides")
    )


def rule_backtest(spark: SparkSession, root: str, rule: str = "network_issues", threshold=None) -> DataFrame:
    return rules.rule_backtest(readings(spark, root), registry(spark, root), rule, threshold)


def raise_alerts(
    tel: DataFrame,
    dev: DataFrame,
    prior_alerts: DataFrame,
    store: str,
    range_days: int | None = None,
) -> DataFrame:
    """Replay readings through the rules with cooldown and append new alerts to ``store``.

    With ``range_days`` the history is replayed in consecutive date ranges;
    each range's alerts join the prior alerts of the next one (only those
    still inside the longest cooldown matter), which bounds the memory of
    every cooldown group. Returns all alerts this replay raises; alerts
    already in the store are not appended again.
    """
    spark = tel.sparkSession
    cand = rules.candidates_from(rules.readings_with_inputs(tel, dev))
    cand = write_snapshot(cand, f"{store}-work/candidates")
    prior = prior_alerts.select("atm_id", "rule_type", "triggered_at", "status")
    if not range_days:
        raised = write_snapshot(al.generate_alerts(cand, tel, prior), f"{store}-work/raised")
    else:
        bounds = cand.agg(F.min("time").alias("lo"), F.max("time").alias("hi")).first()
        raised = None
        if bounds["lo"] is not None:
            step = range_days * MICROS_PER_DAY
            longest = max(r.cooldown_minutes for r in rules.RULES) * MICROS_PER_MINUTE
            start = to_micros(bounds["lo"]) // step * step
            end = to_micros(bounds["hi"])
            carried = prior
            while start <= end:
                part = cand.filter((micros("time") >= start) & (micros("time") < start + step))
                got = write_snapshot(al.generate_alerts(part, tel, carried), f"{store}-work/raised")
                raised = got if raised is None else raised.unionByName(got)
                recent = got.filter(micros("triggered_at") >= start + step - longest)
                carried = carried.unionByName(recent.select("atm_id", "rule_type", "triggered_at", "status"))
                start += step
        if raised is None:
            raised = al.generate_alerts(cand.limit(0), tel, prior)
    append_new(raised, store, ["alert_id"])
    return raised


def alert_generation(spark: SparkSession, root: str, out: str | None = None, range_days: int | None = None) -> DataFrame:
    out = out or run_folder(spark, "alert_generation")
    return raise_alerts(
        readings(spark, root), registry(spark, root), read_table(spark, root, "alert_log"), f"{out}/alerts", range_days
    )


def list_alerts(spark: SparkSession, root: str, status="active", severity="high", atm_id=None, skip=0, limit=100) -> DataFrame:
    return al.list_alerts(read_table(spark, root, "alert_log"), status, severity, atm_id, skip, limit)


def alert_update_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "alert_update_merge")
    current, rejects = al.fold_updates(read_table(spark, root, "alert_log"), read_table(spark, root, "alert_updates"))
    write_snapshot(rejects, f"{out}/rejected_updates")
    return write_snapshot(current, f"{out}/alerts")


def alert_stats(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_stats(read_table(spark, root, "alert_log"))


def recent_alerts(spark: SparkSession, root: str, as_of=REPORT_AS_OF, n=50) -> DataFrame:
    return al.recent_alerts(read_table(spark, root, "alert_log"), as_of, n)


def notification_routing(spark: SparkSession, root: str) -> DataFrame:
    return al.route_notifications(read_table(spark, root, "alert_log"))


def notification_outbox(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "notification_outbox")
    return write_snapshot(al.notification_outbox(read_table(spark, root, "alert_log")), f"{out}/outbox")


def alert_response_times(spark: SparkSession, root: str) -> DataFrame:
    """How fast each rule's alerts are acknowledged and resolved, with all updates applied."""
    current, _ = al.fold_updates(read_table(spark, root, "alert_log"), read_table(spark, root, "alert_updates"))
    return al.response_times(current)
