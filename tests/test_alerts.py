"""Cooldown replay, alert ids and notification text."""

import datetime as dt

from pyspark.sql import functions as F
from fleetpulse.plans.alerting import alert_generation
from fleetpulse.plans.catalog import reference_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _cand(spark, minutes, cooldown=240):
    rows = [("ATM-T-0001", T0 + dt.timedelta(minutes=m), "network_issues", cooldown) for m in minutes]
    return spark.createDataFrame(rows, "atm_id string, time timestamp, rule_type string, cooldown_minutes int")


def _times(df):
    return sorted(int((r.time - T0.replace(tzinfo=None)).total_seconds() // 60) for r in df.collect())


# Replays candidates with a recursive query: each alert is the first eligible
# candidate at or after the previous alert plus the cooldown.
COOLDOWN_SQL = """
WITH RECURSIVE cand AS ({candidates}),
elig AS (
    SELECT c.* FROM cand c
    WHERE NOT EXISTS (
        SELECT 1 FROM alert_log a
        WHERE a.status = 'active' AND a.atm_id = c.atm_id AND a.rule_type = c.rule_type
          AND a.triggered_at <= c.time AND a.triggered_at > c.time - to_minutes(c.cooldown_minutes)
    )
),
chain(atm_id, rule_type, t, cd) AS (
    SELECT atm_id, rule_type, min(time), any_value(cooldown_minutes) FROM elig GROUP BY 1, 2
    UNION ALL
    SELECT c.atm_id, c.rule_type,
           (SELECT min(e.time) FROM elig e WHERE e.atm_id = c.atm_id AND e.rule_type = c.rule_type
                AND e.time >= c.t + to_minutes(c.cd)),
           c.cd
    FROM chain c WHERE c.t IS NOT NULL
)
SELECT ch.atm_id, ch.rule_type, ch.t AS triggered_at, e.severity
FROM chain ch JOIN elig e ON e.atm_id = ch.atm_id AND e.rule_type = ch.rule_type AND e.time = ch.t
"""


def test_alert_generation_matches_recursive_replay(spark, root_small):
    got = alert_generation(spark, root_small).select("atm_id", "rule_type", "triggered_at", "severity")
    base = reference_sql("alert_candidates").strip().rstrip(";")
    _, want = duckdb_rows(root_small, COOLDOWN_SQL.format(candidates=base))
    assert_same_rows(spark_rows(got), want, "alert_generation")


def test_alert_generation_in_date_ranges_matches_single_pass(spark, root_small):
    whole = alert_generation(spark, root_small).select("atm_id", "rule_type", "triggered_at")
    ranged = alert_generation(spark, root_small, range_days=3).select("atm_id", "rule_type", "triggered_at")
    assert_same_rows(spark_rows(ranged), spark_rows(whole), "ranged")
