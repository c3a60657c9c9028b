"""Report jobs: dashboards, time series, fleet roll-ups and health checks.

Each job is ``job(spark, root, **params)``: it loads the tables under
``root`` and returns the report as a DataFrame. Defaults mirror the
dashboard's: a 24 h look-back, 100-row pages, the report time of
:mod:`fleetpulse.plans.defaults`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import fleet, health, timeseries
from fleetpulse.plans.defaults import REPORT_AS_OF, SAMPLE_IDS
from fleetpulse.session import run_folder
from fleetpulse.sources.store import write_snapshot
from fleetpulse.sources.tables import read_table, readings, registry


def latest_readings(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return timeseries.latest_readings(readings(spark, root), as_of)


def reading_history(spark: SparkSession, root: str, ids=None, as_of=REPORT_AS_OF, hours=24, limit=100) -> DataFrame:
    return timeseries.reading_history(readings(spark, root), ids or SAMPLE_IDS, as_of, hours, limit)


def recent_readings(spark: SparkSession, root: str, as_of=REPORT_AS_OF, n=100) -> DataFrame:
    return timeseries.recent_readings(readings(spark, root), as_of, n)


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.status_changes(readings(spark, root))


def error_events(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.error_events(readings(spark, root))


def activity_feed(spark: SparkSession, root: str, as_of=REPORT_AS_OF, limit=20) -> DataFrame:
    return timeseries.activity_feed(readings(spark, root), as_of, limit)


def hourly_metrics(spark: SparkSession, root: str, as_of=REPORT_AS_OF, hours=24) -> DataFrame:
    return timeseries.hourly_metrics(readings(spark, root), as_of, hours)


def hourly_summary(spark: SparkSession, root: str, as_of=REPORT_AS_OF, hours=24) -> DataFrame:
    return timeseries.hourly_summary(timeseries.hourly_metrics(readings(spark, root), as_of, hours))


def ingest_stats(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return timeseries.ingest_stats(readings(spark, root), as_of)


def device_performance(spark: SparkSession, root: str, as_of=REPORT_AS_OF, hours=24) -> DataFrame:
    return timeseries.device_performance(readings(spark, root), as_of, hours)


def metric_trend(spark: SparkSession, root: str, as_of=REPORT_AS_OF, column="cpu_usage_percent", n=10) -> DataFrame:
    return timeseries.metric_trend(readings(spark, root), as_of, column, n)


def threshold_breaches(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.threshold_breaches(readings(spark, root))


def network_failure_streaks(spark: SparkSession, root: str, n=3) -> DataFrame:
    return timeseries.network_failure_streaks(readings(spark, root), n)


def fleet_summary(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return fleet.fleet_summary(readings(spark, root), as_of)


def fleet_summary_detailed(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return fleet.fleet_summary_detailed(readings(spark, root), registry(spark, root), as_of)


def regional_availability(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return fleet.regional_availability(registry(spark, root), readings(spark, root), as_of)


def fleet_overview(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fleet_overview(registry(spark, root))


def cash_distribution(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return fleet.cash_distribution(readings(spark, root), as_of)


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return fleet.status_distribution(registry(spark, root))


def region_status_matrix(spark: SparkSession, root: str) -> DataFrame:
    return fleet.region_status_matrix(registry(spark, root))


def regional_stats(spark: SparkSession, root: str) -> DataFrame:
    return fleet.regional_stats(registry(spark, root))


def manufacturer_share(spark: SparkSession, root: str) -> DataFrame:
    return fleet.manufacturer_share(registry(spark, root))


def weekday_trends(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return fleet.weekday_trends(readings(spark, root), read_table(spark, root, "alert_log"), as_of)


def analytics_report(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return fleet.analytics_report(
        registry(spark, root), readings(spark, root), read_table(spark, root, "alert_log"), as_of
    )


def health_scores(spark: SparkSession, root: str, as_of=REPORT_AS_OF, hours=24) -> DataFrame:
    return health.health_scores(registry(spark, root), readings(spark, root), as_of, hours)


def maintenance_candidates(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days=30) -> DataFrame:
    return health.maintenance_candidates(registry(spark, root), readings(spark, root), as_of, days)


def silent_devices(spark: SparkSession, root: str, as_of=REPORT_AS_OF, minutes=10) -> DataFrame:
    return health.silent_devices(registry(spark, root), readings(spark, root), as_of, minutes)


def monitoring_health(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return health.monitoring_health(
        registry(spark, root), readings(spark, root), read_table(spark, root, "prediction_log"), as_of
    )


def device_snapshot(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return health.device_snapshot(registry(spark, root), readings(spark, root), as_of)


def reliability_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The reliability comparison, also exported as CSV with a header under ``out/csv``."""
    out = out or run_folder(spark, "reliability_report")
    report = write_snapshot(fleet.reliability_report(registry(spark, root), readings(spark, root)), out)
    report.coalesce(1).write.option("header", True).mode("errorifexists").csv(f"{out}/csv")
    return report
