"""Names of the runnable jobs, for the command line and for tests.

Every job takes ``(spark, root)`` plus keyword parameters with defaults.
Jobs with a reference SQL file in ``plans/sql`` can be checked against it
with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources

from fleetpulse.plans import alerting, ingest, monitoring, prediction, registry, reports, write_path
from fleetpulse.streaming import jobs as streaming
from fleetpulse.streaming import breaches, live

JOBS = {
    "latest_readings": reports.latest_readings,
    "reading_history": reports.reading_history,
    "recent_readings": reports.recent_readings,
    "status_changes": reports.status_changes,
    "error_events": reports.error_events,
    "activity_feed": reports.activity_feed,
    "hourly_metrics": reports.hourly_metrics,
    "hourly_summary": reports.hourly_summary,
    "ingest_stats": reports.ingest_stats,
    "device_performance": reports.device_performance,
    "metric_trend": reports.metric_trend,
    "threshold_breaches": reports.threshold_breaches,
    "network_failure_streaks": reports.network_failure_streaks,
    "fleet_summary": reports.fleet_summary,
    "fleet_summary_detailed": reports.fleet_summary_detailed,
    "reliability_report": reports.reliability_report,
    "regional_availability": reports.regional_availability,
    "fleet_overview": reports.fleet_overview,
    "cash_distribution": reports.cash_distribution,
    "status_distribution": reports.status_distribution,
    "region_status_matrix": reports.region_status_matrix,
    "regional_stats": reports.regional_stats,
    "manufacturer_share": reports.manufacturer_share,
    "weekday_trends": reports.weekday_trends,
    "analytics_report": reports.analytics_report,
    "health_scores": reports.health_scores,
    "maintenance_candidates": reports.maintenance_candidates,
    "silent_devices": reports.silent_devices,
    "monitoring_health": reports.monitoring_health,
    "device_snapshot": reports.device_snapshot,
    "derived_rule_inputs": alerting.derived_rule_inputs,
    "alert_candidates": alerting.alert_candidates,
    "rule_config_candidates": alerting.rule_config_candidates,
    "rule_backtest": alerting.rule_backtest,
    "alert_generation": alerting.alert_generation,
    "list_alerts": alerting.list_alerts,
    "alert_update_merge": alerting.alert_update_merge,
    "alert_response_times": alerting.alert_response_times,
    "alert_stats": alerting.alert_stats,
    "recent_alerts": alerting.recent_alerts,
    "notification_routing": alerting.notification_routing,
    "notification_outbox": alerting.notification_outbox,
    "parse_payloads": ingest.parse_payloads,
    "validate_payloads": ingest.validate_payloads,
    "telemetry_ingest_batch": ingest.telemetry_ingest_batch,
    "ingest_report": ingest.ingest_report,
    "curate_readings": ingest.curate_readings,
    "telemetry_retention": ingest.telemetry_retention,
    "validate_devices": registry.validate_devices,
    "device_batch_check": registry.device_batch_check,
    "device_import": registry.device_import,
    "register_devices": registry.register_devices,
    "update_devices": registry.update_devices,
    "delete_devices": registry.delete_devices,
    "search_devices": registry.search_devices,
    "lookup_devices": registry.lookup_devices,
    "sync_device_status": registry.sync_device_status,
    "mark_for_maintenance": registry.mark_for_maintenance,
    "filter_devices": registry.filter_devices,
    "event_rates": monitoring.event_rates,
    "alert_rates": monitoring.alert_rates,
    "request_rates": monitoring.request_rates,
    "latency_quantiles": monitoring.latency_quantiles,
    "latency_quantiles_approx": monitoring.latency_quantiles_approx,
    "status_counts_over_time": monitoring.status_counts_over_time,
    "counter_rates": monitoring.counter_rates,
    "cpu_busy_percent": monitoring.cpu_busy_percent,
    "gauge_ratios": monitoring.gauge_ratios,
    "sustained_breaches": monitoring.sustained_breaches,
    "failure_labels": prediction.failure_labels,
    "training_samples": prediction.training_samples,
    "class_balance": prediction.class_balance,
    "time_split": prediction.time_split,
    "standardize_features": prediction.standardize_features,
    "train_failure_model": prediction.train_failure_model,
    "cross_validate_model": prediction.cross_validate_model,
    "tune_failure_model": prediction.tune_failure_model,
    "failure_model_training": prediction.failure_model_training,
    "model_retraining": prediction.model_retraining,
    "ranking_metrics": prediction.ranking_metrics,
    "classification_report": prediction.classification_report,
    "feature_window": prediction.feature_window,
    "device_features": prediction.device_features,
    "score_devices": prediction.score_devices,
    "failure_scoring": prediction.failure_scoring,
    "risk_bands": prediction.risk_bands,
    "risk_factors": prediction.risk_factors,
    "high_risk_devices": prediction.high_risk_devices,
    "prediction_summary": prediction.prediction_summary,
    "risk_alerts": prediction.risk_alerts,
    "prediction_accuracy": prediction.prediction_accuracy,
    "prediction_refresh": prediction.prediction_refresh,
    "stream_latest": streaming.stream_latest,
    "stream_recent_readings": streaming.stream_recent_readings,
    "stream_status_changes": live.stream_status_changes,
    "alert_generation_stream": live.alert_generation_stream,
    "event_feed_stream": live.event_feed_stream,
    "sustained_breaches_stream": breaches.sustained_breaches_stream,
    "event_rates_stream": streaming.event_rates_stream,
    "request_rates_stream": streaming.request_rates_stream,
    "telemetry_ingest_stream": streaming.telemetry_ingest_stream,
    "stream_silence": live.stream_silence,
    "scheduled_scoring_stream": streaming.scheduled_scoring_stream,
    "ingest_and_alert": write_path.ingest_and_alert,
}


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name`` (DuckDB dialect, tables as views), if any."""
    path = resources.files("fleetpulse.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files("fleetpulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
