"""Time-series operators over telemetry readings.

All operators take the readings DataFrame ``tel`` (repeats allowed) and an
explicit ``as_of`` instead of the wall clock. Time filters are applied before
any de-duplication, window or join so Parquet min/max statistics prune the
scan and the shuffles only move rows that matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    READING_COLUMNS,
    count_when,
    has_code,
    has_nonempty_code,
    micros,
    round_half_up,
    to_micros,
    ts_lit,
    utc_hour,
)
from fleetpulse.functions.sequence import with_neighbour, with_running
from fleetpulse.sources.tables import distinct_readings


def upto(tel: DataFrame, as_of) -> DataFrame:
    """Readings at or before ``as_of`` (all of them when ``as_of`` is None)."""
    return tel if as_of is None else tel.filter(F.col("time") <= ts_lit(as_of))


def between(tel: DataFrame, start_micros: int, end_micros: int, col: str = "time") -> DataFrame:
    """Rows with ``start <= col <= end`` (epoch microseconds, inclusive)."""
    return tel.filter(
        (F.col(col) >= F.timestamp_micros(F.lit(start_micros)))
        & (F.col(col) <= F.timestamp_micros(F.lit(end_micros)))
    )


def lookback(tel: DataFrame, as_of, hours: float) -> DataFrame:
    end = to_micros(as_of)
    return between(tel, end - int(hours * MICROS_PER_HOUR), end)


def today(tel: DataFrame, as_of) -> DataFrame:
    """Readings from 00:00 of ``as_of``'s UTC date up to ``as_of``."""
    end = to_micros(as_of)
    return between(tel, end - end % MICROS_PER_DAY, end)


def iso_text(col) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC, with ``.ffffff`` only when microseconds are non-zero."""
    m = micros(col)
    day = F.floor(m / F.lit(MICROS_PER_DAY))
    tod = m - day * F.lit(MICROS_PER_DAY)
    secs = F.floor(tod / F.lit(MICROS_PER_SECOND))
    frac = tod - secs * F.lit(MICROS_PER_SECOND)
    base = F.format_string(
        "%sT%02d:%02d:%02d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(secs / 3600).cast("int"),
        F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )
    return F.when(frac == 0, base).otherwise(F.concat(base, F.format_string(".%06d", frac.cast("int"))))


def latest_readings(tel: DataFrame, as_of=None, columns: list[str] | None = None) -> DataFrame:
    """Newest reading per machine at or before ``as_of``, however old.

    One partial-then-final aggregate keyed by machine: each task keeps one row
    per machine before the shuffle, so a hot machine costs one row per task.
    NULLs in the newest row stay NULL. ``columns`` limits the carried columns
    (and so the Parquet columns read); by default the whole reading is kept.
    """
    cols = READING_COLUMNS if columns is None else ["time", "atm_id", *[c for c in columns if c not in ("time", "atm_id")]]
    row = F.struct(*[F.col(c) for c in cols])
    return upto(tel.select(*cols), as_of).groupBy("atm_id").agg(F.max_by(row, "time").alias("r")).select("r.*")


def _newest_n(df: DataFrame, n: int, position: str = "position") -> DataFrame:
    """Rank each machine's rows newest first and keep ``n``.

    ``row_number() <= n`` plans a per-task group limit before the shuffle, so
    each task sends at most ``n`` rows per machine.
    """
    w = Window.partitionBy("atm_id").orderBy(F.col("time").desc())
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)


def reading_history(tel: DataFrame, ids: list[str], as_of, hours: float = 24, limit: int = 100) -> DataFrame:
    """Listed machines' readings in the look-back, newest first, ``limit`` per machine."""
    hours = min(float(hours), 168.0)
    t = lookback(tel, as_of, hours).filter(F.col("atm_id").isin(list(ids)))
    ranked = _newest_n(distinct_readings(t), limit)
    return ranked.select(
        "atm_id",
        F.col("position").cast("int").alias("position"),
        "time",
        "status",
        "cash_level_percent",
        "temperature_celsius",
        "cpu_usage_percent",
        "memory_usage_percent",
        "disk_usage_percent",
        "network_status",
        "network_latency_ms",
        "uptime_seconds",
        "error_code",
        "error_message",
    )


def recent_readings(tel: DataFrame, as_of=None, n: int = 100) -> DataFrame:
    """Each machine's newest ``n`` readings, position 1 the latest."""
    ranked = _newest_n(distinct_readings(upto(tel, as_of)), n)
    return ranked.select(
        "atm_id",
        F.col("position").cast("int").alias("position"),
        "time",
        "status",
        "cash_level_percent",
        "temperature_celsius",
        "cpu_usage_percent",
        "memory_usage_percent",
        "network_status",
        "error_code",
    )


def status_changes(tel: DataFrame) -> DataFrame:
    """A row for each reading whose status differs from the machine's previous reading."""
    d = with_neighbour(tel.select("atm_id", "time", "status"), ["atm_id"], "time", ["status"], dedup=True)
    return d.filter(F.col("prev").isNotNull() & (F.col("prev.status") != F.col("status"))).select(
        "atm_id", "time", F.col("prev.status").alias("old_status"), F.col("status").alias("new_status")
    )


def error_events(tel: DataFrame) -> DataFrame:
    """Readings with a non-empty error code, as ``atm_error`` events."""
    return distinct_readings(tel.filter(has_nonempty_code())).select(
        "atm_id",
        "time",
        F.lit("atm_error").alias("event_type"),
        "error_code",
        "error_message",
        "status",
    )


def activity_feed(tel: DataFrame, as_of, limit: int = 20) -> DataFrame:
    """The last day's readings classified into feed events; newest ``limit``.

    The 24 h filter runs first, so a machine's first reading inside the window
    is a first report.
    """
    t = lookback(tel, as_of, 24).select(
        "atm_id", "time", "status", "error_code", "error_message", "cash_level_percent"
    )
    d = with_neighbour(t, ["atm_id"], "time", ["status", "error_code"], dedup=True)
    now_code = has_nonempty_code("error_code")
    prev_code = F.coalesce(F.col("prev.error_code") != F.lit(""), F.lit(False))
    kind = (
        F.when(F.col("prev").isNull(), "atm_first_report")
        .when(F.col("status") != F.col("prev.status"), "status_change")
        .when(now_code & ~prev_code, "new_error")
        .when(prev_code & ~now_code, "error_resolved")
        .when(F.col("cash_level_percent") < 20, "low_cash")
    )
    d = d.withColumn("event_type", kind).filter(F.col("event_type").isNotNull())
    severity = (
        F.when((F.col("event_type") == "new_error") | (F.col("status") == "error"), "high")
        .when((F.col("event_type") == "low_cash") | (F.col("status") == "offline"), "medium")
        .when(F.col("event_type") == "error_resolved", "low")
        .otherwise("info")
    )
    description = (
        F.when(F.col("event_type") == "atm_first_report", F.format_string("%s reported for the first time with status %s", "atm_id", "status"))
        .when(F.col("event_type") == "status_change", F.format_string("%s changed status to %s", "atm_id", "status"))
        .when(F.col("event_type") == "new_error", F.format_string("%s raised error %s: %s", "atm_id", "error_code", F.coalesce(F.col("error_message"), F.lit(""))))
        .when(F.col("event_type") == "error_resolved", F.format_string("%s cleared its error", "atm_id"))
        .otherwise(F.format_string("%s cash level is low at %.2f%%", "atm_id", "cash_level_percent"))
    )
    out = d.select(
        F.concat(F.col("atm_id"), F.lit("_"), iso_text("time")).alias("event_id"),
        "atm_id",
        "time",
        "event_type",
        severity.alias("severity"),
        "status",
        description.alias("description"),
    )
    return out.orderBy(F.col("time").desc(), F.col("atm_id")).limit(limit)


def hourly_metrics(tel: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Per UTC hour of the look-back: volume, machines, rounded means and problem counts."""
    t = distinct_readings(lookback(tel, as_of, hours)).withColumn("hour", utc_hour("time"))
    return t.groupBy("hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("atm_id").alias("active_atms"),
        round_half_up(F.avg("cash_level_percent"), 1).alias("avg_cash_level"),
        round_half_up(F.avg("cpu_usage_percent"), 1).alias("avg_cpu_usage"),
        round_half_up(F.avg("memory_usage_percent"), 1).alias("avg_memory_usage"),
        round_half_up(F.avg("temperature_celsius"), 1).alias("avg_temperature"),
        count_when(has_code()).alias("error_count"),
        count_when(F.col("network_status") == "disconnected").alias("disconnected_count"),
    )


def hourly_summary(hourly: DataFrame) -> DataFrame:
    """One-row digest of :func:`hourly_metrics`; zeros when there are no hours."""

    def mean0(c: str) -> Column:
        return F.coalesce(round_half_up(F.avg(F.coalesce(F.col(c), F.lit(0.0))), 1), F.lit(0.0))

    return hourly.agg(
        F.count(F.lit(1)).alias("data_points"),
        F.coalesce(round_half_up(F.avg("active_atms"), 1), F.lit(0.0)).alias("avg_active_atms"),
        mean0("avg_cash_level").alias("avg_cash_level"),
        mean0("avg_cpu_usage").alias("avg_cpu_usage"),
        mean0("avg_memory_usage").alias("avg_memory_usage"),
        mean0("avg_temperature").alias("avg_temperature"),
        F.coalesce(F.sum("error_count"), F.lit(0)).cast("long").alias("total_errors"),
        F.coalesce(F.sum("disconnected_count"), F.lit(0)).cast("long").alias("total_disconnections"),
    )


def ingest_stats(tel: DataFrame, as_of) -> DataFrame:
    """One-row volume statistics of the store at ``as_of``."""
    end = to_micros(as_of)
    d = distinct_readings(upto(tel, as_of).select("atm_id", "time"))
    last_hour = F.col("time") >= F.timestamp_micros(F.lit(end - MICROS_PER_HOUR))
    last_day = F.col("time") >= F.timestamp_micros(F.lit(end - 24 * MICROS_PER_HOUR))
    return d.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("atm_id").alias("unique_atms"),
        F.min("time").alias("oldest_record"),
        F.max("time").alias("newest_record"),
        count_when(last_hour).alias("last_hour"),
        count_when(last_day).alias("last_24h"),
    ).withColumn("avg_per_hour", round_half_up(F.col("last_24h") / F.lit(24.0), 2))


def device_performance(tel: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Per machine over the look-back: availability, rounded means, error share, volume."""
    t = distinct_readings(lookback(tel, as_of, hours))
    n = F.count(F.lit(1))
    return t.groupBy("atm_id").agg(
        n.alias("transaction_count"),
        round_half_up(count_when(F.col("status") == "online") * F.lit(100.0) / n, 2).alias("uptime_percentage"),
        round_half_up(F.avg("temperature_celsius"), 1).alias("avg_temperature"),
        round_half_up(F.avg("cpu_usage_percent"), 1).alias("avg_cpu_usage"),
        round_half_up(F.avg("memory_usage_percent"), 1).alias("avg_memory_usage"),
        round_half_up(count_when(has_nonempty_code()) * F.lit(100.0) / n, 2).alias("error_rate"),
    )


def metric_trend(tel: DataFrame, as_of, column: str = "cpu_usage_percent", n: int = 10) -> DataFrame:
    """Trend of each machine's newest ``n`` non-NULL values: halves compared at +-5%."""
    base = upto(tel, as_of)
    machines = base.select("atm_id").distinct()
    vals = distinct_readings(base.filter(F.col(column).isNotNull()).select("atm_id", "time", column))
    top = _newest_n(vals, n, "rn")
    top = top.withColumn("c", F.count(F.lit(1)).over(Window.partitionBy("atm_id")))
    older = F.col("rn") > F.col("c") - F.floor(F.col("c") / 2)
    stats = top.groupBy("atm_id").agg(
        F.first("c").alias("c"),
        F.avg(F.when(older, F.col(column))).alias("first_mean"),
        F.avg(F.when(~older, F.col(column))).alias("second_mean"),
    )
    out = machines.join(stats, "atm_id", "left")
    enough = F.coalesce(F.col("c"), F.lit(0)) >= 2
    first = F.when(enough, F.col("first_mean"))
    second = F.when(enough, F.col("second_mean"))
    trend = (
        F.when(~enough, "stable")
        .when(second > F.lit(1.05) * first, "increasing")
        .when(second < F.lit(0.95) * first, "decreasing")
        .otherwise("stable")
    )
    return out.select(
        "atm_id",
        F.coalesce(F.col("c"), F.lit(0)).cast("int").alias("value_count"),
        first.alias("first_mean"),
        second.alias("second_mean"),
        trend.alias("trend"),
    )


def threshold_breaches(tel: DataFrame) -> DataFrame:
    """Per machine and UTC hour: counts of readings over each monitoring threshold."""
    t = distinct_readings(tel).withColumn("hour", utc_hour("time"))
    out = t.groupBy("atm_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        count_when(F.col("cash_level_percent") < 15).alias("cash_critical"),
        count_when(F.col("cash_level_percent") < 25).alias("cash_low"),
        count_when(F.col("temperature_celsius") > 35).alias("temp_high"),
        count_when(F.col("temperature_celsius") < 5).alias("temp_low"),
        count_when(F.col("cpu_usage_percent") > 80).alias("cpu_high"),
        count_when(F.col("memory_usage_percent") > 85).alias("memory_high"),
        count_when(F.col("disk_usage_percent") > 90).alias("disk_high"),
        count_when(F.col("network_latency_ms") > 5000).alias("network_timeout"),
        count_when(has_nonempty_code()).alias("errors"),
    )
    return out.withColumn("error_burst", F.col("errors") > 5)


def network_failure_streaks(tel: DataFrame, n: int = 3) -> DataFrame:
    """Maximal runs of consecutive disconnected readings of length at least ``n``.

    Islands are numbered without a per-machine sort of the whole history: a
    run's readings share ``position - disconnected_so_far``.
    """
    disc = F.coalesce(F.col("network_status") == "disconnected", F.lit(False))
    d = with_running(
        tel.select("atm_id", "time", "network_status"),
        ["atm_id"],
        "time",
        {"disc_so_far": disc},
        dedup=True,
    )
    runs = d.filter(disc).withColumn("island", F.col("position") - F.col("disc_so_far"))
    out = runs.groupBy("atm_id", "island").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("length")
    )
    return out.filter(F.col("length") >= n).select("atm_id", "start_time", "end_time", "length")
