"""Fleet roll-ups: dashboard rows, registry overviews, distributions and trends.

Roll-ups over readings first reduce to one row per machine (the latest
reading) with a partial aggregate, then aggregate that small table; nothing
joins raw readings to the registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    count_when,
    has_code,
    id_region,
    micros,
    round_half_up,
    safe_pct,
    to_micros,
    utc_weekday,
)
from fleetpulse.functions.sequence import with_neighbour
from fleetpulse.operators.timeseries import between, latest_readings, today
from fleetpulse.sources.tables import distinct_readings

CASH_BUCKETS = ["< 20%", "20% - 50%", "50% - 80%", "> 80%"]

# Columns of the newest reading that the dashboard counts read.
STATE_COLUMNS = ["status", "cash_level_percent", "error_code", "temperature_celsius", "cpu_usage_percent", "network_status"]
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _latest_state_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_atms"),
        count_when(F.col("status") == "online").alias("online_atms"),
        count_when(F.col("status") == "offline").alias("offline_atms"),
        count_when(F.col("status") == "error").alias("error_atms"),
        count_when(F.col("status") == "maintenance").alias("maintenance_atms"),
        F.coalesce(round_half_up(F.avg("cash_level_percent"), 1), F.lit(0.0)).alias("avg_cash_level"),
        count_when(has_code()).alias("critical_alerts"),
        count_when(F.col("cash_level_percent") < 20).alias("low_cash_atms"),
        count_when(F.col("temperature_celsius") > 35).alias("high_temp_atms"),
        count_when(F.col("cpu_usage_percent") > 80).alias("high_cpu_atms"),
        count_when(F.col("network_status") == "disconnected").alias("disconnected_atms"),
    ]


def _today_counts(tel: DataFrame, as_of) -> DataFrame:
    t = distinct_readings(today(tel, as_of).select("atm_id", "time", "error_code"))
    return t.agg(
        F.count(F.lit(1)).alias("total_transactions_today"),
        count_when(has_code()).alias("failed_transactions_today"),
    )


def fleet_summary(tel: DataFrame, as_of) -> DataFrame:
    """The dashboard headline row over each machine's newest reading.

    Reads readings only; machines are those that ever reported. Both parts
    are one-row aggregates, so the final cross join is one row by one row.
    """
    state = latest_readings(tel, as_of, STATE_COLUMNS).agg(*_latest_state_counts())
    return state.crossJoin(_today_counts(tel, as_of)).select(
        "total_atms",
        "online_atms",
        "offline_atms",
        "error_atms",
        "avg_cash_level",
        "critical_alerts",
        "total_transactions_today",
    )


def regional_availability(dev: DataFrame, tel: DataFrame, as_of) -> DataFrame:
    """Per id region: registered machines, those whose newest reading is online, and the %."""
    latest = latest_readings(tel, as_of, ["status"]).select("atm_id", F.col("status").alias("latest_status"))
    d = dev.select("atm_id", id_region("atm_id").alias("region")).join(latest, "atm_id", "left")
    total = F.count(F.lit(1))
    online = count_when(F.col("latest_status") == "online")
    return d.groupBy("region").agg(
        total.alias("total"), online.alias("online"), safe_pct(online, total, 1).alias("availability")
    )


def fleet_summary_detailed(tel: DataFrame, dev: DataFrame, as_of) -> DataFrame:
    """The detailed dashboard row: headline counts, problem counts, rates and regions."""
    state = latest_readings(tel, as_of, STATE_COLUMNS).agg(*_latest_state_counts())
    regions = regional_availability(dev, tel, as_of).agg(
        F.sort_array(F.collect_list(F.struct("region", "total", "online", "availability"))).alias(
            "regional_breakdown"
        )
    )
    row = state.crossJoin(_today_counts(tel, as_of)).crossJoin(regions)
    t = F.col("total_transactions_today")
    ok = t - F.col("failed_transactions_today")
    return row.select(
        "total_atms",
        "online_atms",
        "offline_atms",
        "error_atms",
        "maintenance_atms",
        "avg_cash_level",
        "critical_alerts",
        "low_cash_atms",
        "high_temp_atms",
        "high_cpu_atms",
        "disconnected_atms",
        "total_transactions_today",
        "failed_transactions_today",
        safe_pct(F.col("online_atms"), F.col("total_atms"), 1, 0.0).alias("overall_availability"),
        safe_pct(ok, t, 1, 100.0).alias("transaction_success_rate"),
        "regional_breakdown",
    )


def fleet_overview(dev: DataFrame) -> DataFrame:
    """Registry overview: totals, active and problem machines, their rates, regions."""
    total = F.count(F.lit(1))
    active = count_when(F.col("status") == "active")
    issues = count_when(F.col("status").isin("error", "warning", "maintenance"))
    return dev.agg(
        total.alias("total_atms"),
        active.alias("active_atms"),
        issues.alias("atms_with_issues"),
        safe_pct(active, total, 1).alias("operational_rate"),
        safe_pct(issues, total, 1).alias("issue_rate"),
        F.count_distinct(F.when(F.col("region") != "", F.col("region"))).alias("regions_count"),
    )


def cash_distribution(tel: DataFrame, as_of) -> DataFrame:
    """Histogram of newest cash levels in four fixed buckets, every bucket present."""
    cash = F.col("cash_level_percent")
    latest = latest_readings(tel, as_of, ["cash_level_percent"])
    counts = latest.agg(
        count_when(cash < 20).alias("b0"),
        count_when((cash >= 20) & (cash < 50)).alias("b1"),
        count_when((cash >= 50) & (cash < 80)).alias("b2"),
        count_when(cash >= 80).alias("b3"),
    )
    pairs = F.array(*[F.struct(F.lit(name).alias("name"), F.col(f"b{i}").alias("value")) for i, name in enumerate(CASH_BUCKETS)])
    return counts.select(F.inline(pairs))


def status_distribution(dev: DataFrame) -> DataFrame:
    """Machines per registry status, with title-cased names (NULL is Unknown)."""
    return dev.groupBy("status").agg(F.count(F.lit(1)).alias("value")).select(
        F.coalesce(F.initcap("status"), F.lit("Unknown")).alias("name"), "value"
    )


def _ranked(df: DataFrame) -> DataFrame:
    # The input is already one row per region, a handful of rows, so one
    # ordered window over it is cheap.
    w = Window.orderBy(F.col("total").desc(), F.col("region"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def region_status_matrix(dev: DataFrame) -> DataFrame:
    """Per registry region column: total and the four watched statuses, ranked by size."""
    region = F.when(F.coalesce(F.col("region"), F.lit("")) == "", F.lit("Unknown")).otherwise(F.col("region"))
    agg = dev.groupBy(region.alias("region")).agg(
        F.count(F.lit(1)).alias("total"),
        *[count_when(F.col("status") == s).alias(s) for s in ("active", "warning", "error", "inactive")],
    )
    return _ranked(agg).select("rank", "region", "total", "active", "warning", "error", "inactive")


def regional_stats(dev: DataFrame) -> DataFrame:
    """Per id region: the four registry statuses and the active %, ranked by size."""
    total = F.count(F.lit(1))
    active = count_when(F.col("status") == "active")
    agg = dev.groupBy(id_region("atm_id").alias("region")).agg(
        total.alias("total"),
        active.alias("active"),
        *[count_when(F.col("status") == s).alias(s) for s in ("inactive", "maintenance", "decommissioned")],
        safe_pct(active, total, 1).alias("active_percentage"),
    )
    return _ranked(agg).select(
        "rank", "region", "total", "active", "inactive", "maintenance", "decommissioned", "active_percentage"
    )


def manufacturer_share(dev: DataFrame) -> DataFrame:
    """Non-decommissioned machines per maker as a % of all registered machines."""
    total = dev.agg(F.count(F.lit(1)).alias("all_rows"))
    kept = dev.filter(F.col("status").isNotNull() & (F.col("status") != "decommissioned"))
    per = kept.groupBy(F.coalesce(F.col("manufacturer"), F.lit("Unknown")).alias("manufacturer")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return per.crossJoin(F.broadcast(total)).select(
        "manufacturer", "count", round_half_up(F.col("count") * F.lit(100.0) / F.col("all_rows"), 2).alias("percentage")
    )


def weekday_trends(tel: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """Readings and alerts of the last seven days per weekday, Monday first, zero-filled."""
    spark = tel.sparkSession
    end = to_micros(as_of)
    start = end - 7 * MICROS_PER_DAY
    reads = distinct_readings(between(tel, start + 1, end).select("atm_id", "time"))
    reads = reads.groupBy(utc_weekday("time").alias("day_index")).agg(F.count(F.lit(1)).alias("transactions"))
    al = between(alerts, start + 1, end, "triggered_at")
    al = al.groupBy(utc_weekday("triggered_at").alias("day_index")).agg(F.count(F.lit(1)).alias("errors"))
    days = _weekdays(spark)
    return (
        days.join(reads, "day_index", "left")
        .join(al, "day_index", "left")
        .select(
            "day_index",
            "day",
            F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
            F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        )
    )


def _weekdays(spark: SparkSession) -> DataFrame:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return spark.range(1, 8).select(
        F.col("id").cast("int").alias("day_index"), F.element_at(names, F.col("id").cast("int")).alias("day")
    )


def analytics_report(dev: DataFrame, tel: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """The analytics page as one nested row built from the five roll-ups."""
    overview = fleet_overview(dev).select(
        F.struct("total_atms", "active_atms", "atms_with_issues", "operational_rate", "issue_rate", "regions_count").alias(
            "overview"
        )
    )
    order = F.create_map(*[x for i, n in enumerate(CASH_BUCKETS) for x in (F.lit(n), F.lit(i))])
    cash = cash_distribution(tel, as_of).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(order[F.col("name")].alias("i"), "name", "value"))),
            lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value")),
        ).alias("cash_levels")
    )
    status = status_distribution(dev).agg(F.sort_array(F.collect_list(F.struct("name", "value"))).alias("status_distribution"))
    location = region_status_matrix(dev).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "region", "total", "active", "warning", "error", "inactive"))),
            lambda x: F.struct(
                x["region"].alias("region"),
                x["total"].alias("total"),
                x["active"].alias("active"),
                x["warning"].alias("warning"),
                x["error"].alias("error"),
                x["inactive"].alias("inactive"),
            ),
        ).alias("location_analytics")
    )
    trends = weekday_trends(tel, alerts, as_of).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("day_index", "day", "transactions", "errors"))),
            lambda x: F.struct(x["day"].alias("day"), x["transactions"].alias("transactions"), x["errors"].alias("errors")),
        ).alias("trends")
    )
    return overview.crossJoin(cash).crossJoin(status).crossJoin(location).crossJoin(trends)


SITE_LEVELS = ("region", "manufacturer", "model")


def reliability_report(dev: DataFrame, tel: DataFrame) -> DataFrame:
    """Outages, downtime and availability of the fleet, by site type, maker and model with subtotals.

    A status lasts until the machine's next reading. Each reading adds the time since the one
    before it, so no task needs a machine's whole history.
    """
    seq = with_neighbour(tel.select("atm_id", "time", "status"), ["atm_id"], "time", ["status"], dedup=True)
    lasted = F.coalesce(micros("time") - micros(F.col("prev.time")), F.lit(0))
    was_up = F.coalesce(F.col("prev.status") == "online", F.lit(True))
    per_machine = seq.groupBy("atm_id").agg(
        F.sum(lasted).alias("known"),
        F.sum(F.when(was_up, 0).otherwise(lasted)).alias("down"),
        F.count_if((F.col("status") != "online") & was_up).alias("outages"),
    )
    named = [F.coalesce(F.when(F.col(c) != "", F.col(c)), F.lit("Unknown")).alias(c) for c in SITE_LEVELS]
    machines = dev.select("atm_id", *named).join(per_machine, "atm_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    groups = machines.rollup(*SITE_LEVELS).agg(
        F.grouping_id().alias("left_out"), F.count("*").alias("machines"), total("outages").alias("outages"), total("down").alias("down"), total("known").alias("known")
    )
    level = F.lit(len(SITE_LEVELS)) - F.bit_count("left_out")
    hours = F.col("down") / F.lit(float(MICROS_PER_HOUR))
    return groups.select(
        level.cast("int").alias("level"),
        *SITE_LEVELS,
        "machines",
        "outages",
        hours.alias("downtime_hours"),
        F.try_divide(F.lit(100.0) * (F.col("known") - F.col("down")), F.col("known")).alias("availability"),
        F.try_divide(hours, F.col("outages")).alias("mean_outage_hours"),
    )
