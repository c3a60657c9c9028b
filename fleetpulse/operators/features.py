"""Failure-prediction data: labels, feature windows, the 28 features, training samples,
class balance, the time split and feature standardisation.

The 28 features are Column expressions written once and used two ways: as
``groupBy`` aggregates over a machine's feature window (scoring) and as
range-window aggregates over each reading's previous 24 hours (training), so
training and scoring compute the same numbers.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, micros, to_micros
from fleetpulse.functions.sequence import global_index, with_halo, with_running_max
from fleetpulse.operators.timeseries import lookback
from fleetpulse.sources.tables import distinct_readings

# Error codes that count as critical for failure prediction.
CRITICAL_CODES = ["E002", "E004", "E005", "E007", "E010"]

# The 28 features in model order.
FEATURES = [
    "online_ratio_24h",
    "error_ratio_24h",
    "offline_ratio_24h",
    "maintenance_ratio_24h",
    "cash_level_mean",
    "cash_level_min",
    "cash_level_std",
    "low_cash_frequency",
    "temperature_mean",
    "temperature_max",
    "temperature_std",
    "extreme_temp_frequency",
    "cpu_usage_mean",
    "cpu_usage_max",
    "high_cpu_frequency",
    "memory_usage_mean",
    "memory_usage_max",
    "high_memory_frequency",
    "network_disconnect_frequency",
    "error_frequency",
    "critical_error_frequency",
    "current_status_encoded",
    "current_cash_level",
    "current_temperature",
    "current_cpu_usage",
    "current_memory_usage",
    "current_network_latency_sec",
    "current_has_critical_error",
]

WINDOW_COLUMNS = [
    "time",
    "status",
    "cash_level_percent",
    "temperature_celsius",
    "cpu_usage_percent",
    "memory_usage_percent",
    "network_status",
    "network_latency_ms",
    "error_code",
]


def failure_labels(tel: DataFrame, hours: float = 4, direction: str = "after") -> DataFrame:
    """Label non-maintenance readings: critical error, or within ``hours`` of a maintenance visit.

    ``after``: a maintenance reading at ``m`` with ``m <= t <= m + hours``;
    ``before``: ``m - hours <= t <= m``. The nearest visit on the relevant
    side comes from a running maximum that crosses time buckets, so no task
    holds a machine's whole history.
    """
    d = distinct_readings(tel.select("atm_id", "time", "status", "error_code"))
    return _with_labels(d, hours, direction).filter(F.col("status") != "maintenance").select("atm_id", "time", "label")


def _with_labels(d: DataFrame, hours: float, direction: str) -> DataFrame:
    span = int(hours * MICROS_PER_HOUR)
    maint = F.col("status") == "maintenance"
    if direction == "after":
        d = with_running_max(d, ["atm_id"], "time", F.when(maint, micros("time")), "_m")
        near = F.col("_m").isNotNull() & (micros("time") - F.col("_m") <= span)
    elif direction == "before":
        d = d.withColumn("_rt", F.timestamp_micros(-micros("time")))
        d = with_running_max(d, ["atm_id"], "_rt", F.when(maint, -micros("time")), "_m")
        near = F.col("_m").isNotNull() & (-F.col("_m") - micros("time") <= span)
        d = d.drop("_rt")
    else:
        raise ValueError("direction must be 'after' or 'before'")
    critical = (F.col("status") == "error") & F.col("error_code").isin(CRITICAL_CODES)
    label = (F.coalesce(critical, F.lit(False)) | near).cast("int")
    return d.withColumn("label", label).drop("_m")


def feature_window(tel: DataFrame, ids: DataFrame, as_of, hours: float = 24, cap: int = 1000) -> DataFrame:
    """Each requested machine's newest ``cap`` readings in the look-back, rank 1 the newest."""
    t = lookback(tel, as_of, hours).join(ids.select("atm_id").distinct(), "atm_id", "left_semi")
    t = distinct_readings(t.select("atm_id", *WINDOW_COLUMNS))
    ranked = t.withColumn("rank", F.row_number().over(Window.partitionBy("atm_id").orderBy(F.col("time").desc())))
    return ranked.filter(F.col("rank") <= cap).select("atm_id", F.col("rank").cast("int").alias("rank"), *WINDOW_COLUMNS)


class _Agg:
    """How history aggregates are finished: per-group aggregates or range-window frames."""

    def cnt(self, e: Column) -> Column:
        raise NotImplementedError

    def tot(self, e: Column) -> Column:
        raise NotImplementedError

    def ext(self, fn, e: Column) -> Column:
        raise NotImplementedError

    def std(self, e: Column) -> Column:
        raise NotImplementedError


class _GroupAgg(_Agg):
    """Aggregates over the rows of a group where ``hist`` holds."""

    def __init__(self, hist: Column):
        self.hist = hist

    def cnt(self, e):
        return F.count(F.when(self.hist, e))

    def tot(self, e):
        return F.sum(F.when(self.hist, e))

    def ext(self, fn, e):
        return fn(F.when(self.hist, e))

    def std(self, e):
        return F.stddev_samp(F.when(self.hist, e))


class _FrameAgg(_Agg):
    """Aggregates over ``[t - span, t)`` of rows copied with :func:`with_halo`, in linear time.

    Counts and sums are kept as running totals, and a range is the difference of the totals
    at its two ends. A minimum or maximum comes from two parts: the rows since the bucket
    began, and the earlier ones from ``t - span`` on, whose values run backwards from the
    start of the bucket. Buckets may be no longer than ``span``. The standard deviation
    comes from the count, sum and sum of squares.
    """

    def __init__(self, span: int):
        self.span = span
        self.totals: dict[str, Column] = {}
        self.extremes: dict[str, tuple] = {}

    def _diff(self, agg: Column) -> Column:
        name = next((n for n, known in self.totals.items() if str(known) == str(agg)), f"t{len(self.totals)}")
        self.totals[name] = agg
        return F.coalesce(F.col(f"_now.{name}"), F.lit(0)) - F.coalesce(F.col(f"_old.{name}"), F.lit(0))

    def cnt(self, e):
        return self._diff(F.count(e))

    def tot(self, e):
        return F.when(self.cnt(e) > 0, self._diff(F.sum(e)))

    def ext(self, fn, e):
        name = f"x{len(self.extremes)}"
        self.extremes[name] = (fn, e)
        earlier = F.when(F.col("_old").isNull(), F.col(f"{name}_all")).otherwise(F.col(f"_old.{name}_later"))
        return (F.least if fn is F.min else F.greatest)(earlier["value"], F.col(f"_now.{name}"))

    def std(self, e):
        n = self.cnt(e)
        s = self._diff(F.sum(e))
        ss = self._diff(F.sum(e * e))
        var = (n * ss - s * s) / (n * (n - F.lit(1)))
        return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).when(n == 1, F.lit(0.0))

    def over(self, halo: DataFrame) -> DataFrame:
        """``halo`` with the columns that the aggregates asked for so far read."""
        bucket = Window.partitionBy("atm_id", "_hb")
        by_time = bucket.orderBy("_m")
        upto = by_time.rowsBetween(Window.unboundedPreceding, 0)
        after = bucket.orderBy(F.col("_m").desc()).rowsBetween(Window.unboundedPreceding, -1)
        running = {name: F.coalesce(agg.over(upto), F.lit(0)) for name, agg in self.totals.items()}
        whole = {}
        for name, (fn, e) in self.extremes.items():
            # Of equal values, such as 0.0 and -0.0, the earliest counts.
            first = F.col("_m") if fn is F.min else -F.col("_m")
            early = fn(F.when(~F.col("_own") & e.isNotNull(), F.struct(e.alias("value"), first.alias("at"))))
            running |= {name: fn(F.when(F.col("_own"), e)).over(upto), f"{name}_later": early.over(after)}
            whole[f"{name}_all"] = early.over(bucket)
        rows = halo.withColumns(running | whole).withColumn("_run", F.struct(*running)).drop(*running)
        old = F.last("_run").over(by_time.rangeBetween(Window.unboundedPreceding, -self.span - 1))
        return rows.withColumns({"_now": F.lag("_run").over(by_time), "_old": old})


def _history_features(g: _Agg) -> list[Column]:
    """The 21 history features, finished by ``g``."""

    def share(cond: Column, base: Column, default: float) -> Column:
        n = g.cnt(base)
        hits = g.cnt(F.when(base.isNotNull() & cond, F.lit(1)))
        return F.when(n > 0, hits / n).otherwise(F.lit(default))

    def mean(c: str, default: float) -> Column:
        n = g.cnt(F.col(c))
        return F.when(n > 0, g.tot(F.col(c)) / n).otherwise(F.lit(default))

    def low(c: str, default: float) -> Column:
        return F.coalesce(g.ext(F.min, F.col(c)), F.lit(default))

    def high(c: str, default: float) -> Column:
        return F.coalesce(g.ext(F.max, F.col(c)), F.lit(default))

    def std(c: str) -> Column:
        return F.coalesce(g.std(F.col(c)), F.lit(0.0))

    status = F.col("status")
    cash, temp, cpu, mem = (F.col(c) for c in ("cash_level_percent", "temperature_celsius", "cpu_usage_percent", "memory_usage_percent"))
    rows = g.cnt(F.lit(1))
    code = F.col("error_code")
    return [
        share(status == "online", status, 1.0).alias("online_ratio_24h"),
        share(status == "error", status, 0.0).alias("error_ratio_24h"),
        share(status == "offline", status, 0.0).alias("offline_ratio_24h"),
        share(status == "maintenance", status, 0.0).alias("maintenance_ratio_24h"),
        mean("cash_level_percent", 50.0).alias("cash_level_mean"),
        low("cash_level_percent", 50.0).alias("cash_level_min"),
        std("cash_level_percent").alias("cash_level_std"),
        share(cash < 20, cash, 0.0).alias("low_cash_frequency"),
        mean("temperature_celsius", 22.0).alias("temperature_mean"),
        high("temperature_celsius", 22.0).alias("temperature_max"),
        std("temperature_celsius").alias("temperature_std"),
        share((temp > 35) | (temp < 5), temp, 0.0).alias("extreme_temp_frequency"),
        mean("cpu_usage_percent", 30.0).alias("cpu_usage_mean"),
        high("cpu_usage_percent", 30.0).alias("cpu_usage_max"),
        share(cpu > 80, cpu, 0.0).alias("high_cpu_frequency"),
        mean("memory_usage_percent", 50.0).alias("memory_usage_mean"),
        high("memory_usage_percent", 50.0).alias("memory_usage_max"),
        share(mem > 85, mem, 0.0).alias("high_memory_frequency"),
        share(F.col("network_status") == "disconnected", F.col("network_status"), 0.0).alias("network_disconnect_frequency"),
        F.when(rows > 0, g.cnt(code) / rows).otherwise(F.lit(0.0)).alias("error_frequency"),
        F.when(rows > 0, g.cnt(F.when(code.isin(CRITICAL_CODES), F.lit(1))) / rows).otherwise(F.lit(0.0)).alias(
            "critical_error_frequency"
        ),
    ]


def _current_features(c: Callable[[str], Column]) -> list[Column]:
    """The 7 current-state features; ``c(name)`` is the current reading's column."""
    status = c("status")
    encoded = (
        F.when(status == "online", 0.0).when(status == "offline", 1.0).when(status == "error", 2.0)
        .when(status == "maintenance", 3.0).otherwise(0.0)
    )
    return [
        encoded.alias("current_status_encoded"),
        F.coalesce(c("cash_level_percent"), F.lit(50.0)).alias("current_cash_level"),
        F.coalesce(c("temperature_celsius"), F.lit(22.0)).alias("current_temperature"),
        F.coalesce(c("cpu_usage_percent"), F.lit(30.0)).alias("current_cpu_usage"),
        F.coalesce(c("memory_usage_percent"), F.lit(50.0)).alias("current_memory_usage"),
        F.coalesce(c("network_latency_ms") / F.lit(1000.0), F.lit(0.1)).alias("current_network_latency_sec"),
        F.when(c("error_code").isin(CRITICAL_CODES), 1.0).otherwise(0.0).alias("current_has_critical_error"),
    ]


def device_features(window: DataFrame) -> DataFrame:
    """The 28 features per machine from its feature window: rank 1 is current, the rest history."""
    aggs = _history_features(_GroupAgg(F.col("rank") > 1))
    cur = F.max_by(F.struct(*[F.col(x) for x in WINDOW_COLUMNS]), F.when(F.col("rank") == 1, F.col("rank"))).alias("_c")
    g = window.groupBy("atm_id").agg(cur, *aggs)
    cols = [F.col(f).cast("double").alias(f) for f in FEATURES[:21]]
    return g.select("atm_id", *cols, *_current_features(lambda n: F.col(f"_c.{n}")))


def training_samples(tel: DataFrame, hours: float = 4, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """One point-in-time feature row and ``before`` label per eligible reading.

    History is the machine's readings in ``[t - 24 h, t)``, computed with
    range windows over halo copies (machine x day), so later readings never
    change a row and no task holds a whole machine.
    """
    d = distinct_readings(tel.select("atm_id", *WINDOW_COLUMNS))
    labelled = _with_labels(d, hours, "before")
    first = d.groupBy("atm_id").agg(F.min("time").alias("_first"))
    base = labelled.withColumn("_m", micros("time"))
    halo = with_halo(base, "_m", MICROS_PER_DAY, bucket_micros)
    frame = _FrameAgg(MICROS_PER_DAY)
    hist = _history_features(frame)
    cur = _current_features(lambda n: F.col(n))
    feats = frame.over(halo).select("atm_id", "time", "status", "label", "_own", *hist, *cur).filter("_own")
    feats = feats.join(first, "atm_id").filter((F.col("status") != "maintenance") & (F.col("time") > F.col("_first")))
    return feats.select("atm_id", "time", F.col("label").cast("int").alias("label"), *[F.col(f).cast("double").alias(f) for f in FEATURES])


def class_balance(samples: DataFrame) -> DataFrame:
    """Positives, negatives, positive rate, clipped base score, negative/positive weight."""
    pos = F.count_if(F.col("label") == 1)
    neg = F.count_if(F.col("label") == 0)
    b = samples.agg(pos.alias("positives"), neg.alias("negatives"))
    total = F.col("positives") + F.col("negatives")
    rate = F.when(total > 0, F.col("positives") / total).otherwise(F.lit(0.0))
    return b.select(
        "positives",
        "negatives",
        rate.alias("positive_rate"),
        F.least(F.lit(0.999), F.greatest(F.lit(0.001), rate)).alias("base_score"),
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).otherwise(F.lit(1.0)).alias("pos_weight"),
        ((F.col("positives") > 0) & (F.col("negatives") > 0)).alias("trainable"),
    )


def time_split(samples: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Index samples by (time, atm_id) and mark the first ``floor(fraction * n)`` as train."""
    indexed = global_index(samples, "time", ["atm_id"], "row_index")
    n = samples.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n") * F.lit(fraction))
    return indexed.crossJoin(F.broadcast(n)).withColumn(
        "split", F.when(F.col("row_index") < cut, "train").otherwise("test")
    ).drop("_n")


def training_head(samples: DataFrame, fraction: float = 0.8) -> DataFrame:
    """The samples that :func:`time_split` marks as train.

    Only their keys are sorted: the first test row parts the samples, which stay where they are.
    """
    keys = time_split(samples.select("time", "atm_id"), fraction)
    first = keys.filter(F.col("split") == "test").agg(F.min(F.struct("time", "atm_id")).alias("_first"))
    before = F.col("_first").isNull() | (F.struct("time", "atm_id") < F.col("_first"))
    return samples.crossJoin(F.broadcast(first)).filter(before).drop("_first")


def standardize(train: DataFrame) -> DataFrame:
    """Per feature: position, mean and population std of the training rows (1 when 0)."""
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    wide = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(i + 1).alias("position"),
                F.col(f"{f}__mean").alias("mean"),
                F.when(F.coalesce(F.col(f"{f}__std"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"{f}__std")).alias("scale"),
            )
            for i, f in enumerate(FEATURES)
        ]
    )
    return wide.select(F.inline(rows))


def apply_scaler(df: DataFrame, scaler: DataFrame) -> DataFrame:
    """Replace each feature ``x`` by ``(x - mean) / scale`` using a one-row pivot of the scaler."""
    one = scaler.groupBy().pivot("feature", FEATURES).agg(F.first(F.struct("mean", "scale")))
    d = df.crossJoin(F.broadcast(one.select(*[F.col(f).alias(f"__s_{f}") for f in FEATURES])))
    for f in FEATURES:
        d = d.withColumn(f, (F.col(f) - F.col(f"__s_{f}.mean")) / F.col(f"__s_{f}.scale"))
    return d.drop(*[f"__s_{f}" for f in FEATURES])
