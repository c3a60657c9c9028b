"""Monitoring alerts from the stream of metric samples."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.columns import MICROS_PER_MINUTE, MICROS_PER_SECOND
from fleetpulse.operators.metrics import BREACH_PRESETS, GAUGE_PAIRS
from fleetpulse.session import run_folder
from fleetpulse.streaming.jobs import stream_table
from fleetpulse.streaming.live import follow
from fleetpulse.streaming.ordered import Ordered

RATE_MINUTES = 5
GAP_MINUTES = 2


def _idle_rate(past: deque, at: int, value: float) -> float:
    """Increase per second over the trailing range; ``past`` holds (time, increase since the one before, value)."""
    before = past[-1][2] if past else value
    past.append((at, value - before if value >= before else value, value))
    while past[0][0] < at - RATE_MINUTES * MICROS_PER_MINUTE:
        past.popleft()
    # The first increase of the range began before it.
    return sum(step for _, step, _ in list(past)[1:]) * MICROS_PER_SECOND / (RATE_MINUTES * MICROS_PER_MINUTE)


def _points(memory: dict) -> dict[str, float | None]:
    """What the samples of one instance and time say, by source; a ratio without a denominator is null."""
    gauges, rates = {}, {}
    for sample in memory["samples"]:
        metric, labels = sample["metric"], sample["labels"] or {}
        if metric == "node_cpu_seconds_total":
            series = tuple(sorted(labels.items()))
            if labels.get("mode") == "idle" and series not in rates:
                rates[series] = _idle_rate(memory["idle"].setdefault(series, deque()), memory["at"], sample["value"])
        elif metric != GAUGE_PAIRS["disk"][0] and metric != GAUGE_PAIRS["disk"][1] or labels.get("mountpoint") == "/":
            gauges.setdefault(metric, sample["value"])
    found = {"up": gauges["up"]} if "up" in gauges else {}
    for name, (part, whole, complement, _) in GAUGE_PAIRS.items():
        if part in gauges and whole in gauges:
            share = gauges[part] / gauges[whole] if gauges[whole] else None
            found[name] = share if share is None else 100 * (1 - share if complement else share)
    if rates:
        found["cpu"] = 100 - 100 * sum(rates.values()) / len(rates)
    return found


def _finished(key: tuple, memory: dict, alert: str) -> list[tuple]:
    """The alert's open episode, if it has lasted long enough; it is closed either way."""
    start, last = memory["open"].pop(alert, (0, -1))
    severity, hold = next((severity, hold * MICROS_PER_MINUTE) for name, severity, hold, *_ in BREACH_PRESETS if name == alert)
    return [(*key, alert, severity, start, last, start + hold)] if last - start >= hold else []


def _judge(key: tuple, memory: dict) -> list[tuple]:
    """Episodes that end with the samples gathered for one time."""
    points, at, found = _points(memory), memory["at"], []
    for alert, _, _, source, test in BREACH_PRESETS:
        if source not in points:
            continue
        start, last = memory["open"].get(alert, (at, at))
        holds = points[source] is not None and test(points[source])
        if not holds or at - last > GAP_MINUTES * MICROS_PER_MINUTE:
            found += _finished(key, memory, alert)
            start = at
        if holds:
            memory["open"][alert] = (start, at)
    return found


def _sample(key: tuple, memory: dict, at: int, row: dict) -> list[tuple]:
    found = _judge(key, memory) if memory.get("at", at) != at else []
    if memory.get("at") != at:
        memory |= {"at": at, "samples": [], "idle": memory.get("idle", {}), "open": memory.get("open", {})}
    memory["samples"].append(row)
    return found


def _end(key: tuple, memory: dict) -> list[tuple]:
    if not memory:
        return []
    return _judge(key, memory) + [row for alert in list(memory["open"]) for row in _finished(key, memory, alert)]


def sustained_breaches_stream(spark: SparkSession, root: str, delay: str = "10 minutes", out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Episodes in which a monitoring condition held for its hold time, one row each.

    An episode reaches the sink when it ends. The result also has those that are still open.
    """
    schema = "instance string, alert string, severity string, start long, last long, fired long"
    steps = Ordered(("instance",), schema, _sample, end=_end)
    used = ["up", "node_cpu_seconds_total", *(metric for pair in GAUGE_PAIRS.values() for metric in pair[:2])]
    samples = stream_table(spark, root, "metric_samples", max_files).withWatermark("time", delay).where(F.col("metric").isin(used))
    times = [F.timestamp_micros(c).alias(name) for c, name in (("start", "start"), ("last", "end"), ("fired", "fired_at"))]
    shape = lambda d: d.select("alert", "instance", "severity", *times)
    written, rest = follow(steps, steps.rows(samples, "metric", "labels", "value"), shape, out or run_folder(spark, "sustained_breaches_stream"), "breaches")
    return written.unionByName(rest)
