"""Trailing features of training samples against plain loops, on readings made up for the test."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from fleetpulse.operators import features


def test_trailing_features_equal_plain_loops(spark):
    rnd = random.Random(4)
    start = dt.datetime(2026, 3, 1)
    minutes = sorted({*rnd.sample(range(4 * 1440), 300), 0, 1440, 2880})
    rows = [("BUSY", m, rnd.choice([None, float(rnd.randint(0, 90))]), float(rnd.randint(0, 99))) for m in minutes]
    rows += [("RARE", 2880 * k, 10.0 * k, 5.0) for k in range(3)]
    readings = spark.createDataFrame(rows, "atm_id string, minute long, cash_level_percent double, cpu_usage_percent double")
    readings = readings.withColumn("time", F.timestamp_seconds(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp())) + F.col("minute") * 60))
    kinds = {"status": "string", "network_status": "string", "error_code": "string"}
    for name in features.WINDOW_COLUMNS:
        if name not in readings.columns:
            readings = readings.withColumn(name, F.lit("online" if name == "status" else None).cast(kinds.get(name, "double")))
    samples = features.training_samples(readings)
    wanted = {}
    for machine, now, _, _ in rows:
        past = [r for r in rows if r[0] == machine and now - 1440 <= r[1] < now]
        cash, cpu = [r[2] for r in past if r[2] is not None], [r[3] for r in past]
        if now:
            wanted[machine, now] = (min(cash, default=50.0), round(statistics.stdev(cash), 6) if len(cash) > 1 else 0.0, max(cpu, default=30.0))
    minute = ((F.unix_timestamp("time") - int(start.replace(tzinfo=dt.timezone.utc).timestamp())) / 60).cast("long")
    got = samples.select("atm_id", minute.alias("minute"), "cash_level_min", F.round("cash_level_std", 6).alias("std"), "cpu_usage_max").collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == wanted


def test_no_frame_slides_over_the_history(spark):
    # Spark works out a frame anew whenever a row leaves it, which is quadratic for a busy machine.
    columns = {"time": "timestamp", "status": "string", "network_status": "string", "error_code": "string"}
    schema = ", ".join(f"{name} {columns.get(name, 'double')}" for name in ("atm_id", *features.WINDOW_COLUMNS)).replace("atm_id double", "atm_id string")
    plan = features.training_samples(spark.createDataFrame([], schema))._jdf.queryExecution().optimizedPlan().toString()
    assert "RangeFrame, unboundedpreceding$()" in plan and "RangeFrame, -" not in plan
