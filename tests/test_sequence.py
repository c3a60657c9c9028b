"""The bucketed sequence helpers agree with plain per-key windows."""

import datetime as dt
import inspect
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.functions import sequence
from fleetpulse.functions.columns import MICROS_PER_HOUR
from fleetpulse.functions.sequence import global_index, with_neighbour, with_running, with_running_max


def _rows(spark):
    # Made-up readings: one hot machine with many rows across hour buckets,
    # a few sparse machines, gaps of several buckets.
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        rows.append(("HOT", t0 + dt.timedelta(seconds=37 * i + rnd.randint(0, 5)), rnd.choice(["a", "b"])))
    for k in range(3):
        for i in range(8):
            rows.append((f"M{k}", t0 + dt.timedelta(hours=5 * i + k), rnd.choice(["a", "b", "c"])))
    return spark.createDataFrame(rows, "atm_id string, time timestamp, status string").dropDuplicates(["atm_id", "time"])


def test_previous_and_next_match_lag_and_lead(spark):
    df = _rows(spark)
    w = Window.partitionBy("atm_id").orderBy("time")
    want = df.select("atm_id", "time", F.lag("status").over(w).alias("p"), F.lead("status").over(w).alias("n"))
    got = with_neighbour(df, ["atm_id"], "time", ["status"], "prev", bucket_micros=MICROS_PER_HOUR // 4)
    got = with_neighbour(got, ["atm_id"], "time", ["status"], "next", "next", bucket_micros=MICROS_PER_HOUR // 4)
    got = got.select("atm_id", "time", F.col("prev.status").alias("p"), F.col("next.status").alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_position_sum_and_max(spark):
    df = _rows(spark).withColumn("is_a", F.col("status") == "a")
    w = Window.partitionBy("atm_id").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "atm_id", "time", F.row_number().over(Window.partitionBy("atm_id").orderBy("time")).alias("position"),
        F.sum(F.col("is_a").cast("long")).over(w).alias("a_so_far"),
        F.max(F.when(F.col("is_a"), F.col("time"))).over(w).alias("last_a"),
    )
    got = with_running(df, ["atm_id"], "time", {"a_so_far": F.col("is_a")}, bucket_micros=MICROS_PER_HOUR // 4)
    got = with_running_max(got, ["atm_id"], "time", F.when(F.col("is_a"), F.col("time")), "last_a", MICROS_PER_HOUR // 4)
    got = got.select("atm_id", "time", F.col("position").cast("int"), F.col("a_so_far").cast("long"), "last_a")
    assert sorted(got.collect()) == sorted(want.select("atm_id", "time", F.col("position").cast("int"), "a_so_far", "last_a").collect())


def test_global_index_is_a_dense_order(spark):
    df = _rows(spark)
    got = global_index(df, "time", ["atm_id"], bucket_micros=MICROS_PER_HOUR)
    want = df.withColumn("row_index", F.row_number().over(Window.orderBy("time", "atm_id")) - 1)
    assert sorted(got.select("atm_id", "time", "row_index").collect()) == sorted(want.select("atm_id", "time", "row_index").collect())


def test_a_bucket_holds_a_day():
    # Machines report a few times an hour: shorter buckets would have nearly as many edges as readings.
    for helper in (sequence.with_neighbour, sequence.with_running, sequence.with_running_max):
        assert inspect.signature(helper).parameters["bucket_micros"].default == sequence.MICROS_PER_DAY
