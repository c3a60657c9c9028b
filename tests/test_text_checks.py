"""Boundary cases of the text checks on ids and payloads, and of long histories."""

from fleetpulse.operators.registry import device_checks
from pyspark.sql import functions as F


def test_id_with_final_newline_fails(spark):
    rows = spark.createDataFrame([("ATM-A-0001",), ("ATM-A-0001\n",)], "atm_id string")
    fails = dict(device_checks()[:1])["atm_id"]
    assert [r.f for r in rows.select(fails.alias("f")).collect()] == [False, True]
