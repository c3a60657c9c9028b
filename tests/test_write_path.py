"""The write path gives the same outputs however often, and in how many goes, a batch runs."""

import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans.ingest import ingest_batch
from fleetpulse.plans.write_path import ingest_and_alert
from fleetpulse.sources.store import batch_name
from fleetpulse.sources.tables import read_table, readings, registry
from tests.conftest import data_root

OUTPUTS = ("readings", "quarantine", "report", "registry", "alerts", "outbox", "events")


@pytest.fixture
def root():
    return os.path.join(data_root(), "sf0.001")


def _outputs(spark, out):
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in OUTPUTS}
    return {name: sorted(map(str, table.select(*sorted(table.columns)).collect())) for name, table in tables.items()}


def test_a_batch_can_run_again_and_after_a_stop(spark, root, tmp_path):
    once, stopped = str(tmp_path / "once"), str(tmp_path / "stopped")
    first = ingest_and_alert(spark, root, once).count()
    want = _outputs(spark, once)
    assert first == len(want["alerts"]) > 0
    assert ingest_and_alert(spark, root, once).count() == first
    assert _outputs(spark, once) == want

    # The job stops after the readings are stored.
    payloads = read_table(spark, root, "telemetry_payloads")
    ingest_batch(payloads, registry(spark, root), readings(spark, root), stopped, batch_name(payloads))
    assert ingest_and_alert(spark, root, stopped).count() == first
    assert _outputs(spark, stopped) == want


def test_a_batch_without_good_payloads_is_harmless(spark, root, tmp_path):
    payloads = read_table(spark, root, "telemetry_payloads").limit(50).cache()
    bad = payloads.withColumn("body", F.lit("not an object, made up for this test"))
    known = registry(spark, root), readings(spark, root), str(tmp_path)
    assert ingest_batch(bad, *known, "bad")[0].count() == 0
    accepted = ingest_batch(payloads, *known, "good")[0].count()
    assert accepted > 0
    assert ingest_batch(payloads, *known, "again")[0].count() == 0
    assert spark.read.parquet(f"{tmp_path}/readings").count() == accepted
