"""Registry checks on small rows made up for the test."""

from fleetpulse.operators import registry


def test_lookup_finds_a_machine_without_creation_time(spark):
    columns = ("name", "location_address", "region", "model", "manufacturer", "status", "created_at", "updated_at")
    devices = spark.createDataFrame([("ATM-A-0001", *[None] * 8)], "atm_id string, " + ", ".join(f"{c} string" for c in columns))
    found = registry.lookup_devices(devices, ["ATM-A-0001", "ATM-A-0002"]).collect()
    assert {r.requested_id: r.found for r in found} == {"ATM-A-0001": True, "ATM-A-0002": False}
