"""The main write path: ingest a payload batch, sync machine status, raise alerts,
queue notifications and publish live events.

Alerts are replayed over the whole history (stored readings plus the batch)
so derived inputs and cooldowns see every earlier reading, and only alerts
raised at the time of a reading from this batch are new. Every output is stored
once for each batch, so running a batch again, or after a stop midway, gives the
same outputs as one full run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import alerts as al
from fleetpulse.operators import registry as reg
from fleetpulse.operators import rules
from fleetpulse.operators import timeseries as ts
from fleetpulse.operators.events import event_feed
from fleetpulse.plans.ingest import ingest_batch
from fleetpulse.session import run_folder
from fleetpulse.sources.store import batch_name, write_once
from fleetpulse.sources.tables import read_table, readings, registry


def ingest_and_alert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "ingest_and_alert")
    dev = registry(spark, root)
    payloads = read_table(spark, root, "telemetry_payloads")
    batch = batch_name(payloads)
    accepted, before = ingest_batch(payloads, dev, readings(spark, root), out, batch)
    history = before.unionByName(accepted)
    write_once(reg.sync_device_status(dev, history, None), f"{out}/registry", batch)

    cand = rules.candidates_from(rules.readings_with_inputs(history, dev))
    cand = write_once(cand, f"{out}/work/candidates", batch)
    raised = al.generate_alerts(cand, history, read_table(spark, root, "alert_log"))
    new = raised.join(accepted.select("atm_id", F.col("time").alias("triggered_at")), ["atm_id", "triggered_at"], "left_semi")
    new = write_once(new, f"{out}/alerts", batch)

    write_once(al.notification_outbox(new), f"{out}/outbox", batch)
    changes = ts.status_changes(history).join(accepted.select("atm_id", "time"), ["atm_id", "time"], "left_semi")
    events = event_feed(accepted, changes, ts.error_events(accepted), new)
    write_once(events, f"{out}/events", batch, ["topic"])
    return new
