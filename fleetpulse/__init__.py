"""fleetpulse: Spark jobs for cash-machine fleet telemetry.

The package validates and stores machine readings, reports device state and
fleet trends, scores device health, raises rule alerts with cooldowns, trains
and applies a failure-prediction model, and derives operational metrics.

Layout:

* ``functions`` - reusable Column builders (time buckets, rounding, id parsing)
  and the skew-safe per-machine sequence helpers.
* ``sources`` - table loading, raw payload parsing and validation.
* ``operators`` - DataFrame-in, DataFrame-out operators grouped by domain.
* ``plans`` - runnable jobs of ``(spark, root)`` that load the tables under
  ``root``, apply the operators with their default parameters and write the
  side outputs a job owns (snapshots, quarantine tables, outboxes).
* ``streaming`` - Structured Streaming versions of the live operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
