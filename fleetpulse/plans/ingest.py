"""Ingest jobs: payload parsing and validation, batch ingest, curation and retention.

Side outputs (readings store, quarantine, archive) go under ``out``: by default
a new run folder under the session's work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.columns import READING_COLUMNS, ts_lit
from fleetpulse.operators import ingest
from fleetpulse.plans.defaults import REPORT_AS_OF
from fleetpulse.session import run_folder
from fleetpulse.sources import payloads as pl
from fleetpulse.sources.store import batch_name, read_if_exists, with_date, write_once, write_snapshot
from fleetpulse.sources.tables import read_table, readings, registry


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    return pl.parse_payloads(read_table(spark, root, "telemetry_payloads"))


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return pl.validate_payloads(read_table(spark, root, "telemetry_payloads"))


def ingest_batch(payloads: DataFrame, dev: DataFrame, stored: DataFrame, out: str, batch: str) -> tuple[DataFrame, DataFrame]:
    """Accept a payload batch into ``out/readings``, by batch and UTC date, and quarantine the rest.

    Keys that other batches brought into the same store count as stored. What is stored
    of this batch stays as it is, so running it again, also after a stop midway, adds
    only what is missing. Finish a stopped batch before the next one. Returns the
    batch's accepted readings and all readings known before it.
    """
    store = f"{out}/readings"
    previous = read_if_exists(payloads.sparkSession, store)
    before = stored.select(*READING_COLUMNS)
    if previous is not None:
        before = before.unionByName(previous.where(F.col("batch") != batch).select(*READING_COLUMNS))
    typed = write_once(pl.typed_payloads(payloads), f"{out}/work/typed", batch)
    judged = write_once(ingest.judge_payloads(typed, dev, before), f"{out}/work/judged", batch)
    accepted, rejects = ingest.split_judged(judged)
    accepted = write_once(with_date(accepted), store, batch, ["date"]).drop("date")
    rejects = write_once(rejects, f"{out}/quarantine", batch)
    write_once(ingest.ingest_report(accepted, rejects), f"{out}/report", batch)
    return accepted, before


def telemetry_ingest_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "telemetry_ingest")
    payloads = read_table(spark, root, "telemetry_payloads")
    accepted, _ = ingest_batch(payloads, registry(spark, root), readings(spark, root), out, batch_name(payloads))
    return accepted


def ingest_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "ingest_report")
    accepted, rejects = ingest.accept_payloads(
        read_table(spark, root, "telemetry_payloads"), registry(spark, root), readings(spark, root), f"{out}/work"
    )
    return ingest.ingest_report(accepted, rejects)


def curate_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "curate_readings")
    curated, unregistered = ingest.curate_readings(readings(spark, root), registry(spark, root))
    write_snapshot(with_date(unregistered), f"{out}/quarantine", ["date"])
    return write_snapshot(with_date(curated), f"{out}/readings", ["date"]).drop("date")


def telemetry_retention(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days=90, out: str | None = None) -> DataFrame:
    """Archive readings older than the horizon and write the store without them.

    The new store is a fresh snapshot (kept rows plus rows after ``as_of``);
    the input path is only read.
    """
    out = out or run_folder(spark, "telemetry_retention")
    kept, archived, later = ingest.split_retention(readings(spark, root), as_of, days)
    write_snapshot(with_date(archived), f"{out}/archive", ["date"])
    store = write_snapshot(with_date(kept.unionByName(later)), f"{out}/readings", ["date"])
    return store.drop("date").filter(F.col("time") <= ts_lit(as_of))
