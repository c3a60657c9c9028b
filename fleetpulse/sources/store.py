"""Sinks: snapshot folders, idempotent appends and date-partitioned stores.

Parquet has no in-place update, so every change writes a new snapshot folder
and never overwrites a path that is being read. Appends are keyed: a row whose
key is already stored is not written again, so re-running a job is harmless.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.columns import utc_date


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was stored there yet."""
    try:
        return spark.read.parquet(path) if path_exists(spark, path) else None
    except AnalysisException as error:
        # A partitioned table to which only empty batches were written has no file.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def write_snapshot(df: DataFrame, folder: str, partition_by: list[str] | None = None, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a new snapshot under ``folder`` and return it read back.

    Reading back the written files cuts the lineage: later steps reuse the
    stored result instead of recomputing it.
    """
    path = f"{folder.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def append_new(df: DataFrame, store: str, key: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Append rows of ``df`` whose ``key`` is not yet in ``store``; return the rows appended.

    ``df`` should be materialised (e.g. read back from a snapshot) so the
    anti-join and the write see the same rows.
    """
    existing = read_if_exists(df.sparkSession, store)
    new = df if existing is None else df.join(existing.select(*key), key, "left_anti")
    new = write_snapshot(new, f"{store}-staging", partition_by)
    new.write.mode("append").partitionBy(*(partition_by or [])).parquet(store)
    return new


def batch_name(batch: DataFrame) -> str:
    """A name made from the rows of ``batch``: the same rows in any order give the same name."""
    total = F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)"))
    count, code = batch.agg(F.count("*"), F.coalesce(total, F.lit(0))).first()
    return f"rows{count}-{int(code) % (1 << 64):016x}"


def write_once(df: DataFrame, store: str, batch: str, partition_by: list[str] | None = None) -> DataFrame:
    """The rows of ``batch`` in ``store``, which are those of ``df`` if it has none yet.

    Rows are written beside the store and moved into it when all are there. A job that
    stops midway leaves no part of a batch, and a second run leaves stored rows alone.
    """
    spark = df.sparkSession
    path = f"{store}/batch={batch}"
    if not path_exists(spark, path):
        staged = f"{store}-staging/{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*(partition_by or [])).parquet(staged)
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        files = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(hadoop.Path(store))
        if not files.rename(hadoop.Path(staged), hadoop.Path(path)):
            raise OSError(f"could not move {staged} to {path}")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def with_date(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Add the UTC ``date`` partition column of ``time_col``."""
    return df.withColumn("date", utc_date(time_col))
