"""Per-machine sequence operations that stay parallel when one machine is hot.

A plain ``Window.partitionBy("atm_id").orderBy("time")`` sends every reading of
a machine to one task. One machine may hold a third of all readings, so these
helpers partition by ``(key, time bucket)`` instead and stitch buckets
together with small per-bucket aggregates:

* :func:`with_neighbour` - the previous (or next) row of the same key, found
  inside the bucket with ``lag``/``lead`` and, for a bucket's first (last) row,
  from the last (first) row of the nearest non-empty bucket before (after) it.
* :func:`with_running` - the row's 1-based position within its key and running
  sums of indicator columns, from per-bucket counts turned into offsets.

Both shuffle the rows once, by ``(key, bucket)``; the per-bucket aggregates,
offset windows and joins reuse that partitioning. The bucket aggregates hold
one row per key and non-empty bucket. The default bucket is one day: long enough to
hold many readings of a machine, so that the aggregates stay small next to them, and
short enough to split the history of a busy one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import MICROS_PER_DAY, bucket_index

_B = "_seq_bucket"


def _bucketed(df: DataFrame, keys, order: str, bucket_micros: int, dedup: bool) -> DataFrame:
    d = df.withColumn(_B, bucket_index(order, bucket_micros)).repartition(*keys, _B)
    if dedup:
        d = d.dropDuplicates([*keys, _B, order])
    return d


def with_neighbour(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    name: str = "prev",
    direction: str = "previous",
    bucket_micros: int = MICROS_PER_DAY,
    dedup: bool = False,
) -> DataFrame:
    """Add a struct column ``name`` with the neighbouring row's ``values`` and ``order``.

    ``direction`` is ``"previous"`` or ``"next"`` in ``order``; the struct is
    NULL for a key's first (last) row. ``order`` must be unique within a key,
    which ``dedup=True`` guarantees by dropping repeats of ``keys + order``.
    """
    fields = [*values, order]
    d = _bucketed(df, keys, order, bucket_micros, dedup)
    row = F.struct(*[F.col(c) for c in fields])
    if direction == "previous":
        edge = F.max_by(row, F.col(order))
        shift_bucket = F.lag
        shift_row = F.lag
    elif direction == "next":
        edge = F.min_by(row, F.col(order))
        shift_bucket = F.lead
        shift_row = F.lead
    else:
        raise ValueError(f"direction must be 'previous' or 'next', not {direction!r}")
    edges = d.groupBy(*keys, _B).agg(edge.alias("_edge"))
    carry = edges.select(
        *keys, _B, shift_bucket("_edge").over(Window.partitionBy(*keys).orderBy(_B)).alias("_carry")
    )
    joined = d.join(carry, [*keys, _B], "left")
    inner = shift_row(row).over(Window.partitionBy(*keys, _B).orderBy(order))
    return joined.withColumn(name, F.coalesce(inner, F.col("_carry"))).drop(_B, "_carry")


def with_running(
    df: DataFrame,
    keys: list[str],
    order: str,
    sums: dict[str, Column] | None = None,
    position: str = "position",
    bucket_micros: int = MICROS_PER_DAY,
    dedup: bool = False,
) -> DataFrame:
    """Add the 1-based ``position`` of each row within its key and running sums.

    ``sums`` maps output names to numeric (or boolean) Columns; each output is
    the sum of that Column over the key's rows up to and including this one.
    """
    sums = sums or {}
    d = _bucketed(df, keys, order, bucket_micros, dedup)
    ind = {name: f"_ind_{i}" for i, name in enumerate(sums)}
    for name, col in sums.items():
        d = d.withColumn(ind[name], F.coalesce(col.cast("long"), F.lit(0)))
    totals = d.groupBy(*keys, _B).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(c)).alias(f"{c}_t") for c in ind.values()]
    )
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        _B,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_off"),
        *[F.coalesce(F.sum(f"{c}_t").over(before), F.lit(0)).alias(f"{c}_off") for c in ind.values()],
    )
    joined = d.join(offsets, [*keys, _B], "left")
    upto = Window.partitionBy(*keys, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn(position, F.col("_n_off") + F.row_number().over(Window.partitionBy(*keys, _B).orderBy(order)))
    for name, c in ind.items():
        out = out.withColumn(name, F.col(f"{c}_off") + F.sum(F.col(c)).over(upto))
    drop = [_B, "_n_off", *ind.values(), *[f"{c}_off" for c in ind.values()]]
    return out.drop(*drop)


def with_running_max(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: Column,
    name: str,
    bucket_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """Add ``name`` = the maximum of ``value`` over the key's rows up to and including this one.

    ``value`` may be NULL (ignored), e.g. ``when(status == 'maintenance', time)``
    gives the latest maintenance time seen so far.
    """
    d = _bucketed(df, keys, order, bucket_micros, False).withColumn("_rmax_v", value)
    per_bucket = d.groupBy(*keys, _B).agg(F.max("_rmax_v").alias("_rmax_b"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _B, F.max("_rmax_b").over(before).alias("_rmax_c"))
    upto = Window.partitionBy(*keys, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = d.join(carry, [*keys, _B], "left").withColumn(
        name, F.greatest(F.max("_rmax_v").over(upto), F.col("_rmax_c"))
    )
    return out.drop(_B, "_rmax_v", "_rmax_c")


def with_halo(df: DataFrame, order_micros: str, reach_micros: int, bucket_micros: int) -> DataFrame:
    """Copy each row into every time bucket its value can reach, for range windows.

    A row at ``x`` lands in its home bucket and in each later bucket that
    overlaps ``[x, x + reach]``; ``_own`` marks the home copy. A window
    partitioned by ``(key, _hb)`` with a frame no wider than ``reach`` then sees
    every row it needs, and keeping ``_own`` rows gives each row once. Copies
    per row are ``1 + ceil(reach / bucket)``, and each task holds one key-bucket.
    """
    m = F.col(order_micros)
    home = F.floor(m / F.lit(bucket_micros)).cast("long")
    last = F.floor((m + F.lit(reach_micros)) / F.lit(bucket_micros)).cast("long")
    return df.withColumn("_home", home).withColumn("_hb", F.explode(F.sequence(home, last))).withColumn(
        "_own", F.col("_hb") == F.col("_home")
    ).drop("_home")


def global_index(df: DataFrame, order: str, tiebreak: list[str], name: str = "row_index", bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add a 0-based index over all rows ordered by ``order`` then ``tiebreak``.

    Rows are numbered inside time buckets and shifted by the row counts of
    earlier buckets, so no single task sorts the whole table; only the
    per-bucket counts (one row per bucket) pass through one ordered window.
    """
    d = df.withColumn(_B, bucket_index(order, bucket_micros)).repartition(_B)
    counts = d.groupBy(_B).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _B, F.coalesce(F.sum("_n").over(Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    inner = F.row_number().over(Window.partitionBy(_B).orderBy(order, *tiebreak)) - 1
    return d.join(F.broadcast(offsets), _B).withColumn(name, (F.col("_off") + inner).cast("long")).drop(_B, "_off")
