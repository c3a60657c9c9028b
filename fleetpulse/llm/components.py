"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.sources.store import write_snapshot


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Every linked id with ``part``, the smallest id of its component.

    Columns ``a`` and ``b`` of ``links`` name the two ends. Each pass ties the larger
    neighbours of a node to its smallest one, then the smaller ones likewise, so a
    component becomes a star in about as many passes as its depth has digits.
    """
    edge = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = write_snapshot(links.where("a != b").select(edge("a", "b").alias("e")).select("e.*").distinct(), folder)
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = write_snapshot(large, folder)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = write_snapshot(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), folder)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("part")).unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("part")).distinct())
