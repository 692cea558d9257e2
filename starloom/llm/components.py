"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import shared_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, computed once and stored in the shared folder, without lineage."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(rows.sparkSession))
    return rows.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns `id`, `component`.

    `links` has columns `a` and `b`. In turns, every id passes the smallest
    neighbour it knows to its larger neighbours and then to its smaller ones, until
    each component is a star around its smallest id. That takes a few turns even for
    long chains. Only links are shuffled; a hub's links are joined, never gathered.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("id"), F.least("a", "m").alias("m"))
        larger = edges.join(least, F.col("b") == F.col("id")).select("a", F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "id")
        smaller = larger.join(least, F.col("a") == F.col("id")).select(
            F.explode(F.array(F.struct(F.col("a"), F.col("m")), F.struct(F.col("b").alias("a"), F.col("m")))).alias("e")
        )
        edges = checkpointed(smaller.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = now
