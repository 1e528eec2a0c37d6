"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.common import stage


def connected(links: DataFrame) -> DataFrame:
    """The smallest reachable id (``root``) of every id in ``links`` (``a``, ``b``) that isn't a root itself.

    Alternates two steps: every node ties its larger neighbours to the smallest
    node around it, then its smaller ones. Links become stars in few rounds
    even for long chains; each round is stored, so lost executors cost one.
    """
    edges = stage(_down(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    state = None
    while True:
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = _down(around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        tied = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        edges = stage(_down(tied.select("col.a", "col.b")), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def _down(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()
