"""Shortest routes through a road network, by rounds of relaxation.

The state is one row per origin and reached junction. In every round the
junctions whose route has just improved hand it on to their neighbours, and each
junction keeps the best of its old and new routes. All of it stays in tables;
neither the network nor the routes are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import work_root


def road_links(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Both directions of every segment between two known junctions (``a``, ``b``), with its straight length in ``metres``."""
    ends = [junctions.select(F.col("junction_id").alias(k), F.struct("x", "y").alias(f"at_{k}")) for k in ("a", "b")]
    pairs = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where("a != b")
    pairs = pairs.union(pairs.select("b", "a")).distinct().join(ends[0], "a").join(ends[1], "b")
    return pairs.select("a", "b", F.hypot(F.col("at_a.x") - F.col("at_b.x"), F.col("at_a.y") - F.col("at_b.y")).alias("metres"))


def shortest_routes(links: DataFrame, origins: DataFrame, avoided: DataFrame) -> DataFrame:
    """The shortest route from every origin to every junction it reaches, with and without ``avoided`` junctions on the way.

    ``origins`` and ``avoided`` hold a ``junction_id``. Returns ``clear`` (true
    for the routes that avoid), ``src``, ``dst``, ``metres`` and ``route``, the
    junctions from ``src`` to ``dst``. Both ends of a clear route may be avoided
    ones. Of equally short routes the one that sorts first stays. The number of
    rounds is that of the segments on the longest route.
    """
    work_root(links.sparkSession)  # checkpoints need a folder
    links = links.join(avoided.select(F.col("junction_id").alias("a"), F.lit(True).alias("closed")).distinct(), "a", "left")
    links = links.withColumn("closed", F.coalesce("closed", F.lit(False))).checkpoint()
    best = origins.select("junction_id").distinct().select(
        F.explode(F.array(F.lit(False), F.lit(True))).alias("clear"), F.col("junction_id").alias("src"), F.col("junction_id").alias("dst"),
        F.struct(F.lit(0.0).alias("metres"), F.array("junction_id").alias("route"), F.lit(0).alias("round")).alias("way")).checkpoint()
    done = 0
    while best.where(F.col("way.round") == done).limit(1).count():
        open_way: Column = ~F.col("clear") | ~F.col("closed") | (F.col("a") == F.col("src"))
        longer = F.struct((F.col("way.metres") + F.col("metres")).alias("metres"), F.array_append("way.route", F.col("b")).alias("route"), F.lit(done + 1).alias("round"))
        steps = (best.where(F.col("way.round") == done).join(links, F.col("dst") == F.col("a")).where(open_way)
                 .select("clear", "src", F.col("b").alias("dst"), longer.alias("way")))
        best = best.union(steps).groupBy("clear", "src", "dst").agg(F.min("way").alias("way")).checkpoint()
        done += 1
    return best.select("clear", "src", "dst", "way.metres", "way.route")


def reroute(trips: DataFrame, links: DataFrame, junctions: DataFrame, congested: DataFrame) -> DataFrame:
    """Each distinct trip between known junctions with its shortest length and its route around congested junctions.

    Trips without such a route get nulls in ``clear_metres`` and ``route``.
    """
    known = junctions.select("junction_id")
    trips = trips.select("trip_id", "src", "dst").dropDuplicates(["trip_id"])
    for end in ("src", "dst"):
        trips = trips.join(known.withColumnRenamed("junction_id", end), end, "left_semi")
    routes = shortest_routes(links, trips.select(F.col("src").alias("junction_id")), congested)
    ways = routes.groupBy("src", "dst").agg(F.min(F.when(~F.col("clear"), F.col("metres"))).alias("shortest_metres"),
                                            F.min(F.when(F.col("clear"), F.struct("metres", "route"))).alias("clear"))
    return trips.join(ways, ["src", "dst"], "left").select("trip_id", "src", "dst", "shortest_metres", F.col("clear.metres").alias("clear_metres"), "clear.route")
