"""Road-network operators: junction coordinates, current congestion and signal timings.

The junction table is the fixed street grid; its size does not grow with
the observation volume, so joins against it are broadcast by the planner from
the table's measured size. Per-junction state is reduced with ``max_by``,
which combines map-side, so a junction holding a tenth of all observations
does not concentrate work on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.signals import BASE_SECONDS, congestion_band, signal_seconds


def _ends(junctions: DataFrame, prefix: str) -> DataFrame:
    return junctions.select(F.col("junction_id").alias(f"__{prefix}_id"), F.col("x").alias(f"x{prefix}"),
                            F.col("y").alias(f"y{prefix}"))


def edge_segments(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """(src, dst, x0, y0, x1, y1) for every edge whose both ends are known junctions."""
    a, b = _ends(junctions, "0"), _ends(junctions, "1")
    return (edges.join(a, edges["src"] == a["__0_id"], "inner").join(b, edges["dst"] == b["__1_id"], "inner")
            .select("src", "dst", "x0", "y0", "x1", "y1"))


def current_observations(observations: DataFrame) -> DataFrame:
    """Each junction's current observation: latest observed_at, ties to the larger obs_id.

    Observations without congestion are ignored; repeated rows change nothing.
    """
    latest = (observations.where(F.col("congestion").isNotNull()).groupBy("junction_id")
              .agg(F.max_by(F.struct("congestion", "observed_at", "obs_id"),
                            F.struct("observed_at", "obs_id")).alias("c")))
    return latest.select("junction_id", "c.congestion", "c.observed_at", "c.obs_id")


def with_signal_plan(df: DataFrame, congestion: str = "congestion") -> DataFrame:
    """Add the congestion band and the signal's green seconds."""
    return df.withColumns({"band": congestion_band(F.col(congestion)),
                           "signal_seconds": signal_seconds(F.col(congestion))})


def junction_status(junctions: DataFrame, current: DataFrame) -> DataFrame:
    """Every junction with its current congestion, band and timing; unobserved ones get 0 and 30 s."""
    status = junctions.join(current.select("junction_id", "congestion", "observed_at"), "junction_id", "left")
    status = status.withColumn("congestion", F.coalesce(F.col("congestion"), F.lit(0.0)))
    return with_signal_plan(status).select("junction_id", "junction_name", "x", "y", "congestion", "observed_at",
                                           "band", "signal_seconds")


def network_summary(status: DataFrame) -> DataFrame:
    """(junctions, mean_congestion, max_congestion, signals_above_30) over a junction status table."""
    return status.agg(F.count(F.lit(1)).alias("junctions"), F.avg("congestion").alias("mean_congestion"),
                      F.max("congestion").alias("max_congestion"),
                      F.count_if(F.col("signal_seconds") > BASE_SECONDS).alias("signals_above_30"))


def trip_positions(trips: DataFrame, junctions: DataFrame) -> DataFrame:
    """Each distinct trip placed on the straight line from its start to its end junction.

    x = x_src + progress * (x_dst - x_src), likewise y; progress is used as
    stored. Trips with unknown ends or no progress are left out.
    """
    a, b = _ends(junctions, "0"), _ends(junctions, "1")
    t = trips.where(F.col("progress").isNotNull()).dropDuplicates(["trip_id"])
    placed = t.join(a, t["src"] == a["__0_id"], "inner").join(b, t["dst"] == b["__1_id"], "inner")
    p = F.col("progress")
    return placed.select("trip_id", "src", "dst", "progress",
                         (F.col("x0") + p * (F.col("x1") - F.col("x0"))).alias("x"),
                         (F.col("y0") + p * (F.col("y1") - F.col("y0"))).alias("y"))
