"""Queries over the street grid, junction observations and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.signals import congestion_band as band_of
from roadflow.functions.signals import signal_seconds
from roadflow.operators import network as net
from roadflow.operators.routing import reroute, road_links
from roadflow.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def edge_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ends of every road segment resolved to coordinates."""
    return net.edge_segments(_t(spark, tables_dir, "road_edges"), _t(spark, tables_dir, "junctions"))


def current_junction_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every junction with its current congestion, band and signal timing."""
    current = net.current_observations(_t(spark, tables_dir, "junction_observations"))
    return net.junction_status(_t(spark, tables_dir, "junctions"), current)


def junction_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every junction with its current congestion, band and signal timing; defaults when unobserved."""
    return current_junction_status(spark, tables_dir)


def network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and maximum congestion over all junctions and the number of signals above base timing."""
    return net.network_summary(current_junction_status(spark, tables_dir))


def trip_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle placed between its start and end junctions by the share of the way covered."""
    return net.trip_positions(_t(spark, tables_dir, "trips"), _t(spark, tables_dir, "junctions"))


def reroute_trips(spark: SparkSession, tables_dir: str, most_congestion: float = 0.7) -> DataFrame:
    """Every trip's shortest length, and its shortest route around junctions above ``most_congestion``."""
    junctions = _t(spark, tables_dir, "junctions")
    congested = current_junction_status(spark, tables_dir).where(F.col("congestion") > most_congestion)
    return reroute(_t(spark, tables_dir, "trips"), road_links(_t(spark, tables_dir, "road_edges"), junctions), junctions, congested)


def _distinct_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Rows sharing an obs_id are copies, so any one of them stands for all.
    return _t(spark, tables_dir, "junction_observations").dropDuplicates(["obs_id"])


def signal_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green seconds for every distinct observation by the three-step rule."""
    obs = _distinct_observations(spark, tables_dir)
    return obs.select("obs_id", "junction_id", "congestion", signal_seconds(F.col("congestion")).alias("signal_seconds"))


def congestion_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of every distinct observation, cut points going to the lower band and, in band_left, the higher."""
    obs = _distinct_observations(spark, tables_dir)
    c = F.col("congestion")
    return obs.select("obs_id", "congestion", band_of(c).alias("band"), band_of(c, closed="left").alias("band_left"))


# ---------------------------------------------------------------- reference SQL

EDGE_SEGMENTS_SQL = """
SELECT e.src, e.dst, a.x AS x0, a.y AS y0, b.x AS x1, b.y AS y1
FROM road_edges e JOIN junctions a ON a.junction_id = e.src JOIN junctions b ON b.junction_id = e.dst"""

_CURRENT_SQL = """
current AS (
  SELECT junction_id, congestion, observed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY junction_id ORDER BY observed_at DESC, obs_id DESC) AS rk
    FROM junction_observations WHERE congestion IS NOT NULL) WHERE rk = 1),
status AS (
  SELECT j.junction_id, j.junction_name, j.x, j.y, coalesce(c.congestion, 0.0) AS congestion, c.observed_at
  FROM junctions j LEFT JOIN current c USING (junction_id)),
planned AS (
  SELECT *, CASE WHEN congestion <= 0.4 THEN 'low' WHEN congestion <= 0.7 THEN 'medium' ELSE 'high' END AS band,
         CAST(CASE WHEN congestion > 0.7 THEN 60 WHEN congestion > 0.4 THEN 45 ELSE 30 END AS INT) AS signal_seconds
  FROM status)"""

JUNCTION_STATUS_SQL = f"WITH {_CURRENT_SQL} SELECT * FROM planned"

NETWORK_SUMMARY_SQL = f"""WITH {_CURRENT_SQL}
SELECT count(*) AS junctions, avg(congestion) AS mean_congestion, max(congestion) AS max_congestion,
       count(*) FILTER (WHERE signal_seconds > 30) AS signals_above_30 FROM planned"""

TRIP_POSITIONS_SQL = """
SELECT t.trip_id, t.src, t.dst, t.progress, a.x + t.progress * (b.x - a.x) AS x, a.y + t.progress * (b.y - a.y) AS y
FROM (SELECT DISTINCT * FROM trips) t JOIN junctions a ON a.junction_id = t.src JOIN junctions b ON b.junction_id = t.dst
WHERE t.progress IS NOT NULL"""

SIGNAL_TIMING_SQL = """
SELECT obs_id, junction_id, congestion,
       CAST(CASE WHEN congestion > 0.7 THEN 60 WHEN congestion > 0.4 THEN 45 WHEN congestion IS NOT NULL THEN 30 END AS INT)
         AS signal_seconds
FROM (SELECT DISTINCT * FROM junction_observations)"""

CONGESTION_BAND_SQL = """
SELECT obs_id, congestion,
       CASE WHEN congestion <= 0.4 THEN 'low' WHEN congestion <= 0.7 THEN 'medium'
            WHEN congestion IS NOT NULL THEN 'high' END AS band,
       CASE WHEN congestion < 0.4 THEN 'low' WHEN congestion < 0.7 THEN 'medium'
            WHEN congestion IS NOT NULL THEN 'high' END AS band_left
FROM (SELECT DISTINCT * FROM junction_observations)"""
