"""Signal rules, junction defaults, message codecs and warehouse ordering rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from roadflow.functions.signals import congestion_band, signal_seconds
from roadflow.operators import network as net
from roadflow.operators import warehouse as wh
from roadflow.plans import warehouse


def test_signal_seconds_cut_points(spark):
    df = spark.createDataFrame([(v,) for v in (0.4, 0.41, 0.7, 0.71, None, -0.05, 1.3)], "c double")
    got = [r[0] for r in df.select(signal_seconds(F.col("c"))).collect()]
    assert got == [30, 45, 45, 60, None, 30, 60]


def test_bands_lower_and_higher_at_cut_points(spark):
    df = spark.createDataFrame([(0.4,), (0.7,), (None,)], "c double")
    rows = df.select(congestion_band(F.col("c")), congestion_band(F.col("c"), "left")).collect()
    assert [tuple(r) for r in rows] == [("low", "medium"), ("medium", "high"), (None, None)]


def test_signal_timing_never_falls_as_congestion_rises(spark):
    df = spark.range(0, 140).select((F.col("id") / 100.0 - 0.1).alias("c"))
    seconds = [r[0] for r in df.orderBy("c").select(signal_seconds(F.col("c"))).collect()]
    assert seconds == sorted(seconds)


def test_unobserved_junction_gets_defaults(spark):
    junctions = spark.createDataFrame([(1, "a", 0.0, 0.0, "signal"), (2, "b", 1.0, 1.0, "stop")],
                                      "junction_id long, junction_name string, x double, y double, control_type string")
    obs = spark.createDataFrame([(10, 1, 0.8, dt.datetime(2025, 1, 6), dt.datetime(2025, 1, 6))],
                                "obs_id long, junction_id long, congestion double, observed_at timestamp, "
                                "received_at timestamp")
    status = {r["junction_id"]: r for r in net.junction_status(junctions, net.current_observations(obs)).collect()}
    assert (status[2]["congestion"], status[2]["signal_seconds"], status[2]["band"]) == (0.0, 30, "low")
    assert status[1]["signal_seconds"] == 60


def test_latest_readings_keep_the_newest_times(spark, tables_dir):
    got = warehouse.latest_readings(spark, tables_dir).select("created_at").collect()
    log = spark.read.parquet(f"{tables_dir}/prediction_log.parquet").where(F.col("created_at").isNotNull())
    want = log.orderBy(F.col("created_at").desc()).limit(1000).select("created_at").collect()
    assert sorted(r[0] for r in got) == sorted(r[0] for r in want)


def test_latest_per_station_counts_month_and_year(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 31, 12)), (1, dt.datetime(2024, 2, 1, 1))],
                               "station_id long, created_at timestamp")
    assert wh.latest_per_key(df).first()["created_at"] == dt.datetime(2024, 2, 1, 1)
    by_day = wh.latest_per_key(df.withColumn("day_of_data", F.dayofmonth("created_at")), order=["day_of_data"])
    assert by_day.first()["created_at"] == dt.datetime(2024, 1, 31, 12)


def test_range_includes_the_last_second_of_the_end_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 7, 23, 59, 59),), (dt.datetime(2024, 6, 8, 0, 0, 0),), (None,)],
                               "created_at timestamp")
    assert wh.stored_between(df, "2024-06-01", "2024-06-07").count() == 1


def test_latest_per_station_matches_max_time(spark, tables_dir):
    got = warehouse.latest_per_station(spark, tables_dir)
    log = spark.read.parquet(f"{tables_dir}/prediction_log.parquet")
    want = log.groupBy("station_id").agg(F.max("created_at").alias("created_at")).where(F.col("created_at").isNotNull())
    assert got.select("station_id", "created_at").exceptAll(want).count() == 0
    assert got.count() == want.count()
    assert got.exceptAll(log.select(got.columns)).count() == 0


def test_history_preview_takes_the_first_sort_keys(spark, tables_dir):
    got = warehouse.history_preview(spark, tables_dir).select("day_of_data", "day_of_week", "station_id").collect()
    rows = wh.stored_between(spark.read.parquet(f"{tables_dir}/prediction_log.parquet"), "2024-06-01", "2024-06-07")
    want = rows.orderBy("day_of_data", "day_of_week", "station_id").limit(5) \
        .select("day_of_data", "day_of_week", "station_id").collect()
    assert got == want
