"""Round trips through CSV files, parameterised warehouse SQL and stream sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadflow.plans import counts, warehouse
from roadflow.schema import TRAFFIC_COUNTS
from roadflow.sources.files import csv_scan, csv_scan_typed, csv_sink
from roadflow.sources.jdbc import warehouse_query
from roadflow.sources.tables import read_table
from roadflow.streaming.sinks import memory_sink


def test_csv_round_trip_is_lossless(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "traffic_counts")
    path = str(tmp_path / "counts_csv")
    csv_sink(raw, path)
    back = csv_scan(spark, path, schema=TRAFFIC_COUNTS)
    assert back.count() == raw.count()
    # Empty text cannot be told from null in CSV, so compare with empties as null.
    def blank_to_null(df):
        return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                           for c, t in df.dtypes])
    assert blank_to_null(back).exceptAll(blank_to_null(raw)).count() == 0


def test_typed_csv_casts_by_name(spark, small_dir, tmp_path):
    path = str(tmp_path / "typed")
    csv_sink(spark.createDataFrame([("5", "1.5", "x"), ("n/a", "2", "y")], "a string, b string, c string"), path)
    rows = csv_scan_typed(spark, path, ["a"], ["b"]).orderBy("c").collect()
    assert [tuple(r) for r in rows] == [(5, 1.5, "x"), (None, 2.0, "y")]


def test_warehouse_query_binds_parameters(spark, tables_dir):
    log = read_table(spark, tables_dir, "prediction_log")
    got = warehouse_query(spark, log, "SELECT * FROM warehouse WHERE station_id = :station", {"station": 100003})
    assert got.count() == warehouse.station_readings(spark, tables_dir).count()
    day = warehouse_query(spark, log, "SELECT count(*) FROM warehouse WHERE to_date(created_at) = :d",
                          {"d": dt.date(2024, 6, 3)}).first()[0]
    assert day == warehouse.history_range(spark, tables_dir, "2024-06-03", "2024-06-03").count()


def test_memory_sink_of_a_file_stream(spark, small_dir, tmp_path):
    stream = spark.readStream.schema(TRAFFIC_COUNTS).option("pathGlobFilter", "traffic_counts.parquet").parquet(small_dir)
    query = memory_sink(stream.select("station_id"), "counts_stream_check", str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert spark.table("counts_stream_check").count() == counts._counts(spark, small_dir).count()
