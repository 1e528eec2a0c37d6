"""Inputs that are almost right, tables stored as folders, and count files that change. All rows are made up for the tests."""

from __future__ import annotations

import json

import pytest
from roadflow.functions.parsing import parse_iso_date, strict_integer, truncated_count
from roadflow.plans import counts, models


def test_a_trailing_line_break_does_not_parse(spark):
    df = spark.createDataFrame([("12\n", "2023-01-02\n"), ("12", "2023-01-02")], "n string, d string")
    rows = df.select(truncated_count(df.n), strict_integer(df.n), parse_iso_date(df.d).cast("string")).collect()
    assert [tuple(r) for r in rows] == [(None, None, None), (12, 12, "2023-01-02")]


def test_training_rows_follow_the_count_file_and_not_its_packing(spark, small_dir, tmp_path):
    path = f"{tmp_path}/traffic_counts.parquet"
    raw = spark.read.parquet(f"{small_dir}/traffic_counts.parquet")
    raw.repartition(6).write.parquet(path)
    sides = {tuple(r) for r in models.train_test_split(spark, str(tmp_path)).collect()}
    packing = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
        models.run_build_training_table(spark, path, f"{tmp_path}/again")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", packing)
    again = models.read_training_table(spark, f"{tmp_path}/again")
    assert {r.row_key for r in again.collect()} == {k for k, _ in sides}
    before = counts.counts_version(spark, str(tmp_path))
    raw.limit(300).write.mode("overwrite").parquet(path)
    assert counts.counts_version(spark, str(tmp_path)) != before
    assert models.build_training_table(spark, str(tmp_path)).count() <= 300 < len(sides)
