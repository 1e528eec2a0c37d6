"""Global positions and row keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadflow.operators.numbering import numbered
from roadflow.plans import models


def test_positions_follow_the_order_over_all_partitions(spark):
    values = [(i * 7919 % 1009, None if i % 50 == 0 else i % 13) for i in range(1000)]
    rows = numbered(spark.createDataFrame(values, "id long, v int").repartition(7), [F.col("v").desc_nulls_last(), F.col("id")]).collect()
    want = sorted(values, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.id, r.v) for r in sorted(rows, key=lambda r: r.position)] == want
    assert sorted(r.position for r in rows) == list(range(1, 1001))
    assert numbered(spark.createDataFrame([], "id long"), [F.col("id")]).count() == 0


def test_row_keys_are_unique_in_a_partitioned_table(spark, small_dir, tmp_path):
    # The folders of such a table hold files of the same name.
    counts = spark.read.parquet(f"{small_dir}/traffic_counts.parquet").withColumn("direction", F.col("direction_of_travel"))
    counts.coalesce(1).write.partitionBy("direction").parquet(f"{tmp_path}/counts")
    models.run_build_training_table(spark, f"{tmp_path}/counts", f"{tmp_path}/out")
    table = models.read_training_table(spark, f"{tmp_path}/out")
    assert table.count() == table.select("row_key").distinct().count() > 0
    keys = {r.row_key for r in table.select("row_key").collect()}
    packed = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
        models.run_build_training_table(spark, f"{tmp_path}/counts", f"{tmp_path}/again")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", packed)
    assert {r.row_key for r in models.read_training_table(spark, f"{tmp_path}/again").select("row_key").collect()} == keys
