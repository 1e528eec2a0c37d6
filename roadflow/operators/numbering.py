"""Positions of rows in a global order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import work_root


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with each row's 1-based position in ``order``.

    The rows are sorted by range over all tasks and kept as a checkpoint. A
    row's position is its place in its partition plus the rows of the partitions
    before, of which only the counts reach the driver, one for each partition.
    Equal rows are numbered in any order.
    """
    spark = df.sparkSession
    work_root(spark)  # checkpoints need a folder
    rows = df.orderBy(*order).withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__row", 33)
    sizes = rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    before, starts = 0, []
    for size in sizes:
        starts.append((size["part"], before - (size["part"] << 33) + 1))
        before += size["count"]
    starts = F.broadcast(spark.createDataFrame(starts, "__part long, __shift long"))
    placed = rows.join(starts, part == F.col("__part"))
    return placed.withColumn(name, (F.col("__row") + F.col("__shift")).cast("long")).drop("__row", "__part", "__shift")
