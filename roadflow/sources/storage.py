"""Existence checks and small writes for tables kept in the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed Parquet table is readable at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_partitions(spark: SparkSession, path: str, column: str, values: list[str], schema: StructType) -> DataFrame | None:
    """Columns of the stored partitions of ``column`` that hold one of ``values``, or None when there are none.

    Other partitions are not listed.
    """
    try:
        found = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{column}={{{','.join(sorted(values))}}}")
        found.schema
        return found
    except AnalysisException:
        return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def files_version(spark: SparkSession, path: str) -> str:
    """A short name for the present state of the files at ``path``: their names, sizes and modification times."""
    files = spark.read.format("binaryFile").load(path)
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    state = (path, *files.agg(F.count(F.lit(1)), F.sum(mark)).first())
    return hashlib.sha1(repr(state).encode()).hexdigest()[:12]
