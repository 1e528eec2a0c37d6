"""The warehouse in a relational database, through Spark's JDBC source and sink.

The database driver jar must be on Spark's class path. Reads are split into
parallel range queries on a numeric or date column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a database table."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: str | None = None,
                    upper_bound: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table, in ``num_partitions`` range queries on ``partition_column`` when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def warehouse_query(spark: SparkSession, warehouse: DataFrame, sql: str, params: dict | None = None,
                    view: str = "warehouse") -> DataFrame:
    """Run SQL with named ``:parameters`` over the warehouse, registered as the temporary view ``view``.

    Parameters are bound by Spark, never pasted into the text; filters on
    bare columns reach the warehouse scan (or the database for a JDBC read).
    """
    warehouse.createOrReplaceTempView(view)
    return spark.sql(sql, args=params or {})
