"""CSV files: header, comma separator, double-quote quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None, infer: bool = False) -> DataFrame:
    """Read CSV with a header. A declared ``schema`` is used as given; ``infer`` samples types instead
    (an extra pass over the data); with neither, every column is text."""
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)


def csv_scan_typed(spark: SparkSession, path: str, int_columns: list[str], double_columns: list[str]) -> DataFrame:
    """Read CSV as text and cast named columns in one projection: ``int_columns`` to int,
    ``double_columns`` to double; unparsable values become null, other columns stay text."""
    df = csv_scan(spark, path)
    casts = {c: F.col(f"`{c}`").try_cast("int") for c in int_columns}
    casts.update({c: F.col(f"`{c}`").try_cast("double") for c in double_columns})
    return df.select(*[casts.get(c, F.col(f"`{c}`")).alias(c) for c in df.columns])


def csv_sink(df: DataFrame, path: str) -> None:
    """Write CSV with a header, replacing the folder; spaces around values are kept as they are."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
