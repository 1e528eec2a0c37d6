"""Count files delivered as CSV, loaded into the typed count table.

Files may order their columns differently; each is read by the names in its
own header. Nothing is inferred: a line that doesn't fit the columns or their
types is set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.schema import TRAFFIC_COUNTS
from roadflow.sources.storage import write_table

CSV_OPTIONS = {"header": False, "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8", "mode": "PERMISSIVE"}
LOADED = "loaded"


def _fields(schema: StructType) -> list[str]:
    return [f"_c{i}" for i in range(len(schema))]


def file_headers(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """``file`` and ``places``, where each column of ``schema`` stands, for every file whose header names them all."""
    text = F.regexp_replace("value", r"^\x{FEFF}", "")  # a byte order mark
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), text.alias("value"))
    for name in schema.fieldNames():
        lines = lines.where(F.contains("value", F.lit(name)))
    names = F.transform(F.split("value", ","), lambda cell: F.trim(F.replace(cell, F.lit('"'), F.lit(""))))
    lines = lines.select("file", names.alias("names"))
    places = F.array(*[F.array_position("names", F.lit(n)).cast("int") for n in schema.fieldNames()])
    return lines.groupBy("file").agg(F.first("names").alias("names")).select("file", places.alias("places")).where(~F.array_contains("places", 0))


def _typed(text: Column, kind: str) -> Column:
    """``text`` as ``kind``; whole numbers must be written as such."""
    return text if kind == "string" else F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(kind))


def parse_count_lines(spark: SparkSession, path: str, headers: DataFrame, schema: StructType = TRAFFIC_COUNTS) -> DataFrame:
    """Every line below the headers: the typed columns, its ``file``, the ``line`` if it was set aside, and the ``outcome``.

    Outcomes are ``loaded``, ``no_header`` (the file's header lacks a column),
    ``wrong_field_count``, and ``bad_value:`` with the first column that doesn't fit.
    """
    raw_schema = ", ".join([*[f"{c} string" for c in _fields(schema)], "_line string"])
    # Quoted text may hold line breaks, so a file is read from start to end by one task.
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", True).option("columnNameOfCorruptRecord", "_line").schema(raw_schema).csv(path)
           .select(F.array(*_fields(schema)).alias("cells"), "_line", F.col("_metadata.file_path").alias("file")))
    rows = raw.join(headers, "file", "left")
    texts = {f.name: F.nullif(F.get("cells", F.get("places", F.lit(i)) - 1), F.lit("")) for i, f in enumerate(schema)}
    rows = rows.select("file", "cells", "_line", "places", F.struct(*[t.alias(n) for n, t in texts.items()]).alias("text"))
    typed = {f.name: _typed(F.col("text")[f.name], f.dataType.simpleString()) for f in schema}
    misfits = [F.when(F.col("text")[n].isNotNull() & c.isNull(), F.lit(f"bad_value:{n}")) for n, c in typed.items() if schema[n].dataType.simpleString() != "string"]
    outcome = F.coalesce(F.when(F.col("places").isNull(), F.lit("no_header")), F.when(F.col("_line").isNotNull(), F.lit("wrong_field_count")), *misfits, F.lit(LOADED))
    # A header is the line whose fields are the names of their own columns.
    numbers = [f.name for f in schema if f.dataType.simpleString() != "string"]
    is_header = F.lit(True)
    for name in numbers:
        is_header = is_header & F.trim(F.col("text")[name]).eqNullSafe(F.lit(name))
    rows = rows.where(~is_header).withColumn("outcome", outcome)
    line = F.when(F.col("outcome") != LOADED, F.coalesce("_line", F.to_csv(F.struct(*[F.col("cells")[i].alias(f"_{i}") for i in range(len(schema))]))))
    return rows.select(*[c.alias(n) for n, c in typed.items()], "file", line.alias("line"), "outcome")


def run_load_counts(spark: SparkSession, csv_path: str, out_dir: str) -> str:
    """Job: load CSV count files into a table, replacing it, and return the table's path.

    Writes ``headers`` (where each file keeps its columns) and ``lines``,
    partitioned by outcome: the partition ``loaded`` is the count table, the
    others hold the lines set aside. Empty fields become null; all other text stays
    as it is.
    """
    write_table(file_headers(spark, csv_path, TRAFFIC_COUNTS), f"{out_dir}/headers")
    # Read back, so that the planner knows how small the list is.
    headers = spark.read.parquet(f"{out_dir}/headers")
    write_table(parse_count_lines(spark, csv_path, headers), f"{out_dir}/lines", ["outcome"])
    return f"{out_dir}/lines/outcome={LOADED}"


def read_loaded_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The count table that :func:`run_load_counts` wrote; without any loaded line it is empty."""
    lines = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TRAFFIC_COUNTS)}, outcome string").parquet(f"{out_dir}/lines")
    return lines.where(F.col("outcome") == LOADED).select(*TRAFFIC_COUNTS.fieldNames())
