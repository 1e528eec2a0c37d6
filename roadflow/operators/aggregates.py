"""Grouped summaries that go beyond a plain group mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import work_root


def complete_grid_sum(df: DataFrame, row_key: str, col_key: str, value: str) -> DataFrame:
    """Sum of ``value`` for every pair of a present ``row_key`` and a present ``col_key``, 0 where empty.

    The pivot-then-fill of a spreadsheet, without a cross join: sums are
    aggregated per pair (one pass over the input) and checkpointed, which
    leaves a table of at most one row per pair; the column keys are read
    from it; the sums are gathered per row key into a map and expanded over
    the full list of column keys.
    """
    work_root(df.sparkSession)
    present = df.where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
    sums = present.groupBy(row_key, col_key).agg(F.sum(value).alias("__total")).checkpoint()
    col_values = [r[0] for r in sums.select(col_key).distinct().collect()]
    per_row = sums.groupBy(row_key).agg(F.map_from_entries(F.collect_list(F.struct(col_key, "__total"))).alias("__m"))
    keys = F.array(*[F.lit(v) for v in sorted(col_values)])
    expanded = per_row.select(row_key, "__m", F.explode(keys).alias(col_key))
    return expanded.select(
        row_key, col_key,
        F.coalesce(F.try_element_at(F.col("__m"), F.col(col_key)), F.lit(0)).cast("double").alias("total"))


def code_name_lookup(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(kind, code, name, n): for each code column, the name seen most often with each code.

    Ties go to the smallest name in code-point order; n counts rows with
    that code and that name. Both steps are partial aggregations.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(code).alias("kind"), F.col(code).cast("string").alias("code"), F.col(name).alias("name"))
        for code, name in pairs
    ])).alias("p")
    long = df.select(cells).select("p.*").where(F.col("code").isNotNull())
    counted = long.groupBy("kind", "code", "name").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("kind", "code").agg(
        F.min_by(F.struct("name", "n"), F.struct(F.col("name").isNull(), -F.col("n"), F.col("name"))).alias("b"))
    return best.select("kind", "code", "b.name", "b.n")
