"""Categorical encodings of count and station columns.

All encodings are whole-value and exact: case and spacing variants are not
folded, and values that no rule names pass through (or give null / zeros,
as each encoder states).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import work_root


def recode_column(col: Column, mapping: dict[str, str]) -> Column:
    """Replace whole values listed in ``mapping``; others, and null, pass through."""
    expr = None
    for old, new in mapping.items():
        expr = F.when(col == F.lit(old), F.lit(new)) if expr is None else expr.when(col == F.lit(old), F.lit(new))
    return col if expr is None else expr.otherwise(col)


def recode_values(df: DataFrame, col: str, mapping: dict[str, str]) -> DataFrame:
    """Whole-value replacement in one column."""
    return df.withColumn(col, recode_column(F.col(col), mapping))


def merge_rare_categories(df: DataFrame, col: str, rare: list[str], label: str) -> DataFrame:
    """Fold the listed rare values of ``col`` into ``label``."""
    return df.withColumn(col, F.when(F.col(col).isin(rare), F.lit(label)).otherwise(F.col(col)))


def indicator_name(col: str, value: str) -> str:
    """``<col>_<value>`` with characters other than letters, digits and '_' turned into '_'."""
    return f"{col}_{re.sub(r'[^0-9A-Za-z_]', '_', str(value))}"


def one_hot(df: DataFrame, col: str, categories: list[str], prefix: str | None = None,
            drop_source: bool = False) -> DataFrame:
    """One 0/1 int column per category; null or an unlisted value gives all zeros.

    ``categories`` is explicit so that training and scoring agree on the
    columns; see :func:`observed_categories` to take them from data.
    """
    names = [indicator_name(prefix or col, v) for v in categories]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"indicator names of {col} collide ignoring case: {names}")
    out = df.withColumns({
        name: F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)) for name, v in zip(names, categories)
    })
    return out.drop(col) if drop_source else out


def observed_categories(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of ``col``, for a column whose every value is to become an indicator."""
    return sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect())


def binary_encode(df: DataFrame, col: str, one: str, zero: str) -> DataFrame:
    """1 for ``one``, 0 for ``zero``; null or any other value gives null."""
    return df.withColumn(
        col, F.when(F.col(col) == F.lit(one), F.lit(1)).when(F.col(col) == F.lit(zero), F.lit(0)).cast("int"))


def value_frequencies(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """(value, frequency) for every non-null value of ``col``; repeats count each time."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(out or f"{col}_freq")))


def counted_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(``column``, ``value`` as text, ``rows``) for every non-null value of ``cols``, counted in one pass and kept as a checkpoint."""
    work_root(df.sparkSession)  # checkpoints need a folder
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols])
    return df.select(F.inline(cells)).where("value IS NOT NULL").groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")).checkpoint()


def frequency_encode(df: DataFrame, cols: list[str], suffix: str = "_freq",
                     frequencies: dict[str, DataFrame] | None = None, missing: int | None = None) -> DataFrame:
    """Add ``<col>_freq``: how many rows hold the row's value of ``col``; null stays null.

    Values are counted in one pass over the rows, combined map-side, so a
    value held by a third of all rows costs no more than any other. Rows
    without a value are spread by their other columns before they meet the counts.

    ``frequencies`` learned elsewhere may be passed, best read back from a
    written table (as the training job does), which the planner then broadcasts
    by its file size when small and otherwise joins with skewed partitions split.
    ``missing`` fills non-null values absent from supplied frequencies.
    """
    given = frequencies or {}
    own = [c for c in cols if c not in given]
    counts = counted_values(df, own) if own else None
    spread = F.concat(F.lit("\0"), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("string"))
    out = df
    for c in cols:
        if c in given:
            key, lookup = F.col(f"`{c}`"), given[c].select(F.col(c).alias("__value"), F.col(f"{c}{suffix}").alias("__rows"))
        else:
            key, lookup = F.coalesce(F.col(f"`{c}`").cast("string"), spread), counts.where(F.col("column") == c).select(F.col("value").alias("__value"), F.col("rows").alias("__rows"))
        out = out.withColumn("__key", key).join(lookup, F.col("__key") == F.col("__value"), "left")
        value = F.col("__rows")
        if missing is not None:
            value = F.when(F.col(f"`{c}`").isNotNull(), F.coalesce(value, F.lit(missing)))
        out = out.withColumn(f"{c}{suffix}", value.cast("bigint")).drop("__key", "__value", "__rows")
    return out
