"""Column and distribution profiles.

Each profile is an aggregation with map-side partial combining. Exact quantiles,
box plots and histograms follow from one table of distinct values and their
counts, which is far smaller than the rows behind it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.session import work_root

QUARTILES = [0.25, 0.5, 0.75]


def melt(df: DataFrame, id_cols: list[str], value_cols: list[str], var_name: str = "variable",
         value_name: str = "value", labels: list[str] | None = None, value_type: str | None = None) -> DataFrame:
    """Wide to long: one row per input row and value column, nulls kept."""
    labels = labels or value_cols
    cells = F.explode(F.array(*[
        F.struct(F.lit(lab).alias(var_name),
                 (F.col(f"`{c}`").cast(value_type) if value_type else F.col(f"`{c}`")).alias(value_name))
        for lab, c in zip(labels, value_cols)
    ])).alias("__cell")
    return df.select(*id_cols, cells).select(*id_cols, f"__cell.{var_name}", f"__cell.{value_name}")


def counted_values(long: DataFrame, group_cols: list[str], value: str = "value") -> DataFrame:
    """(group columns, ``__v``, ``__c``): each distinct non-null value of a group, as double, with its rows."""
    return (long.where(F.col(value).isNotNull())
            .groupBy(*group_cols, F.col(value).cast("double").alias("__v")).agg(F.count(F.lit(1)).alias("__c")))


def exact_quantiles(counted: DataFrame, group_cols: list[str], probs: list[float] | None = None,
                    bin_width: float = 64.0, interpolate: bool = True) -> DataFrame:
    """Exact quantiles per group by linear interpolation at 0-based rank p * (n - 1).

    Takes finite :func:`counted_values` and returns one row per group: the
    group columns, n, mean, std (sample), min, max, ``q0``, ``q1``, ...
    Values are ranked within bins of ``bin_width``, and the totals of a group's
    lower bins are added, so a group with very many distinct values is spread
    over tasks. The width changes nothing in the result. Without ``interpolate``
    a quantile is the observed value at its rank, rounded down. Keys are compared as
    structs, in which null equals null.
    """
    probs = probs or QUARTILES
    v, c, n = F.col("__v"), F.col("__c"), F.col("n")
    binned = counted.withColumn("__key", F.struct(*group_cols, F.floor(v / bin_width).alias("__bin")))
    group = Window.partitionBy(*[F.col("__key").getField(g) for g in group_cols])
    lower = group.orderBy(F.col("__key").getField("__bin")).rowsBetween(Window.unboundedPreceding, -1)
    bins = binned.groupBy("__key").agg(F.sum(c).alias("__in_bin"), F.sum(v * c).alias("__sum")).select(
        "__key", F.coalesce(F.sum("__in_bin").over(lower), F.lit(0)).alias("__below"),
        F.sum("__in_bin").over(group).alias("n"),
        (F.sum("__sum").over(group) / F.sum("__in_bin").over(group)).alias("mean"))
    up_to = F.col("__below") + F.sum(c).over(Window.partitionBy("__key").orderBy("__v"))
    ranked = binned.join(bins, "__key").withColumn("__up_to", up_to)
    ranks = [F.lit(p) * (n - 1) for p in probs]
    found = ranked.groupBy(*group_cols, "n").agg(
        F.min("mean").alias("mean"), F.sum(c * F.pow(v - F.col("mean"), 2)).alias("__squares"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        *[F.min(F.when(F.col("__up_to") > side(t), v)).alias(f"__{side.__name__}{k}")
          for k, t in enumerate(ranks) for side in (F.floor, F.ceil)])
    return found.select(
        *group_cols, "n", "mean", F.when(n > 1, F.sqrt(F.col("__squares") / (n - 1))).alias("std"), "min", "max",
        *[F.when(F.lit(not interpolate) | (F.floor(t) == F.ceil(t)), F.col(f"__floor{k}")).otherwise(
            (F.ceil(t) - t) * F.col(f"__floor{k}") + (t - F.floor(t)) * F.col(f"__ceil{k}")).alias(f"q{k}")
          for k, t in enumerate(ranks)])


def table_profile(df: DataFrame) -> DataFrame:
    """(column, position, type, rows): names and types in table order, with the row count."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    entries = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("type"))
        for i, f in enumerate(fields)
    ])).alias("e")
    return counted.select(entries, "rows").select("e.column", "e.position", "e.type", "rows")


def describe(df: DataFrame, cols: list[str], name: str = "bucket") -> DataFrame:
    """Per column: n, mean, sample std, min, linear-interpolated quartiles, max.

    One :func:`exact_quantiles` over the melted columns; every column gets a row.
    """
    spark = df.sparkSession
    stats = exact_quantiles(counted_values(melt(df, [], cols, name), [name]), [name])
    names = spark.createDataFrame([(c,) for c in cols], f"`{name}` string")
    out = names.join(stats, name, "left")
    return out.select(name, F.coalesce(F.col("n"), F.lit(0)).alias("n"), "mean", "std", "min",
                      F.col("q0").alias("q1"), F.col("q1").alias("median"),
                      F.col("q2").alias("q3"), "max")


def box_stats(long: DataFrame, group_cols: list[str], value: str = "value", whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics of ``value`` per group.

    q1, median, q3 by linear interpolation; whiskers are the furthest values
    within ``whisker`` x IQR of the quartiles; outliers are the values outside
    the whiskers, which are exactly those outside the fences. Quartiles and
    whiskers share one table of counted values.
    """
    counted = counted_values(long, group_cols, value)
    group = F.struct(*group_cols).alias("__group")
    quartiles = exact_quantiles(counted, group_cols).select(
        group, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    v, reach = F.col("__v"), whisker * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - reach, F.col("q3") + reach
    return (counted.select("*", group).join(quartiles, "__group")
            .groupBy(*group_cols, "n", "q1", "median", "q3").agg(
                F.min(F.when(v >= low, v)).alias("lower_whisker"),
                F.max(F.when(v <= high, v)).alias("upper_whisker"),
                F.sum(F.when((v < low) | (v > high), F.col("__c")).otherwise(0)).alias("outliers")))


def approx_quartiles(long: DataFrame, group_cols: list[str], value: str = "value") -> DataFrame:
    """n and, for each quartile, the observed value within one rank of it."""
    return exact_quantiles(counted_values(long, group_cols, value), group_cols, interpolate=False).select(
        *group_cols, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))


def freedman_diaconis_bins(n: int, q1: float, q3: float, lo: float, hi: float, max_bins: int = 50) -> int:
    """Bin count from the Freedman-Diaconis width 2 * IQR * n^(-1/3), clamped to [1, max_bins]."""
    if n == 0 or hi == lo:
        return 1
    width = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    if width <= 0:
        return 1
    return int(min(max(math.ceil((hi - lo) / width), 1), max_bins))


def histogram(df: DataFrame, col: str, max_bins: int = 50) -> DataFrame:
    """Density histogram of ``col`` with Freedman-Diaconis bins.

    (bin, lower, upper, count, density): equal widths from min to max, each
    bin half-open except the last, which holds the maximum; empty bins are
    listed. density = count / (n * width), or 1 when all values are equal.
    The counted values are checkpointed, so the rows are read once.
    """
    spark = df.sparkSession
    work_root(spark)
    counted = counted_values(df, [], col).checkpoint()
    q = exact_quantiles(counted, [], [0.25, 0.75]).first()
    if q is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint, density double")
    n, lo, hi = q["n"], q["min"], q["max"]
    bins = freedman_diaconis_bins(n, q["q0"], q["q1"], lo, hi, max_bins)
    width = (hi - lo) / bins

    def edge(i: Column) -> Column:
        return F.lit(lo) + i * F.lit(width)

    v = F.col("__v")
    if hi == lo:
        index = F.lit(1)
    else:
        # Division may round a value across the edge next to it, so the edges themselves decide.
        near = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int")
        exact = near + F.when(v >= edge(near + 1), 1).when(v < edge(near), -1).otherwise(0)
        index = F.least(exact + 1, F.lit(bins))
    counts = counted.groupBy(index.alias("bin")).agg(F.sum("__c").alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    density = F.lit(1.0) if hi == lo else F.col("count") / F.lit(n * width)
    return out.select(
        "bin",
        edge(F.col("bin") - 1).alias("lower"),
        edge(F.col("bin")).alias("upper"),
        "count", density.cast("double").alias("density"),
    )


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid, Scott bandwidth s * n^(-1/5).

    Values are first reduced to (value, count) pairs, so the work grows with
    the number of distinct values, not rows; each pair contributes to every
    grid point and the contributions are summed per point.
    """
    spark: SparkSession = df.sparkSession
    v = F.col(col).cast("double")
    s = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("sd"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    n, sd, lo, hi = s["n"], s["sd"], s["lo"], s["hi"]
    if not n or n < 2 or not sd:
        raise ValueError("kernel density needs at least two distinct values")
    h = sd * n ** (-0.2)
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (points - 1)
    grid = [start + k * step for k in range(points)]
    grid[-1] = stop
    counted = df.where(v.isNotNull()).groupBy(v.alias("x")).agg(F.count(F.lit(1)).alias("c"))
    norm = n * h * math.sqrt(2 * math.pi)
    points_of_grid = F.array(*[F.lit(x) for x in grid])
    contributions = counted.select(F.posexplode(F.transform(
        points_of_grid, lambda g: F.col("c") * F.exp(-F.pow((g - F.col("x")) / F.lit(h), 2) / 2))).alias("k", "d"))
    sums = contributions.groupBy("k").agg((F.sum("d") / F.lit(norm)).alias("density"))
    return sums.select((F.col("k") + 1).cast("int").alias("point"),
                       F.element_at(points_of_grid, F.col("k") + 1).alias("x"), "density")


def value_counts(df: DataFrame, cols: list[str], table: str | None = None) -> DataFrame:
    """([table,] column, value as text, n) for every distinct non-null value of each column."""
    long = melt(df, [], cols, "column", "value", value_type="string").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    if table is not None:
        counts = counts.select(F.lit(table).alias("table"), "column", "value", "n")
    return counts


def count_distinct(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact number of distinct non-null values of each column, one row."""
    return df.agg(*[F.count_distinct(c).alias(c) for c in cols])


def group_means(df: DataFrame, by: list[str] | Column, cols: list[str], prefix: str = "mean_") -> DataFrame:
    """Mean of each column per group."""
    by = by if isinstance(by, list) else [by]
    return df.groupBy(*by).agg(*[F.avg(F.col(f"`{c}`")).alias(f"{prefix}{c}") for c in cols])
