"""Cleaning of the raw count file: parsing, bucketing, outlier removal and column checks.

Data-dependent steps are split into a fit, which gathers a handful of
statistics in one aggregation, and an apply, which is a plain row filter, so
that scoring reuses what training learned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.buckets import bucket_mean, bucket_total
from roadflow.functions.parsing import parse_iso_date, truncated_count
from roadflow.schema import BUCKETS, HOURLY_COLUMNS


def parse_dates(df: DataFrame, col: str = "date", out: str = "parsed_date") -> DataFrame:
    """Add ``out``: the date when ``col`` is strict ``yyyy-MM-dd`` text of a real date, else null."""
    return df.withColumn(out, parse_iso_date(F.col(col)))


def truncate_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace count texts by whole numbers, truncated toward zero; unparsable cells become null."""
    return df.withColumns({c: truncated_count(F.col(c)) for c in (cols or HOURLY_COLUMNS)})


def all_present(cols: list[str]) -> Column:
    """True when every one of ``cols`` is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def bucket_means(df: DataFrame, drop_hourly: bool = True) -> DataFrame:
    """Six four-hour mean volumes and their sum ``total_traffic``.

    Expects parsed hourly counts; a row with any null hour gets null buckets.
    """
    out = df.withColumns({b: bucket_mean(b) for b in BUCKETS})
    out = out.withColumn("total_traffic", bucket_total())
    return out.drop(*HOURLY_COLUMNS) if drop_hourly else out


PARSE_METRICS = "count_file_parse"


def parse_counts(raw: DataFrame) -> DataFrame:
    """Parse the date and the 24 hourly counts of the count file in one projection.

    Adds ``parsed_date``; unparsable values become null. The result carries
    observed metrics named ``count_file_parse`` (rows, rows with an unusable
    date, rows with an unparsable hour), which also keeps later filters from
    being rewritten into repeated parsing of the same text.
    """
    others = [F.col(f"`{c}`") for c in raw.columns if c not in HOURLY_COLUMNS]
    parsed = raw.select(*others, *[truncated_count(F.col(c)).alias(c) for c in HOURLY_COLUMNS],
                        parse_iso_date(F.col("date")).alias("parsed_date"))
    return parsed.observe(
        PARSE_METRICS,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("parsed_date").isNull()).alias("unusable_dates"),
        F.count_if(~all_present(HOURLY_COLUMNS)).alias("unparsable_counts"),
    )


def complete_bucket_rows(raw: DataFrame, require_date: bool = False) -> DataFrame:
    """Rows whose 24 hourly counts all parse (and, if asked, whose date parses), with buckets.

    A bucket is null exactly when one of its hours is, so requiring all six
    buckets requires all 24 hours.
    """
    rows = bucket_means(parse_counts(raw))
    keep = all_present(BUCKETS)
    if require_date:
        keep = keep & F.col("parsed_date").isNotNull()
    else:
        rows = rows.drop("parsed_date")
    return rows.where(keep)


@dataclass(frozen=True)
class ZScoreStats:
    """Per-column mean and population standard deviation."""

    means: dict[str, float]
    stds: dict[str, float]

    def as_rows(self) -> list[tuple[str, float, float]]:
        return [(c, self.means[c], self.stds[c]) for c in self.means]


def fit_zscore(df: DataFrame, cols: list[str] | None = None) -> ZScoreStats:
    """Mean and population sigma of each column, in one aggregation over all rows."""
    cols = cols or BUCKETS
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m{len(aggs)}"), F.stddev_pop(c).alias(f"s{len(aggs)}")]
    row = df.agg(*aggs).first()
    means = {c: row[2 * i] for i, c in enumerate(cols)}
    stds = {c: row[2 * i + 1] for i, c in enumerate(cols)}
    return ZScoreStats(means, stds)


def zscore(col: str, stats: ZScoreStats) -> Column:
    """|x - mean| / sigma, or 0 when sigma is 0 (a constant column flags nothing)."""
    mean, std = stats.means[col], stats.stds[col]
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(F.col(col).isNotNull(), F.lit(0.0))
    return F.abs(F.col(col) - F.lit(mean)) / F.lit(std)


def zscore_filter(df: DataFrame, stats: ZScoreStats, k: float = 3.0) -> DataFrame:
    """Keep rows whose every column has z < k (strict); rows with a null value go."""
    cond = F.lit(True)
    for c in stats.means:
        cond = cond & (zscore(c, stats) < F.lit(k))
    return df.where(cond)


def zscore_flags(df: DataFrame, stats: ZScoreStats, id_cols: list[str], k: float = 3.0) -> DataFrame:
    """One row per row and column with z > k (strict): ids, column name, value and z."""
    cols = list(stats.means)
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("bucket"), F.col(c).cast("double").alias("value"),
                           zscore(c, stats).alias("z")) for c in cols])
    ).alias("cell")
    return (
        df.select(*id_cols, cells)
        .select(*id_cols, "cell.bucket", "cell.value", "cell.z")
        .where(F.col("z") > F.lit(k))
    )


def drop_null_rows(df: DataFrame, subset: list[str] | None = None, ignore: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``subset`` (default: every column except ``ignore``)."""
    cols = subset or [c for c in df.columns if c not in set(ignore or [])]
    return df.where(all_present(cols))


def non_null_counts(df: DataFrame) -> DataFrame:
    """(column, position, non_null, kept): columns that hold no value at all get kept = false."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"), F.col(f"c{i}").alias("non_null"))
        for i, c in enumerate(df.columns)
    ])).alias("e")
    return counts.select(entries).select("e.*").withColumn("kept", F.col("non_null") > 0)


def null_fractions(df: DataFrame, max_null: float | None = None) -> DataFrame:
    """(column, nulls, fraction[, kept]) for every column, in one aggregation.

    With ``max_null`` a column is kept when its null fraction is at most that.
    """
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(df.columns)
    ])).alias("e")
    out = counts.select("rows", entries).select(
        "e.column", "e.nulls", F.try_divide(F.col("e.nulls"), F.col("rows")).cast("double").alias("fraction"))
    if max_null is not None:
        out = out.withColumn("kept", F.col("fraction") <= F.lit(max_null))
    return out


def constant_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(column, distinct_values, nulls, kept): single-valued columns without nulls get kept = false.

    Columns in ``keep`` are always kept. Values are compared as text. Every
    cell becomes a (column, value) pair that is de-duplicated map-side, so
    the shuffle carries at most one row per distinct value per partition.
    """
    protected = list(keep or [])
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns
    ])).alias("cell")
    per_value = df.select(cells).groupBy("cell.column", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"))
    constant = (F.col("distinct_values") == 1) & (F.col("nulls") == 0)
    return per_column.select("column", "distinct_values", "nulls",
                             (F.col("column").isin(protected) | ~constant).alias("kept"))


def drop_columns_not_kept(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the columns whose ``kept`` flag is false in a column-decision table."""
    dropped = [r["column"] for r in decisions.where(~F.col("kept")).select("column").collect()]
    return df.drop(*dropped)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that hold no value in any row (one aggregation decides)."""
    return drop_columns_not_kept(df, non_null_counts(df))


def drop_sparse_columns(df: DataFrame, max_null: float = 0.6) -> DataFrame:
    """Drop the columns whose null fraction exceeds ``max_null``."""
    return drop_columns_not_kept(df, null_fractions(df, max_null))


def drop_constant_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Drop the columns holding one value and no null, except those in ``keep``."""
    return drop_columns_not_kept(df, constant_columns(df, keep))
