"""Operators over the prediction warehouse: readings with actual and predicted bucket volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.calendar import utc_date, week_start
from roadflow.operators.numbering import numbered
from roadflow.schema import BUCKETS


def utc_midnight(day: dt.date | str) -> Column:
    """Timestamp literal of 00:00 UTC on ``day``, whatever the session time zone."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def stored_between(df: DataFrame, start: dt.date | str, end: dt.date | str, col: str = "created_at") -> DataFrame:
    """Rows whose ``col`` falls on a UTC calendar day from ``start`` to ``end``, both included.

    Written as a half-open timestamp range on the bare column, so the scan
    can skip files and row groups and a warehouse partitioned by date is
    pruned; null times never match.
    """
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return df.where((F.col(col) >= utc_midnight(start)) & (F.col(col) < utc_midnight(end + dt.timedelta(days=1))))


def latest_readings(df: DataFrame, n: int = 1000, col: str = "created_at") -> DataFrame:
    """The ``n`` newest rows, newest first (rows without a time are excluded).

    Planned as a per-partition top-n followed by a final top-n, so only
    ``n`` rows per partition move.
    """
    return df.where(F.col(col).isNotNull()).orderBy(F.col(col).desc()).limit(n)


def latest_per_key(df: DataFrame, key: str = "station_id", order: list[str] | None = None) -> DataFrame:
    """For each key, the row with the greatest ``order`` (default: created_at); rows without it are ignored.

    An aggregation with ``max_by``, combined map-side, so a key holding a
    third of all rows costs no more than any other.
    """
    order = order or ["created_at"]
    others = list(df.columns)
    ranked = df
    for c in order:
        ranked = ranked.where(F.col(c).isNotNull())
    best = ranked.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.struct(*[F.col(c) for c in order])).alias("__row"))
    return best.select(*[F.col("__row")[c].alias(c) for c in others])


def first_in_order(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in ascending ``order``."""
    return df.orderBy(*order).limit(n)


def key_ranking(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Mean of ``value`` and row count per key, with 1-based position by mean (highest first).

    Ties go to the smaller key; keys without a value come last. Keys are
    averaged first, so only one row per key is sorted.
    """
    per_key = df.groupBy(key).agg(F.avg(value).alias(out), F.count(F.lit(1)).alias("readings"))
    ranked = numbered(per_key, [F.col(out).desc_nulls_last(), F.col(key).asc()])
    return ranked.withColumn("position", F.col("position").cast("int"))


def absolute_errors(df: DataFrame, buckets: list[str] | None = None) -> DataFrame:
    """(bucket, mae, readings): mean |actual - predicted| over rows with an actual, per bucket."""
    buckets = buckets or BUCKETS
    aggs = []
    for i, b in enumerate(buckets):
        y = F.col(f"traffic_{b}")
        aggs += [F.avg(F.abs(y - F.col(f"predicted_{b}"))).alias(f"m{i}"), F.count(y).alias(f"n{i}")]
    stats = df.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(b).alias("bucket"), F.col(f"m{i}").cast("double").alias("mae"), F.col(f"n{i}").alias("readings"))
        for i, b in enumerate(buckets)])).alias("e")
    return stats.select(entries).select("e.*")


def prediction_errors(df: DataFrame, keep: list[str], buckets: list[str] | None = None) -> DataFrame:
    """``error_<bucket>`` = actual - predicted for each bucket; a null actual gives null."""
    buckets = buckets or BUCKETS
    return df.select(*keep, *[(F.col(f"traffic_{b}") - F.col(f"predicted_{b}")).cast("double").alias(f"error_{b}")
                              for b in buckets])


def accuracy(df: DataFrame, buckets: list[str] | None = None) -> DataFrame:
    """(target, readings, mse, r2) per bucket and for total_traffic, in one aggregation.

    For a bucket the rows are those with an actual; for total_traffic those
    with all six actuals, whose sum is compared with the predicted total.
    r2 = 1 - mse / population variance of the actuals, null when that is 0.
    """
    buckets = buckets or BUCKETS
    pairs = [(b, F.col(f"traffic_{b}"), F.col(f"predicted_{b}")) for b in buckets]
    actual_total = F.lit(0)
    for b in buckets:
        actual_total = actual_total + F.col(f"traffic_{b}")
    pairs.append(("total_traffic", actual_total, F.col("predicted_total_traffic")))
    aggs = []
    for i, (_, y, yhat) in enumerate(pairs):
        aggs += [F.count(y).alias(f"n{i}"), F.avg(F.pow(y - yhat, 2)).alias(f"mse{i}"),
                 F.var_pop(y).alias(f"v{i}")]
    stats = df.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"n{i}").alias("readings"), F.col(f"mse{i}").alias("mse"),
                 F.when(F.col(f"v{i}") != 0, 1 - F.col(f"mse{i}") / F.col(f"v{i}")).alias("r2"))
        for i, (t, _, _) in enumerate(pairs)])).alias("e")
    return stats.select(entries).select("e.*")


def weekly_absolute_errors(df: DataFrame, buckets: list[str] | None = None) -> DataFrame:
    """(week_start, bucket, mae, readings): mean |actual - predicted| per ISO week (Monday, UTC) and bucket.

    Rows without a storage time or an actual are left out; one
    aggregation over the melted (week, bucket, error) cells.
    """
    buckets = buckets or BUCKETS
    week = week_start(utc_date(F.col("created_at")))
    cells = F.explode(F.array(*[
        F.struct(F.lit(b).alias("bucket"), F.abs(F.col(f"traffic_{b}") - F.col(f"predicted_{b}")).alias("e"))
        for b in buckets])).alias("c")
    long = df.where(F.col("created_at").isNotNull()).select(week.alias("week_start"), cells)
    long = long.select("week_start", "c.bucket", "c.e").where(F.col("e").isNotNull())
    return long.groupBy("week_start", "bucket").agg(F.avg("e").cast("double").alias("mae"),
                                                     F.count(F.lit(1)).alias("readings"))
