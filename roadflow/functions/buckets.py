"""Four-hour bucket expressions."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.schema import BUCKETS, hours_of_bucket

# Inclusive travel-hour ranges of each bucket, read as the hour a bucket ends:
# hours 0-4 fall in 1_to_4, 5-8 in 5_to_8, ..., 21-24 in 21_to_24.
HOUR_RANGES = [(0, 4, "1_to_4"), (5, 8, "5_to_8"), (9, 12, "9_to_12"),
               (13, 16, "13_to_16"), (17, 20, "17_to_20"), (21, 24, "21_to_24")]


def bucket_mean(bucket: str, width: int = 4) -> Column:
    """Sum of the bucket's hourly columns divided by ``width`` (true division)."""
    total = reduce(add, [F.col(c) for c in hours_of_bucket(bucket)])
    return total / F.lit(float(width))


def bucket_total(buckets: list[str] | None = None) -> Column:
    """Sum of the bucket columns."""
    return reduce(add, [F.col(b) for b in (buckets or BUCKETS)])


def hour_to_bucket(hour: Column) -> Column:
    """Bucket name for a travel hour; null for null or out-of-range hours."""
    expr = None
    for low, high, name in HOUR_RANGES:
        cond = hour.between(low, high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def bucket_for_hour(hour: int) -> str:
    """Bucket name for a travel hour given as a parameter; raises when none fits."""
    for low, high, name in HOUR_RANGES:
        if low <= hour <= high:
            return name
    raise ValueError(f"travel hour {hour} maps to no bucket")
