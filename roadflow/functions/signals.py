"""Signal timing and congestion band rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Congestion cut points between the low, medium and high bands, and the
# green time in seconds that each band's signal runs.
MEDIUM_FROM = 0.4
HIGH_FROM = 0.7
BASE_SECONDS = 30
MEDIUM_SECONDS = 45
HIGH_SECONDS = 60


def signal_seconds(congestion: Column) -> Column:
    """60 s above 0.7, 45 s above 0.4, else 30 s; null congestion gives null."""
    return (
        F.when(congestion > HIGH_FROM, F.lit(HIGH_SECONDS))
        .when(congestion > MEDIUM_FROM, F.lit(MEDIUM_SECONDS))
        .when(congestion.isNotNull(), F.lit(BASE_SECONDS))
        .cast("int")
    )


def congestion_band(congestion: Column, closed: str = "right") -> Column:
    """'low', 'medium' or 'high'.

    ``closed="right"`` puts a value equal to a cut point in the lower band
    (0.4 is low); ``closed="left"`` puts it in the higher band (0.4 is medium).
    Null congestion gives null.
    """
    if closed == "right":
        low, medium = congestion <= MEDIUM_FROM, congestion <= HIGH_FROM
    elif closed == "left":
        low, medium = congestion < MEDIUM_FROM, congestion < HIGH_FROM
    else:
        raise ValueError("closed must be 'right' or 'left'")
    return (
        F.when(low, F.lit("low"))
        .when(medium, F.lit("medium"))
        .when(congestion.isNotNull(), F.lit("high"))
    )
