"""Strict text parsers that give null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a count: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Text accepted as a calendar date: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Text accepted as an integer field of a delimited message.
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def _try_to_date(text: Column) -> Column:
    return F.call_function("try_to_date", text, F.lit("yyyy-MM-dd"))


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar date, else null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), _try_to_date(text))


def truncated_count(text: Column) -> Column:
    """Decimal text truncated toward zero as a bigint ('12.7' -> 12, '-2.7' -> -2), else null.

    Once the text is known to be sign, digits and an optional fraction, its
    integer part is the text before the point, so no value passes through a
    double and loses digits.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint"))


def strict_integer(text: Column, type_name: str = "int") -> Column:
    """Optional minus and digits that fit ``type_name``, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
