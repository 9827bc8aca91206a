"""Row filters over the canonical section table.

Each report applies its own combination, and they are not interchangeable:
the ENG report keeps ``+7`` out while the season-gap reports let it in, one
report drops the whole location ``Arr Arr`` while others drop any building
``arr`` in any case. All comparisons are exact and case-sensitive unless the
function says otherwise. A ``NULL`` field never passes a filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.fields import signed_int, unsigned_int

UNKNOWN_SEMESTER = "Unknown"
# Whole locations that mean "no room assigned" (compared exactly).
UNKNOWN_LOCATIONS = ("Unknown", "Arr Arr")
# Building tokens that mean "no room assigned" (compared in any case).
UNKNOWN_BUILDINGS = ("unknown", "arr")


def filter_department(df: DataFrame, dept: str = "ENG") -> DataFrame:
    """Keep one department, matched exactly: ``eng`` and ``'ENG '`` are not ``ENG``."""
    return df.filter(F.col("dept") == F.lit(dept))


def filter_known_semester(df: DataFrame) -> DataFrame:
    """Drop rows whose semester is exactly ``Unknown`` (``UNKNOWN`` is not matched)."""
    return df.filter(F.col("semester") != F.lit(UNKNOWN_SEMESTER))


def filter_has_year(df: DataFrame) -> DataFrame:
    """Keep rows whose semester carries an ASCII-digit year."""
    return df.filter(F.col("year").isNotNull())


def filter_known_location(df: DataFrame) -> DataFrame:
    """Drop rows whose whole location is exactly ``Unknown`` or ``Arr Arr``; ``ARR 1`` stays."""
    return df.filter(~F.col("location").isin(*UNKNOWN_LOCATIONS))


def filter_known_building(df: DataFrame) -> DataFrame:
    """Drop rows whose building token is ``unknown`` or ``arr`` in any case."""
    return df.filter(~F.lower(F.col("building")).isin(*UNKNOWN_BUILDINGS))


def filter_unsigned_counts(df: DataFrame, cols: Iterable[str] = ("enrolled_raw",)) -> DataFrame:
    """Keep rows whose count texts are ASCII digits within 0..2147483647."""
    for c in cols:
        df = df.filter(unsigned_int(c).isNotNull())
    return df


def filter_signed_counts(df: DataFrame, cols: Iterable[str] = ("enrolled_raw",)) -> DataFrame:
    """Keep rows whose count texts are an optional sign then ASCII digits within 32 bits."""
    for c in cols:
        df = df.filter(signed_int(c).isNotNull())
    return df


def filter_nonempty_enrollment(df: DataFrame) -> DataFrame:
    """Drop rows with an empty enrollment field."""
    return df.filter(F.col("enrolled_raw") != F.lit(""))


def filter_nonzero_capacity(df: DataFrame) -> DataFrame:
    """Drop rows whose capacity value is 0 (``0`` and ``00`` alike); needs ``capacity``."""
    return df.filter(F.col("capacity") != F.lit(0))


def filter_nonnegative_enrollment(df: DataFrame) -> DataFrame:
    """Keep enrollment of zero or more; needs ``enrolled``."""
    return df.filter(F.col("enrolled") >= F.lit(0))


def filter_multi_term_groups(term_totals: DataFrame, keys: Iterable[str], min_terms: int = 2) -> DataFrame:
    """Keep entity-years that have at least ``min_terms`` season totals.

    ``term_totals`` holds one row per entity, year and season as written, so
    ``Fall`` and ``fall`` count as two. Any season counts, not only Spring and
    Fall. The window holds one entity-year's seasons, a handful of rows.
    """
    w = Window.partitionBy(*keys, "year")
    return (
        term_totals.withColumn("_terms", F.count(F.lit(1)).over(w))
        .filter(F.col("_terms") >= F.lit(min_terms))
        .drop("_terms")
    )
