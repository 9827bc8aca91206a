"""Grouped totals.

All are hash aggregates that Spark splits into a map-side partial aggregate
and a final one after the shuffle, so a department or year holding a third of
all rows still sends only one partial row per task and group. Sums are 64-bit
(``BIGINT``) even though the inputs are 32-bit counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.fields import fill_ratio

SEASONS = ("spring", "fall", "summer", "winter")


def total_by(df: DataFrame, keys: Iterable[str], value: str, name: str | None = None) -> DataFrame:
    """``keys..., name``: the 64-bit sum of ``value`` per group."""
    keys = list(keys)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(name or value))


def enrollment_by_year(df: DataFrame, keys: Iterable[str] = ("dept",)) -> DataFrame:
    """``keys..., year, enrolled``: enrollment summed over all seasons of a calendar year."""
    return total_by(df, [*keys, "year"], "enrolled")


def utilization_by_year(df: DataFrame) -> DataFrame:
    """``year, utilization``: the sum (not the average) of per-section truncated utilization."""
    return total_by(df, ["year"], "utilization")


def unused_seats_by_building(df: DataFrame) -> DataFrame:
    """``year, building, unused_seats`` summed over sections."""
    return total_by(df, ["year", "building"], "unused_seats")


def unused_seats_by_department_term(df: DataFrame) -> DataFrame:
    """``dept, year, season, unused_seats``; seasons kept as written (``Fall`` and ``fall`` differ)."""
    return total_by(df, ["dept", "year", "season"], "unused_seats")


def enrollment_by_course_term(df: DataFrame) -> DataFrame:
    """``course, year, season, enrolled``; titles and seasons kept exactly as written."""
    return total_by(df, ["course", "year", "season"], "enrolled")


def last_value_per_key(
    df: DataFrame, keys: Iterable[str], value: str, order_by: Iterable[str]
) -> DataFrame:
    """``keys..., value``: the value of the last row per group in ``order_by`` order.

    Rows equal in ``order_by`` resolve to the larger value, so the result never
    depends on arrival order. ``max_by`` is partially aggregated map-side.
    """
    keys = list(keys)
    order = F.struct(*[F.col(c) for c in order_by], F.col(value))
    return df.groupBy(*keys).agg(F.max_by(F.col(value), order).cast("bigint").alias(value))


def fill_ratio_by(df: DataFrame, keys: Iterable[str], name: str = "utilization") -> DataFrame:
    """``keys..., name``: ``100 * sum(enrolled) / sum(capacity)`` as DOUBLE, ``NULL`` at zero capacity."""
    keys = list(keys)
    sums = df.groupBy(*keys).agg(
        F.sum(F.col("enrolled").cast("bigint")).alias("_enrolled"),
        F.sum(F.col("capacity").cast("bigint")).alias("_capacity"),
    )
    return sums.select(*keys, fill_ratio("_enrolled", "_capacity").alias(name))


def season_pivot(term_totals: DataFrame, keys: Iterable[str], value: str) -> DataFrame:
    """Spread term totals over the four seasons.

    ``keys..., year, spring, fall, summer, winter, seasons``: each season
    column sums the terms whose season matches in any case (``NULL`` if none);
    ``seasons`` counts the distinct season texts as written. ``term_totals``
    has one row per entity, year and season.
    """
    keys = list(keys)
    s = F.lower(F.col("season"))
    per_season = [F.sum(F.when(s == F.lit(name), F.col(value))).alias(name) for name in SEASONS]
    return term_totals.groupBy(*keys, "year").agg(
        *per_season, F.count(F.lit(1)).cast("int").alias("seasons")
    )


def approx_distinct_by(df: DataFrame, keys: Iterable[str], value: str, name: str, rsd: float = 0.01) -> DataFrame:
    """``keys..., name``: HyperLogLog++ estimate of distinct ``value`` texts per group.

    Sketches merge map-side, so the shuffle carries one small sketch per task
    and group whatever the number of distinct values. ``rsd`` 0.01 keeps the
    estimate well within a few percent.
    """
    keys = list(keys)
    return df.groupBy(*keys).agg(F.approx_count_distinct(F.col(value), rsd).cast("bigint").alias(name))
