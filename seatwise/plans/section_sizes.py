"""Sections whose enrollment is unusual for their course."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.plans.rules import course_gap_rows


def _median(value: str) -> Column:
    """Exact median per course of ``value``, which ``n`` sections have; the mean of the middle two of an even number."""
    return F.percentile(value, F.lit(0.5), F.col("n")).over(Window.partitionBy("course"))


def section_size_outliers(sections: DataFrame, factor: float = 5.0) -> DataFrame:
    """Sections whose ``enrolled`` is more than ``factor`` median deviations from their course's median.

    Returns ``class_nbr, course, year, season, enrolled, median_enrolled, deviation``. Rows follow the course season gap's rules and carry
    ``line`` and the layout field ``class_nbr``; equal lines are one section. ``deviation`` is the median distance from the median. Where it is 0, every
    section of another size is returned.

    Both medians come from the number of sections of each size, so a frequent course brings no more rows than it has sizes. Lines are
    compared by their fields and a 64-bit hash, so no text is shuffled that the result does not need. All columns are part of that
    comparison, which lets Spark compute it once for the sizes and for the result.
    """
    fields = ["class_nbr", "course", "year", "season", "enrolled"]
    rows = course_gap_rows(sections).where(F.col("course").isNotNull()).select(*fields, F.xxhash64("line").alias("line_hash")).distinct()
    sizes = rows.groupBy("course", "enrolled").agg(F.count(F.lit(1)).alias("n")).withColumn("median_enrolled", _median("enrolled"))
    distance = F.abs(F.col("enrolled") - F.col("median_enrolled"))
    unusual = sizes.withColumn("distance", distance).withColumn("deviation", _median("distance")).where(F.col("distance") > factor * F.col("deviation"))
    return rows.join(unusual, ["course", "enrolled"]).select(*fields, "median_enrolled", "deviation")
