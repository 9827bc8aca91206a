"""The schedule reports, each one lazy DataFrame over the canonical section table.

Every report is a first stage (row rules, then a grouped total) followed by a
second stage that compares totals: consecutive years, Spring against Fall, or
the top building of a year. Spark plans the whole chain as one job: scan,
filter and partial aggregate in one codegen stage, a shuffle of partial
totals, and a small second stage over totals whose size is set by the
dimensions (departments, courses, buildings, years) rather than by the number
of extract lines.

Results are deterministic: later minus earlier for year changes, every
semester read for season gaps, byte order for ties.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.aggregates import (
    approx_distinct_by,
    enrollment_by_course_term,
    enrollment_by_year,
    fill_ratio_by,
    last_value_per_key,
    season_pivot,
    total_by,
    unused_seats_by_building,
    unused_seats_by_department_term,
    utilization_by_year,
)
from seatwise.operators.compare import (
    expand_year_spans,
    pair_consecutive_years,
    season_difference,
    top_per_group,
    year_over_year_delta,
    year_runs,
)
from seatwise.plans.rules import (
    building_rows,
    course_gap_rows,
    department_gap_rows,
    enrollment_rows,
    utilization_rows,
)

LISTING_ORDER = ("batch_id", "file_name", "line_no")


# Enrollment per department and year -------------------------------------------------


def department_enrollment_by_year(sections: DataFrame, dept: str | None = None) -> DataFrame:
    """``dept, year, enrolled``: enrollment over all seasons of each calendar year.

    ``dept=None`` covers every department, each exactly as written.
    """
    return enrollment_by_year(enrollment_rows(sections, dept), ["dept"])


def department_enrollment_change(sections: DataFrame, dept: str | None = "ENG") -> DataFrame:
    """``dept, year_from, year_to, delta``: enrollment change between consecutive years.

    Defaults to the ENG department; ``dept=None`` reports every department.
    """
    return year_over_year_delta(department_enrollment_by_year(sections, dept), ["dept"], "enrolled")


def consecutive_year_pairs(sections: DataFrame, dept: str | None = "ENG") -> DataFrame:
    """``dept, year_from, year_to, total_from, total_to``: both totals of each consecutive pair."""
    return pair_consecutive_years(department_enrollment_by_year(sections, dept), ["dept"], "enrolled")


def year_spans(sections: DataFrame, dept: str | None = "ENG") -> DataFrame:
    """``dept, year_from, year_to, year, enrolled``: each yearly total in both spans it belongs to."""
    return expand_year_spans(department_enrollment_by_year(sections, dept), ["dept"], "enrolled")


def department_fill_ratio(sections: DataFrame) -> DataFrame:
    """``dept, year, utilization``: ``100 * sum(enrolled) / sum(capacity)`` per department and year.

    Uses the utilization report's rules (unsigned counts, capacity not 0), so
    it is the department view of the yearly fill ratio.
    """
    return fill_ratio_by(utilization_rows(sections), ["dept", "year"])


def department_term_fill_ratio(sections: DataFrame) -> DataFrame:
    """``dept, year, season, utilization``: the department fill ratio per season as written."""
    return fill_ratio_by(utilization_rows(sections), ["dept", "year", "season"])


def median_section_size(sections: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``dept, year, sections, median_enrolled``: number of sections and their approximate median enrollment.

    The median is the enrollment of one of the sections; its rank is off by at most ``1 / accuracy`` of them.
    """
    return enrollment_rows(sections, None).groupBy("dept", "year").agg(
        F.count(F.lit(1)).alias("sections"), F.percentile_approx("enrolled", 0.5, accuracy).cast("int").alias("median_enrolled"))


def department_year_runs(sections: DataFrame) -> DataFrame:
    """``dept, first_year, last_year, years``: unbroken runs of years with enrollment rows."""
    return year_runs(enrollment_rows(sections, None).select("dept", "year"), ["dept"])


# Seat utilization per year ------------------------------------------------------------


def seat_utilization_by_year(sections: DataFrame, metric: str = "truncated") -> DataFrame:
    """``year, utilization`` per year.

    ``metric='truncated'`` sums per-section ``(enrolled div capacity) * 100``
    (BIGINT). ``metric='ratio'`` is ``100 * sum(enrolled) / sum(capacity)``
    (DOUBLE).
    """
    rows = utilization_rows(sections)
    if metric == "truncated":
        return utilization_by_year(rows)
    if metric == "ratio":
        return fill_ratio_by(rows, ["year"])
    raise ValueError("metric must be 'truncated' or 'ratio'")


def seat_utilization_change(sections: DataFrame, metric: str = "truncated") -> DataFrame:
    """``year_from, year_to, delta``: change of yearly utilization between consecutive years."""
    return year_over_year_delta(seat_utilization_by_year(sections, metric), [], "utilization")


# Unused seats per building ---------------------------------------------------------------


def building_unused_seats(
    sections: DataFrame, mode: str = "sum", order_by: Iterable[str] = LISTING_ORDER
) -> DataFrame:
    """``year, building, unused_seats`` per year and building.

    ``mode='sum'`` totals all sections. ``mode='last'`` takes the section
    listed last in ``order_by`` order (equal positions: the larger value), the
    overwrite-by-later-row behavior made deterministic.
    """
    rows = building_rows(sections)
    if mode == "sum":
        return unused_seats_by_building(rows)
    if mode == "last":
        return last_value_per_key(rows, ["year", "building"], "unused_seats", order_by)
    raise ValueError("mode must be 'sum' or 'last'")


def worst_utilized_building(
    sections: DataFrame, mode: str = "sum", order_by: Iterable[str] = LISTING_ORDER
) -> DataFrame:
    """``year, building, unused_seats``: each year's building with the most unused seats.

    Exactly one building per year, even when every value is negative; ties go
    to the building first in byte order.
    """
    return top_per_group(building_unused_seats(sections, mode, order_by), ["year"], "unused_seats", "building")


def building_term_unused_seats(sections: DataFrame) -> DataFrame:
    """``year, building, season, unused_seats``: the yearly totals per building split by season as written."""
    return total_by(building_rows(sections), ["year", "building", "season"], "unused_seats")


def building_year_runs(sections: DataFrame) -> DataFrame:
    """``building, first_year, last_year, years``: unbroken runs of years with usable sections.

    Uses the worst-building report's rules; shows which buildings drop out of
    (or join) the yearly comparison.
    """
    return year_runs(building_rows(sections).select("building", "year"), ["building"])


def building_fill_ratio(sections: DataFrame) -> DataFrame:
    """``year, building, utilization``: ``100 * sum(enrolled) / sum(capacity)``, ``NULL`` at zero capacity."""
    return fill_ratio_by(building_rows(sections), ["year", "building"])


# Season gaps per department ------------------------------------------------------------


def department_term_totals(sections: DataFrame, measure: str = "unused_seats") -> DataFrame:
    """``dept, year, season, <measure>`` with seasons as written."""
    rows = department_gap_rows(sections)
    if measure == "unused_seats":
        return unused_seats_by_department_term(rows)
    if measure == "enrolled":
        return total_by(rows, ["dept", "year", "season"], "enrolled")
    raise ValueError("measure must be 'unused_seats' or 'enrolled'")


def department_season_gap(sections: DataFrame, measure: str = "unused_seats") -> DataFrame:
    """``dept, year, delta``: Spring minus Fall per department and year.

    Measures unused seats by default (``measure='enrolled'`` for enrollment).
    Department-years with a single season total are dropped.
    """
    return season_difference(department_term_totals(sections, measure), ["dept"], measure)


def department_season_pivot(sections: DataFrame) -> DataFrame:
    """``dept, year, spring, fall, summer, winter, seasons``: unused seats spread over seasons."""
    return season_pivot(department_term_totals(sections), ["dept"], "unused_seats")


# Season gaps per course -------------------------------------------------------------------


def course_term_totals(sections: DataFrame) -> DataFrame:
    """``course, year, season, enrolled`` with titles and seasons exactly as written."""
    return enrollment_by_course_term(course_gap_rows(sections))


def course_season_gap(sections: DataFrame) -> DataFrame:
    """``course, year, delta``: Spring minus Fall enrollment per course title and year."""
    return season_difference(course_term_totals(sections), ["course"], "enrolled")


def course_enrollment_change(sections: DataFrame) -> DataFrame:
    """``course, year_from, year_to, delta``: yearly enrollment change per course title."""
    yearly = enrollment_by_year(course_gap_rows(sections), ["course"])
    return year_over_year_delta(yearly, ["course"], "enrolled")


def distinct_courses_by_year(sections: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``year, courses``: estimated number of distinct course titles per year (HyperLogLog++)."""
    return approx_distinct_by(course_gap_rows(sections), ["year"], "course", "courses", rsd)


def course_fill_ratio_change(sections: DataFrame) -> DataFrame:
    """``course, year_from, year_to, delta``: change of a course's seat fill ratio between consecutive years, utilization rules."""
    return year_over_year_delta(fill_ratio_by(utilization_rows(sections), ["course", "year"]), ["course"], "utilization")


def frequent_courses_by_year(sections: DataFrame, share: float = 0.01) -> DataFrame:
    """``year, course, sections``: titles that make up at least ``share`` of a year's rows, course season-gap rules.

    Counts are exact: they are combined before the shuffle, and titles are few however many rows there are.
    """
    counts = course_gap_rows(sections).groupBy("year", "course").agg(F.count(F.lit(1)).alias("sections"))
    in_year = F.sum("sections").over(Window.partitionBy("year"))
    return counts.withColumn("_rows", in_year).filter(F.col("sections") / F.col("_rows") >= share).select("year", "course", "sections")


def enrollment_subtotals(sections: DataFrame) -> DataFrame:
    """``dept, building, year, sections, enrolled`` with all subtotals; null means all values together.

    Rows follow the enrollment report's rules for every department. Rows are
    totalled once; the subtotals are formed from those totals.
    """
    keys = ["dept", "building", "year"]
    totals = enrollment_rows(sections, None).withColumn("building", F.coalesce("building", F.lit(""))).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sections"), F.sum(F.col("enrolled").cast("bigint")).alias("enrolled"))
    return totals.cube(*keys).agg(F.sum("sections").alias("sections"), F.sum("enrolled").alias("enrolled"))
