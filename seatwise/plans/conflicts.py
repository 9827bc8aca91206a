"""Instructors who are scheduled in two rooms at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.operators.filters import filter_has_year, filter_known_building
from seatwise.plans.occupancy import WEEK, clock, with_meeting_times

#: Written in place of an instructor's name while nobody is assigned.
UNASSIGNED = "STAFF"
_SLOT_MINUTES = 60


def named_instructor(instructor: str = "instructor") -> Column:
    """True where the instructor field names somebody."""
    return ~F.col(instructor).isin("", UNASSIGNED)


def _days_mask(days: Column) -> Column:
    """One bit per day of :data:`WEEK`."""
    return reduce(Column.bitwiseOR, [F.when(days.contains(letter), 1 << i).otherwise(0) for i, letter in enumerate(WEEK)])


def instructor_time_conflicts(sections: DataFrame) -> DataFrame:
    """Pairs of an instructor's meetings in one term that overlap in time but not in place.

    ``sections`` carry the layout fields ``class_nbr``, ``days``, ``times`` and
    ``instructor``. Rows need a year, a known building, a named instructor and
    readable meeting times. Two meetings conflict if instructor, year and season (in
    lower case) are equal, locations differ, and they overlap on a shared day; one
    may start as the other ends. Each conflict gives one row, with the section first in byte order of class number
    and location as 1, the shared ``days``, and the overlap's ``start_time`` and ``end_time``.

    Meetings are spread over the days and hours they cover. Of two overlapping
    ones, the later start lies within the other, so a meeting is looked up only
    in the hour of its own start; a pair meets once, on its first shared day.
    """
    known = filter_known_building(filter_has_year(sections)).filter((F.col("location") != "") & named_instructor())
    group = ["instructor", "year", "season"]
    meetings = with_meeting_times(known).select(
        "instructor", "year", F.lower("season").alias("season"), "start", "end",
        _days_mask(F.col("days")).alias("days"), F.struct("class_nbr", "location").alias("section"),
    ).distinct()

    day = F.explode(F.expr(f"filter(transform(sequence(0, {len(WEEK) - 1}), i -> shiftleft(1, i)), d -> (days & d) > 0)")).alias("day")
    by_day = meetings.select("*", day)
    first_slot = F.floor(F.col("start") / _SLOT_MINUTES)
    running = by_day.select("*", F.explode(F.sequence(first_slot, F.floor((F.col("end") - 1) / _SLOT_MINUTES))).alias("slot"))
    starting = by_day.withColumn("slot", first_slot)

    a, b = running.alias("a"), starting.alias("b")
    shared = F.col("a.days").bitwiseAND(F.col("b.days"))
    pairs = a.join(b, [*group, "day", "slot"]).filter(
        (F.col("a.section.location") != F.col("b.section.location"))
        & (F.col("a.start") <= F.col("b.start")) & (F.col("b.start") < F.col("a.end"))
        & ((F.col("a.start") < F.col("b.start")) | (F.col("a.section") < F.col("b.section")))
        & (shared.bitwiseAND(-shared) == F.col("day"))
    )
    first, second = F.least("a.section", "b.section"), F.greatest("a.section", "b.section")
    letters = F.concat(*[F.when(shared.bitwiseAND(F.lit(1 << i)) > 0, letter).otherwise("") for i, letter in enumerate(WEEK)])
    return pairs.select(
        *group,
        first["class_nbr"].alias("class_nbr_1"), first["location"].alias("location_1"),
        second["class_nbr"].alias("class_nbr_2"), second["location"].alias("location_2"),
        letters.alias("days"), clock(F.col("b.start")).alias("start_time"), clock(F.least("a.end", "b.end")).alias("end_time"),
    ).distinct()
