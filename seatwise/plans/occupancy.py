"""How full buildings are during the teaching week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.plans.rules import building_rows

WEEK = "MTWRFSU"  # Monday to Sunday
_CLOCK = r"([01]?[0-9]|2[0-3]):([0-5][0-9])"
_TIMES = rf"^{_CLOCK}-{_CLOCK}\z"
_DAY_MINUTES = 1440


def with_meeting_times(sections: DataFrame) -> DataFrame:
    """Rows whose ``days`` and ``times`` can be read, with ``start`` and ``end`` in minutes of the day.

    Days are letters of :data:`WEEK` (a repeated letter counts once) and times
    are written as ``9:00-9:50``, start before end; other rows, such as
    ``TBA``, are left out.
    """
    part = [F.regexp_extract("times", _TIMES, i).try_cast("int") for i in (1, 2, 3, 4)]
    return (
        sections.filter(F.col("days").rlike(rf"^[{WEEK}]+\z"))
        .withColumns({"start": part[0] * 60 + part[1], "end": part[2] * 60 + part[3]})
        .filter(F.col("start") < F.col("end"))
    )


def clock(minutes: Column) -> Column:
    """Minutes of the day as ``HH:MM``."""
    return F.format_string("%02d:%02d", F.floor(minutes / 60), minutes % 60)


def peak_occupancy(sections: DataFrame) -> DataFrame:
    """``year, season, building, peak_enrolled, peak_day, peak_time``: the most students present at once.

    ``sections`` carry the layout fields ``days`` and ``times``. Rows follow
    the worst-building report's rules and need readable meeting times. A
    section's students are present from its start until just before its end.
    The peak's day and time are those of the week's first section start at
    which so many are present.

    Arrivals and departures are summed per minute of the week before the
    running total, so a group holds at most 10,080 rows however many sections
    it has.
    """
    day = F.explode(F.array_compact(F.array(*[
        F.when(F.col("days").contains(letter), F.lit(i)) for i, letter in enumerate(WEEK)
    ])))
    meetings = with_meeting_times(building_rows(sections)).select(
        "year", "season", "building", F.col("enrolled").cast("bigint").alias("enrolled"), "start", "end", day.alias("day")
    )
    moment = F.col("day") * _DAY_MINUTES
    arrival = F.struct((moment + F.col("start")).alias("minute"), F.col("enrolled").alias("change"), F.lit(True).alias("starts"))
    departure = F.struct((moment + F.col("end")).alias("minute"), (-F.col("enrolled")).alias("change"), F.lit(False).alias("starts"))
    group = ["year", "season", "building"]
    minutes = (
        meetings.select(*group, F.inline(F.array(arrival, departure)))
        .groupBy(*group, "minute")
        .agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
    )
    present = F.sum("change").over(Window.partitionBy(*group).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0))
    peak = F.max(F.struct(F.col("present"), (-F.col("minute")).alias("earlier")))
    peaks = minutes.withColumn("present", present).filter("starts").groupBy(*group).agg(peak.alias("peak"))
    minute = -F.col("peak.earlier")
    in_day = F.pmod(minute, F.lit(_DAY_MINUTES))
    return peaks.select(
        *group,
        F.col("peak.present").alias("peak_enrolled"),
        F.substring(F.lit(WEEK), F.floor(minute / _DAY_MINUTES).cast("int") + 1, F.lit(1)).alias("peak_day"),
        clock(in_day).alias("peak_time"),
    )
