"""Linking the sections of the two extracts, which number them differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.filters import filter_has_year, filter_known_building
from seatwise.plans.occupancy import with_meeting_times

MEETING = ["semester", "location", "days", "times"]
EVIDENCE = ["instructor", "enrolled_raw", "capacity_raw"]
#: Every non-empty choice of the evidence fields. A choice that starts another one follows it, since both then need the same order of rows.
_CHOICES = [EVIDENCE[:3], EVIDENCE[:2], EVIDENCE[:1], EVIDENCE[1:], EVIDENCE[1:2], [EVIDENCE[2], EVIDENCE[0]], EVIDENCE[2:]]


def linkable_sections(sections: DataFrame) -> DataFrame:
    """Sections with every field, a year, a known building and readable meeting times.

    Equal ``line`` texts are one section: they give equal rows, with hashes of the ``line`` and of the meeting
    in place of the texts, so that shuffles need not carry these. Other lines differ in ``section`` or in another column.
    """
    known = filter_known_building(filter_has_year(sections)).filter((F.col("location") != "") & F.col("capacity_raw").isNotNull())
    return with_meeting_times(known).select(
        F.xxhash64("line").alias("section"), F.xxhash64(*MEETING).alias("meeting"), F.hash(*MEETING).alias("meeting_2"),
        "class_nbr", *EVIDENCE, "dept", "course")


def _by_meeting(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """The sections of both sides, each once, shuffled by their meeting. Equal calls within a query share that shuffle."""
    shared = ["section", "meeting", "meeting_2", "class_nbr", *EVIDENCE]
    both = wide.select(*shared, F.col("dept").alias("name"), F.lit(True).alias("wide")).unionByName(
        narrow.select(*shared, F.col("course").alias("name"), F.lit(False).alias("wide")))
    return both.repartition("meeting").distinct()


def section_links(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """``wide_class_nbr, narrow_class_nbr, dept, course, agreements``: sections of both extracts that belong together.

    Both sides are :func:`linkable_sections`. A wide and a narrow section are candidates if semester, location, days
    and times are equal; ``agreements`` counts which of instructor, enrollment and capacity are equal too. They are linked if that is at least
    1 and more than with any other candidate of either.

    Candidates are counted, not listed: for each choice of the three fields, the sections of both sides with equal values are counted, and a
    section's partners with most agreements are the sum over the choices of that size. Only sections with a single best partner are
    paired, so many sections at one place and time never form all their pairs. Sections are shuffled once, by their meeting.
    """
    meeting = ["meeting", "meeting_2"]

    def counted(rows: DataFrame, fields: list[str], name: str) -> DataFrame:
        group = Window.partitionBy(*meeting, *fields)
        return rows.withColumns({f"{name}_wide": F.count(F.when(F.col("wide"), 1)).over(group), f"{name}_narrow": F.count(F.when(~F.col("wide"), 1)).over(group)})

    rows = counted(_by_meeting(wide, narrow), [], "all").filter("all_wide > 0 AND all_narrow > 0")
    for i, fields in enumerate(_CHOICES):
        rows = counted(rows, fields, f"n{i}")

    partners = {size: sum((F.when(F.col("wide"), F.col(f"n{i}_narrow")).otherwise(F.col(f"n{i}_wide")) for i, c in enumerate(_CHOICES) if len(c) == size), F.lit(0))
                for size in (3, 2, 1)}
    most = F.when(partners[3] > 0, 3).when(partners[2] > 0, 2).when(partners[1] > 0, 1)
    # A linked pair is alone with its values: the only partner of each side is the other.
    same = F.coalesce(*[F.when((F.col("agreements") == len(c)) & (partners[len(c)] == 1) & (F.col(f"n{i}_wide") == 1) & (F.col(f"n{i}_narrow") == 1),
                               F.xxhash64(F.lit(i), *c)) for i, c in enumerate(_CHOICES)])
    single = rows.withColumn("agreements", most).withColumn("same", same).filter(F.col("same").isNotNull())
    found = F.struct("class_nbr", "name")
    pairs = single.groupBy(*meeting, "same", "agreements").agg(F.max(F.when(F.col("wide"), found)).alias("w"), F.max(F.when(~F.col("wide"), found)).alias("n"))
    return pairs.filter(F.col("w").isNotNull() & F.col("n").isNotNull()).select(
        F.col("w.class_nbr").alias("wide_class_nbr"), F.col("n.class_nbr").alias("narrow_class_nbr"),
        F.col("w.name").alias("dept"), F.col("n.name").alias("course"), "agreements")


def link_summary(wide: DataFrame, narrow: DataFrame, links: DataFrame) -> DataFrame:
    """``layout, sections, linked, unlinked``: how many linkable sections of each extract found their record in the other."""
    linked = links.agg(F.count(F.lit(1)).alias("linked"))
    counts = _by_meeting(wide, narrow).agg(F.count(F.when(F.col("wide"), 1)).alias("wide"), F.count(F.when(~F.col("wide"), 1)).alias("narrow"))
    sides = counts.select(F.inline(F.array(*[F.struct(F.lit(name).alias("layout"), F.col(name).alias("sections")) for name in ("wide", "narrow")])))
    return sides.join(F.broadcast(linked)).select(
        "layout", "sections", "linked", (F.col("sections") - F.col("linked")).alias("unlinked"))
