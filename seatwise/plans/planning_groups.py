"""Departments that share instructors and so must plan their timetables together."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.operators.filters import filter_has_year
from seatwise.plans.conflicts import named_instructor

_TERM = ["year", "season"]


def _term_groups(links: pd.DataFrame) -> pd.DataFrame:
    """The group of every department in one term, from pairs of linked departments."""
    leader = {dept: dept for dept in pd.concat([links["dept"], links["linked"]])}

    def find(dept: str) -> str:
        while leader[dept] != dept:
            leader[dept] = leader[leader[dept]]
            dept = leader[dept]
        return dept

    for a, b in zip(links["dept"], links["linked"]):
        first, second = sorted((find(a), find(b)))
        leader[second] = first
    groups = pd.DataFrame({"dept": list(leader)})
    groups["group_dept"] = groups["dept"].map(find)
    groups["departments"] = groups.groupby("group_dept")["dept"].transform("size")
    return groups.assign(year=links["year"].iloc[0], season=links["season"].iloc[0])[[*_TERM, "dept", "group_dept", "departments"]]


def departments_sharing_instructors(sections: DataFrame) -> DataFrame:
    """``year, season, dept, group_dept, departments``: groups of departments linked by shared instructors, directly or through others.

    ``sections`` carry the layout field ``instructor``. Rows need a year, a
    department and a named instructor. Seasons are in lower case. A group is named after its first
    department in byte order; a department that shares nobody is a group of one.

    Each instructor links a department to the first one that the instructor has in that term. What reaches one task is a term's distinct
    pairs of departments, whose number does not grow with the extracts.
    """
    taught = filter_has_year(sections).filter((F.col("dept") != "") & named_instructor()).select(
        "year", F.lower("season").alias("season"), "instructor", "dept").distinct()
    first = taught.groupBy(*_TERM, "instructor").agg(F.min("dept").alias("linked"))
    links = taught.join(first, [*_TERM, "instructor"]).select(*_TERM, "dept", "linked").distinct()
    return links.groupBy(*_TERM).applyInPandas(_term_groups, "year int, season string, dept string, group_dept string, departments bigint")
