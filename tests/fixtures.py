"""Small hand-made schedule rows for exact tests.

All rows are invented. ``SECTIONS`` is one list of section rows; the helpers
render them as wide- and narrow-layout extract lines, add malformed lines
that every report must drop, and load them as lines DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from seatwise.sources.layouts import LINES_SCHEMA

# seq, semester, dept, location, course, enrolled, capacity
SECTIONS = [
    (1, "Spring 2010", "ENG", "North 1", "Writing", "20", "30"),
    (2, "Fall 2010", "ENG", "North 2", "Writing", "30", "30"),
    (3, "Summer 2010", "ENG", "South 1", "Writing", "5", "15"),
    (4, "Spring 2011", "ENG", "North 1", "Writing", "65", "30"),
    (5, "Fall 2011", "ENG", "Arr Arr", "Writing", "10", "10"),
    (6, "Fall 2011", "MTH", "ARR 1", "Algebra", "10", "90"),
    (7, "Fall 2011", "MTH", "South 1", "Algebra", "+7", "40"),
    (8, "Summer 2011", "MTH", "South 2", "Algebra", "4", "0"),
    (9, "Spring 2011", "MTH", "South 1", "Algebra", "-3", "20"),
    (10, "Summer 2013", "ENG", "Online", "Poetry", "8", "20"),
    (11, "Winter 2013", "ENG", "North 1", "Poetry", "2", "9"),
    (12, "Fall 2013", "eng", "North 2", "Prose", "1", "9"),
    (13, "Fall 2014", "ENG", "Unknown", "Poetry", "3", "3"),
    (14, "Fall 2014", "ENG", "North 1", "Poetry", " 5", "30"),
    (15, "Unknown", "ENG", "Unknown", "Poetry", "9", "30"),
    (16, "Spring 2014", "ENG", "North 1", "Poetry", "1", "TBA"),
]

# Lines no report may use, in both layouts: header, blank, short, bad semester or counts.
ODD_WIDE = [
    "TERM_CODE,CLASS_NBR,SECTION,SEMESTER,DEPT,LOCATION,DAYS,TIMES,INSTRUCTOR,ENROLLED,CAPACITY",
    "",
    "x,x,x",
    "x,x,x,Fall  2012,ENG,North 1,x,x,x,50,60",
    "x,x,x,Fall TBD,ENG,North 1,x,x,x,50,60",
    "x,x,x,Fall,ENG,North 1,x,x,x,50,60",
    "x,x,x,Fall 2012,ENG,North 1,x,x,x,2147483648,60",
    "x,x,x,Fall 2012,ENG,North 1,x,x,x,12.0,60",
    "x,x,x,Fall 2012,ENG,North 1,x,x,x,n/a,60",
    "x,x,x,Fall 2012,ENG,North 1,x,x,x,,60",
]
ODD_NARROW = [
    "CLASS_NBR,SEMESTER,LOCATION,DAYS,TIMES,INSTRUCTOR,COURSE,ENROLLED,CAPACITY",
    "",
    "x,x,x",
    "x,Fall  2012,North 1,x,x,x,Writing,50,60",
    "x,Fall TBD,North 1,x,x,x,Writing,50,60",
    "x,Fall 2012,North 1,x,x,x,\"Art, Modern\",50,60",
    "x,Fall 2012,North 1,x,x,x,Writing,2147483648,60",
    "x,Fall 2012,North 1,x,x,x,Writing,12.0,60",
    "x,Fall 2012,North 1,x,x,x,Writing,,60",
]

LOADED = dt.datetime(2015, 1, 5, 8, 0, 0)


def wide_line(row) -> str:
    _, semester, dept, location, _, enrolled, capacity = row
    return f"x,x,x,{semester},{dept},{location},x,x,x,{enrolled},{capacity}"


def narrow_line(row) -> str:
    _, semester, _, location, course, enrolled, capacity = row
    return f"x,{semester},{location},x,x,x,{course},{enrolled},{capacity}"


def lines_df(spark: SparkSession, lines: list[str], batch_id: int = 1, file_name: str = "f.csv") -> DataFrame:
    rows = [(batch_id, file_name, i + 1, LOADED, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def wide_lines(spark: SparkSession, with_odd: bool = True) -> DataFrame:
    lines = [wide_line(r) for r in SECTIONS] + (ODD_WIDE if with_odd else [])
    return lines_df(spark, lines)


def narrow_lines(spark: SparkSession, with_odd: bool = True) -> DataFrame:
    lines = [narrow_line(r) for r in SECTIONS] + (ODD_NARROW if with_odd else [])
    return lines_df(spark, lines)
