"""The line parser and count validation agree with a plain Python statement of the rules.

Lines are random strings over the characters that matter (commas, spaces,
signs, digits, letters, a non-ASCII digit), made up for the test.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import fixtures
from seatwise.functions.fields import signed_int, unsigned_int
from seatwise.sources.extract import wide_sections

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

pieces = st.sampled_from(["Fall", "fall", "Spring", " ", "  ", ",", "2006", "0", "007", "+", "-", "12.0", "٣",
                          "2147483647", "2147483648", "ENG", "Arr", "Knox", "Unknown", "\"", "x"])
lines = st.lists(st.lists(pieces, max_size=6).map("".join), min_size=0, max_size=14).map(",".join)


def field(parts, i):
    return parts[i] if i < len(parts) else None


def unsigned(text):
    if text is None or not re.fullmatch(r"[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if value <= INT_MAX else None


def signed(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if INT_MIN <= value <= INT_MAX else None


def expected(line):
    parts = line.split(",")
    semester, dept, location = field(parts, 3), field(parts, 4), field(parts, 5)
    enrolled, capacity = field(parts, 9), field(parts, 10)
    season = None if semester is None else semester.split(" ")[0]
    year = None
    if semester is not None and " " in semester:
        year = unsigned(semester.split(" ")[1])
    building = None if location is None else location.split(" ")[0]
    return (semester, dept, location, enrolled, capacity, season, year, building,
            unsigned(enrolled), signed(enrolled), signed(capacity))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines, min_size=1, max_size=40))
def test_parser_matches_plain_rules(spark, batch):
    sections = wide_sections(fixtures.lines_df(spark, batch))
    got = sections.select(
        "line_no", "semester", "dept", "location", "enrolled_raw", "capacity_raw", "season", "year", "building",
        unsigned_int("enrolled_raw"), signed_int("enrolled_raw"), signed_int("capacity_raw"),
    ).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == [expected(line) for line in batch]
