"""Boundary cases: empty input, zero and missing capacity, sums beyond 32 bits.

All lines are made up for the test.
"""

from __future__ import annotations

import fixtures
from seatwise.plans import reports
from seatwise.sources.extract import narrow_sections, wide_sections


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_empty_extract_gives_empty_results_with_schema(spark):
    empty_wide = wide_sections(fixtures.lines_df(spark, []))
    empty_narrow = narrow_sections(fixtures.lines_df(spark, []))
    cases = [
        (reports.department_enrollment_change(empty_wide), ["dept", "year_from", "year_to", "delta"]),
        (reports.department_season_gap(empty_wide), ["dept", "year", "delta"]),
        (reports.seat_utilization_change(empty_narrow), ["year_from", "year_to", "delta"]),
        (reports.worst_utilized_building(empty_narrow), ["year", "building", "unused_seats"]),
        (reports.course_season_gap(empty_narrow), ["course", "year", "delta"]),
    ]
    for df, columns in cases:
        assert df.columns == columns
        assert df.count() == 0


def test_capacity_zero_text_and_missing_capacity(spark):
    wide = [
        "x,x,x,Spring 2010,ENG,North 1,x,x,x,5,00",   # capacity 00: counts as 0 unused-seat capacity
        "x,x,x,Fall 2010,ENG,North 1,x,x,x,7",        # no capacity field: kept by the ENG report only
        "x,x,x,Fall 2010,ENG,North 1,x,x,x,3,10",
    ]
    sections = wide_sections(fixtures.lines_df(spark, wide))
    assert rows(reports.department_enrollment_by_year(sections, "ENG")) == [("ENG", 2010, 15)]
    assert rows(reports.department_season_gap(sections)) == [("ENG", 2010, -5 - 7)]

    narrow = [
        "x,Spring 2010,North 1,x,x,x,Poetry,5,00",    # dropped by utilization (capacity value 0)
        "x,Fall 2010,North 1,x,x,x,Poetry,7",         # no capacity: kept by the course report only
        "x,Fall 2010,North 1,x,x,x,Poetry,3,10",
    ]
    sections = narrow_sections(fixtures.lines_df(spark, narrow))
    assert rows(reports.seat_utilization_by_year(sections)) == [(2010, 0)]
    assert rows(reports.building_unused_seats(sections)) == [(2010, "North", -5 + 7)]
    assert rows(reports.course_season_gap(sections)) == [("Poetry", 2010, 5 - 10)]


def test_sums_go_beyond_32_bits(spark):
    lines = ["x,x,x,Fall 2010,ENG,North 1,x,x,x,2147483647,2147483647"] * 2 + [
        "x,x,x,Spring 2011,ENG,North 1,x,x,x,1,2147483647"]
    sections = wide_sections(fixtures.lines_df(spark, lines))
    assert rows(reports.department_enrollment_by_year(sections, "ENG")) == [("ENG", 2010, 4294967294), ("ENG", 2011, 1)]
    assert rows(reports.department_enrollment_change(sections)) == [("ENG", 2010, 2011, 1 - 4294967294)]
    terms = rows(reports.department_term_totals(sections, "enrolled"))
    assert terms == [("ENG", 2010, "Fall", 4294967294), ("ENG", 2011, "Spring", 1)]


def test_every_building_over_enrolled_keeps_the_least_negative(spark):
    narrow = ["x,Fall 2010,Knox 1,x,x,x,A,50,10", "x,Fall 2010,Hale 1,x,x,x,B,20,15", "x,Fall 2010,Ives 1,x,x,x,C,9,1"]
    sections = narrow_sections(fixtures.lines_df(spark, narrow))
    assert rows(reports.worst_utilized_building(sections)) == [(2010, "Hale", -5)]


def test_repeated_rows_match_a_brute_force_count(spark):
    from collections import Counter

    from seatwise.plans import quality
    from seatwise.sources.layouts import LINES_SCHEMA

    loaded = fixtures.LOADED
    wide = [(1, "a.csv", 1, loaded, "x"), (2, "a.csv", 1, loaded, "x"), (3, "a.csv", 1, loaded, "x"),
            (1, "a.csv", 2, loaded, "x"),            # same text, other line: not a copy
            (1, "a.csv", 3, loaded, ""), (2, "a.csv", 3, loaded, ""),
            (1, "b.csv", 1, loaded, "y"), (1, "b.csv", 1, loaded, "y ")]
    narrow = [(1, "a.csv", 1, loaded, "x"),          # same file line in the other layout: separate
              (4, "c.csv", 7, loaded, "z"), (5, "c.csv", 7, loaded, "z")]
    w = spark.createDataFrame(wide, LINES_SCHEMA)
    n = spark.createDataFrame(narrow, LINES_SCHEMA)
    counts = Counter([("wide", f, i, t) for _, f, i, _, t in wide] + [("narrow", f, i, t) for _, f, i, _, t in narrow])
    expected = sorted((*k, c) for k, c in counts.items() if c >= 2)
    assert rows(quality.repeated_rows(w, n)) == expected
