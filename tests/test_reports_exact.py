"""Exact results of every report on the small hand-made fixture, malformed lines included."""

from __future__ import annotations

import fixtures
from seatwise.plans import reports
from seatwise.sources.extract import line_rejects, narrow_sections, wide_sections
from seatwise.sources.layouts import NARROW_LAYOUT, WIDE_LAYOUT


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_eng_enrollment_change(spark):
    # 2012 is missing, so 2011-2012 and 2012-2013 are not reported; 'eng' and ' 5' are dropped.
    got = rows(reports.department_enrollment_change(wide_sections(fixtures.wide_lines(spark)), "ENG"))
    assert got == [("ENG", 2010, 2011, 20), ("ENG", 2013, 2014, -6)]


def test_all_department_change_and_totals(spark):
    sections = wide_sections(fixtures.wide_lines(spark))
    totals = rows(reports.department_enrollment_by_year(sections, None))
    assert totals == [("ENG", 2010, 55), ("ENG", 2011, 75), ("ENG", 2013, 10), ("ENG", 2014, 4),
                      ("MTH", 2011, 14), ("eng", 2013, 1)]
    assert rows(reports.department_enrollment_change(sections, None)) == [
        ("ENG", 2010, 2011, 20), ("ENG", 2013, 2014, -6)]


def test_seat_utilization_change(spark):
    sections = narrow_sections(fixtures.narrow_lines(spark))
    assert rows(reports.seat_utilization_by_year(sections)) == [(2010, 100), (2011, 300), (2013, 0), (2014, 100)]
    assert rows(reports.seat_utilization_change(sections)) == [(2010, 2011, 200), (2013, 2014, 100)]


def test_worst_building_sum_and_last(spark):
    sections = narrow_sections(fixtures.narrow_lines(spark))
    assert rows(reports.worst_utilized_building(sections, "sum")) == [
        (2010, "North", 10), (2011, "ARR", 80), (2013, "North", 15)]
    assert rows(reports.worst_utilized_building(sections, "last")) == [
        (2010, "South", 10), (2011, "ARR", 80), (2013, "Online", 12)]


def test_department_season_gap(spark):
    sections = wide_sections(fixtures.wide_lines(spark))
    assert rows(reports.department_season_gap(sections)) == [
        ("ENG", 2010, 10), ("ENG", 2013, 0), ("MTH", 2011, -10)]


def test_course_season_gap(spark):
    sections = narrow_sections(fixtures.narrow_lines(spark))
    assert rows(reports.course_season_gap(sections)) == [
        ("Algebra", 2011, -7), ("Poetry", 2013, 0), ("Writing", 2010, -10)]


def test_season_pivot_counts_every_season(spark):
    sections = wide_sections(fixtures.wide_lines(spark))
    got = {(r.dept, r.year): r for r in reports.department_season_pivot(sections).collect()}
    mth = got[("MTH", 2011)]
    assert (mth.spring, mth.fall, mth.summer, mth.winter, mth.seasons) == (23, 33, -4, None, 3)
    eng13 = got[("ENG", 2013)]
    assert (eng13.spring, eng13.fall, eng13.summer, eng13.winter, eng13.seasons) == (None, None, 12, 7, 2)


def test_fill_ratio_null_at_zero_capacity(spark):
    sections = narrow_sections(fixtures.narrow_lines(spark))
    got = {(r.year, r.building): r.utilization for r in reports.building_fill_ratio(sections).collect()}
    assert got[(2011, "South")] is None  # only the 4-of-0 section survives the unsigned rules
    assert abs(got[(2010, "North")] - 100.0 * 50 / 60) < 1e-12


def test_year_runs(spark):
    sections = wide_sections(fixtures.wide_lines(spark))
    assert rows(reports.department_year_runs(sections)) == [
        ("ENG", 2010, 2011, 2), ("ENG", 2013, 2014, 2), ("MTH", 2011, 2011, 1), ("eng", 2013, 2013, 1)]


def test_odd_lines_are_rejected_and_feed_no_report(spark):
    wide = fixtures.wide_lines(spark)
    rejected = {r.line for r in line_rejects(wide, WIDE_LAYOUT).collect()}
    assert set(fixtures.ODD_WIDE) <= rejected
    narrow = fixtures.narrow_lines(spark)
    rejected = {r.line for r in line_rejects(narrow, NARROW_LAYOUT).collect()}
    assert set(fixtures.ODD_NARROW) <= rejected
    # The same reports without the odd lines give the same answers.
    clean = wide_sections(fixtures.wide_lines(spark, with_odd=False))
    assert rows(reports.department_season_gap(clean)) == rows(reports.department_season_gap(wide_sections(wide)))


def test_parse_keeps_raw_text_and_missing_fields(spark):
    sections = {r.line_no: r for r in wide_sections(fixtures.wide_lines(spark)).collect()}
    padded = sections[14]
    assert (padded.enrolled_raw, padded.season, padded.year, padded.building) == (" 5", "Fall", 2014, "North")
    short = sections[len(fixtures.SECTIONS) + 3]  # "x,x,x"
    assert (short.semester, short.dept, short.season, short.year, short.building) == (None,) * 5
    blank = sections[len(fixtures.SECTIONS) + 2]
    assert (blank.semester, blank.enrolled_raw, blank.year) == (None, None, None)


def test_row_accounting_matches_each_reports_rows(spark):
    from seatwise.plans import quality, rules

    wide, narrow = fixtures.wide_lines(spark), fixtures.narrow_lines(spark)
    got = {r.report: r for r in quality.row_accounting(wide, narrow).collect()}
    kept = {
        "eng_enrollment_change": rules.enrollment_rows(wide_sections(wide), "ENG").count(),
        "dept_season_gap": rules.department_gap_rows(wide_sections(wide)).count(),
        "seat_utilization_change": rules.utilization_rows(narrow_sections(narrow)).count(),
        "worst_utilized_building": rules.building_rows(narrow_sections(narrow)).count(),
        "course_season_gap": rules.course_gap_rows(narrow_sections(narrow)).count(),
    }
    assert got.keys() == kept.keys()
    for name, row in got.items():
        assert row.lines_kept == kept[name], name
        assert row.lines_read == (wide if row.layout == "wide" else narrow).count()
        assert row.lines_kept + row.lines_dropped == row.lines_read
        assert row.no_year + row.bad_enrolled + row.bad_capacity + row.excluded == row.lines_dropped


def test_building_terms_course_ratios_and_median_sizes(spark):
    narrow = narrow_sections(fixtures.lines_df(spark, [
        "x,Fall 2010,Knox 1,x,x,x,Art,5,10", "x,fall 2010,Knox 2,x,x,x,Art,10,10", "x,Fall 2010,Knox 1,x,x,x,Art,12,10",
        "x,Spring 2011,Arr Arr,x,x,x,Art,1,4", "x,Spring 2013,Knox,x,x,x,Art,1,4", "x,Fall 2011,,x,x,x,art,3,00"]))
    assert sorted(map(tuple, reports.building_term_unused_seats(narrow).collect())) == [
        (2010, "Knox", "Fall", 3), (2010, "Knox", "fall", 0), (2011, "", "Fall", -3), (2013, "Knox", "Spring", 3)]
    assert [tuple(r) for r in reports.course_fill_ratio_change(narrow).collect()] == [("Art", 2010, 2011, 25.0 - 90.0)]
    wide = wide_sections(fixtures.lines_df(spark, [f"x,x,x,Fall 2010,ENG,a,x,x,x,{n},TBA" for n in (1, 2, 3, 40, 50)] + ["x,x,x,Fall 2010,eng,a,x,x,x,+7,9"]))
    assert [tuple(r) for r in reports.median_section_size(wide).collect()] == [("ENG", 2010, 5, 3)]
