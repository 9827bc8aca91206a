"""Exact results of report variants on the small hand-made rows."""

from __future__ import annotations

import pytest

import fixtures
from conftest import assert_same_rows, tables_dir
from seatwise.plans import from_saved, quality, reports, table_queries
from seatwise.sources.extract import narrow_sections, wide_sections


@pytest.fixture(scope="module")
def wide(spark):
    return wide_sections(fixtures.wide_lines(spark))


@pytest.fixture(scope="module")
def narrow(spark):
    return narrow_sections(fixtures.narrow_lines(spark))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def saved(spark, stage, *lines):
    rows = [(1, stage, "o", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "run_id bigint, stage string, out_file string, line_no int, line string")


def test_fill_ratio_by_year_and_its_change(narrow):
    ratio = {2010: 5500 / 75, 2011: 8500 / 130, 2013: 1100 / 38, 2014: 100.0}
    assert_same_rows(reports.seat_utilization_by_year(narrow, "ratio").collect(), list(ratio.items()))
    assert_same_rows(reports.seat_utilization_change(narrow, "ratio").collect(), [
        (2010, 2011, ratio[2011] - ratio[2010]), (2013, 2014, ratio[2014] - ratio[2013])])


def test_department_fill_ratios(wide):
    assert_same_rows(reports.department_fill_ratio(wide).collect(), [
        ("ENG", 2010, 5500 / 75), ("ENG", 2011, 7500 / 40), ("MTH", 2011, 1000 / 90),
        ("ENG", 2013, 1000 / 29), ("eng", 2013, 100 / 9), ("ENG", 2014, 100.0)])
    by_term = reports.department_term_fill_ratio(wide).where("dept = 'ENG' and year = 2010")
    assert_same_rows(by_term.collect(), [
        ("ENG", 2010, "Spring", 2000 / 30), ("ENG", 2010, "Fall", 100.0), ("ENG", 2010, "Summer", 500 / 15)])


def test_enrollment_gap_and_course_change(wide, narrow):
    assert rows(reports.department_season_gap(wide, "enrolled")) == [("ENG", 2010, -10), ("ENG", 2013, 0), ("MTH", 2011, -10)]
    assert rows(reports.course_enrollment_change(narrow)) == [("Poetry", 2013, 2014, -9), ("Writing", 2010, 2011, 10)]


def test_building_year_runs(narrow):
    assert rows(reports.building_year_runs(narrow)) == [
        ("ARR", 2011, 2011, 1), ("North", 2010, 2011, 2), ("North", 2013, 2013, 1), ("Online", 2013, 2013, 1), ("South", 2010, 2011, 2)]


def test_course_title_variants(spark):
    lines = [f"x,Fall 2010,North 1,x,x,x,{title},1,2" for title in ("Art", "Art", "art", "art ", "Music", "Music")]
    assert rows(quality.course_title_variants(narrow_sections(fixtures.lines_df(spark, lines)))) == [
        ("art", "Art", 2, 3), ("art", "art ", 1, 3), ("art", "art", 1, 3)]


def test_late_loaded_lines(spark):
    narrow = fixtures.lines_df(spark, ["x,Fall 2014", "x,Spring 2014", "x,Fall 2015", "x,Fall"])
    wide = fixtures.lines_df(spark, ["x,x,x,Fall 2010"])
    assert rows(quality.late_loaded_lines(wide, narrow)) == [
        ("narrow", 2014, 2, 2, 1), ("narrow", 2015, 1, 0, 0), ("wide", 2010, 1, 1, 5)]


def test_replay_of_saved_term_totals(spark):
    lines = [fixtures.wide_line(fixtures.SECTIONS[i]) for i in (0, 2)]
    kept = saved(spark, "dept_term_unused", "ENG_Spring 2010\t10", "ENG_Fall 2010\t3")
    assert rows(quality.replay_term_totals(kept, wide_sections(fixtures.lines_df(spark, lines)))) == [
        ("ENG", 2010, "Fall", 3, None, False), ("ENG", 2010, "Spring", 10, 10, True), ("ENG", 2010, "Summer", None, 10, False)]


def test_reports_from_saved_totals(spark):
    enrolled = saved(spark, "year_dept_enrollment", "2010 ENG\t5", "2010 ENG\t2", "2011 ENG\t9", "2013 ENG\t1")
    assert rows(from_saved.enrollment_change_from_saved(enrolled)) == [("ENG", 2010, 2011, 2)]
    utilization = saved(spark, "year_utilization", "2010\t100", "2011\t50", "2011\t12a", "2013\t1")
    assert rows(from_saved.utilization_change_from_saved(utilization)) == [(2010, 2011, -50)]
    unused = saved(spark, "year_building_unused", "2010_North\t5", "2010_South\t4", "2010_South\t3", "2011_West\t-2")
    assert rows(from_saved.worst_building_from_saved(unused)) == [(2010, "South", 7), (2011, "West", -2)]


def test_one_department_equals_its_rows_among_all(spark):
    folder = tables_dir("sf0.01")
    everyone = table_queries.all_dept_enrollment_change(spark, folder).where("dept = 'ENG'")
    assert rows(table_queries.eng_enrollment_change(spark, folder)) == rows(everyone) != []
