"""Exact results for instructor groups, unusual section sizes, subtotals and restated reports. All rows are made up."""

from __future__ import annotations

import random
import statistics

import pytest

from conftest import tables_dir
from fixtures import lines_df
from seatwise.plans import planning_groups, reports, restatements, section_sizes, table_queries
from seatwise.sources.extract import narrow_sections, parse_sections, wide_sections
from seatwise.sources.layouts import NARROW_LAYOUT, WIDE_LAYOUT


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_departments_are_grouped_through_others(spark):
    taught = [("Fall 2010", "C", "Lee"), ("fall 2010", "B", "Lee"), ("Fall 2010", "B", "Kim"), ("Fall 2010", "A", "Kim"), ("Fall 2010", "D", "Ito"),
              ("Fall 2010", "eng", "STAFF"), ("Fall 2010", "D", "STAFF"), ("Fall 2010", "A", ""), ("Fall 2010", "", "Ito"), ("Fall", "D", "Lee"), ("Fall 2011", "C", "Lee")]
    lines = [f"x,1,x,{semester},{dept},North 1,M,9:00-10:00,{who},5,50" for semester, dept, who in taught] + ["x,1,x,Fall 2010,Z,North 1"]
    found = planning_groups.departments_sharing_instructors(parse_sections(lines_df(spark, lines), WIDE_LAYOUT, more_fields=("instructor",)))
    assert rows(found) == [(2010, "fall", "A", "A", 3), (2010, "fall", "B", "A", 3), (2010, "fall", "C", "A", 3), (2010, "fall", "D", "D", 1), (2011, "fall", "C", "C", 1)]


@pytest.mark.parametrize("factor", [5.0, 1.5])
def test_unusual_section_sizes(spark, factor):
    rng = random.Random(4)
    sections = [(i, rng.choice("abc"), rng.choice([10, 11, 12, 13, 14, 20, 90])) for i in range(80)] + [(90, "one", 4), (91, "two", 4), (92, "two", 70)]
    sections += [(100 + i, "same", 30) for i in range(5)] + [(110, "same", 31)]
    lines = [f"{i},Fall 2010,North 1,M,9:00-10:00,x,{course},{n},50" for i, course, n in sections]
    found = section_sizes.section_size_outliers(parse_sections(lines_df(spark, lines * 2), NARROW_LAYOUT, keep_line=True, more_fields=("class_nbr",)), factor)
    expected = []
    for i, course, n in sections:
        sizes = [m for _, c, m in sections if c == course]
        median = statistics.median(sizes)
        deviation = statistics.median(abs(m - median) for m in sizes)
        if abs(n - median) > factor * deviation:
            expected.append((str(i), course, 2010, "Fall", n, float(median), float(deviation)))
    assert ("110", "same", 2010, "Fall", 31, 30.0, 0.0) in expected and rows(found) == sorted(expected, key=str)


def test_sections_of_odd_lines_keep_their_sizes(spark):
    """Equal lines are one section, lines that differ only in another field are two, and lines that end before the course are none."""
    lines = [f"{i},Fall 2010,North 1,M,9:00-10:00,x,a,30,50" for i in range(5)] + ["9,Fall 2010,North 1,M,9:00-10:00,x,a,90,50"] * 2
    lines += ["9,Fall 2010,North 1,M,9:00-10:00,x,a,90,51", "8,Fall 2010,North 1,M", "", "8,Fall 2010,North 1,M,9:00-10:00,x,,7,50"]
    found = section_sizes.section_size_outliers(parse_sections(lines_df(spark, lines), NARROW_LAYOUT, keep_line=True, more_fields=("class_nbr",)))
    assert rows(found) == [("9", "a", 2010, "Fall", 90, 30.0, 0.0)] * 2


def test_section_sizes_read_the_lines_once(spark):
    lines = [f"{i},Fall 2010,North 1,M,9:00-10:00,x,a,{30 + i // 9 * 40},50" for i in range(10)]
    found = section_sizes.section_size_outliers(parse_sections(lines_df(spark, lines), NARROW_LAYOUT, keep_line=True, more_fields=("class_nbr",)))
    assert len(found.collect()) == 1
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Generate explode") == 1 and "ReusedExchange" in plan


def test_subtotals_add_up(spark):
    folder = tables_dir("odd")
    found = table_queries.enrollment_subtotals(spark, folder).collect()
    whole = {r.enrolled for r in found if (r.dept, r.building, r.year) == (None, None, None)}
    kinds = {}
    for r in found:
        kind = (r.dept is None, r.building is None, r.year is None)
        kinds[kind] = kinds.get(kind, 0) + r.enrolled
    assert len(kinds) == 8 and set(kinds.values()) == whole
    assert sorted(((r.dept, r.year, r.enrolled) for r in found if r.building is None and None not in (r.dept, r.year)), key=str) == rows(
        reports.department_enrollment_by_year(wide_sections(table_queries.wide_lines(spark, folder)), None))


def test_frequent_courses_reach_the_share_exactly(spark):
    lines = [f"x,Fall 2010,North 1,M,9:00-10:00,x,{course},5,50" for course, n in (("a", 29), ("b", 28), ("c", 2843)) for _ in range(n)]
    assert rows(reports.frequent_courses_by_year(narrow_sections(lines_df(spark, lines)))) == [(2010, "a", 29), (2010, "c", 2843)]


def test_restated_reports(spark, tmp_path):
    folder, current, written = tables_dir("odd"), str(tmp_path / "current"), str(tmp_path / "reports")
    table_queries.write_current_lines(spark, folder, current)
    keys = {
        "eng_enrollment_change": lambda r: f"{r.year_from}-{r.year_to} {r.dept}", "seat_utilization_change": lambda r: f"{r.year_from}-{r.year_to}",
        "worst_utilized_building": lambda r: f"{r.year}_{r.building}", "dept_season_gap": lambda r: f"{r.dept}_{r.year}_Spring-Fall",
        "course_season_gap": lambda r: f"{r.course}_{r.year}_Spring-Fall",
    }
    before, after = ({(name, key(r)): r[-1] for name, key in keys.items() for r in getattr(table_queries, name)(spark, f).collect()} for f in (folder, current))
    expected = [(*k, before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)]
    assert expected and rows(table_queries.report_restatements(spark, folder)) == sorted(expected, key=str)
    assert table_queries.report_restatements(spark, current).collect() == []

    table_queries.write_restated_reports(spark, folder, written)
    for name in restatements.PUBLISHED:
        lines = [r.value for r in spark.read.text(f"{written}/{name}").collect()]
        assert sorted(lines) == sorted(f"{k}\t{v}" for (report, k), v in after.items() if report == name)
