"""Laws that tie queries to each other, checked over whole tables."""

from __future__ import annotations

from conftest import tables_dir
from seatwise.plans import table_queries as tq


def test_pairs_agree_with_change_report(spark):
    folder = tables_dir("sf0.01")
    pairs = {(r.dept, r.year_from, r.year_to): r.total_to - r.total_from
             for r in tq.eng_consecutive_year_pairs(spark, folder).collect()}
    change = {(r.dept, r.year_from, r.year_to): r.delta for r in tq.eng_enrollment_change(spark, folder).collect()}
    assert pairs == change and pairs


def test_spans_carry_every_yearly_total_twice(spark):
    folder = tables_dir("sf0.01")
    totals = {(r.dept, r.year): r.enrolled for r in tq.eng_enrollment_by_year(spark, folder).collect()}
    spans = tq.eng_year_spans(spark, folder).collect()
    assert len(spans) == 2 * len(totals)
    assert all(totals[(r.dept, r.year)] == r.enrolled for r in spans)


def test_season_pivot_reproduces_the_season_gap(spark):
    folder = tables_dir("odd")
    gap = {(r.dept, r.year): r.delta for r in tq.dept_season_gap(spark, folder).collect()}
    pivot = {(r.dept, r.year): (r.spring or 0) - (r.fall or 0)
             for r in tq.dept_year_season_pivot(spark, folder).collect() if r.seasons >= 2}
    assert gap == pivot and gap


def test_eng_totals_are_the_eng_rows_of_all_departments(spark):
    folder = tables_dir("odd")
    eng = sorted(map(tuple, tq.eng_enrollment_by_year(spark, folder).collect()))
    all_depts = sorted(tuple(r) for r in tq.dept_enrollment_by_year(spark, folder).collect() if r.dept == "ENG")
    assert eng == all_depts and eng


def test_year_runs_cover_exactly_the_years_with_totals(spark):
    folder = tables_dir("odd")
    years = {(r.dept, r.year) for r in tq.dept_enrollment_by_year(spark, folder).collect()}
    covered = set()
    for r in tq.dept_year_runs(spark, folder).collect():
        covered |= {(r.dept, y) for y in range(r.first_year, r.last_year + 1)}
    assert covered == years
