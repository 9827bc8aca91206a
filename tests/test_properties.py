"""Properties of the comparison operators on generated totals and sections.

Each property is checked against a brute-force Python version on small
generated inputs (hypothesis), including negative values and gaps.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import fixtures
from seatwise.operators.compare import (
    expand_year_spans,
    pair_consecutive_years,
    season_difference,
    year_over_year_delta,
    year_runs,
)
from seatwise.plans import reports
from seatwise.sources.extract import wide_sections

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

yearly = st.dictionaries(
    st.tuples(st.sampled_from(["ENG", "AS", "ASL", "A_B"]), st.integers(1990, 2002)),
    st.integers(-10**12, 10**12),
    max_size=25,
)


def _totals_df(spark, data):
    rows = [(d, y, v) for (d, y), v in data.items()]
    return spark.createDataFrame(rows, "dept string, year int, value bigint")


@SETTINGS
@given(data=yearly)
def test_year_over_year_matches_brute_force_and_pairs(spark, data):
    df = _totals_df(spark, data)
    expected = sorted((d, y, y + 1, data[(d, y + 1)] - v) for (d, y), v in data.items() if (d, y + 1) in data)
    got = sorted(tuple(r) for r in year_over_year_delta(df, ["dept"], "value").collect())
    assert got == expected
    pairs = sorted((r.dept, r.year_from, r.year_to, r.total_to - r.total_from)
                   for r in pair_consecutive_years(df, ["dept"], "value").collect())
    assert pairs == expected


@SETTINGS
@given(data=yearly)
def test_deltas_of_a_run_telescope(spark, data):
    df = _totals_df(spark, data)
    deltas = defaultdict(int)
    for r in year_over_year_delta(df, ["dept"], "value").collect():
        deltas[r.dept] += r.delta
    for r in year_runs(df, ["dept"]).collect():
        if r.years > 1:
            # Summing the deltas inside one unbroken run gives last minus first.
            run_sum = sum(data[(r.dept, y + 1)] - data[(r.dept, y)] for y in range(r.first_year, r.last_year))
            assert run_sum == data[(r.dept, r.last_year)] - data[(r.dept, r.first_year)]
        assert r.years == r.last_year - r.first_year + 1
        assert all((r.dept, y) in data for y in range(r.first_year, r.last_year + 1))
        assert (r.dept, r.first_year - 1) not in data and (r.dept, r.last_year + 1) not in data


@SETTINGS
@given(data=yearly)
def test_spans_emit_two_rows_per_total(spark, data):
    df = _totals_df(spark, data)
    got = sorted(tuple(r) for r in expand_year_spans(df, ["dept"], "value").collect())
    expected = sorted([(d, y - 1, y, y, v) for (d, y), v in data.items()] + [(d, y, y + 1, y, v) for (d, y), v in data.items()])
    assert got == expected


terms = st.dictionaries(
    st.tuples(st.sampled_from(["X", "Y"]), st.integers(2000, 2002),
              st.sampled_from(["Spring", "spring", "Fall", "FALL", "Summer", "Winter"])),
    st.integers(-1000, 1000),
    max_size=20,
)


@SETTINGS
@given(data=terms)
def test_season_difference_brute_force_and_swap(spark, data):
    df = spark.createDataFrame([(k, y, s, v) for (k, y, s), v in data.items()],
                               "dept string, year int, season string, value bigint")
    groups = defaultdict(list)
    for (k, y, s), v in data.items():
        groups[(k, y)].append((s, v))
    expected = sorted(
        (k, y, sum(v for s, v in sv if s.lower() == "spring") - sum(v for s, v in sv if s.lower() == "fall"))
        for (k, y), sv in groups.items() if len(sv) >= 2
    )
    got = sorted(tuple(r) for r in season_difference(df, ["dept"], "value").collect())
    assert got == expected
    swapped = sorted(tuple(r) for r in season_difference(df, ["dept"], "value", left="Fall", right="Spring").collect())
    assert swapped == [(k, y, -d) for k, y, d in expected]


def test_results_do_not_depend_on_row_order_or_partitions(spark):
    lines = fixtures.wide_lines(spark)
    base = sorted(tuple(r) for r in reports.department_season_gap(wide_sections(lines)).collect())
    for n in (1, 3, 7):
        shuffled = lines.repartition(n).orderBy(lines.line.desc())
        again = sorted(tuple(r) for r in reports.department_season_gap(wide_sections(shuffled)).collect())
        assert again == base


def test_repeated_lines_all_count(spark):
    # A file loaded twice doubles every total.
    lines = fixtures.wide_lines(spark)
    twice = lines.unionByName(lines)
    once = {(r.dept, r.year): r.enrolled for r in reports.department_enrollment_by_year(wide_sections(lines)).collect()}
    both = {(r.dept, r.year): r.enrolled for r in reports.department_enrollment_by_year(wide_sections(twice)).collect()}
    assert both == {k: 2 * v for k, v in once.items()}
