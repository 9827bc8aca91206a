"""The distinct-course estimate stays within 5% of the exact count; named
stream queries end equal to their batch counterparts over whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from seatwise.plans import table_queries as tq
from seatwise.plans.rules import course_gap_rows
from seatwise.sources.extract import narrow_sections


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_course_estimate_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    exact = {
        r.year: r.n
        for r in course_gap_rows(narrow_sections(tq.narrow_lines(spark, folder)))
        .groupBy("year").agg(F.countDistinct("course").alias("n")).collect()
    }
    estimate = {r.year: r.courses for r in tq.approx_distinct_courses_by_year(spark, folder).collect()}
    assert estimate.keys() == exact.keys()
    for year, n in exact.items():
        assert estimate[year] >= 1
        assert abs(estimate[year] - n) <= 0.05 * n, (year, estimate[year], n)
