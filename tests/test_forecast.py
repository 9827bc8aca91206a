"""Enrollment forecasts against a plain computation and against the overall fill ratio. All hand-written rows are made up."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from fixtures import lines_df
from seatwise.plans.forecast import forecast_enrollment, learn_fill_shares
from seatwise.plans.rules import utilization_rows
from seatwise.plans.table_queries import current_extract_lines, section_enrollment_forecast
from seatwise.sources.extract import narrow_sections


def forecasts(spark, sections):
    lines = [f"1,{semester},North 1,M,9:00-10:00,x,Art,{enrolled},{capacity}" for semester, enrolled, capacity in sections]
    table = narrow_sections(lines_df(spark, lines))
    found = forecast_enrollment(table, learn_fill_shares(table, 2020, min_sections=5), 2020)
    return sorted(((r.year, r.enrolled, r.predicted) for r in found.collect()), key=str)


def test_forecast_equals_medians_of_earlier_sections(spark):
    rng = random.Random(6)
    earlier = [(2000 + i % 20, rng.randrange(60), rng.choice([30, 50, 50, 80])) for i in range(60)] + [(2019, 900, 7)]
    odd = [("Fall 2019", "n/a", 50), ("Fall 2019", 50, "00"), ("Unknown", 3, 50), ("Fall", 3, 50)]
    later = [("Fall 2020", 10, 30), ("Fall 2021", "-3", 50), ("Spring 2020", "", 7), ("Fall 2020", 4, 1000), ("Fall 2020", 4, "0"), ("Fall 2020", 4, "TBA")]

    def predicted(capacity):
        same = [e / c for _, e, c in earlier if c == capacity]
        return capacity * statistics.median(same if len(same) >= 5 else [e / c for _, e, c in earlier])

    found = forecasts(spark, [(f"Fall {y}", e, c) for y, e, c in earlier] + odd + later)
    expected = sorted([(2020, 10, predicted(30)), (2021, None, predicted(50)), (2020, None, predicted(7)), (2020, 4, predicted(1000))], key=str)
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert [f[2] for f in found] == pytest.approx([e[2] for e in expected])


def test_no_forecast_without_earlier_sections(spark):
    assert forecasts(spark, [("Fall 2020", 10, 30), ("Fall 2019", "n/a", 30)]) == []


def test_forecast_beats_the_overall_fill_ratio(spark):
    folder = tables_dir("sf0.01")
    found = section_enrollment_forecast(spark, folder)
    assert found.columns == ["file_name", "line_no", "year", "enrolled", "predicted"]
    current = narrow_sections(current_extract_lines(spark, folder).filter("layout = 'narrow'").drop("layout"))
    rows = utilization_rows(current)
    ratio = rows.filter("year < 2020").agg(F.sum("enrolled") / F.sum("capacity")).first()[0]
    joined = found.join(rows.select("file_name", "line_no", "capacity"), ["file_name", "line_no"]).filter("enrolled is not null")
    n, error, plain = joined.agg(F.count("*"), F.avg(F.abs(F.col("enrolled") - F.col("predicted"))), F.avg(F.abs(F.col("enrolled") - F.col("capacity") * ratio))).first()
    assert n >= 1000 and error < 0.95 * plain
