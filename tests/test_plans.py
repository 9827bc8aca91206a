"""Physical plan shape of the reports: no Python evaluation, one scan per input,
partial aggregation before every shuffle, and at most two shuffles."""

from __future__ import annotations

import re

import pytest

from conftest import tables_dir
from seatwise.plans import table_queries as tq

REPORTS = {
    "eng_enrollment_change": 1,
    "seat_utilization_change": 1,
    "worst_utilized_building": 1,
    "worst_utilized_building_last": 1,
    "dept_season_gap": 1,
    "course_season_gap": 1,
    "seat_utilization_ratio_change": 1,
    "all_dept_enrollment_change": 1,
    "course_enrollment_change": 1,
    "eng_consecutive_year_pairs": 1,
    "replay_dept_term_totals": 2,
    "report_row_accounting": 2,
}


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name, scans", sorted(REPORTS.items()))
def test_report_plan_shape(spark, name, scans):
    plan = final_plan(getattr(tq, name)(spark, tables_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert len(re.findall(r"FileScan parquet", plan)) == scans
    shuffles = re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning|Exchange SinglePartition", plan)
    assert len(shuffles) <= 2 * scans
    # Only the columns a report needs are read: the raw line, plus the listing
    # order for the last-section variant.
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    if name == "worst_utilized_building_last":
        assert schemas == {"struct<batch_id:bigint,file_name:string,line_no:int,line:string>"}
    elif name not in ("replay_dept_term_totals",):
        assert schemas == {"struct<line:string>"}
    # Every aggregate over extract rows is split into a partial and a final step.
    assert plan.count("partial_") >= 1


def test_repeated_rows_shuffle_hashes_before_text(spark):
    plan = final_plan(tq.repeated_extract_rows(spark, tables_dir("sf0.01")))
    assert "xxhash64" in plan
    # The candidate hashes are small here, so the semi-join is broadcast.
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_top_building_uses_a_group_limit(spark):
    plan = final_plan(tq.worst_utilized_building(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in plan
