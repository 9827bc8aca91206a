"""Exact results for current file deliveries, peak occupancy and changes between saved runs."""

from __future__ import annotations

import datetime as dt

from conftest import tables_dir
from seatwise.plans import from_saved, occupancy, quality, reports, table_queries
from seatwise.sources.extract import narrow_sections, parse_sections
from seatwise.sources.layouts import LINES_SCHEMA, NARROW_LAYOUT
from fixtures import lines_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_the_newest_delivery_of_a_file_stays(spark):
    old, new = dt.datetime(2015, 1, 1), dt.datetime(2015, 2, 1)
    lines = spark.createDataFrame(
        [
            (9, "a", 1, old, "gone with the old delivery"), (9, "a", 3, old, "only there"),
            (1, "a", 1, new, "older batch of the same time"),
            (2, "a", 1, new, "x"), (2, "a", 1, new, "x"), (2, "a", 2, new, "x"), (2, "a", 4, new, "b"), (2, "a", 4, new, "é"),
            (5, "A", 1, old, ""),
        ],
        LINES_SCHEMA,
    )
    assert rows(quality.current_lines(lines)) == sorted(
        [(2, "a", 1, new, "x"), (2, "a", 2, new, "x"), (2, "a", 4, new, "é"), (5, "A", 1, old, "")], key=str
    )
    assert quality.current_lines(lines.limit(0)).count() == 0


def test_reports_read_the_written_current_lines(spark, tmp_path):
    folder = tables_dir("sf0.001")
    table_queries.write_current_lines(spark, folder, str(tmp_path))
    again = table_queries.narrow_lines(spark, str(tmp_path))
    assert rows(quality.current_lines(again)) == rows(again)
    assert rows(table_queries.worst_utilized_building(spark, str(tmp_path))) == rows(
        reports.worst_utilized_building(narrow_sections(quality.current_lines(table_queries.narrow_lines(spark, folder))))
    )
    current = table_queries.current_extract_lines(spark, folder)
    assert current.count() == current.select("layout", "file_name", "line_no").distinct().count()
    assert current.where("layout = 'narrow'").count() == again.count()


def _peaks(spark, meetings):
    lines = [f"x,Fall 2010,{place} 1,{days},{times},x,Course,{enrolled},50" for place, days, times, enrolled in meetings]
    return rows(occupancy.peak_occupancy(parse_sections(lines_df(spark, lines), NARROW_LAYOUT, more_fields=("days", "times"))))


def test_peak_occupancy(spark):
    assert _peaks(spark, [
        ("North", "MWM", "9:00-10:00", 20),  # a repeated letter counts once
        ("North", "W", "09:30-10:30", 5),
        ("North", "W", "10:00-11:00", 20),  # the first section has just left
        ("North", "F", "8:00-9:00", 25),
        ("South", "U", "0:00-23:59", 0),
        ("West", "TBA", "9:00-10:00", 5),
        ("West", "M", "10:00-9:00", 5),
        ("West", "M", "9:00-24:00", 5),
        ("West", "M", "9:00-9:60", 5),
        ("West", "", "9:00-10:00", 5),
        ("West", "M", "TBA", 5),
    ]) == [(2010, "Fall", "North", 25, "W", "09:30"), (2010, "Fall", "South", 0, "U", "00:00")]


def test_changes_between_saved_runs(spark):
    saved = spark.createDataFrame(
        [
            (1, "s", "o", 1, "kept\t5"), (1, "s", "o", 2, "gone\t0"), (1, "s", "o", 3, "moved\t1"), (1, "s", "p", 1, "moved\t1"),
            (2, "t", "o", 1, "other stage\t1"), (2, "s", "o", 1, "unreadable"),
            (3, "s", "o", 1, "kept\t5"), (3, "s", "o", 2, "moved\t3"), (3, "s", "o", 3, "new\t0"),
        ],
        "run_id bigint, stage string, out_file string, line_no int, line string",
    )
    assert rows(from_saved.saved_run_changes(saved)) == sorted(
        [
            ("s", 1, "kept", None, None, 5), ("s", 1, "gone", None, None, 0), ("s", 1, "moved", None, None, 2),
            ("s", 3, "gone", 1, 0, None), ("s", 3, "moved", 1, 2, 3), ("s", 3, "new", 1, None, 0),
            ("t", 2, "other stage", None, None, 1),
        ],
        key=str,
    )
