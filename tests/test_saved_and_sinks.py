"""Saved ``key<TAB>value`` text: parsing, quarantine, key round trips, sinks and report jobs."""

from __future__ import annotations

import os
import tempfile

import pytest

import fixtures
from seatwise.plans import from_saved, jobs, reports
from seatwise.sources.extract import narrow_sections, read_narrow_schedule, wide_sections
from seatwise.sources.saved import parse_saved_lines, read_totals, saved_line_rejects, stage_totals
from seatwise.sources.sinks import OutputExistsError, write_report, write_totals

SAVED_SCHEMA = "run_id bigint, stage string, out_file string, line_no int, line string"


def saved_df(spark, stage, lines):
    return spark.createDataFrame([(1, stage, "out-r-00000", i + 1, s) for i, s in enumerate(lines)], SAVED_SCHEMA)


def test_saved_line_parsing_and_rejects(spark):
    # Saved lines made up for the test, including deliberately broken ones.
    lines = ["2015 ENG\t10", "2015 ENG\t-3", "2016 ENG\t+4", "", "2017 ENG 12", "2018 ENG\t", "2019 ENG\t12a",
             "2020 ENG\t4294967294", "2021 ENG\t99999999999999999999", "\t7", "a\tb\t3", "2022 ENG\t5\r"]
    df = saved_df(spark, "year_dept_enrollment", lines)
    parsed = sorted((r.line_no, r.key, r.value) for r in parse_saved_lines(df).collect())
    assert parsed == [(1, "2015 ENG", 10), (2, "2015 ENG", -3), (3, "2016 ENG", 4), (8, "2020 ENG", 4294967294),
                      (10, "", 7)]
    rejected = sorted(r.line_no for r in saved_line_rejects(df).collect())
    assert rejected == [4, 5, 6, 7, 9, 11, 12]


def test_term_keys_split_at_last_underscore(spark):
    # Made-up keys: names with underscores, a lower-case season, bad years.
    lines = ["A_B_Fall 2006\t5", "A_B_Spring 2006\t9", "A_B_spring 2006\t1", "AS_Fall 2006\t2", "ASL_Fall 2006\t3",
             "ASL_Spring 2006\t4", "NOYEAR_Fall\t1", "BAD_Fall 20x6\t1", "CR_Fall 2006\r\t1"]
    df = saved_df(spark, "dept_term_unused", lines)
    totals = sorted(tuple(r) for r in stage_totals(df, "dept_term_unused", "dept_term").collect())
    assert totals == [("AS", "Fall", 2006, 2), ("ASL", "Fall", 2006, 3), ("ASL", "Spring", 2006, 4),
                      ("A_B", "Fall", 2006, 5), ("A_B", "Spring", 2006, 9), ("A_B", "spring", 2006, 1)]
    gaps = sorted(tuple(r) for r in from_saved.department_season_gap_from_saved(df).collect())
    assert gaps == [("ASL", 2006, 1), ("A_B", 2006, 5)]


def test_totals_round_trip_through_text(spark):
    sections = narrow_sections(fixtures.narrow_lines(spark))
    terms = reports.course_term_totals(sections)
    with tempfile.TemporaryDirectory(prefix="seatwise-test-") as tmp:
        path = os.path.join(tmp, "course_terms")
        write_totals(terms, path, "course_term", "enrolled")
        back = read_totals(spark, path)
        assert back.count() == terms.count()
        again = from_saved.course_season_gap_from_saved(back.selectExpr("concat(key, '\t', value) AS line"))
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, reports.course_season_gap(sections).collect()))


def test_report_text_is_sorted_by_key_bytes_and_refuses_existing_output(spark):
    df = spark.createDataFrame([("AS", 2006, 1), ("ASL", 2006, -2), ("A_B", 2005, 3), ("ÉCO", 2006, 4)],
                               "dept string, year int, delta bigint")
    with tempfile.TemporaryDirectory(prefix="seatwise-test-") as tmp:
        path = os.path.join(tmp, "report")
        write_report(df, path, "dept_gap", "delta")
        text = []
        for name in sorted(os.listdir(path)):
            if name.startswith("part-"):
                with open(os.path.join(path, name), encoding="utf-8") as fh:
                    text += fh.read().splitlines()
        assert text == ["ASL_2006_Spring-Fall\t-2", "AS_2006_Spring-Fall\t1", "A_B_2005_Spring-Fall\t3",
                        "ÉCO_2006_Spring-Fall\t4"]
        with pytest.raises(Exception):
            write_report(df, path, "dept_gap", "delta")


def _read_text(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out += fh.read().splitlines()
    return out


def test_report_job_writes_totals_and_report_from_raw_text(spark):
    with tempfile.TemporaryDirectory(prefix="seatwise-test-") as tmp:
        raw = os.path.join(tmp, "raw")
        os.makedirs(raw)
        with open(os.path.join(raw, "extract.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join([fixtures.wide_line(r) for r in fixtures.SECTIONS] + fixtures.ODD_WIDE) + "\n")
        out = os.path.join(tmp, "out")
        jobs.run_report(spark, "dept_season_gap", raw, out, fmt="text", single_file=True)
        assert _read_text(out) == ["ENG_2010_Spring-Fall\t10", "ENG_2013_Spring-Fall\t0", "MTH_2011_Spring-Fall\t-10"]
        totals = _read_text(out + "_totals")
        assert "MTH_Spring 2011\t23" in totals and totals == sorted(totals, key=lambda s: s.split("\t")[0].encode())
        # The saved totals feed the second stage alone and give the same report.
        again = os.path.join(tmp, "again")
        jobs.run_saved_report(spark, "dept_season_gap_from_saved", out + "_totals", again)
        assert _read_text(again) == _read_text(out)
        with pytest.raises(OutputExistsError):
            jobs.run_report(spark, "dept_season_gap", raw, out, fmt="text")


def test_eng_job_totals_text(spark):
    with tempfile.TemporaryDirectory(prefix="seatwise-test-") as tmp:
        src = os.path.join(tmp, "lines")
        fixtures.wide_lines(spark).write.parquet(src)
        out = os.path.join(tmp, "eng")
        jobs.run_report(spark, "eng_enrollment_change", src, out)
        assert _read_text(out) == ["2010-2011 ENG\t20", "2013-2014 ENG\t-6"]
        assert _read_text(out + "_totals") == ["2010 ENG\t55", "2011 ENG\t75", "2013 ENG\t10", "2014 ENG\t4"]


def test_sections_of_both_layouts_share_one_schema(spark):
    assert wide_sections(fixtures.wide_lines(spark)).schema == narrow_sections(fixtures.narrow_lines(spark)).schema


def test_last_listed_section_of_raw_text_in_several_splits(spark, tmp_path):
    lines = [f"{i},Fall 2010,North {i},MW,9:00-10:00,x,Course,{i % 20},50" for i in range(3000)]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        sections = read_narrow_schedule(spark, str(tmp_path), fmt="text")
        last = reports.building_unused_seats(sections, "last")
        assert [tuple(r) for r in last.collect()] == [(2010, "North", 50 - 2999 % 20)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
