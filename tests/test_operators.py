"""Each filter and projection on small rows built here, odd values included."""

from __future__ import annotations

import pytest

from seatwise.operators import columns, filters
from seatwise.operators.aggregates import last_value_per_key
from seatwise.operators.compare import top_per_group

SECTION_COLS = "semester string, dept string, location string, building string, enrolled_raw string, capacity_raw string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SECTION_COLS)


def kept(df, col="enrolled_raw"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, v))


# Count texts made up for the test, valid and deliberately malformed.
COUNTS = ["12", "007", "0", "00", "+7", "-3", "-0", " 5", "5 ", "12.0", "n/a", "", "2147483647", "2147483648",
          "-2147483648", "-2147483649", "٣", "1e3", "12\r", "12\n", "+", None]


def count_rows(spark):
    return frame(spark, [("Fall 2010", "ENG", "North 1", "North", c, "10") for c in COUNTS])


def test_unsigned_counts_accept_ascii_digits_in_int_range(spark):
    assert kept(filters.filter_unsigned_counts(count_rows(spark))) == sorted(["0", "00", "007", "12", "2147483647"])


def test_signed_counts_accept_an_optional_sign(spark):
    assert kept(filters.filter_signed_counts(count_rows(spark))) == sorted(
        ["+7", "-0", "-2147483648", "-3", "0", "00", "007", "12", "2147483647"])


def test_with_counts_values(spark):
    got = {r.enrolled_raw: r.enrolled for r in columns.with_counts(count_rows(spark), "signed", ("enrolled",)).collect()}
    assert (got["+7"], got["-3"], got["007"], got[" 5"], got["2147483648"]) == (7, -3, 7, None, None)
    with pytest.raises(ValueError):
        columns.with_counts(count_rows(spark), "lenient")


def test_semester_location_building_and_department_filters(spark):
    rows = [
        ("Unknown", "ENG", "Unknown", "Unknown", "1", "1"),
        ("UNKNOWN", "eng", "Arr Arr", "Arr", "2", "1"),
        ("Fall 2010", "ENG ", "ARR 1", "ARR", "3", "1"),
        ("Fall 2010", "ENG", "unknown 101", "unknown", "4", "1"),
        ("Fall 2010", "ENG", "", "", "5", "1"),
        (None, None, None, None, "6", "1"),
    ]
    df = frame(spark, rows)
    assert kept(filters.filter_known_semester(df)) == ["2", "3", "4", "5"]
    assert kept(filters.filter_department(df)) == ["1", "4", "5"]
    assert kept(filters.filter_known_location(df)) == ["3", "4", "5"]
    assert kept(filters.filter_known_building(df)) == ["5"]
    assert kept(filters.filter_nonempty_enrollment(df)) == ["1", "2", "3", "4", "5", "6"]


def test_term_and_building_parsing(spark):
    rows = [(s, "X", loc, None, "1", "1") for s, loc in [
        ("Fall 2006", "Knox 101"), ("fall 2006", "Knox Annex 3"), ("Fall  2006", "Online"), ("Fall TBD", ""),
        ("Fall", "Arr Arr"), ("Spring 2006 x", " lead"), ("Winter 99999999999", "A"), ("", "B"), (None, None)]]
    df = columns.with_building(columns.with_term(frame(spark, rows).drop("building")))
    got = [(r.season, r.year, r.building) for r in df.collect()]
    assert got == [("Fall", 2006, "Knox"), ("fall", 2006, "Knox"), ("Fall", None, "Online"), ("Fall", None, ""),
                   ("Fall", None, "Arr"), ("Spring", 2006, ""), ("Winter", None, "A"), ("", None, "B"),
                   (None, None, None)]


def test_capacity_and_enrollment_value_filters(spark):
    df = columns.with_counts(frame(spark, [("Fall 2010", "X", "A 1", "A", e, c) for e, c in
                                           [("1", "0"), ("1", "00"), ("1", "3"), ("-1", "3"), ("0", "3")]]), "signed")
    assert kept(filters.filter_nonzero_capacity(df), "capacity_raw") == ["3", "3", "3"]
    assert kept(filters.filter_nonnegative_enrollment(df)) == ["0", "1", "1", "1"]


def test_unused_seats_and_truncated_utilization(spark):
    df = columns.with_counts(frame(spark, [("Fall 2010", "X", "A 1", "A", e, c) for e, c in
                                           [("29", "30"), ("65", "30"), ("30", "30"), ("4", "0"),
                                            ("2147483647", "1")]]), "unsigned")
    got = [(r.unused_seats, r.utilization) for r in columns.with_utilization(columns.with_unused_seats(df)).collect()]
    assert got == [(1, 0), (-35, 200), (0, 100), (-4, None), (-2147483646, 214748364700)]


def test_year_span_and_report_key_round_trip(spark):
    df = spark.createDataFrame([("A_B", "Fall", 2006, 5), ("ASL", "spring", 2147483647, -1)],
                               "dept string, season string, year int, v bigint")
    spans = columns.with_year_span(df).collect()
    assert [(r.year_from, r.year_to, r.span) for r in spans] == [(2006, 2007, "2006-2007"), (2147483647, None, None)]
    keyed = columns.with_report_key(df, "dept_term")
    assert [r.key for r in keyed.collect()] == ["A_B_Fall 2006", "ASL_spring 2147483647"]
    back = columns.split_report_key(keyed.select("key"), "dept_term").collect()
    assert [(r.dept, r.season, r.year) for r in back] == [("A_B", "Fall", 2006), ("ASL", "spring", 2147483647)]


def test_multi_term_group_filter_counts_every_season(spark):
    df = spark.createDataFrame([("X", 2000, "Fall", 1), ("X", 2000, "fall", 2), ("Y", 2000, "Fall", 3),
                                ("Z", 2000, "Summer", 4), ("Z", 2000, "Winter", 5)],
                               "dept string, year int, season string, v bigint")
    got = sorted((r.dept, r.season) for r in filters.filter_multi_term_groups(df, ["dept"]).collect())
    assert got == [("X", "Fall"), ("X", "fall"), ("Z", "Summer"), ("Z", "Winter")]


def test_top_per_group_ties_and_negatives(spark):
    df = spark.createDataFrame([(1, "b", 5), (1, "a", 5), (1, "c", 4), (2, "x", -9), (2, "y", -3)],
                               "year int, building string, v bigint")
    got = sorted(tuple(r) for r in top_per_group(df, ["year"], "v", "building").collect())
    assert got == [(1, "a", 5), (2, "y", -3)]


def test_last_value_breaks_order_ties_by_larger_value(spark):
    df = spark.createDataFrame([(1, "f", 1, 10), (1, "f", 2, 3), (1, "f", 2, 7), (2, "f", 1, -1)],
                               "batch_id bigint, file_name string, line_no int, v bigint").selectExpr("'k' AS key", "*")
    got = last_value_per_key(df, ["key"], "v", ["batch_id", "file_name", "line_no"]).collect()
    assert [tuple(r) for r in got] == [("k", -1)]
    only_first = df.filter("batch_id = 1")
    assert [tuple(r) for r in last_value_per_key(only_first, ["key"], "v", ["batch_id", "file_name", "line_no"]).collect()] == [("k", 7)]


def test_utc_year_ignores_the_session_time_zone(spark):
    import datetime as dt

    from seatwise.functions.fields import utc_year

    # 2000-01-01 03:00 UTC is still 1999 in Los Angeles.
    instant = dt.datetime(2000, 1, 1, 3, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(utc_year("ts")).first()[0] == 2000, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
