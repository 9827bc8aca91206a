"""Exact results for line versions, instructor conflicts and similar course titles. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from conftest import tables_dir
from fixtures import lines_df
from seatwise.plans import conflicts, history, linkage, quality, reports, table_queries, titles
from seatwise.sources.extract import parse_sections, wide_sections
from seatwise.sources.layouts import LINES_SCHEMA, NARROW_LAYOUT, WIDE_LAYOUT


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_line_versions(spark):
    day = [dt.datetime(2015, 1, d) for d in range(1, 6)]
    lines = [(1, "a", 1, day[0], "x"), (1, "a", 2, day[0], "y"), (1, "a", 2, day[0], "z"),
             (2, "a", 1, day[1], "x"), (2, "a", 2, day[1], "Y"),
             (3, "a", 1, day[1], "x"),  # same load time, later batch: line 2 is gone
             (4, "a", 1, day[3], "new"), (4, "a", 2, day[3], "Y"),
             (1, "b", 1, day[4], "x"), (1, "b", 1, day[4], "x")]
    versions = history.line_versions(spark.createDataFrame(lines, LINES_SCHEMA))
    assert rows(versions) == sorted([
        ("a", 1, 1, day[0], day[3], "x"), ("a", 2, 1, day[0], day[1], "z"), ("a", 2, 2, day[1], day[1], "Y"),
        ("a", 1, 4, day[3], None, "new"), ("a", 2, 4, day[3], None, "Y"), ("b", 1, 1, day[4], None, "x"),
    ], key=str)


def test_extracts_as_they_stood(spark, tmp_path):
    folder = tables_dir("odd")  # holds files that were loaded again
    lines = table_queries.wide_lines(spark, folder)
    versions = history.line_versions(lines).cache()
    place = ["file_name", "line_no", "line"]
    assert rows(versions.where("valid_to IS NULL").select(*place)) == rows(quality.current_lines(lines).select(*place))
    moments = [r[0] for r in versions.where("valid_to IS NOT NULL").select("valid_to").distinct().orderBy("valid_to").collect()]
    moment = moments[len(moments) // 2]
    stood = versions.where((versions.valid_from <= moment) & (versions.valid_to.isNull() | (versions.valid_to > moment)))
    assert rows(history.lines_as_of(lines, moment).select(*place)) == rows(stood.select(*place)) != []
    table_queries.write_current_lines(spark, folder, str(tmp_path), moment)
    assert rows(table_queries.dept_season_gap(spark, str(tmp_path))) == rows(reports.department_season_gap(wide_sections(history.lines_as_of(lines, moment))))


def test_instructor_time_conflicts(spark):
    def line(number, place, days, times, instructor="Lee", semester="Fall 2010"):
        return f"x,{number},x,{semester},ENG,{place},{days},{times},{instructor},5,50"

    lines = [
        line("b", "North 1", "MWF", "9:00-10:30"), line("a", "North 2", "FM", "10:00-12:00"), line("a", "North 2", "FM", "10:00-12:00"),
        line("c", "North 3", "MWF", "12:00-13:00"),  # starts as another ends
        line("d", "North 1", "W", "10:00-10:10"),  # same room as b
        line("e", "South 1", "W", "8:00-9:01", semester="fall 2010"),  # one season in two spellings
        line("f", "South 1", "W", "9:00-10:00", semester="Spring 2010"), line("g", "South 1", "W", "9:00-10:00", "STAFF"), line("h", "South 2", "W", "9:00-10:00", "STAFF"),
        line("i", "ARR 1", "W", "9:00-10:00"), line("j", "", "W", "9:00-10:00"), line("k", "South 9", "W", "TBA"), "x,l,x,Fall 2010,ENG,South 1,W,9:00-10:00",
        line("m", "East 1", "S", "0:00-23:59", "Kim"), line("m", "East 2", "S", "0:00-23:59", "Kim"),
    ]
    sections = parse_sections(lines_df(spark, lines), WIDE_LAYOUT, more_fields=("class_nbr", "days", "times", "instructor"))
    assert rows(conflicts.instructor_time_conflicts(sections)) == sorted([
        ("Lee", 2010, "fall", "a", "North 2", "b", "North 1", "MF", "10:00", "10:30"),
        ("Lee", 2010, "fall", "b", "North 1", "e", "South 1", "W", "09:00", "09:01"),
        ("Kim", 2010, "fall", "m", "East 1", "m", "East 2", "S", "00:00", "23:59"),
    ], key=str)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_titles_equal_plain_comparison(spark):
    rng = random.Random(3)
    found = {"a", "b", "ab", "é", "", "xyz", "ab cd", "𝄞𝄞"}
    for _ in range(90):
        base = "".join(rng.choice("ab é") for _ in range(rng.choice([1, 2, 3, 4, 7, 12, 30])))
        found.add(base)
        for _ in range(3):
            edited = list(base)
            for _ in range(rng.randint(1, 3)):
                at = rng.randint(0, len(edited))
                edited[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
            found.add("".join(edited))
    found = sorted(t for t in found if t)
    pairs = [(a, b, distance(a, b), len(a), len(b)) for i, a in enumerate(found) for b in found[i + 1:] if distance(a, b) <= 2]
    texts = spark.createDataFrame([(t, len(t)) for t in found], "title string, lines bigint")
    assert len(pairs) > 300 and rows(titles.near_texts(texts, "title", "lines")) == sorted(pairs, key=str)


def test_titles_ignore_case_and_outer_spaces(spark):
    lines = [f"x,Fall 2010,North 1,M,9:00-10:00,x,{course},5,50" for course in ("Art", " ART ", "Arts", "Earth", "", " ", "History")]
    sections = table_queries.narrow_sections(lines_df(spark, lines))
    assert rows(titles.similar_course_titles(sections)) == [("art", "arts", 1, 2, 1), ("art", "earth", 2, 2, 1), ("arts", "earth", 2, 1, 1)]


def test_sections_are_linked_to_their_only_best_candidate(spark):
    rng = random.Random(11)

    def draw(places):
        return [(str(i), f"North {rng.randrange(places)}", "M", rng.choice("ab"), rng.choice("12"), rng.choice("56")) for i in range(60)]

    wide, narrow = draw(12), draw(12)
    wide.append(("60", "ARR 1", "M", "a", "1", "5"))
    wide_lines = [f"x,{n},x,Fall 2010,D{n},{place},{days},9:00-10:00,{who},{enrolled},{seats}" for n, place, days, who, enrolled, seats in wide]
    narrow_lines = [f"{n},Fall 2010,{place},{days},9:00-10:00,{who},C{n},{enrolled},{seats}" for n, place, days, who, enrolled, seats in narrow]
    fields = ("class_nbr", "days", "times", "instructor")
    sides = [linkage.linkable_sections(parse_sections(lines_df(spark, lines * 2), layout, keep_line=True, more_fields=fields))
             for lines, layout in ((wide_lines, WIDE_LAYOUT), (narrow_lines, NARROW_LAYOUT))]

    agree = {(w[0], n[0]): sum(x == y for x, y in zip(w[3:], n[3:])) for w in wide[:-1] for n in narrow if w[1] == n[1]}
    expected = [(w, n, f"D{w}", f"C{n}", k) for (w, n), k in agree.items()
                if k and not any(other >= k for (a, b), other in agree.items() if (a, b) != (w, n) and (a == w or b == n))]
    links = linkage.section_links(*sides)
    assert len(expected) > 5 and rows(links) == sorted(expected, key=str)
    assert rows(linkage.link_summary(*sides, links)) == [("narrow", 60, len(expected), 60 - len(expected)), ("wide", 60, len(expected), 60 - len(expected))]


def test_sections_are_shuffled_once_to_be_linked(spark):
    fields = ("class_nbr", "days", "times", "instructor")
    sides = [linkage.linkable_sections(parse_sections(lines_df(spark, ["1,Fall 2010"]), layout, keep_line=True, more_fields=fields)) for layout in (WIDE_LAYOUT, NARROW_LAYOUT)]
    plan = linkage.section_links(*sides)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_summary_counts_in_the_shuffle_of_the_links(spark):
    fields = ("class_nbr", "days", "times", "instructor")
    lines = ["x,1,x,Fall 2010,D,North 1,M,9:00-10:00,Lee,1,5"], ["2,Fall 2010,North 1,M,9:00-10:00,Lee,C,1,5", "3,Fall 2010,North 2,M,9:00-10:00,Lee,C,1,5"]
    sides = [linkage.linkable_sections(parse_sections(lines_df(spark, side), layout, keep_line=True, more_fields=fields)) for side, layout in zip(lines, (WIDE_LAYOUT, NARROW_LAYOUT))]
    summary = linkage.link_summary(*sides, linkage.section_links(*sides))
    assert sorted(map(tuple, summary.collect())) == [("narrow", 2, 1, 1), ("wide", 1, 1, 0)]
    final = summary._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Exchange hashpartitioning(meeting") == 2 and final.count("ReusedExchange") == 1


def test_current_lines_are_shuffled_before_they_are_sorted(spark):
    plan = quality.current_lines(lines_df(spark, ["a", "b"]))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_max(line") < plan.index("Exchange hashpartitioning(file_name")


def test_summary_stores_sections_without_their_lines(spark):
    parsed = parse_sections(lines_df(spark, ["1,2,3,Fall 2010,A,North 1,M,9:00-10:00,Lee,1,5"] * 2), WIDE_LAYOUT, keep_line=True, more_fields=("class_nbr", "days", "times", "instructor"))
    sections = linkage.linkable_sections(parsed)
    assert not {"line", "file_name", "location", "days", "times"} & set(sections.columns)
    assert rows(linkage.link_summary(sections, sections.limit(0), spark.range(0))) == [("narrow", 0, 0, 0), ("wide", 1, 0, 1)]
