"""Data-quality views of the extracts: copies, per-report row accounting, replay checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.fields import signed_int, unsigned_int, utc_year
from seatwise.llm.staging import broadcast_if_small
from seatwise.operators.filters import UNKNOWN_BUILDINGS, UNKNOWN_LOCATIONS, UNKNOWN_SEMESTER
from seatwise.plans.reports import department_term_totals
from seatwise.plans.rules import building_rows, course_gap_rows
from seatwise.sources.extract import narrow_sections, parse_sections, wide_sections
from seatwise.sources.layouts import LINES_SCHEMA, NARROW_LAYOUT, WIDE_LAYOUT
from seatwise.sources.saved import stage_totals


def repeated_rows(wide_lines: DataFrame, narrow_lines: DataFrame) -> DataFrame:
    """``layout, file_name, line_no, line, copies`` for file lines present in two or more rows.

    Rows that differ only in load batch or load time are copies of one file
    line; equal text at another line number is not.

    Most lines are unique, and grouping on the full text would shuffle every
    line. Instead a 64-bit hash of (file, line number, text) is counted
    first, which shuffles eight bytes per row, and only rows whose hash
    occurs twice are read again through a semi-join (adaptive execution
    broadcasts the candidate hashes once it has measured them). The final
    count groups the exact text, so a hash collision can only add a
    candidate, never merge different lines or lose a copy. Both counts
    combine map-side, so a line copied into a third of all rows still sends
    one partial count per task.
    """
    lines = wide_lines.select(F.lit("wide").alias("layout"), "file_name", "line_no", "line").unionByName(
        narrow_lines.select(F.lit("narrow").alias("layout"), "file_name", "line_no", "line")
    )
    fingerprint = F.xxhash64("file_name", "line_no", "line")
    candidates = (
        lines.select("layout", fingerprint.alias("_hash"))
        .groupBy("layout", "_hash")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") >= F.lit(2))
        .select("layout", "_hash")
    )
    return (
        lines.withColumn("_hash", fingerprint)
        .join(candidates, on=["layout", "_hash"], how="left_semi")
        .groupBy("layout", "file_name", "line_no", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= F.lit(2))
    )


def current_lines(lines: DataFrame) -> DataFrame:
    """The newest delivery of every file in ``lines``, each line number once, in the shape of ``lines``.

    A delivery is all rows of a file with one load time and batch; the newest
    has the latest load time, then the largest batch, and replaces older ones
    whole. If a line number repeats within it with different text, the text
    last in byte order stays. The result is valid input for every report, in
    which a file that was loaded again no longer counts twice.

    Only one row per file is computed first and broadcast, unless there are
    very many files, so older deliveries drop out before the lines are
    shuffled. That shuffle comes before the grouping, which would else sort
    whole input splits of text, on disk where memory is short.
    """
    newest = lines.groupBy("file_name").agg(F.max(F.struct("loaded_at", "batch_id")).alias("_newest"))
    newest = newest.select(F.col("file_name").alias("_file"), "_newest.*").toDF("_file", "_loaded", "_batch")
    is_newest = (
        F.col("file_name").eqNullSafe(F.col("_file"))
        & F.col("loaded_at").eqNullSafe(F.col("_loaded"))
        & F.col("batch_id").eqNullSafe(F.col("_batch"))
    )
    return (
        lines.join(broadcast_if_small(newest), is_newest, "left_semi")
        .repartition("file_name", "line_no")
        .groupBy("batch_id", "file_name", "line_no", "loaded_at")
        .agg(F.max("line").alias("line"))
        .select(*LINES_SCHEMA.fieldNames())
    )


def layout_comparison(wide_sections_df: DataFrame, narrow_sections_df: DataFrame) -> DataFrame:
    """Sections, enrollment and capacity of both extracts side by side, per year, season and building.

    Both extracts are read under the worst-building report's row rules. A
    side without rows counts as 0; ``matches`` is true when all three pairs
    are equal. Each side fills its own columns and one aggregate brings them
    together, so no join is needed.
    """
    keys = ["year", "season", "building"]
    measures = {"sections": F.lit(1), "enrolled": F.col("enrolled"), "capacity": F.col("capacity")}
    sides = {"wide": wide_sections_df, "narrow": narrow_sections_df}
    names = [f"{side}_{m}" for m in measures for side in sides]
    parts = [
        building_rows(sections).select(
            *keys,
            *[(value if side == own else F.lit(0)).cast("bigint").alias(f"{side}_{m}")
              for m, value in measures.items() for side in sides],
        )
        for own, sections in sides.items()
    ]
    totals = parts[0].unionByName(parts[1]).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in names])
    matches = F.lit(True)
    for m in measures:
        matches = matches & (F.col(f"wide_{m}") == F.col(f"narrow_{m}"))
    return totals.withColumn("matches", matches)


def late_loaded_lines(wide_lines: DataFrame, narrow_lines: DataFrame) -> DataFrame:
    """How many lines of each semester year were loaded in a later calendar year.

    ``layout, year, lines, late_lines, max_lag_years`` for every layout and
    semester year with at least one line: ``late_lines`` were loaded (UTC) in
    a calendar year after ``year``, ``max_lag_years`` is the largest such gap
    (0 when none). Late lines still count toward their own semester in every
    report, which is why the streaming totals set no watermark.
    """
    out = None
    for name, lines, layout in (("wide", wide_lines, WIDE_LAYOUT), ("narrow", narrow_lines, NARROW_LAYOUT)):
        loaded = lines.select("line", utc_year("loaded_at").alias("load_year"))
        parsed = parse_sections(loaded, layout, carry=("load_year",)).filter(F.col("year").isNotNull())
        lag = F.col("load_year") - F.col("year")
        rows = parsed.groupBy("year").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(lag > 0, F.lit(1))).alias("late_lines"),
            F.greatest(F.max(lag), F.lit(0)).cast("int").alias("max_lag_years"),
        ).select(F.lit(name).alias("layout"), "year", "lines", "late_lines", "max_lag_years")
        out = rows if out is None else out.unionByName(rows)
    return out


def course_title_variants(narrow_sections_df: DataFrame) -> DataFrame:
    """Course titles that differ only in letter case or surrounding spaces.

    ``folded, course, lines, variants``: one row per exact title (under the
    course season-gap rules) whose folded form (lower case, spaces trimmed)
    is shared with at least one other exact title; ``lines`` counts its
    section lines and ``variants`` the exact titles of that folded form. The
    reports keep such titles apart, so this shows what exact matching splits.
    Titles are counted first; the window then holds a handful of titles per
    folded form.
    """
    titles = course_gap_rows(narrow_sections_df).groupBy("course").agg(F.count(F.lit(1)).alias("lines"))
    folded = titles.withColumn("folded", F.lower(F.trim(F.col("course"))))
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded")).cast("int")
    return (
        folded.withColumn("variants", variants)
        .filter(F.col("variants") >= F.lit(2))
        .select("folded", "course", "lines", "variants")
    )


def row_accounting(wide_lines: DataFrame, narrow_lines: DataFrame) -> DataFrame:
    """Lines read, kept and dropped by each report's row rules.

    One row per report: ``report, layout, lines_read, lines_kept,
    lines_dropped`` and the dropped lines split by the first rule they fail:
    ``no_year``, ``bad_enrolled``, ``bad_capacity`` and ``excluded`` (a
    department, semester or location the report leaves out). Each layout is
    scanned once: every line gets one reason code per report, and one
    global aggregate counts the codes.
    """
    return _accounting(wide_sections(wide_lines), "wide", _wide_rules()).unionByName(
        _accounting(narrow_sections(narrow_lines), "narrow", _narrow_rules())
    )


REASONS = ("no_year", "bad_enrolled", "bad_capacity", "excluded")


def _reason_code(no_year: Column, bad_enrolled: Column, bad_capacity: Column, excluded: Column) -> Column:
    # 0 when the line is kept, else the position (1-4) of the first rule it fails.
    code = F.when(no_year, F.lit(1))
    for k, cond in enumerate((bad_enrolled, bad_capacity, excluded), start=2):
        code = code.when(F.coalesce(cond, F.lit(True)), F.lit(k))
    return code.otherwise(F.lit(0))


def _accounting(sections: DataFrame, layout: str, rules: dict[str, tuple[Column, ...]]) -> DataFrame:
    codes = sections.select(*[_reason_code(*conds).alias(name) for name, conds in rules.items()])
    sums = [F.count(F.lit(1)).alias("_read")]
    for name in rules:
        sums.append(F.count(F.when(F.col(name) != F.lit(0), F.lit(1))).alias(f"{name}__dropped"))
        sums += [F.count(F.when(F.col(name) == F.lit(k), F.lit(1))).alias(f"{name}__{reason}")
                 for k, reason in enumerate(REASONS, start=1)]
    # One aggregate row per layout, turned into one row per report by a
    # generator, so the extract is scanned once whatever the number of reports.
    per_report = F.array(*[
        F.struct(
            F.lit(name).alias("report"),
            F.lit(layout).alias("layout"),
            F.col("_read").alias("lines_read"),
            (F.col("_read") - F.col(f"{name}__dropped")).alias("lines_kept"),
            F.col(f"{name}__dropped").alias("lines_dropped"),
            *[F.col(f"{name}__{r}").alias(r) for r in REASONS],
        )
        for name in rules
    ])
    return codes.agg(*sums).select(F.inline(per_report))


def _wide_rules() -> dict[str, tuple[Column, ...]]:
    no_year = F.col("year").isNull()
    unknown_semester = F.col("semester") == F.lit(UNKNOWN_SEMESTER)
    return {
        "eng_enrollment_change": (no_year, unsigned_int("enrolled_raw").isNull(), F.lit(False),
                                  unknown_semester | (F.col("dept") != F.lit("ENG"))),
        "dept_season_gap": (no_year, signed_int("enrolled_raw").isNull(), signed_int("capacity_raw").isNull(),
                            F.lower(F.col("building")).isin(*UNKNOWN_BUILDINGS)),
    }


def _narrow_rules() -> dict[str, tuple[Column, ...]]:
    no_year = F.col("year").isNull()
    unknown_semester = F.col("semester") == F.lit(UNKNOWN_SEMESTER)
    capacity = unsigned_int("capacity_raw")
    enrolled = signed_int("enrolled_raw")
    return {
        "seat_utilization_change": (no_year, unsigned_int("enrolled_raw").isNull(),
                                    capacity.isNull() | (capacity == F.lit(0)), unknown_semester),
        "worst_utilized_building": (no_year, unsigned_int("enrolled_raw").isNull(), capacity.isNull(),
                                    unknown_semester | F.col("location").isin(*UNKNOWN_LOCATIONS)),
        "course_season_gap": (no_year, enrolled.isNull() | (enrolled < F.lit(0)), F.lit(False),
                              F.lower(F.col("building")).isin(*UNKNOWN_BUILDINGS)),
    }


def replay_term_totals(saved_lines: DataFrame, sections: DataFrame) -> DataFrame:
    """Saved department season totals of unused seats against a recomputation.

    ``dept, year, season, saved, recomputed, matches`` for every department,
    year and season present on either side; ``matches`` is true only when
    both sides exist and are equal. Both sides are small totals, joined with
    a full outer equi-join.
    """
    saved = stage_totals(saved_lines, "dept_term_unused", "dept_term", ["dept", "year", "season"]).select(
        "dept", "year", "season", F.col("value").alias("saved")
    )
    recomputed = department_term_totals(sections).select(
        "dept", "year", "season", F.col("unused_seats").alias("recomputed")
    )
    joined = saved.join(recomputed, on=["dept", "year", "season"], how="full_outer")
    return joined.select(
        "dept",
        "year",
        "season",
        "saved",
        "recomputed",
        F.coalesce(F.col("saved") == F.col("recomputed"), F.lit(False)).alias("matches"),
    )
