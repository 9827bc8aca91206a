"""Schedule extracts: loading raw lines and parsing them into section rows.

Extracts arrive either as a loaded lines table (Parquet with ``batch_id,
file_name, line_no, loaded_at, line``) or as raw comma-separated text files.
Both end up in the same canonical section table (see
:data:`seatwise.sources.layouts.SECTION_SCHEMA`), one row per input line,
repeats kept, raw count text untouched. Which rows are usable is decided
later, per report, because the reports validate differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions.fields import building_of, season_of, signed_int, year_of
from seatwise.sources.layouts import (
    LINES_SCHEMA,
    NARROW_LAYOUT,
    SECTION_FIELDS,
    SECTION_SCHEMA,
    WIDE_LAYOUT,
    field_positions,
)

LINEAGE = ("batch_id", "file_name", "line_no")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a loaded extract table (Parquet) of raw lines."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw extract text files into the lines shape.

    ``file_name`` comes from the file metadata; text files carry no load
    batch or time, so those are ``NULL``. ``line_no`` is a position that grows
    with the lines of a file, not their number: the start of the line's file
    split in KiB, then the row within the reading task.
    """
    split_start = F.shiftleft(F.shiftright("_metadata.file_block_start", 10), 33)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return spark.read.text(path).select(
        F.lit(None).cast("bigint").alias("batch_id"),
        F.col("_metadata.file_path").alias("file_name"),
        split_start.bitwiseOR(row).alias("line_no"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
        F.col("value").alias("line"),
    )


def _split_once(lines: DataFrame, keep: list[str]) -> DataFrame:
    # The split array is produced by a generator. Catalyst inlines a projected
    # expression into every filter it pushes below the projection, and filter
    # code gets no common-subexpression elimination, so a projected split would
    # be recomputed once per predicate. A generator output cannot be inlined:
    # each line is split exactly once and predicates read array elements.
    return lines.select(*keep, F.explode(F.array(F.split(F.col("line"), ",", -1))).alias("_fields"))


def parse_sections(
    lines: DataFrame,
    layout: T.StructType,
    keep_line: bool = False,
    carry: tuple[str, ...] = (),
    more_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Parse a lines DataFrame in ``layout`` into the canonical section table.

    The line is split once at every comma (quotes are plain text, trailing
    empty fields are kept) and the layout's positions are picked from that
    array. A field beyond the end of the line is ``NULL``; so are the season,
    year and building derived from a ``NULL`` field. ``keep_line`` also keeps
    the raw ``line`` column; ``carry`` names further input columns to keep and
    ``more_fields`` further layout fields, such as ``days``, to add as text.
    """
    positions = field_positions(layout)

    def raw(name: str) -> Column:
        if name in positions:
            return F.get(F.col("_fields"), positions[name])
        return F.lit(None).cast("string")

    # Positions in raw text may exceed the INT line numbers of a lines table, so present columns keep their type.
    lineage = [
        F.col(c) if c in lines.columns else F.lit(None).cast(SECTION_SCHEMA[c].dataType).alias(c)
        for c in LINEAGE
    ]
    extra = (["line"] if keep_line else []) + list(carry)
    parsed = _split_once(lines.select(*lineage, "line", *carry), [*LINEAGE, *extra]).select(
        *LINEAGE, *extra, *[raw(n).alias(n) for n in SECTION_FIELDS],
        *[F.get(F.col("_fields"), layout.fieldNames().index(n)).alias(n) for n in more_fields],
    )
    return parsed.select(
        *LINEAGE,
        *SECTION_FIELDS,
        season_of("semester").alias("season"),
        year_of("semester").alias("year"),
        building_of("location").alias("building"),
        *extra,
        *more_fields,
    )


def department_lines(lines: DataFrame, dept: str) -> DataFrame:
    """Wide-layout lines that can belong to department ``dept``, tested before parsing.

    A line whose department field is exactly ``dept`` contains ``,dept,``:
    the field sits between the third and fourth commas whenever the line is
    long enough to carry an enrollment. The substring test is far cheaper
    than splitting, so lines of other departments are never parsed. It only
    narrows the input; the exact department match still follows.
    """
    return lines.filter(F.col("line").contains(f",{dept},"))


def wide_sections(lines: DataFrame) -> DataFrame:
    """Section rows of a wide-layout lines DataFrame."""
    return parse_sections(lines, WIDE_LAYOUT)


def narrow_sections(lines: DataFrame) -> DataFrame:
    """Section rows of a narrow-layout lines DataFrame."""
    return parse_sections(lines, NARROW_LAYOUT)


def read_wide_schedule(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a wide-layout extract (a lines table, or raw text with ``fmt='text'``) into sections."""
    lines = read_text_lines(spark, path) if fmt == "text" else read_lines(spark, path)
    return wide_sections(lines)


def read_narrow_schedule(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a narrow-layout extract (a lines table, or raw text with ``fmt='text'``) into sections."""
    lines = read_text_lines(spark, path) if fmt == "text" else read_lines(spark, path)
    return narrow_sections(lines)


def unusable(sections: DataFrame) -> Column:
    """True for a section row no report can use.

    Every report needs a year and an enrollment; the loosest enrollment rule
    any report applies is an optional sign then ASCII digits within 32 bits.
    Headers, empty lines and short lines all fail this.
    """
    return F.col("year").isNull() | signed_int("enrolled_raw").isNull()


def line_rejects(lines: DataFrame, layout: T.StructType) -> DataFrame:
    """Lines of ``layout`` that feed no report, as given: ``batch_id, file_name, line_no, line``."""
    sections = parse_sections(lines, layout, keep_line=True)
    return sections.filter(unusable(sections)).select("batch_id", "file_name", "line_no", "line")
