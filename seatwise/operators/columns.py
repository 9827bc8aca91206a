"""Projections that add derived columns to a DataFrame.

Thin DataFrame-level forms of :mod:`seatwise.functions`, so report plans read
as a chain of named steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.fields import (
    building_of,
    season_of,
    signed_int,
    truncated_utilization,
    unsigned_int,
    unused_seats,
    year_of,
)
from seatwise.functions.keys import report_key, report_key_parts


def with_term(df: DataFrame) -> DataFrame:
    """Add ``season`` (first space-separated piece) and ``year`` (second, INT) of ``semester``."""
    return df.withColumns({"season": season_of("semester"), "year": year_of("semester")})


def with_building(df: DataFrame) -> DataFrame:
    """Add ``building``: the location up to its first space, or all of it."""
    return df.withColumn("building", building_of("location"))


def with_counts(df: DataFrame, rule: str = "unsigned", cols: tuple[str, ...] = ("enrolled", "capacity")) -> DataFrame:
    """Add INT ``enrolled``/``capacity`` from the raw text under ``rule`` (``unsigned`` or ``signed``).

    A count that fails the rule becomes ``NULL``; filters decide what to drop.
    """
    if rule not in ("unsigned", "signed"):
        raise ValueError("rule must be 'unsigned' or 'signed'")
    parse = unsigned_int if rule == "unsigned" else signed_int
    return df.withColumns({c: parse(f"{c}_raw") for c in cols})


def with_unused_seats(df: DataFrame) -> DataFrame:
    """Add ``unused_seats = capacity - enrolled`` in 64 bits, not clamped at zero."""
    return df.withColumn("unused_seats", unused_seats("capacity", "enrolled"))


def with_utilization(df: DataFrame) -> DataFrame:
    """Add ``utilization = (enrolled div capacity) * 100``, truncating before the multiply."""
    return df.withColumn("utilization", truncated_utilization("enrolled", "capacity"))


def with_year_span(df: DataFrame, year: str = "year") -> DataFrame:
    """Add ``year_from = year``, ``year_to = year + 1`` and the ``'2015-2016'`` label ``span``.

    ``year_to`` is ``NULL`` where ``year + 1`` leaves the INT range.
    """
    y = F.col(year)
    nxt = F.try_add(y, F.lit(1))
    return df.withColumns(
        {
            "year_from": y,
            "year_to": nxt,
            "span": F.concat(y.cast("string"), F.lit("-"), nxt.cast("string")),
        }
    )


def with_report_key(df: DataFrame, shape: str) -> DataFrame:
    """Add the rendered text ``key`` of ``shape`` (see :mod:`seatwise.functions.keys`)."""
    return df.withColumn("key", report_key(shape))


def split_report_key(df: DataFrame, shape: str, key: str = "key") -> DataFrame:
    """Add the dimension columns recovered from a saved ``key`` of ``shape``."""
    return df.withColumns(report_key_parts(key, shape))
