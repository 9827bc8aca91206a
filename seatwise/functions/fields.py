"""Column expressions that turn raw schedule text into typed values.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs
inside whole-stage codegen on the executors; nothing is evaluated in Python.

Counts in the extracts are free text. Two validation rules exist, and the
reports deliberately differ in which one they apply:

* unsigned: ASCII digits only, value at most 2147483647 (``12``, ``007``);
  signs, spaces, decimals and other digit scripts are rejected.
* signed: an optional ``+``/``-`` followed by ASCII digits, within the
  signed 32-bit range (``+7`` and ``-3`` pass).

``try_cast`` alone is not enough for either rule: it trims spaces and accepts
signs, so every cast sits behind an anchored ASCII pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored on the true end of the text: Java's "$" would also match before a
# trailing line break, letting "12\r" through.
UNSIGNED_DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unsigned_int(c: Column | str) -> Column:
    """ASCII digits within 0..2147483647 as INT, else ``NULL``."""
    c = _col(c)
    return F.when(c.rlike(UNSIGNED_DIGITS), c.try_cast("int"))


def signed_int(c: Column | str) -> Column:
    """Optional sign then ASCII digits within the 32-bit range as INT, else ``NULL``."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def signed_long(c: Column | str) -> Column:
    """Optional sign then ASCII digits within the 64-bit range as BIGINT, else ``NULL``."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def season_of(semester: Column | str) -> Column:
    """Text of the semester before its first space; all of it when there is none."""
    return F.substring_index(_col(semester), " ", 1)


def year_of(semester: Column | str) -> Column:
    """Second space-separated piece of the semester as INT.

    ``Fall 2006`` gives 2006. ``Fall``, ``Fall TBD``, ``Unknown`` and
    ``Fall  2006`` (two spaces: the second piece is empty) give ``NULL``.
    """
    s = _col(semester)
    second_piece = F.when(F.instr(s, " ") > 0, F.substring_index(F.substring_index(s, " ", 2), " ", -1))
    return unsigned_int(second_piece)


def building_of(location: Column | str) -> Column:
    """Location text before its first space; all of it when there is none."""
    return F.substring_index(_col(location), " ", 1)


def unused_seats(capacity: Column | str, enrolled: Column | str) -> Column:
    """Capacity minus enrollment in 64 bits; negative when over-enrolled."""
    return _col(capacity).cast("bigint") - _col(enrolled).cast("bigint")


def truncated_utilization(enrolled: Column | str, capacity: Column | str) -> Column:
    """``(enrolled div capacity) * 100``: the quotient is truncated first.

    29 of 30 seats gives 0 and 65 of 30 gives 200. A zero capacity gives
    ``NULL`` instead of a division error.
    """
    return integer_divide(enrolled, capacity) * F.lit(100)


def integer_divide(a: Column | str, b: Column | str) -> Column:
    """Exact 64-bit integer division truncating toward zero; ``NULL`` for a zero divisor."""
    return F.call_function("div", _col(a).cast("bigint"), F.nullif(_col(b).cast("bigint"), F.lit(0)))


def fill_ratio(enrolled_total: Column | str, capacity_total: Column | str) -> Column:
    """``100 * enrolled / capacity`` as DOUBLE; ``NULL`` when capacity is 0."""
    return (F.lit(100.0) * _col(enrolled_total).cast("double")) / F.nullif(
        _col(capacity_total).cast("double"), F.lit(0.0)
    )


def utc_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    wall_clock = _col(ts).cast("timestamp_ntz")
    return F.year(F.convert_timezone(F.current_timezone(), F.lit("UTC"), wall_clock))
