"""Versions of extract lines over the deliveries of their files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.plans.quality import current_lines


def line_versions(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, batch_id, valid_from, valid_to, line``: each text that a file line had, and when.

    A delivery is all rows of a file with one load time and batch, and replaces
    the one before it whole. A version is one text of a line number, unchanged
    over successive deliveries; it starts with the first of them
    (``batch_id``, ``valid_from``) and ends when the next delivery after them
    was loaded (``valid_to``, null for current lines). If a line number repeats
    within a delivery with different text, the text last in byte order counts.

    Deliveries are numbered first, which takes one row each. The lines are then
    shuffled once, by file and line number, for all further steps.
    """
    by_file = Window.partitionBy("file_name").orderBy("loaded_at", "batch_id")
    deliveries = lines.select("file_name", "loaded_at", "batch_id").distinct().select(
        F.col("file_name").alias("_file"), F.col("loaded_at").alias("valid_from"), F.col("batch_id").alias("_batch"),
        F.row_number().over(by_file).alias("delivery"), F.lead("loaded_at").over(by_file).alias("valid_to"),
    )
    same_delivery = (
        F.col("file_name").eqNullSafe(F.col("_file"))
        & F.col("loaded_at").eqNullSafe(F.col("valid_from"))
        & F.col("batch_id").eqNullSafe(F.col("_batch"))
    )
    place = ["file_name", "line_no"]
    delivered = (
        lines.join(deliveries, same_delivery)
        .select(*place, "batch_id", "valid_from", "valid_to", "delivery", "line")
        .repartition(*place)
        .groupBy(*place, "delivery", "batch_id", "valid_from", "valid_to").agg(F.max("line").alias("line"))
    )
    in_order = Window.partitionBy(*place).orderBy("delivery")
    goes_on = F.lag("line").over(in_order).eqNullSafe(F.col("line")) & (F.lag("delivery").over(in_order) == F.col("delivery") - 1)
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    version = delivered.withColumn("_starts", starts).withColumn("_version", F.sum("_starts").over(in_order))
    first = F.min(F.struct("delivery", "batch_id", "valid_from", "line")).alias("first")
    last = F.max(F.struct("delivery", "valid_to")).alias("last")
    return version.groupBy(*place, "_version").agg(first, last).select(
        *place, "first.batch_id", "first.valid_from", "last.valid_to", "first.line"
    )


def lines_as_of(lines: DataFrame, moment: dt.datetime) -> DataFrame:
    """The lines that were current at ``moment``, in the shape of ``lines``, as input for every report.

    They equal the versions with ``valid_from`` up to ``moment`` and ``valid_to`` after it, but need no history: later
    deliveries are skipped while the table is read.
    """
    return current_lines(lines.filter(F.col("loaded_at") <= F.lit(moment)))
