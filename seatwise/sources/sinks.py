"""Sinks: saved totals and reports as ``key<TAB>value`` text, and Parquet tables.

Rendering happens only here. Reports are ordered by the UTF-8 bytes of the
rendered key (Spark's binary string order), so ``ASL_...`` precedes
``AS_...``; sorting the dimension columns instead would give another order.

Every writer refuses an output folder that already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.keys import report_key


class OutputExistsError(FileExistsError):
    """Raised when a job would write into an output folder that already exists."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def ensure_absent(spark: SparkSession, *paths: str) -> None:
    """Fail before any work starts if one of ``paths`` already exists."""
    for path in paths:
        if path_exists(spark, path):
            raise OutputExistsError(f"output folder already exists: {path}")


def render_lines(df: DataFrame, shape: str, value: str) -> DataFrame:
    """``key, line`` rows: the key of ``shape`` and ``key<TAB>value`` as plain decimal."""
    key = report_key(shape)
    return df.select(
        key.alias("key"),
        F.concat(key, F.lit("\t"), F.col(value).cast("bigint").cast("string")).alias("line"),
    )


def sort_report(rendered: DataFrame) -> DataFrame:
    """Order rendered rows by the bytes of their key (a range-partitioned global sort)."""
    return rendered.orderBy(F.col("key").asc())


def report_lines(df: DataFrame, shape: str, value: str) -> DataFrame:
    """The single ``line`` column of a report in key order."""
    return sort_report(render_lines(df, shape, value)).select("line")


def _write_text(lines: DataFrame, path: str, single_file: bool) -> None:
    if single_file:
        # One output file: gather into one partition, then sort inside it.
        lines = lines.repartition(1).sortWithinPartitions("key")
    lines.select("line").write.mode("errorifexists").text(path)


def write_totals(df: DataFrame, path: str, shape: str, value: str, single_file: bool = False) -> None:
    """Save first-stage totals as reusable ``key<TAB>value`` text (key-sorted)."""
    _write_text(sort_report(render_lines(df, shape, value)), path, single_file)


def write_report(df: DataFrame, path: str, shape: str, value: str, single_file: bool = False) -> None:
    """Write a key-sorted ``key<TAB>value`` report; fails if ``path`` exists.

    The default writes one sorted file per range partition, whose
    concatenation in part order is the whole report. ``single_file`` gathers
    everything into one task, which suits only small reports.
    """
    _write_text(sort_report(render_lines(df, shape, value)), path, single_file)


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table (sections, quarantined lines, results); fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
