"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import fresh_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a
    recomputation, and later steps share one computation of ``df``.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df``, marked for a broadcast join if it has at most ``max_rows`` (narrow) rows; else Spark chooses the join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def looked_up(rows: DataFrame, table: DataFrame, key: str, max_rows: int = 500_000, frequent: int = 100_000) -> DataFrame:
    """``rows`` with the columns of the ``table`` row that has their ``key`` (unique in ``table``), or nulls.

    A table of at most ``max_rows`` (narrow) rows is broadcast. Else only the keys that more than ``frequent`` rows share are,
    of which there is at most one for so many rows; so no task gets all rows of such a key.
    """
    if table.limit(max_rows + 1).count() <= max_rows:
        return rows.join(F.broadcast(table), key, "left")
    rows = staged(rows, "lookup-rows")
    shared = staged(rows.groupBy(key).count().where(F.col("count") > frequent).select(key).join(table, key, "left"), "lookup-frequent-keys")
    return rows.join(F.broadcast(shared), key).unionByName(rows.join(F.broadcast(shared.select(key)), key, "left_anti").join(table, key, "left"))
