"""Running totals and quarantine kept current as extract files arrive.

Extract files land in a folder as Parquet lines tables. A Structured
Streaming file source picks up new files in arrival order; the same parsing,
row rules and grouped totals as the batch reports run on each micro-batch.

* Totals are a streaming aggregation in ``update`` mode. Spark keeps the
  running sums in its checkpointed state store, so a stopped query resumes
  from its last committed micro-batch without losing or double-counting
  rows. No watermark is set: a file loaded years after its semester still
  counts toward that semester.
* Each micro-batch appends the groups it changed, tagged with the batch
  number, to a Parquet changelog partitioned by that number. The current
  totals are the latest value of every group. A micro-batch replayed after a
  failure appends identical rows under the same number, so readers never see
  a double count. :func:`compact_running_totals` folds the changelog into a
  snapshot, after which reads skip the older changelog folders.
* Quarantined lines go to Spark's file sink, which commits each micro-batch
  exactly once through its own metadata log.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seatwise.sources.layouts import LINES_SCHEMA
from seatwise.sources.sinks import path_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def extract_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of an extract folder (or of one Parquet file) as files arrive.

    Files are taken oldest first, whatever their modification time: back-filled
    files often keep an old one, and by default Spark would skip them. ``max_files_per_trigger`` bounds each
    micro-batch; by default a trigger takes everything new.
    """
    reader = spark.readStream.schema(LINES_SCHEMA).option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or ".")


def _changelog_writer(changelog: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        (
            batch.withColumn("_epoch", F.lit(epoch).cast("bigint"))
            .write.mode("append")
            .partitionBy("_epoch")
            .parquet(changelog)
        )

    return write


def start_running_totals(
    totals: DataFrame, work_dir: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start keeping ``totals`` (a streaming aggregation) current under ``work_dir``.

    ``work_dir/checkpoint`` holds offsets and state; ``work_dir/changelog``
    receives the changed groups of every micro-batch. With ``available_now``
    the query processes what has arrived and stops; otherwise it runs every
    ``processing_time``.
    """
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(f"{work_dir}/changelog"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _log_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("_epoch", T.LongType(), True)])


def _latest_snapshot(spark: SparkSession, work_dir: str) -> int | None:
    snapshots = f"{work_dir}/snapshots"
    if not path_exists(spark, snapshots):
        return None
    row = spark.read.parquet(snapshots).select(F.max("_epoch")).first()
    return row[0] if row else None


def current_totals(
    spark: SparkSession, work_dir: str, keys: Iterable[str], values: Iterable[str], schema: T.StructType
) -> DataFrame:
    """The latest value of every group: the newest snapshot plus newer changelog entries.

    ``schema`` is the totals' schema, used when nothing has been written yet.
    Changelog folders older than the snapshot are pruned by their
    ``_epoch`` partition value and never read.
    """
    keys, values = list(keys), list(values)
    changelog = f"{work_dir}/changelog"
    if not path_exists(spark, changelog):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(_log_schema(schema)).parquet(changelog)
    snapshot_epoch = _latest_snapshot(spark, work_dir)
    if snapshot_epoch is not None:
        snapshot = spark.read.schema(_log_schema(schema)).parquet(f"{work_dir}/snapshots").filter(
            F.col("_epoch") == F.lit(snapshot_epoch)
        )
        log = snapshot.unionByName(log.filter(F.col("_epoch") > F.lit(snapshot_epoch)))
    latest = [F.max_by(F.col(v), F.struct(F.col("_epoch"), F.col(v))).alias(v) for v in values]
    return log.groupBy(*keys).agg(*latest).select(*[f.name for f in schema.fields])


def compact_running_totals(
    spark: SparkSession, work_dir: str, keys: Iterable[str], values: Iterable[str], schema: T.StructType
) -> int | None:
    """Write the current totals as a snapshot so later reads skip older changelog entries.

    Returns the micro-batch number the snapshot covers (``None`` when nothing
    has been written). Safe to run while the stream is stopped; snapshots are
    never rewritten, and the changelog itself is left in place.
    """
    changelog = f"{work_dir}/changelog"
    if not path_exists(spark, changelog):
        return None
    last = spark.read.schema(_log_schema(schema)).parquet(changelog).select(F.max("_epoch")).first()[0]
    if last is None or last == _latest_snapshot(spark, work_dir):
        return last
    totals = current_totals(spark, work_dir, keys, values, schema)
    (
        totals.withColumn("_epoch", F.lit(last).cast("bigint"))
        .write.mode("append")
        .partitionBy("_epoch")
        .parquet(f"{work_dir}/snapshots")
    )
    return last


def start_quarantine(
    rejects: DataFrame, work_dir: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append rejected lines to the Parquet file sink ``work_dir/quarantine``, exactly once."""
    writer = (
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work_dir}/quarantine")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_quarantine(spark: SparkSession, work_dir: str, schema: T.StructType) -> DataFrame:
    """Committed quarantine rows under ``work_dir``."""
    sink = f"{work_dir}/quarantine"
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)
