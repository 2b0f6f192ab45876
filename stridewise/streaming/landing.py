"""Structured Streaming over the landing folder of recording lines.

Landed lines arrive as Parquet files in a landing folder, in arrival order.
These jobs read that folder as a stream and keep derived tables current:

* :func:`dedup_landing` appends every line exactly once to a deduplicated
  landing table, however late or often it is delivered;
* :func:`arrival_monitor` counts lines per folder and arrival hour;
* :func:`refresh_recordings` keeps each recording's filtered series current;
* :func:`refresh_detector` keeps every user folder's verdict current.

Progress lives in the checkpoint folder, so a stopped job resumes where it
left off.  The refresh jobs recompute a recording from all its lines so far
whenever a micro-batch touches it.  Their tables are log-structured: each
micro-batch writes what it recomputed to a folder of its own, and the newest
rows of each key count, which makes a replayed micro-batch harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stridewise.plans import detector
from stridewise.plans.gait import REC, GaitData
from stridewise.session import stored
from stridewise.sources import catalog

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("time", T.StringType()),
        T.StructField("x_axis", T.FloatType()),
        T.StructField("y_axis", T.FloatType()),
        T.StructField("z_axis", T.FloatType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _use_rocksdb(spark: SparkSession) -> None:
    # Keyed state of the deduplication grows with distinct lines; RocksDB keeps it on local disk.
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def dedup_landing(spark: SparkSession, landing_dir: str, table: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Appends each distinct ``(file_id, line_no)`` line once to the Parquet ``table``.

    Repeated deliveries are exact copies, so the first one seen is kept and
    later ones are dropped whenever they arrive; no watermark is set, so no
    line is ever too late.  The file sink's commit log and the checkpoint
    make restarts exactly-once.
    """
    _use_rocksdb(spark)
    return (
        landing_stream(spark, landing_dir, files_per_batch)
        .dropDuplicates(["file_id", "line_no"])
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def arrival_monitor(spark: SparkSession, landing_dir: str, table: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Lines and distinct uploads per folder and hour of arrival, rewritten each micro-batch.

    Every row counts, repeats included; without a watermark no row is late.
    """
    counts = (
        landing_stream(spark, landing_dir, files_per_batch)
        .groupBy("folder", F.window("received_at", "1 hour").alias("window"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.collect_set("file_id").alias("files"))
        .select(
            "folder",
            F.col("window.start").alias("window_start"),
            "n_rows",
            F.size("files").cast("bigint").alias("n_files"),
        )
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def _lines_so_far(spark: SparkSession, lines_dir: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(lines_dir)


def _write_batch(df: DataFrame, table: str, epoch_id: int) -> None:
    # One folder per micro-batch: a replayed batch rewrites its own folder only.
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch={epoch_id}"))


def _replace_rows(rows: DataFrame, keys: DataFrame, table: str, epoch_id: int) -> None:
    """Makes ``rows`` the rows of all ``keys`` in ``table``, also of keys that have none any more."""
    _write_batch(rows, os.path.join(table, "rows"), epoch_id)
    _write_batch(keys, os.path.join(table, "keys"), epoch_id)


def _touched_uploads(batch: DataFrame, recording_files: DataFrame) -> DataFrame:
    """All uploads to the recordings that have lines in ``batch``."""
    keyed = recording_files.withColumn("recording", catalog.stem(F.col("file_name")))
    touched = keyed.join(batch.select("file_id").distinct(), "file_id", "left_semi").select(*REC).distinct()
    return keyed.join(touched, list(REC), "left_semi")


def refresh_recordings(
    spark: SparkSession,
    landing_dir: str,
    recording_files: DataFrame,
    datasets: DataFrame,
    work_dir: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keeps the filtered series of every recording current as its lines land.

    Each micro-batch stores its lines under ``work_dir``, then recomputes the
    filtered series of every recording it touched from all lines so far and
    replaces them in ``table`` (see :func:`read_table`).
    """
    lines_dir = os.path.join(work_dir, "lines")

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        _write_batch(batch, lines_dir, epoch_id)
        uploads = stored(_touched_uploads(batch, recording_files), "touched-uploads")
        data = GaitData.from_frames(_lines_so_far(spark, lines_dir), uploads, datasets)
        series = data.filtered.select(*REC, "axis", "pos", "value")
        _replace_rows(series, uploads.select(*REC).distinct(), table, epoch_id)

    return (
        landing_stream(spark, landing_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(refresh)
        .trigger(availableNow=True)
        .start()
    )


def refresh_detector(
    spark: SparkSession,
    landing_dir: str,
    recording_files: DataFrame,
    datasets: DataFrame,
    work_dir: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keeps every user folder's verdict and findings current as lines land.

    Recordings touched by a micro-batch are summarised again from all their
    lines so far.  Their folders are evaluated from the summaries of all their
    recordings, and replaced in ``table`` (see :func:`read_table`).
    """
    lines_dir, summaries = os.path.join(work_dir, "lines"), os.path.join(work_dir, "summaries")

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        _write_batch(batch, lines_dir, epoch_id)
        uploads = stored(_touched_uploads(batch, recording_files), "touched-uploads")
        new = GaitData.from_frames(_lines_so_far(spark, lines_dir), uploads, datasets, kinds=("user",))
        _replace_rows(new.summaries, uploads.select(*REC).distinct(), summaries, epoch_id)
        folders = datasets.where(F.col("kind") == "user").select("folder").distinct()
        if epoch_id > 0:
            # The first batch also settles user folders that never receive a line.
            folders = folders.join(uploads, "folder", "left_semi")
        current = read_table(spark, summaries).join(folders, "folder", "left_semi")
        data = GaitData.from_summaries(current, datasets, folders=folders)
        _replace_rows(detector.detection(data), folders, table, epoch_id)

    return (
        landing_stream(spark, landing_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(refresh)
        .trigger(availableNow=True)
        .start()
    )


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a table written by the refresh jobs: those of each key's newest micro-batch."""
    keys = spark.read.parquet(os.path.join(table, "keys"))
    names = [name for name in keys.columns if name != "batch"]
    newest = keys.groupBy(*names).agg(F.max("batch").alias("batch"))
    return spark.read.parquet(os.path.join(table, "rows")).join(newest, [*names, "batch"], "left_semi").drop("batch")
