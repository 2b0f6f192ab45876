"""Incremental ingest: new uploads and newly landed lines, one increment at a time.

Each increment has a watermark ``upto``: it sees the uploads made and the
lines landed up to that instant.  Only folders whose number of uploads or
lines has changed since they were last recomputed are recomputed, from all
their uploads and lines so far, so late lines, superseding uploads and files
that land with an old time stamp are handled.

The samples table is log-structured: increment ``k`` writes the full rows of
the folders it recomputed under ``out/increment=k/folder=<name>/`` and an
index entry per folder, including folders that end up with no rows.  The
current table is, per folder, the rows of its latest committed increment.
An increment commits by writing its progress entry last, so a job stopped
at any point resumes from the last committed increment and simply redoes
the interrupted one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridewise.operators import samples as sample_ops
from stridewise.plans.gait import GaitData
from stridewise.session import scratch_path, stored

INDEX = "folder string, uploads long, lines long, increment int"
PROGRESS = T.StructType([T.StructField("increment", T.IntegerType()), T.StructField("upto", T.TimestampType())])


class IncrementalIngest:
    """The incremental samples table at ``out`` with its bookkeeping at ``state``."""

    def __init__(self, spark: SparkSession, out: str, state: str):
        self.spark = spark
        self.out = out
        self.state = state

    def _progress_dir(self) -> str:
        return os.path.join(self.state, "progress")

    def _index_dir(self) -> str:
        return os.path.join(self.state, "index")

    def progress(self) -> DataFrame:
        """Committed increments and their watermarks."""
        try:
            return self.spark.read.schema(PROGRESS).parquet(self._progress_dir())
        except AnalysisException:
            return self.spark.createDataFrame([], PROGRESS)

    def last_committed(self) -> tuple[int, datetime | None]:
        row = self.progress().agg(F.max("increment").alias("k"), F.max("upto").alias("upto")).first()
        return (row["k"] or 0, row["upto"])

    def run(self, accel_rows: DataFrame, recording_files: DataFrame, upto: datetime | None) -> bool:
        """Runs the increment with watermark ``upto`` (``None``: all that has landed); False if it has nothing new."""
        k, done_upto = self.last_committed()
        if upto is not None and done_upto is not None and upto <= done_upto:
            return False
        increment = k + 1
        files = recording_files if upto is None else recording_files.where(F.col("uploaded_at") <= F.lit(upto))
        lines = accel_rows if upto is None else accel_rows.where(F.col("received_at") <= F.lit(upto))
        touched = stored(self._touched(files, lines), "touched-folders")
        if touched.isEmpty():
            return False
        data = GaitData.from_frames(lines, files, None, folders=touched.select("folder"))
        rows = data.samples.select(*sample_ops.SAMPLE_COLUMNS)
        (
            rows.repartition("folder", "recording")
            .sortWithinPartitions("folder", "recording", "sample_no")
            .write.mode("overwrite")
            .partitionBy("folder")
            .parquet(os.path.join(self.out, f"increment={increment}"))
        )
        touched.withColumn("increment", F.lit(increment)).write.mode("overwrite").parquet(
            os.path.join(self._index_dir(), f"increment={increment}")
        )
        # Without a watermark, later runs continue after what was really there.
        stamp = upto or max(filter(None, (files.agg(F.max("uploaded_at")).first()[0], lines.agg(F.max("received_at")).first()[0])), default=None)
        self.spark.createDataFrame([(increment, stamp)], PROGRESS).write.mode("overwrite").parquet(
            os.path.join(self._progress_dir(), f"increment={increment}")
        )
        return True

    def _touched(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """Folders with other numbers of uploads or lines than when they were last recomputed."""
        uploads = files.groupBy("folder").agg(F.count("*").alias("uploads"))
        landed = lines.groupBy("folder").agg(F.count("*").alias("lines"))
        zero = F.lit(0).cast("long")
        now = uploads.join(landed, "folder", "full").select("folder", F.coalesce("uploads", zero).alias("uploads"), F.coalesce("lines", zero).alias("lines"))
        return now.join(self._latest(), ["folder", "uploads", "lines"], "left_anti")

    def _latest(self) -> DataFrame:
        """The last committed index entry of each folder."""
        try:
            index = self.spark.read.schema(INDEX).parquet(self._index_dir())
        except AnalysisException:
            index = self.spark.createDataFrame([], INDEX)
        committed = index.join(self.progress().select("increment"), "increment", "left_semi")
        entry = F.max_by(F.struct("uploads", "lines", "increment"), "increment").alias("entry")
        return committed.groupBy("folder").agg(entry).select("folder", "entry.*")

    def current(self) -> DataFrame:
        """The samples table as of the last committed increment."""
        schema = self.spark.read.parquet(self.out).schema
        # Folder names made of digits are names, not numbers.
        schema = T.StructType([T.StructField("folder", T.StringType()) if field.name == "folder" else field for field in schema])
        rows = self.spark.read.schema(schema).parquet(self.out)
        return rows.join(self._latest(), ["folder", "increment"], "left_semi").select(*sample_ops.SAMPLE_COLUMNS)


def upload_watermarks(recording_files: DataFrame, increments: int) -> list[datetime]:
    """Watermarks that split the uploads, in upload time, into about ``increments`` equal parts.

    The cut points come from a quantile sketch; only they reach the driver.
    """
    cuts = [i / increments for i in range(1, increments)]
    if not cuts:
        return []
    micros = recording_files.select(F.unix_micros("uploaded_at").cast("double").alias("t"))
    marks = micros.approxQuantile("t", cuts, 0.001)
    return sorted({datetime.fromtimestamp(m / 1e6, tz=timezone.utc).replace(tzinfo=None) for m in marks})


def run_increments(
    ingest: IncrementalIngest, accel_rows: DataFrame, recording_files: DataFrame, watermarks: Iterable[datetime]
) -> DataFrame:
    """Runs the increments up to each watermark and a final one over everything."""
    for upto in list(watermarks) + [None]:
        ingest.run(accel_rows, recording_files, upto)
    return ingest.current()


# Increments the registered query splits the uploads into, before the final one.
QUERY_INCREMENTS = 4


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The samples table built by increments over the landing tables of ``root``.

    Bookkeeping and output go to a fresh folder under the session's
    checkpoint folder.
    """
    from stridewise.sources import tables

    base = scratch_path(spark, "incremental-ingest")
    ingest = IncrementalIngest(spark, os.path.join(base, "samples"), os.path.join(base, "state"))
    files = tables.recording_files(spark, root)
    marks = upload_watermarks(files, QUERY_INCREMENTS)
    return run_increments(ingest, tables.accel_rows(spark, root), files, marks)
