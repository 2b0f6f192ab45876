"""Daily intake: what came in each day, and the stored tables it leads to.

A run takes in all days after the last finished one.  It keeps the tables of
current uploads and of quarantined lines, and logs each day's state, as known
on that day.  New lines are read once and counted per file and day; older
lines are read again only for files whose state has changed.

Tables are written as a new version, which counts once its last entry, the
finished day, is there.  A run that was stopped leaves nothing that counts,
and the next one does its days again.
"""

from __future__ import annotations

import os
from datetime import date, datetime, time, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridewise.plans.quality import axes_missing, unusable_lines
from stridewise.session import scratch_path, stored
from stridewise.sources import catalog, tables

STATES = ("unknown_lines", "superseded_lines", "faulty_lines", "usable_lines")
FINISHED = "version int, day date"


def utc_day(timestamp: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def within(rows: DataFrame, timestamp: str, after: date | None, upto: date | None) -> DataFrame:
    """Rows of the days after ``after`` up to ``upto``; a missing limit is none."""
    starts = [day and datetime.combine(day + timedelta(days=1), time(), timezone.utc) for day in (after, upto)]
    rows = rows if starts[0] is None else rows.where(F.col(timestamp) >= F.lit(starts[0]))
    return rows if starts[1] is None else rows.where(F.col(timestamp) < F.lit(starts[1]))


def upload_days(uploads: DataFrame) -> DataFrame:
    """``file_id``, the day it came in, ``known``, the day of the next upload of its name, ``replaced``, and whether it is the ``first``."""
    order = Window.partitionBy("folder", "file_name").orderBy("uploaded_at", "file_id")
    return uploads.select("file_id", utc_day("uploaded_at").alias("known"), F.lead(utc_day("uploaded_at")).over(order).alias("replaced"), F.lag("file_id").over(order).isNull().alias("first"))


def daily_log(counts: DataFrame, days: DataFrame) -> DataFrame:
    """What came in each day, and how many uploads and lines were in which state at its end.

    ``counts`` has the ``lines`` and the ``faulty`` ones of each ``file_id`` and
    ``day``, and ``days`` comes from :func:`upload_days`.  Each file's lines
    enter a state on some day and may leave it on a later one; the sum of all
    such changes up to a day is its state.
    """
    arrived, known, replaced, n, faulty = map(F.col, ("day", "known", "replaced", "lines", "faulty"))
    settled = F.greatest(arrived, known)
    early, late = known.isNull() | (known > arrived), replaced > settled
    superseded = F.coalesce(replaced <= settled, F.lit(False))

    def change(when: Column, day: Column, **by: Column) -> Column:
        return F.when(when, F.struct(day.alias("day"), *[by.get(name, F.lit(0)).cast("long").alias(name) for name in ("new_uploads", "new_lines", "current_uploads", *STATES)]))

    of_lines = F.array(
        change(F.lit(True), arrived, new_lines=n),
        change(early, arrived, unknown_lines=n),
        change(known > arrived, known, unknown_lines=-n),
        change(known.isNotNull() & superseded, settled, superseded_lines=n),
        change(known.isNotNull() & ~superseded, settled, faulty_lines=faulty, usable_lines=n - faulty),
        change(late, replaced, superseded_lines=n, faulty_lines=-faulty, usable_lines=faulty - n),
    )
    of_uploads = F.array(change(F.lit(True), known, new_uploads=F.lit(1), current_uploads=F.col("first").cast("int")))
    both = counts.join(days, "file_id", "left").select(F.explode(of_lines).alias("c")).unionByName(days.select(F.explode(of_uploads).alias("c")))
    came_in, kept = ["new_uploads", "new_lines"], ["current_uploads", *STATES]
    changes = both.where("c is not null").select("c.*").groupBy("day").agg(*[F.sum(name).alias(name) for name in (*came_in, *kept)])
    # One row a day, so a single task can add them up.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("day", *came_in, *[F.sum(name).over(upto).alias(name) for name in kept])


class DailyIntake:
    """The stored tables ``uploads``, ``quarantine``, ``log`` and ``counts`` below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _place(self, version: int, name: str) -> str:
        return os.path.join(self.path, f"version-{version}", name)

    def finished(self) -> tuple[int, date | None]:
        """The last complete version and the last day in it."""
        try:
            row = self.spark.read.schema(FINISHED).parquet(os.path.join(self.path, "version-*", "finished")).orderBy(F.desc("version")).first()
        except AnalysisException:
            row = None
        return (row.version, row.day) if row else (0, None)

    def table(self, name: str) -> DataFrame:
        """A table as of the last finished day."""
        return self.spark.read.parquet(self._place(self.finished()[0], name))

    def run(self, accel_rows: DataFrame, recording_files: DataFrame, upto: date | None = None) -> bool:
        """Takes in the days after the last finished one, up to ``upto`` or all there are; False if nothing came in."""
        version, done = self.finished()
        new_lines, new_uploads = (within(rows, stamp, done, upto) for rows, stamp in ((accel_rows, "received_at"), (recording_files, "uploaded_at")))
        lines = new_lines.select("file_id", "line_no", utc_day("received_at").alias("day"), (axes_missing(new_lines) > 0).alias("bad")).distinct()
        new = stored(lines.groupBy("file_id", "day").agg(F.count("*").alias("lines"), F.count_if("bad").alias("faulty")), "new-lines")
        last = new.select("day").union(new_uploads.select(utc_day("uploaded_at"))).agg(F.max("day")).first()[0]
        if last is None:
            return False

        uploads = within(recording_files, "uploaded_at", None, last)
        days = stored(upload_days(uploads), "upload-days")
        changed = days.where(F.greatest("known", "replaced") > F.lit(done)) if done else days
        changed = stored(changed.select("file_id").union(new.select("file_id")).distinct(), "changed-files")
        quarantine = unusable_lines(within(accel_rows, "received_at", None, last).join(changed, "file_id", "left_semi"), uploads)
        counts = new
        if version:
            counts = self.table("counts").unionByName(new)
            quarantine = self.table("quarantine").join(changed, "file_id", "left_anti").unionByName(quarantine)
        log = daily_log(counts, days)
        if version:
            log = self.table("log").unionByName(log.where(F.col("day") > F.lit(done)))
        landed = counts.groupBy("file_id").agg(F.sum("lines").alias("n_lines"))
        current = catalog.latest_per_name(uploads).join(landed, "file_id", "left").select("folder", "file_name", "file_id", "uploaded_at", "n_uploads", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))
        for name, table in {"counts": counts, "quarantine": quarantine, "log": log, "uploads": current}.items():
            table.write.mode("overwrite").parquet(self._place(version + 1, name))
        self.spark.createDataFrame([(version + 1, last)], FINISHED).write.mode("overwrite").parquet(self._place(version + 1, "finished"))
        return True


def daily_intake(spark: SparkSession, root: str) -> DataFrame:
    """The log of every day of the landing tables, taken in below the session's checkpoint folder."""
    intake = DailyIntake(spark, scratch_path(spark, "daily-intake"))
    intake.run(tables.accel_rows(spark, root), tables.recording_files(spark, root))
    return intake.table("log")
