"""Detector results as of a point in time: report requests and verdict history.

A request for a user's report is answered from the uploads made up to the
request time only, and the history lists the verdict a folder had right
after each upload.  Both evaluate the detector on *snapshots*: snapshot
``r`` of a folder holds, per file name, the latest of the folder's first
``r`` uploads (ranked by upload time, then file id).

Recomputing every snapshot from its lines would copy a folder's data once
per upload.  Instead:

* a recording (all current uploads with one key) only changes when an
  upload with that key arrives, so each *version* of a recording is low-pass
  filtered and sliced once, from the lines of its member uploads;
* snapshots are attached afterwards, at the level of slice statistics,
  which are twenty times smaller than the samples;
* which versions and snapshots an upload belongs to are contiguous rank
  ranges, enumerated with ``sequence`` rather than by pairing uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridewise.operators import filtering, samples, slices
from stridewise.plans.gait import decide, detection_table, evaluate, series_lengths, shared
from stridewise.sources import catalog, tables

SCOPE = ["folder", "snapshot"]
VERSIONED = ("version",)


def ranked_uploads(recording_files: DataFrame, folders: DataFrame) -> DataFrame:
    """Uploads of ``folders`` with ``upload_rank`` from 1 by ``(uploaded_at, file_id)``.

    ``as_of_rank`` is the snapshot right after the upload: the largest rank
    uploaded at the same instant or earlier.
    """
    uploads = recording_files.join(folders, "folder", "left_semi").select(
        "folder", "file_id", "file_name", "uploaded_at"
    )
    order = Window.partitionBy("folder").orderBy("uploaded_at", "file_id")
    same_instant = Window.partitionBy("folder", "uploaded_at")
    return (
        uploads.withColumn("upload_rank", F.row_number().over(order))
        .withColumn("as_of_rank", F.max("upload_rank").over(same_instant))
        .withColumn("recording", catalog.stem(F.col("file_name")))
        .withColumn("side", catalog.side_of(F.col("recording")))
    )


def recording_versions(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of every recording version, and the snapshots each version belongs to.

    Version ``j`` of a key is the state right after the key's ``j``-th upload;
    its members are, per file name, the latest upload of that name so far.
    Returns ``(members, validity)``: ``members`` maps ``(folder, recording,
    version)`` to member ``file_id`` with ``side``; ``validity`` maps it to
    every snapshot rank in which it is the current version.
    """
    by_key = Window.partitionBy("folder", "recording").orderBy("upload_rank")
    whole_key = Window.partitionBy("folder", "recording")
    by_name = Window.partitionBy("folder", "file_name").orderBy("upload_rank")
    indexed = (
        uploads.withColumn("version", F.row_number().over(by_key))
        .withColumn("n_versions", F.count(F.lit(1)).over(whole_key))
        .withColumn("next_rank", F.lead("upload_rank").over(by_key))
    )
    # An upload stays current for its name until the next upload of the same name.
    named = indexed.withColumn("replaced_at_version", F.lead("version").over(by_name))
    last_version = F.coalesce(F.col("replaced_at_version") - 1, F.col("n_versions"))
    members = named.select(
        "folder",
        "recording",
        "side",
        "file_id",
        F.explode(F.sequence(F.col("version"), last_version)).alias("version"),
    )
    folder_end = Window.partitionBy("folder")
    last_snapshot = F.coalesce(F.col("next_rank") - 1, F.col("last_rank"))
    validity = indexed.withColumn("last_rank", F.max("upload_rank").over(folder_end)).select(
        "folder",
        "recording",
        "version",
        F.explode(F.sequence(F.col("upload_rank"), last_snapshot)).alias("snapshot"),
    )
    return members, validity


def evaluate_snapshots(spark: SparkSession, root: str, snapshots: DataFrame, folders: DataFrame):
    """Detector decisions for every ``(folder, snapshot)`` row of ``snapshots``.

    ``folders`` are the user folders involved.  A snapshot rank of 0 stands
    for "no upload yet" and evaluates to no data.
    """
    accel = tables.accel_rows(spark, root)
    uploads = ranked_uploads(tables.recording_files(spark, root), folders)
    members, validity = recording_versions(uploads)
    validity = validity.join(snapshots, ["folder", "snapshot"], "left_semi")
    # Versions no snapshot needs are not computed at all.
    needed = validity.select("folder", "recording", "version").distinct()
    members = members.join(needed, ["folder", "recording", "version"], "left_semi")

    sample_rows = samples.samples_table(accel, members, VERSIONED)
    prepared = samples.prepared_series(sample_rows, VERSIONED)
    keys = ("folder", "recording", "version")
    filtered = filtering.lowpass(prepared, keys=(*keys, "side"))
    # One pass over the versions' samples gives slice statistics and recording counts.
    summaries = shared(
        slices.slice_stats(filtered, (*keys, "side"))
        .withColumn("row_kind", F.lit("slice"))
        .unionByName(
            samples.recording_counts(sample_rows, VERSIONED).withColumn("row_kind", F.lit("recording")),
            allowMissingColumns=True,
        )
    )
    slice_table = summaries.where(F.col("row_kind") == "slice").select(
        *keys, "side", "axis", "slice_id", "n", "variance", "n_values"
    )
    counts = summaries.where(F.col("row_kind") == "recording").select(*keys, "side", "n_samples")
    series = series_lengths(slice_table, keys)

    def scoped(df: DataFrame) -> DataFrame:
        return df.join(validity, list(keys)).drop("version")

    usable = counts.where(F.col("n_samples") > samples.HEAD_TRIM).select(*keys, "side")
    recordings = scoped(usable).withColumn("kind", F.lit("user"))
    ev = evaluate(scoped(slice_table), scoped(series), recordings, SCOPE)
    return decide(ev, snapshots.select(*SCOPE).distinct())


def _user_folders(spark: SparkSession, root: str) -> DataFrame:
    return tables.folders_of_kind(tables.datasets(spark, root), "user")


def report_requests_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every report request answered from the uploads made up to its time."""
    requests = tables.report_requests(spark, root).select("request_id", "dataset_id", "requested_at")
    datasets = tables.datasets(spark, root).select("dataset_id", "folder", "kind")
    users = _user_folders(spark, root)
    uploads = ranked_uploads(tables.recording_files(spark, root), users)

    known = requests.join(datasets, "dataset_id", "left")
    is_user = F.col("kind") == "user"
    user_requests = known.where(is_user).select("request_id", "folder", "requested_at")
    # The snapshot of a request: the largest upload rank at or before its time.
    marks = uploads.select("folder", F.col("uploaded_at").alias("at"), "upload_rank", F.lit(0).alias("order"))
    asks = user_requests.select(
        "folder",
        F.col("requested_at").alias("at"),
        F.lit(None).cast("int").alias("upload_rank"),
        F.lit(1).alias("order"),
        "request_id",
    )
    timeline = marks.withColumn("request_id", F.lit(None).cast("bigint")).unionByName(asks)
    running = Window.partitionBy("folder").orderBy("at", "order").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        timeline.withColumn("snapshot", F.coalesce(F.max("upload_rank").over(running), F.lit(0)))
        .where(F.col("request_id").isNotNull())
        .select("request_id", "folder", "snapshot")
    )
    dec = evaluate_snapshots(spark, root, placed.select("folder", "snapshot").distinct(), users)
    answers = detection_table(dec, SCOPE)
    status = (
        F.when(F.col("folder").isNull(), F.lit("unknown_dataset"))
        .when(~is_user | F.col("kind").isNull(), F.lit("not_user"))
        .when(F.col("snapshot") == 0, F.lit("no_data"))
        .otherwise(F.lit("ok"))
    )
    return (
        known.join(placed, ["request_id", "folder"], "left")
        .join(answers, SCOPE, "left")
        .select(
            "request_id",
            "dataset_id",
            "requested_at",
            status.alias("status"),
            "verdict",
            "conclusive",
            "finding_x",
            "finding_y",
            "finding_z",
        )
    )


def symmetry_history(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of every user folder right after each of its uploads."""
    users = _user_folders(spark, root)
    uploads = ranked_uploads(tables.recording_files(spark, root), users)
    snapshots = uploads.select("folder", F.col("as_of_rank").alias("snapshot")).distinct()
    answers = detection_table(evaluate_snapshots(spark, root, snapshots, users), SCOPE)
    return uploads.withColumn("snapshot", F.col("as_of_rank")).join(answers, SCOPE).select(
        "folder",
        "file_id",
        "uploaded_at",
        F.col("upload_rank").cast("int").alias("upload_rank"),
        "verdict",
        "conclusive",
        "finding_x",
        "finding_y",
        "finding_z",
    )


def verdict_changes(spark: SparkSession, root: str) -> DataFrame:
    """Uploads after which a user folder's verdict flipped."""
    history = symmetry_history(spark, root)
    order = Window.partitionBy("folder").orderBy("upload_rank")
    return (
        history.withColumn("previous_verdict", F.lag("verdict").over(order))
        .where(F.col("previous_verdict").isNotNull() & (F.col("previous_verdict") != F.col("verdict")))
        .select("folder", "file_id", "uploaded_at", "previous_verdict", "verdict")
    )
