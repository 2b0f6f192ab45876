"""Recordings as people keep them: ``<path>/<folder>/<recording>.csv``.

Spark's file sources skip names that start with ``_`` or ``.`` and report
others percent-encoded.  Here tasks list the folders and read the files
through the Arrow file-system layer, so every file counts under its own name
and an empty folder is still a folder.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.session import stored
from stridewise.sources.sinks import file_system, qualified

FIELDS = ("time", "x_axis", "y_axis", "z_axis")
TASK_BYTES = 64 << 20
LINES_AT_ONCE = 20_000


def csv_folders(spark: SparkSession, path: str) -> DataFrame:
    """``folder``: the directories in ``path``, empty ones included."""
    filesystem, base = file_system(qualified(spark, path))
    found = filesystem.get_file_info(fs.FileSelector(base))
    return spark.createDataFrame([(info.base_name,) for info in found if info.type == fs.FileType.Directory], "folder string")


def csv_files(folders: DataFrame, path: str) -> DataFrame:
    """``folder``, ``file_name`` and ``bytes`` of every file that lies directly in one of ``folders``."""
    path = qualified(folders.sparkSession, path)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = file_system(path)
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                found = [info for info in filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}")) if info.type == fs.FileType.File]
                names, sizes = [info.base_name for info in found], [info.size for info in found]
                yield pa.RecordBatch.from_arrays([pa.array([folder] * len(found), pa.string()), pa.array(names, pa.string()), pa.array(sizes, pa.int64())], ["folder", "file_name", "bytes"])

    return folders.select("folder").mapInArrow(files, "folder string, file_name string, bytes long")


def fields(line: str) -> list[str | None]:
    """The four fields of a line; missing ones are None and further ones are left out."""
    cells = next(csv.reader([line]), []) if '"' in line else line.split(",")
    return [*cells, None, None, None, None][: len(FIELDS)]


def read_lines(files: DataFrame, path: str) -> DataFrame:
    """Every line of ``files`` as a landing row: file identity, ``line_no`` from 1, ``time`` and three axes.

    Empty lines count too.  Axis text that isn't a number becomes null.
    ``file_id`` is the file's path below ``path``, so the files of a folder
    have the order of their names.
    """
    spark = files.sparkSession
    path = qualified(spark, path)
    names = ["folder", "file_name", "line_no", *FIELDS]

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = file_system(path)
        for batch in batches:
            for folder, name in zip(batch.column("folder").to_pylist(), batch.column("file_name").to_pylist(), strict=True):
                with filesystem.open_input_stream(f"{base}/{folder}/{name}", compression=None) as stream:
                    text, done = io.TextIOWrapper(io.BufferedReader(stream), encoding="utf-8", errors="replace"), 0
                    while rows := [fields(line.rstrip("\n")) for _, line in zip(range(LINES_AT_ONCE), text)]:
                        numbers = pa.array(range(done + 1, done + len(rows) + 1), pa.int64())
                        same = [pa.array([value] * len(rows), pa.string()) for value in (folder, name)]
                        yield pa.RecordBatch.from_arrays([*same, numbers, *(pa.array(column, pa.string()) for column in zip(*rows, strict=True))], names)
                        done += len(rows)

    total = files.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    read = files.select("folder", "file_name").repartition(tasks, "folder", "file_name").mapInArrow(lines, "folder string, file_name string, line_no long, time string, x_axis string, y_axis string, z_axis string")
    return read.select(
        F.concat_ws("/", "folder", "file_name").alias("file_id"), "folder", "file_name", "line_no", "time", *[F.col(axis).try_cast("float").alias(axis) for axis in FIELDS[1:]]
    )


def csv_tables(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Landed lines, an upload catalog with one upload per file, and the folders, all of ``kind``."""
    folders = csv_folders(spark, path)
    files = stored(csv_files(folders, path), "csv-files")
    catalog = files.select(F.concat_ws("/", "folder", "file_name").alias("file_id"), "folder", "file_name", F.lit(0).cast("timestamp").alias("uploaded_at"))
    return stored(read_lines(files, path), "csv-lines"), catalog, folders.withColumn("kind", F.lit(kind))
