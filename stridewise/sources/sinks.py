"""Writers of the job outputs: p-value CSV files, report texts, tables.

Every writer replaces the earlier output of the folders it writes and
leaves other folders' files alone.
"""

from __future__ import annotations

import os
import re
import uuid

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PVALUE_COLUMNS = ["normal_X", "normal_Y", "normal_Z", "injury_X", "injury_Y", "injury_Z"]


def write_pvalue_files(table: DataFrame, path: str, folders: DataFrame | None = None) -> None:
    """One CSV file per study folder: a header line, then one line per pair in pair order.

    Written to ``path/folder=<name>/p-values.csv``; a missing p-value is an
    empty field and neither the folder nor the pair number is a column of the
    file.  ``folders`` names folders that get a file even without pairs, so
    that an earlier one doesn't outlive its recordings.  A folder has one line
    per pair, far fewer than it has samples.
    """
    cells = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PVALUE_COLUMNS])
    lines = F.transform(F.array_sort(F.collect_list(F.struct("pair_no", cells.alias("line")))), lambda pair: pair["line"])
    texts = table.groupBy("folder").agg(lines.alias("lines"))
    if folders is not None:
        texts = folders.select("folder").distinct().join(texts, "folder", "left")
    header = F.array(F.lit(",".join(PVALUE_COLUMNS)))
    whole = F.concat(F.array_join(F.concat(header, F.coalesce("lines", F.array().cast("array<string>"))), "\n"), F.lit("\n"))
    write_texts(texts.select("folder", whole.alias("text")), path, "p-values.csv")


def _folder_dir(root: str, folder: str) -> str:
    """A folder's output directory; characters that paths give a meaning are escaped as in partitioned tables."""
    escaped = re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda found: f"%{ord(found[0]):02X}", folder)
    return f"{root.rstrip('/')}/folder={escaped}"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark would write it to; a local path stays plain."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()
    return re.sub("^file:/+", "/", full)


def file_system(path: str):
    """The Arrow file system of a :func:`qualified` path, and the path within it."""
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_texts(texts: DataFrame, path: str, name: str) -> None:
    """Writes each folder's ``text`` to ``path/folder=<folder>/<name>``, replacing it.

    The file holds exactly the text.  Tasks write through the Arrow
    file-system layer (local, HDFS or object stores), first to a unique
    temporary name and then by rename, so a retried task rewrites the same
    file whole.
    """
    path = qualified(texts.sparkSession, path)

    def write(batches):
        filesystem, base = file_system(path)
        for pdf in batches:
            out = []
            for folder, text in zip(pdf["folder"], pdf["text"]):
                target_dir = _folder_dir(base, folder)
                filesystem.create_dir(target_dir, recursive=True)
                target = f"{target_dir}/{name}"
                staging = f"{target_dir}/.{name}-{uuid.uuid4().hex}.tmp"
                data = text.encode("utf-8")
                with filesystem.open_output_stream(staging) as stream:
                    stream.write(data)
                filesystem.move(staging, target)
                out.append((folder, target, len(data)))
            yield pd.DataFrame(out, columns=["folder", "file", "n_bytes"])

    manifest = texts.select("folder", "text").mapInPandas(write, "folder string, file string, n_bytes long")
    manifest.write.format("noop").mode("overwrite").save()


def write_report_files(reports: DataFrame, path: str) -> None:
    """Writes each folder's report to ``path/folder=<name>/report.txt``, replacing it."""
    write_texts(reports.select("folder", F.col("report").alias("text")), path, "report.txt")


def report_file(path: str, folder: str) -> str:
    """Where :func:`write_report_files` puts a folder's report on a local file system."""
    return os.path.join(_folder_dir(path, folder), "report.txt")


def write_table(df: DataFrame, path: str, partition_by: str = "folder") -> None:
    """A Parquet table partitioned by ``partition_by``; written partitions are replaced."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )

