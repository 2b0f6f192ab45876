"""Removal of lines that many documents repeat, such as menus, notices and licence texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType

from stridewise.llm.bloom import Bloom, first_longs, seen_twice
from stridewise.llm.tables import read_table
from stridewise.session import stored

LINE_SPACE = " \t\n\v\f\r"
LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
FILTER_LOG_BITS = 27


def line_digest(line: str, least_chars: int = LEAST_CHARS) -> bytes | None:
    """128-bit digest of a line without outer white space and ASCII case, None for a short line."""
    line = line.strip(LINE_SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= least_chars else None


def _line_digests(text: Column) -> Column:
    """The distinct digests of a text's lines."""

    @F.arrow_udf(ArrayType(BinaryType()))
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([list({d for line in (text or "").split("\n") if (d := line_digest(line))}) for text in texts.to_pylist()], pa.list_(pa.binary()))

    return digests(text)


def _suspected(line: Column, twice) -> Column:
    """Whether a digest may occur twice, by the broadcast filter ``twice``."""

    @F.arrow_udf(BooleanType())
    def suspected(lines: pa.Array) -> pa.Array:
        seen = Bloom(FILTER_LOG_BITS, np.frombuffer(twice.value, np.uint8))
        return pa.array(seen.has(first_longs(lines)))

    return suspected(line)


def _without_lines(text: Column, dropped: Column) -> Column:

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def without(texts: pa.Array, drops: pa.Array) -> pa.Array:
        rows = []
        for one, drop in zip(texts.to_pylist(), drops.to_pylist(), strict=True):
            lines, drop = (one or "").split("\n"), set(drop or ())
            kept = [line for line in lines if line_digest(line) not in drop] if drop else lines
            rows.append({"text": "\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    return without(text, dropped)


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with shortened ``text``, the number of lines before, ``n_lines``, and ``n_dropped``.

    A line of at least 20 characters that at least 3 documents hold stays only
    in the largest ``doc_id`` that holds it.  Outer ASCII white space and ASCII
    case make no difference.  A missing text counts as one empty line and
    becomes an empty text.  Rows without ``doc_id`` keep their lines and don't
    count; rows that share a ``doc_id`` count as one document.

    Only lines that two Bloom filters suspect to be repeats are shuffled.
    """
    spark = documents.sparkSession
    lines = stored(documents.where("doc_id is not null").select("doc_id", F.explode(_line_digests(F.col("text"))).alias("line")), "lines")
    twice = spark.sparkContext.broadcast(seen_twice(lines.select("line"), FILTER_LOG_BITS))

    suspects = stored(lines.where(_suspected(F.col("line"), twice)), "suspected-lines")
    # Every executor keeps a copy on its disk for as long as it may be needed.
    twice.destroy()
    repeated = suspects.groupBy("line").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= LEAST_DOCUMENTS)
    dropped = suspects.join(repeated, "line").where("doc_id < keeper").groupBy("doc_id").agg(F.collect_set("line").alias("_dropped"))
    columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return (
        documents.select(*columns)
        .join(dropped, "doc_id", "left")
        .withColumn("_kept", _without_lines(F.col("text"), F.col("_dropped")))
        .select(*(F.col("_kept.text").alias("text") if c == "text" else c for c in columns), "_kept.n_lines", "_kept.n_dropped")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses as repeats, and a digest of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
