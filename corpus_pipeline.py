"""Makes a training corpus: drops toxic documents, repeated lines and near-duplicates, then packs what stays.

``run`` applies ``STAGES`` to the documents of a folder.  Each stage works on
the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.llm.line_dedup import drop_repeated_lines
from stridewise.llm.ngram_join import near_duplicates
from stridewise.llm.packing import encode_documents, place_pieces
from stridewise.llm.tables import read_table
from stridewise.llm.toxicity import fit_toxicity, score_toxicity
from stridewise.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score_toxicity(F.col("text"), model)["score"] < 0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that stay in another one."""
    shorter = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return shorter.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row from each group of near-duplicates: that of the smallest id, or any if none has one."""
    # Ids can be missing or repeated, so each row gets a number that the stored table keeps.
    rows = stored(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    key = F.struct(F.isnull("document.doc_id").alias("missing"), "document.doc_id", "number").alias("doc_id")
    copies = near_duplicates(rows.select(key, "document.text")).where("component_id < doc_id").select("doc_id.number")
    return rows.join(copies, "number", "left_anti").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces and their places in training sequences."""
    return place_pieces(stored(encode_documents(docs), "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus made from the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
