"""Token counts of whole texts, for length budgets and cost estimates."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stridewise.llm.pieces import PieceMemo, balanced, cut_before_words, strings
from stridewise.llm.tables import read_table, tokenizer_file

CONTEXT_TOKENS = 512


@functools.lru_cache(maxsize=2)
def _length_memos(definition: str) -> tuple[PieceMemo, PieceMemo]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def lengths(pieces: list[str]) -> list[int]:
        return [len(found) for found in tokenizer.encode_batch(pieces, add_special_tokens=False)]

    return PieceMemo(lengths), PieceMemo(lengths, prefix=" ")


def count_tokens(text: Column, definition: str) -> Column:
    """Number of tokens of each text under a byte-level tokenizer.

    ``definition`` is the content of the tokenizer's JSON file.  Arrow batches
    are worked off in slices of equal bytes, texts are cut before words, and
    only lengths come back.  Nothing is truncated or padded, and no begin or
    end token is added.  Missing and empty texts have 0 tokens.
    """

    @F.arrow_udf(LongType())
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        heads, words = _length_memos(definition)
        for batch in batches:
            counts: list[int] = []
            for part in balanced(batch):
                cut = [cut_before_words(one) for one in strings(part)]
                heads.learn([[head for head, _ in cut]])
                words.learn([rest for _, rest in cut])
                counts += [heads[head] + sum(map(words.__getitem__, rest)) for head, rest in cut]
            yield pa.array(counts, pa.int64())

    return lengths(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    definition = Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count_tokens(F.col("text"), definition).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
    )
