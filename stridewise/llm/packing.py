"""Packing of tokenized documents into training sequences of a fixed length.

Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces of each length, which stays small however many documents
there are.  Each planned bin stands for many sequences.  Spark then hands the
pieces out to the places of the plan by their rank among equal lengths.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stridewise.llm.pieces import PartMemo, PieceMemo, balanced, is_latin, latin_pattern, strings
from stridewise.llm.tables import read_table, tokenizer_file
from stridewise.session import stored

SEQUENCE_TOKENS = 2048
ID_BYTES = 4
# Ranks within a length are counted in bins; at most about so many bins exist.
MOST_RANK_BINS = 50_000


# Byte-level vocabularies write visible Latin-1 characters as themselves and the other bytes as U+0100 onwards.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_NAMES = {byte: 0x100 + n for n, byte in enumerate(sorted(set(range(0x100)).difference(VISIBLE)))}


class WordEncoder:
    """Ids of texts under a tokenizer that lower-cases, splits by a pattern and merges bytes.

    Its Unicode normalisation takes most of the time and changes nothing but
    the case of Latin-1 text.  The parts of such texts go to its merge model
    directly, each distinct one once; other texts go through it word by word.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        content = json.loads(definition)
        self.special = [token["content"] for token in content["added_tokens"]]
        self.pattern = latin_pattern(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.parts = PartMemo(self._merge, most=400_000)
        self.words = PieceMemo(self._encode_words, most=100_000)

    def _merge(self, part: str) -> bytes:
        named = part.encode().decode("latin-1").translate(BYTE_NAMES)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(named)]).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _is_plain(self, text: str) -> bool:
        return is_latin(text) and not any(name in text for name in self.special)

    def encode(self, texts: list[str]) -> list[bytes]:
        plain, parts = [self._is_plain(text) for text in texts], self.parts.trimmed()
        self.words.learn(text.split(" ") for text, is_plain in zip(texts, plain, strict=True) if not is_plain)
        return [
            b"".join(map(parts.__getitem__, self.pattern.findall(text.lower())) if is_plain else map(self.words.__getitem__, text.split(" ")))
            for text, is_plain in zip(texts, plain, strict=True)
        ]


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def encode_words(text: Column, definition: str, closing_id: int = 0) -> Column:
    """Token ids of each text and a closing id, as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space, so that words can be encoded
    separately.  Missing and empty texts consist of the closing id.
    """
    closing = array("I", [closing_id]).tobytes()

    @F.arrow_udf(BinaryType())
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition)
        for batch in batches:
            for part in balanced(batch):
                yield pa.array([ids + closing for ids in encoder.encode(strings(part))], pa.binary())

    return ids(text)


def cut_pieces(documents: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of at most ``limit`` ids: ``piece``, ``start``, ``length`` and its ``ids``.

    Only documents longer than ``limit`` are cut.
    """
    tokens = F.octet_length("ids") / ID_BYTES
    starts = F.explode(F.sequence(F.lit(0), F.ceil(tokens / limit).cast("int") - 1))
    return (
        documents.withColumn("piece", starts)
        .withColumn("start", F.col("piece").cast("long") * limit)
        .withColumn("ids", F.expr(f"substring(ids, int(start * {ID_BYTES} + 1), {limit * ID_BYTES})"))
        .withColumn("length", (F.octet_length("ids") / ID_BYTES).cast("long"))
    )


def plan_bins(counts: np.ndarray, limit: int) -> list[tuple[list[int], int]]:
    """Best-two-fit bins for ``counts[length]`` pieces: lengths in a bin, and how many such bins.

    A bin takes the longest piece left, then again and again the longest that
    still fits.  If a gap remains, its smallest piece makes way for the two
    pieces that fill the widened gap best.  A bin is repeated until one of its
    lengths runs short, so the number of distinct bins is bounded by
    ``limit`` * log(``limit``), whatever the counts are.
    """
    left = [int(c) for c in counts]
    free = sum(1 << length for length, count in enumerate(left) if count and length)

    def longest(most: int) -> int:
        return (free & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    def take(length: int, sign: int = 1) -> None:
        nonlocal free
        left[length] -= sign
        free = free | 1 << length if left[length] else free & ~(1 << length)

    bins = []
    while free:
        found, gap = [], limit
        while (length := longest(gap)) > 0:
            take(length)
            found.append(length)
            gap -= length
        if gap and len(found) > 1:
            room, best = found[-1] + gap, (found[-1], 0, 0)
            longer = longest(room - 1)
            while longer * 2 >= best[0] and longer > 0 and best[0] < room:
                take(longer)
                other = longest(min(longer, room - longer))
                take(longer, -1)
                if other > 0:
                    best = max(best, (longer + other, longer, other))
                longer = longest(longer - 1)
            if best[1]:
                take(found.pop(), -1)
                for length in best[1:]:
                    take(length)
                    found.append(length)
        uses = {length: found.count(length) for length in found}
        more = min(left[length] // n for length, n in uses.items())
        for length, n in uses.items():
            take(length, more * n)
        bins.append((found, 1 + more))
    return bins


def place_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that best-two-fit packing gives them.

    Needs ``length`` (1 to ``limit``) and is read several times, so it should
    be a stored table.  Pieces that share all their columns are
    interchangeable.  Sequences are filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    keyed = pieces.withColumn("_key", F.xxhash64(*pieces.columns))
    counts = np.zeros(limit + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count

    # A common length is ranked in several bins, each of which starts where the bins before it end.
    per_bin = max(1000, int(counts.sum()) // MOST_RANK_BINS)
    many = F.lit([int(n) for n in -(-counts // per_bin)])
    keyed = keyed.withColumn("_bin", F.pmod("_key", F.element_at(many, (F.col("length") + 1).cast("int"))))
    before = Window.partitionBy("length").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("length", "_bin").count().select("length", "_bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))

    places, used, sequences = [], np.zeros(limit + 1, dtype=np.int64), 0
    for lengths, times in plan_bins(counts, limit):
        offset = 0
        for length in dict.fromkeys(sorted(lengths, reverse=True)):
            n = lengths.count(length)
            places.append((length, int(used[length]), int(used[length]) + n * times, n, sequences, offset))
            used[length] += n * times
            offset += n * length
        sequences += times
    plan = spark.createDataFrame(places, "length long, _from long, _to long, _n long, _base long, _offset long")

    nth = F.col("_rank") - F.col("_from")
    return (
        keyed.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_bin").orderBy("_key")))
        .join(F.broadcast(starts), ["length", "_bin"])
        .withColumn("_rank", F.col("_start") + F.col("_row") - 1)
        .join(F.broadcast(plan), "length")
        .where("_rank >= _from and _rank < _to")
        .withColumn("sequence_id", F.col("_base") + F.floor(nth / F.col("_n")))
        .withColumn("offset", F.col("_offset") + F.pmod(nth, "_n") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def encode_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and pieces of token ids of every document."""
    definition = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    return cut_pieces(documents.select("doc_id", encode_words(F.col("text"), definition).alias("ids")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = encode_documents(read_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(stored(pieces, "pieces"))
