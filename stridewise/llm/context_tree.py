"""Language-model scores of texts by context-tree weighting.

A text is read as bytes, each byte as eight binary decisions.  For every
decision there is a tree of contexts: the last 0, 1, ... ``DEPTH`` bytes.  Each
context estimates the decision from what followed it in the training texts
(Krichevsky-Trofimov), and the tree weights all depths by how well they coded
those texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.llm.pieces import PartMemo, balanced, strings
from stridewise.llm.tables import read_table
from stridewise.session import stored

DEPTH = 5
END = b"\n"
# Entries of a model part that tasks hold at once; a larger model is applied part by part.
PART_ENTRIES = 12_000_000
SLOT_BITS = 23
# Text that a task turns into windows at once, and distinct windows of a tree; both need some hundred bytes of memory each.
SLICE_BYTES, TREE_WINDOWS = 1 << 20, 50_000
SPREAD = np.uint64(0x9E3779B97F4A7C15)
LOG_10 = np.log(10)

_word_hash = PartMemo(lambda word: int(np.uint64(xxhash.xxh3_64_intdigest(word)).view(np.int64)), most=400_000)


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, in lower case as far as ASCII goes."""
    return text.encode().lower().split()


def hashes(texts: list[list[bytes]]) -> np.ndarray:
    """64-bit hashes of the words of all texts in a row."""
    return np.fromiter(map(_word_hash.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))


def windows(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to predict with the ``DEPTH`` bytes before it as one integer, and where each text's begin.

    Words are joined by spaces and closed by a line feed, which neither holds;
    before a text stand line feeds.
    """
    parts = [END * DEPTH + b" ".join(words) + END for words in texts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
    grams = np.zeros(max(0, len(data) - DEPTH), np.int64)
    for k in range(DEPTH + 1):
        grams = grams << 8 | data[k : len(data) - DEPTH + k]
    sizes = np.array([len(part) - DEPTH for part in parts])
    starts = np.cumsum([0, *sizes[:-1] + DEPTH])
    wanted = np.repeat(starts - np.cumsum([0, *sizes[:-1]]), sizes) + np.arange(sizes.sum())
    return grams[wanted], np.cumsum([0, *sizes[:-1]])


def tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their counts, or the sums of the given counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[starts], np.diff(np.append(starts, len(keys))) if counts is None else np.add.reduceat(counts, starts) if len(starts) else counts


def count_texts(documents: DataFrame) -> DataFrame:
    """``kind`` (0: byte windows, 1: words), ``key`` and its count ``n`` in the rows where ``trains`` is true.

    Keys of other rows are there too, if need be with 0, so that every key of
    ``documents`` can be looked up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
        for batch in batches:
            trains = batch.column("trains").to_numpy(zero_copy_only=False)
            for use in (False, True):
                for part in balanced(batch.column("text").filter(pa.array(trains == use)), SLICE_BYTES):
                    _word_hash.trimmed()
                    texts = [words_of(text) for text in strings(part)]
                    if texts:
                        for kind, keys in enumerate((windows(texts)[0], hashes(texts))):
                            found, counts = tally(keys)
                            sums[kind].append((found, counts * use))
            for kind in (0, 1):
                if sums[kind]:
                    sums[kind] = [tally(*map(np.concatenate, zip(*sums[kind], strict=True)))]
        for kind, found in enumerate(sums):
            for keys, counts in found:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts, pa.int64())], ["kind", "key", "n"])

    return documents.select("text", "trains").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """Decisions after the contexts of one depth: what followed, and the probability of it, alone and weighted."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    alone: np.ndarray
    weighted: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, keys)

    def stops(self) -> np.ndarray:
        """Posterior weight of this depth against all deeper ones."""
        return np.exp(np.log(0.5) + self.alone - self.weighted)


def coded(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    from math import lgamma

    def lookup(values: np.ndarray, shift: float) -> np.ndarray:
        distinct, back = np.unique(values, return_inverse=True)
        return np.array([lgamma(v + shift) for v in distinct.tolist()])[back]

    return lookup(zeros, 0.5) + lookup(ones, 0.5) - lookup(zeros + ones, 1.0) - 2 * lgamma(0.5)


def decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window and bit of its last byte: the context, the bits decided before (with a leading 1), and the bit."""
    byte, at = grams & 255, np.arange(8)
    node = (256 | byte[:, None]) >> (8 - at)
    return np.repeat(grams >> 8, 8), node.ravel(), ((byte[:, None] >> (7 - at)) & 1).ravel()


def decision_keys(contexts: np.ndarray, nodes: np.ndarray, depth: int) -> np.ndarray:
    return (contexts & ((1 << 8 * depth) - 1)) << 8 | nodes


def merge_level(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None) -> Level:
    """A level from summed decisions; ``deeper`` has the weighted log-probabilities of each one's longer contexts."""
    found, zeros = tally(keys, zeros)
    ones = tally(keys, ones)[1]
    alone = coded(zeros, ones)
    weighted = alone if deeper is None else np.logaddexp(alone, tally(keys, deeper)[1]) + np.log(0.5)
    return Level(found, zeros, ones, alone, weighted)


def build_levels(grams: np.ndarray, counts: np.ndarray, shallowest: int) -> dict[int, Level]:
    """Levels from ``DEPTH`` down to ``shallowest``."""
    contexts, nodes, bits = decisions(grams[counts > 0])
    counts = np.repeat(counts[counts > 0], 8)
    levels = {DEPTH: merge_level(decision_keys(contexts, nodes, DEPTH), counts * (1 - bits), counts * bits, None)}
    for depth in range(DEPTH - 1, shallowest - 1, -1):
        below = levels[depth + 1]
        keys = decision_keys(below.keys >> 8, below.keys & 255, depth)
        levels[depth] = merge_level(keys, below.zeros, below.ones, below.weighted)
    return levels


def predict(grams: np.ndarray, levels: dict[int, Level]) -> np.ndarray:
    """Log10 of the probability of each window's last byte after the others.

    The depths are mixed from the shallowest on.  The deepest context that
    training has seen takes all the weight that is left.
    """
    contexts, nodes, bits = decisions(grams)
    mixed, left, last = np.zeros(len(bits)), np.ones(len(bits)), np.full(len(bits), 0.5)
    for depth in sorted(levels):
        level, keys = levels[depth], decision_keys(contexts, nodes, depth)
        at = np.minimum(level.find(keys), max(0, len(level.keys) - 1))
        seen = level.keys[at] == keys if len(level.keys) else np.zeros(len(keys), bool)
        at = at[seen]
        last[seen] = (np.where(bits[seen] == 1, level.ones[at], level.zeros[at]) + 0.5) / (level.zeros[at] + level.ones[at] + 1)
        stop = level.stops()[at] if depth < DEPTH else 1.0
        mixed[seen] += left[seen] * stop * last[seen]
        left[seen] *= 1 - stop
    return np.log10(mixed + left * last).reshape(-1, 8).sum(axis=1)


def byte_model(counts: DataFrame) -> DataFrame:
    """``key`` and log10-probability ``value`` of every byte window in ``counts`` (``key``, ``n``).

    Windows that share the last two context bytes make a tree of their own
    below depth 2, so the trees are built in separate tasks.  The driver only
    joins them at depths 0 and 1, which have at most 65,536 decisions.
    """
    spark = counts.sparkSession
    trees = max(1, counts.count() // TREE_WINDOWS)
    counts = counts.withColumn("tree", F.pmod(F.xxhash64(F.expr("(key >> 8) & 65535")), F.lit(trees)))

    def roots(part: pa.Table) -> pa.Table:
        level = build_levels(part.column("key").to_numpy(), part.column("n").to_numpy(), 2)[2]
        return pa.table({"key": decision_keys(level.keys >> 8, level.keys & 255, 1), "zeros": level.zeros, "ones": level.ones, "weighted": level.weighted})

    top = counts.groupBy("tree").applyInArrow(roots, "key long, zeros long, ones long, weighted double")
    top = top.groupBy("key").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("weighted")).toPandas()
    one = merge_level(*(top[c].to_numpy() for c in ("key", "zeros", "ones", "weighted")))
    none = merge_level(decision_keys(one.keys >> 8, one.keys & 255, 0), one.zeros, one.ones, one.weighted)
    shared = spark.sparkContext.broadcast({0: none, 1: one})

    def values(part: pa.Table) -> pa.Table:
        keys = part.column("key").to_numpy()
        return pa.table({"key": keys, "value": predict(keys, shared.value | build_levels(keys, part.column("n").to_numpy(), 2))})

    return counts.groupBy("tree").applyInArrow(values, "key long, value double")


class Lookup:
    """Values by sorted 64-bit keys through a table of slots; keys that share a slot are found by bisection.  Absent keys give 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.place = np.zeros(1 << SLOT_BITS, np.int32)
        self.place[self.slots(keys)] = np.arange(len(keys), dtype=np.int32)

    @staticmethod
    def slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * SPREAD >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys))
        at = self.place[self.slots(keys)]
        if len(other := np.flatnonzero(self.keys[at] != keys)):
            at[other] = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
            return np.where(self.keys[at] == keys, self.values[at], 0)
        return self.values[at]


def sorted_entries(entries: DataFrame) -> tuple[bytes, bytes]:
    """The bytes of all keys in order, and of their values."""
    found = entries.select("key", "value").toArrow()
    keys, values = found.column("key").to_numpy(), found.column("value").to_numpy()
    del found
    order = np.argsort(keys)
    return keys[order].tobytes(), values[order].tobytes()


_lookups: dict[str, tuple[Lookup, Lookup]] = {}


def _sums(text: Column, part) -> Column:
    """Token count, and sums of the broadcast model part's values over a text's byte windows and words."""
    name = uuid.uuid4().hex

    @F.arrow_udf("n_tokens long, bytes double, words double, known long")
    def sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if name not in _lookups:
            _lookups.clear()
            _lookups[name] = tuple(Lookup(np.frombuffer(keys, np.int64), np.frombuffer(values, np.float64)) for keys, values in part.value)
        of_bytes, of_words = _lookups[name]
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.zeros(0)] for _ in range(4)]
            for piece in balanced(batch, SLICE_BYTES):
                if not len(piece):
                    continue
                _word_hash.trimmed()
                texts = [words_of(text) for text in strings(piece)]
                grams, starts = windows(texts)
                values = of_words.find(hashes(texts))
                ends = np.cumsum([0, *map(len, texts)])
                total, known = (np.concatenate([[0.0], np.cumsum(v)])[ends] for v in (values, values > 0))
                for column, found in zip(columns, (np.diff(ends) + 1, np.add.reduceat(of_bytes.find(grams), starts), np.diff(total), np.diff(known)), strict=True):
                    column.append(found)
            n, on_bytes, on_words, known = (np.concatenate(column) for column in columns)
            yield pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), pa.array(on_bytes), pa.array(on_words), pa.array(known.astype(np.int64))], ["n_tokens", "bytes", "words", "known"])

    return sums(text)


def score_texts(documents: DataFrame) -> DataFrame:
    """``documents`` with log10-probabilities of their texts under a model of the rows where ``trains`` is true.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` of single tokens with one added
    to each count, and ``score`` of the context trees, in place of columns of
    these names.  A missing or empty text
    is an end alone.  Without training rows every byte is equally likely.

    The model's tables grow with the text.  Tasks hold ``PART_ENTRIES`` entries
    of them at once; a larger model takes several passes over the documents.
    """
    spark = documents.sparkSession
    counts = stored(count_texts(documents), "text-counts")
    ends = documents.where("trains").count()
    words = counts.where("kind = 1 and n > 0")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    tokens, distinct = total.n + ends, total["distinct"] + (ends > 0)

    entries = byte_model(counts.where("kind = 0").select("key", "n")).select(F.lit(0).alias("kind"), "key", "value")
    entries = stored(entries.union(words.select("kind", "key", F.log10(F.col("n") + 1).alias("value"))), "text-model")
    parts = -(-max(1, entries.count()) // PART_ENTRIES)
    documents = documents.withColumn("_sums", F.expr("named_struct('n_tokens', 0L, 'bytes', 0D, 'words', 0D, 'known', 0L)"))
    for k in range(parts):
        part = entries.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == k)
        shared = spark.sparkContext.broadcast([sorted_entries(part.where(F.col("kind") == kind)) for kind in (0, 1)])
        added = documents.withColumn("_more", _sums(F.col("text"), shared))
        both = [(F.col(f"_sums.{c}") + F.col(f"_more.{c}")).alias(c) for c in ("bytes", "words", "known")]
        documents = added.withColumn("_sums", F.struct(F.col("_more.n_tokens").alias("n_tokens"), *both)).drop("_more")
        if k + 1 < parts:
            documents = stored(documents, "partly-scored")
    end_value = float(np.log10(ends + 1))
    return documents.select(
        *[c for c in documents.columns if c not in ("_sums", "n_tokens", "n_known", "train_tokens", "base_score", "score")],
        "_sums.n_tokens",
        (F.col("_sums.known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("_sums.words") + end_value - F.col("_sums.n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        F.col("_sums.bytes").alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    documents = read_table(spark, folder, "documents").select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    scored = score_texts(documents.withColumn("trains", ~F.col("held_out")))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
