"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Two sets can only be similar enough if they share one of their rarest
n-grams, so documents meet on those.  An n-gram that one document alone holds
can't match anything and is left out before anything is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.llm.components import connected_components
from stridewise.llm.pieces import PartMemo, balanced, strings
from stridewise.llm.tables import read_table
from stridewise.session import stored

WORDS = 5
# Bytes of a filter for each repeated n-gram, and of levels for each frequent one.
FILTER_BYTES, LEVEL_BYTES = 1, 8
# All filters together take no more than this; fuller ones let more n-grams of one document pass.
MOST_FILTER_BYTES = 1 << 29
FREQUENT = 8
# N-grams that a task sorts at once, and bytes of n-gram sets that one comparison holds.
SORTED_AT_ONCE, COMPARED_BYTES = 2_000_000, 16 << 20
# A table of candidates is sent to all tasks up to this many rows, and shuffled beyond.
BROADCAST_ROWS = 2_000_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
# Odd factors that turn one 32-bit value into several places of a filter.
SCATTER = [np.uint32(x) for x in (1, 2654435761, 2246822519, 3266489917)]

_word_hashes = PartMemo(xxhash.xxh3_64_intdigest, most=200_000)


def ngram_hashes(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word sequences.

    Words are separated by ASCII white space; ASCII case makes no difference.
    A shorter text is one sequence; a text without words has none.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    size = max(min(1, len(words)), len(words) - WORDS + 1)
    grams = np.zeros(size, np.uint64)
    for k in range(min(WORDS, len(words))):
        grams += hashes[k : k + size] * FACTORS[k]
    grams ^= grams >> np.uint64(29)
    grams *= FACTORS[1]
    grams ^= grams >> np.uint64(32)
    return distinct(np.sort(grams))


def distinct(values: np.ndarray) -> np.ndarray:
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


@dataclass
class Rarity:
    """Which n-grams may occur in several documents, and how frequent the frequent ones are.

    N-grams are dealt to buckets by their high bits.  Each bucket has a Bloom
    filter and a table of levels, whose sizes follow the number of n-grams that
    they hold.  ``parts`` holds both compressed for each bucket with n-grams;
    only tasks unpack them.
    """

    buckets: int
    parts: list[tuple[int, bytes, bytes]]

    @cached_property
    def unpacked(self) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]:
        """The filters and the levels of all buckets in a row, each with the buckets' starts and sizes."""
        found = []
        for k in (1, 2):
            data: list[bytes] = [b"\0"] * self.buckets
            for part in self.parts:
                data[part[0]] = zlib.decompress(part[k])
            sizes = np.array([len(x) for x in data])
            found.append((np.frombuffer(b"".join(data), np.uint8), np.cumsum(sizes) - sizes, sizes))
        return tuple(found)

    @staticmethod
    def bits(low: np.ndarray, size: int | np.ndarray) -> Iterator[np.ndarray]:
        """Places among ``size`` bits for each 32-bit value."""
        return ((low * factor >> np.uint32(4)) % np.asarray(size, np.uint32) for factor in SCATTER)

    def level(self, grams: np.ndarray) -> np.ndarray:
        """0 for n-grams of one document, 1 for rare ones, more for frequent ones."""
        (repeated, starts, sizes), (levels, level_starts, level_sizes) = self.unpacked
        bucket, low = split(grams, self.buckets)
        found = np.ones(len(grams), np.uint8)
        for place in self.bits(low, sizes[bucket] * 8):
            found &= repeated[starts[bucket] + (place >> 3)] >> (place & 7).astype(np.uint8)
        return found * (1 + levels[level_starts[bucket] + low % level_sizes[bucket]])


def split(grams: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    return ((grams >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), grams.astype(np.uint32)


def find_repeated(texts: DataFrame, buckets: int) -> Rarity:
    """Counts the n-grams of the one column of ``texts``, bucket by bucket.

    Tasks send sorted 32-bit values as differences, whose high bytes are
    mostly zero and compress well.
    """

    def sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def parts() -> pa.RecordBatch:
            bucket, low = split(np.concatenate(waiting), buckets)
            keys = np.sort(bucket.astype(np.uint64) << np.uint64(32) | low)
            ends = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
            low = keys.astype(np.uint32)
            filled = np.flatnonzero(np.diff(ends))
            steps = [np.diff(low[ends[b] : ends[b + 1]], prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes() for b in filled]
            return pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(steps, pa.binary())], ["bucket", "steps"])

        for batch in batches:
            for part in balanced(batch.column(0)):
                _word_hashes.trimmed()
                for text in strings(part):
                    waiting.append(ngram_hashes(text))
                if sum(map(len, waiting)) > SORTED_AT_ONCE:
                    yield parts()
                    waiting.clear()
        if waiting:
            yield parts()

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = [np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.uint32) for batch in batches for steps in batch.column("steps").to_pylist()]
        low = np.sort(np.concatenate(low))
        starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        counts, low = np.diff(np.append(starts, len(low))), low[starts]
        often = counts >= FREQUENT
        filter_bytes = min(1 + FILTER_BYTES * int((counts > 1).sum()), MOST_FILTER_BYTES // buckets)
        repeated, levels = np.zeros(filter_bytes * 8, bool), np.zeros(1 + LEVEL_BYTES * int(often.sum()), np.uint8)
        for places in Rarity.bits(low[counts > 1], len(repeated)):
            repeated[places] = True
        np.maximum.at(levels, low[often] % np.uint32(len(levels)), np.log2(counts[often]).astype(np.uint8))
        yield pa.RecordBatch.from_pylist([{"bucket": key[0].as_py(), "repeated": zlib.compress(np.packbits(repeated, bitorder="little"), 1), "levels": zlib.compress(levels, 1)}])

    found = texts.mapInArrow(sorted_parts, "bucket long, steps binary").groupBy("bucket").applyInArrow(count, "bucket long, repeated binary, levels binary")
    return Rarity(buckets, [(row.bucket, row.repeated, row.levels) for row in found.collect()])


def _ngram_sets(text: Column, rarity) -> Column:
    """Size and hash of each text's set, its shared n-grams, and those it is joined on with their places."""

    @F.arrow_udf("n long, node long, shared binary, prefix array<long>, places binary")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for part in balanced(batch):
                _word_hashes.trimmed()
                for text in strings(part):
                    grams = ngram_hashes(text)
                    level = rarity.value.level(grams)
                    # Similar sets share at least three quarters of either, and so one of the rarest quarter and one more.
                    order = np.lexsort((grams, level))[: len(grams) - -(-3 * len(grams) // 4) + 1]
                    places = np.flatnonzero(level[order] > 0).astype(np.int32)
                    rows.append((len(grams), int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).view(np.int64)) if len(grams) else None, grams[level > 0].tobytes(), grams[order[places]].view(np.int64), places.tobytes()))
            n, node, shared, prefix, places = zip(*rows, strict=True) if rows else ((),) * 5
            ends = np.cumsum([0, *map(len, prefix)]).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *prefix])))
            columns = [pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(shared, pa.binary()), prefix, pa.array(places, pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["n", "node", "shared", "prefix", "places"])

    return sets(text)


def linked(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], prefixes: list[np.ndarray], places: list[np.ndarray], sides: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar sets: a pair is compared unless others connect it already.

    Sets come by size.  Where ``sides`` has two values, only pairs of different sides are compared.
    """
    member = np.repeat(np.arange(len(ids)), [len(p) for p in prefixes])
    gram, place = np.concatenate(prefixes), np.concatenate(places)
    order = np.argsort(gram, kind="stable")
    gram, member, place = gram[order], member[order], place[order]
    ends = np.cumsum([len(s) for s in sets])
    every, two_sided = np.concatenate(sets), len(set(sides.tolist())) > 1
    # How many n-grams each set has in 16 ranges bounds what two sets can share.
    spread = np.zeros((len(ids), 16), np.int32)
    np.add.at(spread, (np.repeat(np.arange(len(ids)), [len(s) for s in sets]), (every >> np.uint64(60)).astype(np.int64)), 1)
    group, links = np.arange(len(ids)), []
    for x in range(1, len(ids)):
        low, high = np.searchsorted(gram, prefixes[x], "left"), np.searchsorted(gram, prefixes[x], "right")
        meets = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b) for a, b in zip(low, high, strict=True) if b - a > 1)]).astype(np.int64)
        own = np.repeat(places[x], np.where(high - low > 1, high - low, 0))
        other = member[meets]
        fits = (other < x) & (group[other] != group[x]) & (4 * sizes[other] >= 3 * sizes[x])
        if two_sided:
            fits &= sides[other] != sides[x]
        meets, own, other = meets[fits], own[fits], other[fits]
        if not len(other):
            continue
        other, first = np.unique(other, return_index=True)
        needed = -(-3 * (sizes[x] + sizes[other]) // 7)
        rest = np.minimum(sizes[x] - own[first], sizes[other] - place[meets[first]])
        other, needed = other[rest >= needed], needed[rest >= needed]
        enough = np.minimum(spread[other], spread[x]).sum(axis=1) >= needed
        for y, least in zip(other[enough].tolist(), needed[enough].tolist(), strict=True):
            if group[y] == group[x]:
                continue
            theirs = every[ends[y] - len(sets[y]) : ends[y]]
            at = np.minimum(np.searchsorted(sets[x], theirs), len(sets[x]) - 1)
            if (sets[x][at] == theirs).sum() >= least:
                links.append((int(ids[x]), int(ids[y])))
                group[group == group[y]] = group[x]
    return links


def _compare(table: pa.Table) -> pa.Table:
    """Links within each comparison (``unit``) of a task."""
    links: list[tuple[int, int]] = []
    table = table.sort_by([("unit", "ascending"), ("n", "ascending"), ("node", "ascending")])
    units = table.column("unit").to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], units[1:] != units[:-1]])).tolist()
    for start, end in zip(starts, [*starts[1:], len(units)], strict=True):
        part = table.slice(start, end - start)
        sets, places = ([np.frombuffer(x, kind) for x in part.column(c).to_pylist()] for c, kind in (("shared", np.uint64), ("places", np.int32)))
        prefixes = [np.array(x, np.int64).view(np.uint64) for x in part.column("prefix").to_pylist()]
        links += linked(part.column("node").to_numpy(), part.column("n").to_numpy(), sets, prefixes, places, part.column("side").to_numpy())
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents``.

    Documents link when they share at least 75 % of the five-word sequences
    that either has.  ``component_id`` is the smallest ``doc_id`` that a
    document is linked with, directly or through others, itself included.
    Texts that are missing or have no words link with nothing.  Rows without
    ``doc_id`` get none.  Equal sets are compared once.
    """
    spark = documents.sparkSession
    buckets = 1 << max(8, (4 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    rarity = spark.sparkContext.broadcast(find_repeated(documents.where("doc_id is not null").select("text"), min(buckets, 1 << 16)))
    sets = stored(documents.select("doc_id", _ngram_sets(F.col("text"), rarity).alias("set")).select("doc_id", "set.*"), "ngram-sets")
    # Every executor keeps a copy on its disk for as long as it may be needed.
    rarity.destroy()

    usable = sets.where("doc_id is not null and node is not null")
    grams = usable.select("node", F.explode("prefix").alias("gram"))
    hubs = grams.groupBy("gram").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").drop("last")
    candidates = stored(connected_components(grams.join(hubs, "gram").select("node", "hub").distinct()), "candidates").withColumnRenamed("id", "node")
    if candidates.count() <= BROADCAST_ROWS:
        candidates = F.broadcast(candidates)

    members = usable.join(candidates, "node").dropDuplicates(["node"]).withColumn("bytes", F.octet_length("shared") + 100)
    members = stored(members.select("node", "n", "shared", "prefix", "places", "component", "bytes"), "candidate-sets")
    groups = members.groupBy("component").agg(F.sum("bytes").alias("total"))
    tasks = max(1, int(groups.agg(F.sum("total")).first()[0] or 0) // (COMPARED_BYTES // 8))
    # A group too large for one comparison is cut into blocks, and each two blocks are compared.
    blocks = F.ceil(F.col("total") / COMPARED_BYTES).cast("int")
    compared = (
        members.join(groups.withColumn("blocks", blocks).drop("total"), "component")
        .withColumn("side", F.pmod("node", "blocks").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("unit", F.xxhash64("component", F.least("side", "with"), F.greatest("side", "with")))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod("unit", F.lit(tasks))).otherwise(F.col("unit")))
    )
    links = compared.select("task", "unit", "node", "n", "side", "shared", "prefix", "places").groupBy("task").applyInArrow(_compare, "a long, b long")

    # Groups of equal sets, joined where sets link, are named by their smallest document.
    classes = usable.groupBy("node").agg(F.min("doc_id").alias("first"))
    joined = classes.join(connected_components(links).withColumnRenamed("id", "node"), "node")
    names = joined.groupBy("component").agg(F.min("first").alias("name"))
    named = classes.join(joined.join(names, "component").select("node", "name"), "node", "left").select("node", F.coalesce("name", "first").alias("component_id"))
    return sets.select("doc_id", F.col("n").alias("n_shingles"), "node").join(named, "node", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of distinct five-word sequences and its group of near-duplicates."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
