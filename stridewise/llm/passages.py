"""Removal of passages that an earlier document, or an earlier place in the same one, already has.

Texts are parsed as a relative Lempel-Ziv coder does: each is matched against
indexed reference blocks, and what a block knows as a run of at least twenty
words needn't be kept.  There are two kinds of blocks.  The documents that a
task reads together are one.  What is new there goes on to blocks of the whole
table, which are dealt by content: of the eight-word sequences in a window,
the one with the smallest hash is the window's anchor, and equal windows have
equal anchors.  So a window meets the one block that holds all its copies,
not every block, and the work grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.llm.bloom import Bloom, seen_twice
from stridewise.llm.pieces import balanced
from stridewise.llm.tables import read_table

WINDOW = 20
ANCHOR_WORDS = 8
BLOCK_BYTES = 2 << 20
FILTER_LOG_BITS = 27
# An anchor with more windows than this has them dealt singly; it's known from one in so many documents.
MOST_ON_ANCHOR, SAMPLED = 20_000, 64
MOST_SPLIT_ANCHORS = 100_000

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
FACTOR, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.default_rng(0).integers(0, 1 << 64, 256, dtype=np.uint64)
HASHED_BYTES = 1 << 20
PARSED = "key long, doc_id long, version long, start int, length int, windows array<long>"
SPAN = "doc_id long, version long, start int, length int"


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with all bits depending on each other."""
    values = (values ^ (values >> np.uint64(32))) * MIXER
    return values ^ (values >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2 ** 64."""
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``texts``, and how many words each text has; a missing text has none."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends -= ends[0]
    border, visible = np.zeros(len(data) + 1, bool), np.concatenate([~SPACE[data], [False]])
    border[ends] = True
    before = np.concatenate([[False], visible[:-1]])
    starts = np.flatnonzero(visible & (~before | border))
    stops = np.flatnonzero(before & (~visible | border))
    hashes, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        # Some whole words at a time, as each byte takes eight in between.
        last = max(first + 1, int(np.searchsorted(stops, starts[first] + HASHED_BYTES, "right")))
        low, size = starts[first], int(stops[last - 1] - starts[first])
        total = np.concatenate([[np.uint64(0)], np.add.accumulate(BYTE_VALUES[data[low : low + size]] * powers(int(FACTOR), size))])
        sums = total[stops[first:last] - low] - total[starts[first:last] - low]
        hashes[first:last] = sums * powers(pow(int(FACTOR), -1, 1 << 64), size)[starts[first:last] - low]
        first = last
    return mixed(hashes), np.diff(np.searchsorted(starts, ends))


def sequences(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive ``words``."""
    n = max(0, len(words) - size + 1)
    found = np.zeros(n, np.uint64)
    for k in range(size):
        found = found * FACTOR + words[k : k + n]
    return mixed(found)


class Windows:
    """The windows of some texts: ``text`` number, ``start`` word, ``hash``, and the ``anchor`` with its ``place``."""

    def __init__(self, texts: pa.Array):
        words, counts = hashed_words(texts)
        text, first = np.repeat(np.arange(len(texts)), counts), np.cumsum(counts) - counts
        n = max(0, len(words) - WINDOW + 1)
        at = np.flatnonzero(text[:n] == text[WINDOW - 1 :][:n])
        anchors = sequences(words, ANCHOR_WORDS)
        least, place = anchors[:n].copy(), np.arange(n)
        for k in range(1, WINDOW - ANCHOR_WORDS + 1):
            less = anchors[k : k + n] < least
            least[less], place[less] = anchors[k : k + n][less], np.flatnonzero(less) + k
        self.text, self.hash, self.anchor, self.place = text[at], sequences(words, WINDOW)[at], least[at], place[at]
        self.start = at - first[self.text]


def repeats(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which ``hashes`` already stand further ahead with another owner."""
    order = np.argsort(hashes, kind="stable")
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[: len(order)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    found = np.zeros(len(hashes), bool)
    found[order] = owners[order] != owners[order][first]
    return found


def owner(version: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The same for the same place of the same document only."""
    return mixed(version.astype(np.uint64) * FACTOR + start.astype(np.uint64))


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows begins in which all ``columns`` stay as they are."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changed)


def _spans(version: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each run of neighbouring windows, and how many words the run covers."""
    at = runs(version, start - np.arange(len(start)))
    return at, np.diff(np.append(at, len(start))) + WINDOW - 1


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text, once for each place, as 16 bytes that begin with the hash."""
    for batch in batches:
        for texts in balanced(batch.column("text"), BLOCK_BYTES):
            found = Windows(texts)
            anchors = found.anchor[runs(found.text, found.place)]
            wide = np.stack([anchors, np.zeros_like(anchors)], axis=1)
            fixed = pa.Array.from_buffers(pa.binary(16), len(anchors), [None, pa.py_buffer(wide.tobytes())])
            yield pa.RecordBatch.from_arrays([fixed.cast(pa.binary())], ["anchor"])


def _parse(documents: DataFrame, repeated, split: np.ndarray) -> DataFrame:
    """What each task's own block already knows, as spans, and the new windows that other blocks may know.

    ``repeated`` is the broadcast filter of anchors that occur more than once.
    Windows go out together with their neighbours on the same anchor, but for
    those on the anchors ``split``.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Bloom(FILTER_LOG_BITS, np.frombuffer(repeated.value, np.uint8))
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([("doc_id", "ascending"), ("version", "ascending")]).combine_chunks()
            row = 0
            for texts in balanced(pa.concat_arrays(table.column("text").chunks) if len(table) else pa.array([], pa.string()), BLOCK_BYTES):
                ids, versions = (table.column(c).to_numpy()[row : row + len(texts)] for c in ("doc_id", "version"))
                row += len(texts)
                found = Windows(texts)
                again = repeats(found.hash, owner(versions[found.text], found.start))
                text, start = found.text[again], found.start[again]
                at, length = _spans(text, start)
                yield _rows(versions[text[at]], ids[text[at]], versions[text[at]], start[at], length, None)

                new = np.flatnonzero(~again)
                new = new[known.has(found.anchor[new])]
                text, start, anchor = found.text[new], found.start[new], found.anchor[new]
                alone = np.isin(anchor, split)
                at = runs(text, found.place[new], start - np.arange(len(new)), np.where(alone, np.arange(len(new)), -1))
                key = np.where(alone, found.hash[new], anchor)[at].view(np.int64)
                ends = pa.array(np.append(at, len(new)).astype(np.int32))
                windows = pa.ListArray.from_arrays(ends, pa.array(found.hash[new].view(np.int64)))
                yield _rows(key, ids[text[at]], versions[text[at]], start[at], np.zeros(len(at)), windows)

    return documents.select("doc_id", "version", "text").mapInArrow(parse, PARSED)


def _rows(key, doc_id, version, start, length, windows) -> pa.RecordBatch:
    windows = pa.nulls(len(key), pa.list_(pa.int64())) if windows is None else windows
    columns = [pa.array(key), pa.array(doc_id), pa.array(version), pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32)), windows]
    return pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "version", "start", "length", "windows"])


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that stand earlier in a reference block, whose rows come by key and then in the order of the table."""
    last, known, known_owners = None, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        done = batch.filter(pc.is_null(batch.column("windows")))
        yield done.select(["doc_id", "version", "start", "length"])
        batch = batch.filter(pc.is_valid(batch.column("windows")))
        if not len(batch):
            continue
        windows = batch.column("windows")
        sizes = pc.list_value_length(windows).to_numpy()
        row = np.repeat(np.arange(len(batch)), sizes)
        key, doc_id, version, start = (batch.column(c).to_numpy()[row] for c in ("key", "doc_id", "version", "start"))
        start = start + np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
        hashes, owners = windows.flatten().to_numpy(), owner(version, start)
        # Windows of the key that the last batch ended with stand before this batch.
        ahead = len(known) if key[0] == last else 0
        hashes, owners = np.concatenate([known[:ahead], hashes]), np.concatenate([known_owners[:ahead], owners])
        again = repeats(hashes, owners)
        same = np.concatenate([np.full(ahead, key[-1] == last), key == key[-1]]) & ~again
        last, known, known_owners = key[-1], hashes[same], owners[same]
        again = np.flatnonzero(again[ahead:])
        doc_id, version, start = doc_id[again], version[again], start[again]
        at, length = _spans(version, start)
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[at]), pa.array(version[at]), pa.array(start[at].astype(np.int32)), pa.array(length.astype(np.int32))], ["doc_id", "version", "start", "length"])


def _without_spans(text: Column, spans: Column) -> Column:
    """The words of ``text`` outside ``spans`` joined by a space, and how many there were and went."""

    @F.arrow_udf("text string, n_words long, n_removed long")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows, row = [], 0
        for part in balanced(texts):
            for one, gone in zip(part.to_pylist(), spans.slice(row, len(part)).to_pylist(), strict=True):
                words, kept, at = (one or "").encode().split(), [], 0
                for span in sorted(gone or (), key=lambda span: span["start"]):
                    kept += words[at : span["start"]]
                    at = max(at, span["start"] + span["length"])
                kept += words[at:]
                rows.append({"text": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept)})
            row += len(part)
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    return without(text, spans)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of id and text), ``start`` and ``length`` in words of passages that stand earlier too.

    Spans may overlap.  See :func:`drop_repeated_passages`.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("version"))
    anchors = lambda rows: rows.select("text").mapInArrow(_anchors, "anchor binary")
    repeated = spark.sparkContext.broadcast(seen_twice(anchors(documents), FILTER_LOG_BITS))
    sample = anchors(documents.where(F.pmod("version", F.lit(SAMPLED)) == 0)).groupBy("anchor").count()
    common = sample.where(F.col("count") > MOST_ON_ANCHOR // SAMPLED).orderBy(F.desc("count")).limit(MOST_SPLIT_ANCHORS).collect()
    split = np.array([int.from_bytes(row.anchor[:8], "little") for row in common], np.uint64)
    parsed = _parse(documents, repeated, split)
    return parsed.repartition("key").sortWithinPartitions("key", "doc_id", "version", "start").mapInArrow(_look_up, SPAN)


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` without words of repeated passages, and their number of words before, ``n_words``, and ``n_removed``.

    A word goes if one of the 20-word windows that hold it also starts in a
    smaller ``doc_id``, or earlier in the same document.  Words are what stands
    between ASCII white space; those that stay are joined by one space.  A
    missing text has no words and becomes empty.  Rows without ``doc_id`` keep
    their words and don't count.  Equal rows count as one document and stay
    equal; different texts with the same ``doc_id`` have a fixed order.

    Tasks hold a block of about 2 MB of text, or a single longer one.
    """
    spans = repeated_spans(documents).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "length")).alias("_spans"))
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "_spans")
    columns = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    return (
        documents.select(*columns)
        .join(spans, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("doc_id", "text") == F.col("_version")), "left")
        .withColumn("_kept", _without_spans(F.col("text"), F.col("_spans")))
        .select(*(F.col("_kept.text").alias("text") if c == "text" else c for c in columns), "_kept.n_words", "_kept.n_removed")
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses as parts of repeated passages, and a digest of what stays."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
