"""Byte-level BPE encoding and decoding of whole texts.

Most words of a text are tokens of the vocabulary themselves.  A minimal
perfect hash finds those in one step; only the others are merged from bytes.
"""

from __future__ import annotations

import base64
import functools
import heapq
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from stridewise.llm.pieces import PartMemo, balanced, is_latin, latin_pattern, strings
from stridewise.llm.tables import read_table, tokenizer_file

# How texts split into the units that are encoded one by one, as the vocabulary's publishers define it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MIX, LOW_64 = 0x9E3779B97F4A7C15, (1 << 64) - 1


class PerfectHash:
    """Minimal perfect hash of distinct byte strings to their positions in ``keys``.

    Keys are grouped by hash; each group, largest first, gets the first shift
    that sends its keys to free slots.  A group of one stores its slot.
    """

    def __init__(self, keys: list[bytes]):
        self.keys, self.groups = keys, max(1, len(keys) // 2)
        self.shift, self.at = [0] * self.groups, [-1] * len(keys)
        groups: dict[int, list[tuple[int, int]]] = {}
        for position, key in enumerate(keys):
            hashed = xxhash.xxh3_64_intdigest(key)
            groups.setdefault(hashed % self.groups, []).append((hashed, position))
        for group, members in sorted(groups.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                break
            shift, slots = -1, [0, 0]
            while len(set(slots)) < len(members) or any(self.at[slot] >= 0 for slot in slots):
                shift += 1
                slots = [self._slot(hashed, shift) for hashed, _ in members]
            self.shift[group] = shift
            for slot, (_, position) in zip(slots, members, strict=True):
                self.at[slot] = position
        free = (slot for slot, position in enumerate(self.at) if position < 0)
        for group, slot in zip([group for group, members in groups.items() if len(members) == 1], list(free), strict=True):
            self.shift[group], self.at[slot] = -1 - slot, groups[group][0][1]

    def _slot(self, hashed: int, shift: int) -> int:
        return (((hashed ^ shift * MIX) * MIX & LOW_64) >> 32) % len(self.keys)

    def find(self, key: bytes) -> int:
        """The position of ``key``, -1 for a string that isn't a key."""
        if not self.keys:
            return -1
        hashed = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[hashed % self.groups]
        at = self.at[-1 - shift if shift < 0 else self._slot(hashed, shift)]
        return at if self.keys[at] == key else -1


class BytePairEncoder:
    """Encoder for a vocabulary given as byte strings with their merge ranks, which are the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.ids = ranks, list(ranks.values())
        self.whole = PerfectHash(list(ranks))
        self.units = PartMemo(self._encode_unit, most=500_000)
        self.pattern, self.latin = regex.compile(SPLIT_PATTERN), latin_pattern(SPLIT_PATTERN)

    def merge(self, unit: bytes) -> list[int]:
        """Ids of a string that is no token: the pair of lowest rank merges first, the left one on ties."""
        size, rank = len(unit), self.ranks.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank(unit[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = after[start]
            if middle >= size or after[middle] != end:
                continue  # one of the two has merged otherwise meanwhile
            after[start], after[middle] = end, size + 1
            if end < size:
                before[end] = start
                if (r := rank(unit[start : after[end]])) is not None:
                    heapq.heappush(heap, (r, start, after[end]))
            if start and (r := rank(unit[before[start] : end])) is not None:
                heapq.heappush(heap, (r, before[start], end))
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[unit[start : after[start]]])
            start = after[start]
        return ids

    def _encode_unit(self, unit: str) -> bytes:
        raw = unit.encode()
        at = self.whole.find(raw)
        return array("i", [self.ids[at]] if at >= 0 else self.merge(raw)).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        known = self.units.trimmed().__getitem__
        return [b"".join(map(known, (self.latin if is_latin(text) else self.pattern).findall(text))) for text in texts]


def read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}


@functools.lru_cache(maxsize=2)
def _encoder(ranks_file: bytes) -> BytePairEncoder:
    return BytePairEncoder(read_ranks(ranks_file))


@functools.lru_cache(maxsize=2)
def _vocabulary(ranks_file: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in read_ranks(ranks_file).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())


def encode(text: Column, ranks_file: bytes) -> Column:
    """Token ids of each text, an empty array for a missing or empty one.

    ``ranks_file`` is the content of a vocabulary file with a base64 token and
    its rank per line.  Special tokens' names are ordinary text.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks_file)
        for batch in batches:
            found: list[bytes] = []
            for part in balanced(batch):
                found += encoder.encode(strings(part))
            ends = np.cumsum([0, *map(len, found)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return ids(text)


def decode(ids: Column, ranks_file: bytes) -> Column:
    """The bytes that token ids stand for; a missing array gives no bytes, an unknown id is an error."""

    @F.arrow_udf(BinaryType())
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks_file)
        for batch in batches:
            tokens = vocabulary.take(batch.flatten())
            if tokens.null_count:
                raise ValueError("token ids outside the vocabulary")
            sizes = np.diff(np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1, tokens.offset * 8))
            lengths = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *lengths])].astype(np.int32)
            yield pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), tokens.buffers()[2]])

    return texts(ids)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks_file = Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes()
    encoded = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text"), ranks_file).alias("ids"))
    return encoded.withColumn("decoded", decode(F.col("ids"), ranks_file)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
