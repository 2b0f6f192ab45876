"""Cutting texts where no tokenizer match can cross, so that equal pieces are encoded once.

Words repeat, in natural text as in logs.  Tokenizers treat a word the same
wherever it stands, so the functions here cut texts at spaces, let the
tokenizer see every distinct piece once and put the results together again.
"""

from __future__ import annotations

import ctypes
import gc
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space after another white-space character belongs to the run before it.
WHITE_RUN = re.compile(r"\s ")
BEFORE_WORD = re.compile(r"(?<=\S)(?= )")


LATIN_1 = [chr(code) for code in range(0x100)]
# What \s stands for in Unicode patterns, as far as it is Latin-1.
LATIN_SPACE = r"\t-\r \x85\xa0"


def latin_pattern(pattern: str) -> re.Pattern:
    r"""A Unicode split pattern for texts of Latin-1 characters, which the ``re`` module runs faster.

    ``\p{L}`` and ``\p{N}`` must stand in brackets.
    """
    for kind in "LN":
        members = "".join(c for c in LATIN_1 if unicodedata.category(c)[0] == kind)
        pattern = pattern.replace(rf"\p{{{kind}}}", members)
    return re.compile(pattern.replace(r"[^\s", f"[^{LATIN_SPACE}").replace(r"\s", f"[{LATIN_SPACE}]").replace(r"\S", f"[^{LATIN_SPACE}]"))


def is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def release_memory() -> None:
    """Gives the system back what earlier tasks of this Python process have left.

    Their encoders and memos refer to each other, so only a collection frees
    them, and the allocators keep freed memory unless they are asked for it.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


class PieceMemo(dict):
    """What ``encode`` returns for text pieces, forgotten when there are too many.

    ``prefix`` is put before every piece that is encoded.  ``most`` bounds the
    memory: the memo is emptied before a batch when it holds more pieces.
    """

    def __init__(self, encode: Callable[[list[str]], list], prefix: str = "", most: int = 400_000):
        super().__init__()
        self.encode, self.prefix, self.most = encode, prefix, most

    def learn(self, pieces: Iterable[Iterable[str]]) -> None:
        if len(self) > self.most:
            self.clear()
        new = list(set().union(*pieces).difference(self))
        for start in range(0, len(new), 20_000):
            part = new[start : start + 20_000]
            self.update(zip(part, self.encode([self.prefix + piece for piece in part]), strict=True))


class PartMemo(dict):
    """What ``encode`` returns for one text part, found out when it is first asked for.

    ``trimmed`` is to be called before each batch; it empties a memo of more
    than ``most`` parts, and the one that the Python process used before.
    """

    current: PartMemo | None = None

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, part: str) -> bytes:
        found = self[part] = self.encode(part)
        return found

    def trimmed(self) -> PartMemo:
        if PartMemo.current is not self:
            if PartMemo.current is not None:
                PartMemo.current.clear()
            PartMemo.current = self
            release_memory()
        if len(self) > self.most:
            self.clear()
        return self


def cut_before_words(text: str) -> tuple[str, list[str]]:
    """The first piece of a text, and the rest without the one space each starts with.

    Cuts stand before a space that follows a visible character.  Byte-level
    tokenizers start a new match there whatever follows, so pieces can be
    encoded separately.
    """
    if WHITE_RUN.search(text):
        head, *rest = BEFORE_WORD.split(text)
        return head, [piece[1:] for piece in rest]
    head, *rest = text.split(" ")
    return head, rest


def balanced(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``most_bytes``, so that a batch's memory doesn't depend on its row count."""
    if not len(texts):
        yield texts
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // most_bytes)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield texts.slice(start, end - start)


def strings(texts: pa.Array) -> list[str]:
    """Python strings, an empty one for a missing text."""
    return [text or "" for text in texts.to_pylist()]
