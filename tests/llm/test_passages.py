"""Repeated passages against a direct search over all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stridewise.llm import passages


def direct(rows):
    """Text and removed words by id, from the first place of every window."""
    first, words = {}, {i: (text or "").encode().split() for i, text in rows if i is not None}
    for i in sorted(words):
        for start in range(len(words[i]) - 19):
            first.setdefault(tuple(words[i][start : start + 20]), (i, start))
    found = {}
    for i, own in words.items():
        gone = set()
        for start in range(len(own) - 19):
            if first[tuple(own[start : start + 20])] != (i, start):
                gone.update(range(start, start + 20))
        found[i] = (b" ".join(w for k, w in enumerate(own) if k not in gone).decode(), len(own), len(gone))
    return found


def texts():
    """Made-up texts that share passages of 15 to 60 words, with copies and runs of one word."""
    draw = random.Random(6)
    say = lambda n: " ".join(draw.choice("añ b cc ddd e f Gg h").strip() + str(draw.randrange(40)) for _ in range(n))
    shared = [say(n) for n in (15, 19, 20, 21, 33, 60)]
    made = [" \n".join(draw.choice(shared) if draw.random() < 0.5 else say(draw.randrange(30)) for _ in range(draw.randrange(8))) for _ in range(150)]
    made += [made[3]] * 20 + [None, "", " \t", "na " * 500, "na " * 30, "la na " * 40, "x y z " * 25, say(3000), "w" * 70_000 + " " + shared[5]]
    draw.shuffle(made)
    return list(enumerate(made))


@pytest.mark.parametrize("block, on_anchor", [(2 << 20, 20_000), (2_000, 64)])
def test_words_removed_equal_a_direct_search(spark, monkeypatch, block, on_anchor):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block)
    monkeypatch.setattr(passages, "MOST_ON_ANCHOR", on_anchor)
    monkeypatch.setattr(passages, "SAMPLED", 1 if block < 10_000 else 64)
    rows = texts()
    table = spark.createDataFrame([(i, text, "mine") for i, text in rows], "doc_id long, text string, version string").repartition(7)
    found = passages.drop_repeated_passages(table).collect()
    assert len(found) == len(rows) and all(r.version == "mine" for r in found)
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == direct(rows)


def test_equal_rows_stay_equal_and_rows_without_id_keep_their_words(spark):
    text = " ".join(map(str, range(50)))
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (1, text + " more")], "doc_id long, text string").repartition(5)
    found = passages.drop_repeated_passages(table).collect()
    removed = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found)
    assert removed[0] == (0, 50, 0) and (2, 50, 50) in removed
    one, other = {r for r in removed if r[:2] == (1, 50)}, {r for r in removed if r[:2] == (1, 51)}
    # The two texts of id 1 have a fixed order, so one of them keeps what both have.
    assert (one, other) in [({(1, 50, 0)}, {(1, 51, 50)}), ({(1, 50, 50)}, {(1, 51, 0)})]
    assert passages.drop_repeated_passages(table.limit(0)).count() == 0


def test_word_hashes_follow_ascii_white_space(monkeypatch):
    monkeypatch.setattr(passages, "HASHED_BYTES", 16)
    texts = ["a bb\x1ca", None, "bb\ta  ", "", "  a", "a long-word-beyond-sixteen-bytes bb"]
    hashes, counts = passages.hashed_words(pa.array(["cut", *texts])[1:])
    words = [w for text in texts for w in (text or "").encode().split()]
    assert counts.tolist() == [len((text or "").encode().split()) for text in texts]
    assert len(set(zip(words, hashes.tolist(), strict=True))) == len(set(words)) == len(np.unique(hashes))
