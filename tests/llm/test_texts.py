"""The text operators against direct evaluations on small tables with odd rows."""

import hashlib
import zlib
from array import array
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stridewise.llm import byte_bpe, context_tree, line_dedup, ngram_join, packing, sharding, token_counts, toxicity
from stridewise.llm.tables import tokenizer_file

LONG = " ".join(f"word{i % 700}" for i in range(5000))
NOTICE = "All rights reserved by the authors."
# Texts made up for these tests.
TEXTS = [None, "", " ", "\n", "It's 2 o'clock,\tnaïve  café\n\n  done ", "中文 text — “quoted”", "a<|endoftext|> b", LONG, LONG + " more", LONG, f"{NOTICE}\none", f" {NOTICE.upper()} \ntwo", f"three\n{NOTICE}\n{NOTICE}"]


@pytest.fixture(scope="module")
def documents(spark):
    # Columns that operators might use themselves must pass through.
    return spark.createDataFrame([(i, text, i) for i, text in enumerate(TEXTS)], "doc_id long, text string, length int")


def test_byte_bpe_equals_library_and_decodes(documents):
    tiktoken = pytest.importorskip("tiktoken")
    content = Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(content), special_tokens={})
    rows = documents.withColumn("ids", byte_bpe.encode(F.col("text"), content)).withColumn("back", byte_bpe.decode(F.col("ids"), content)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(2000)]
    found = byte_bpe.PerfectHash(keys)
    assert sorted(found.at) == list(range(2000))
    assert [found.find(key) for key in keys] == list(range(2000)) and found.find(b"other") == -1


def test_token_counts_equal_library(documents):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in documents.select("text", token_counts.count_tokens(F.col("text"), Path(path).read_text()).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False))


def test_packing_is_gapless_and_keeps_every_id(spark, documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces = packing.place_pieces(packing.encode_documents(documents)).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert b"".join(bytes(p.ids) for p in own) == array("I", library.encode(text or "", add_special_tokens=False).ids + [0]).tobytes()
        assert all(p.length == 2048 for p in own[:-1])
    filled: Counter = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    assert max(filled.values()) <= 2048
    assert packing.place_pieces(packing.encode_documents(documents.limit(0))).count() == 0


def test_best_two_fit_fills_a_gap_with_two_pieces():
    counts = np.zeros(11, dtype=int)
    counts[[6, 3, 2, 2]] = 1, 1, 2, 2
    assert packing.plan_bins(counts, 10)[0] == ([6, 2, 2], 1)


def test_shards_are_even_and_repeatable(documents):
    many = documents.crossJoin(documents.sparkSession.range(20).withColumnRenamed("id", "copy"))
    shards = sharding.shuffle_into_shards(many, 7)
    found = {(r.doc_id, r.copy): (r.shard, r.slot) for r in shards.collect()}
    sizes = Counter(shard for shard, _ in found.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(found.values()) == [(s, k) for s in range(7) for k in range(sizes[s])]
    again = sharding.shuffle_into_shards(many.repartition(5), 7).collect()
    assert found == {(r.doc_id, r.copy): (r.shard, r.slot) for r in again}
    assert sharding.shuffle_into_shards(many.limit(0), 7).count() == 0


@pytest.mark.parametrize("population", [900_000_000, 10])
def test_rows_are_dealt_as_a_uniform_permutation_deals_them(monkeypatch, population):
    monkeypatch.setattr(sharding, "NUMPY_POPULATION", population)
    dealt = np.array([sharding.communication_matrix([100, 50, 0, 250, 3], 3, seed) for seed in range(3000)])
    assert (dealt.sum(axis=1) == [135, 134, 134]).all() and (dealt.sum(axis=2) == [100, 50, 0, 250, 3]).all()
    for block, rows in enumerate([100, 50, 0, 250, 3]):
        for shard, room in enumerate([135, 134, 134]):
            own, share = dealt[:, block, shard], room / 403
            assert own.mean() == pytest.approx(rows * share, abs=0.35)
            assert own.var() == pytest.approx(rows * share * (1 - share) * (403 - rows) / 402, rel=0.15)


def test_repeated_lines_stay_in_the_last_document(documents):
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert [kept[i].text for i in (10, 11, 12)] == ["one", "two", f"three\n{NOTICE}\n{NOTICE}"]
    assert (kept[0].text, kept[0].n_lines, kept[0].n_dropped) == ("", 1, 0)
    assert kept[7].text == LONG and kept[4].text == TEXTS[4]


def test_near_duplicates_link_by_jaccard(documents):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents).collect()}
    assert found[0] == (0, 0) and found[1] == (0, 1)
    assert [found[i][1] for i in (7, 8, 9)] == [7, 7, 7]
    assert found[7][0] == 700 and found[8][0] == 701
    assert found[10][1] == 10 and found[11][1] == 11


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    # Made-up texts: copies with repeated and missing ids, and another text that shares its id with a copy.
    rows = [(3, LONG), (3, LONG), (None, LONG), (5, LONG + " more"), (5, "another text of its own"), (None, "twice without id"), (None, "twice without id"), (7, None), (None, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], *rows[4:6], *rows[7:]])


def test_base_score_and_counts_of_language_model(documents):
    rows = context_tree.score_texts(documents.withColumn("trains", F.col("doc_id") < 9).withColumn("n_tokens", F.lit(-1))).select("*").collect()
    counts: Counter = Counter()
    for row in rows:
        if row.trains:
            counts.update([*(row.text or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for row in rows:
        tokens = [*(row.text or "").encode().lower().split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert row.score < 0


def test_byte_probabilities_sum_to_one():
    grams, counts = context_tree.tally(context_tree.windows([context_tree.words_of("the cat the hat"), context_tree.words_of("the bat")])[0])
    levels = context_tree.build_levels(grams, counts, 0)
    for context in (int.from_bytes(b" the ", "big"), int.from_bytes(b"zzzzz", "big")):
        assert (10 ** context_tree.predict((context << 8) + np.arange(256), levels)).sum() == pytest.approx(1)


def test_toxic_words_are_learned_from_labels(spark):
    # Invented texts; the word "zork" stands for an insult.
    rows = [(i, " ".join(f"w{(i * 7 + k * k) % 97}" + (" zork" if i % 3 == 0 and k % 9 == 4 else "") for k in range(60)), int(i % 3 == 0)) for i in range(300)]
    labelled = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.select("doc_id", "text"), labelled.where("doc_id < 200 or doc_id > 800").select("doc_id", "toxic"))
    scored = labelled.select("doc_id", "toxic", toxicity.score_toxicity(F.col("text"), model).alias("t")).where("doc_id >= 200").collect()
    assert all((r.t.score >= 0.5) == bool(r.toxic) for r in scored if r.doc_id < 800)
    assert all(r.t.score < 0.5 for r in scored if r.doc_id > 800)


def test_toxic_words_in_set_phrases_count_and_copies_do_not(spark):
    # Invented texts; "zork" stands for an insult that always follows the same words, "plum" for a word of one copied text.
    def text(i: int, end: str) -> str:
        return " ".join(f"w{(i * 7 + k * k * (i % 11 + 1)) % 997}" for k in range(40)) + end

    rows = [(i, text(i, " you utter zork" if i % 2 else ""), i % 2) for i in range(600)]
    rows += [(1000 + i, text(5000, f" a plum {i}"), 1) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    assert model.words["zork"] > 1 and "plum" not in model.words
    assert model.judge(text(7001, " you utter zork"))[0] >= 0.5 > model.judge(text(7001, " a plum"))[0]


def test_maximal_segments_match_definition():
    assert toxicity.maximal_segments(np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])) == [(0, 1, 4.0), (2, 1, 3.0), (4, 7, 7.0)]


def test_maximal_segments_equal_a_search_for_the_best_ones():
    def best_first(scores: np.ndarray, start: int = 0) -> list[tuple[int, int]]:
        total = np.concatenate([[0.0], np.cumsum(scores)])
        gains = [(total[j] - total[i], -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not gains or max(gains)[0] <= 0:
            return []
        _, _, i, j = max(gains)
        return [*best_first(scores[:i], start), (start + i, j - i), *best_first(scores[j:], start + j)]

    draw = np.random.default_rng(8)
    for _ in range(200):
        scores = draw.normal(-0.1, 1, draw.integers(0, 25))
        assert [segment[:2] for segment in toxicity.maximal_segments(scores)] == best_first(scores)


def test_a_rare_toxic_word_keeps_its_score(spark):
    rows = [("zork", 2, 0), ("plum", 2, 600), ("pear", 0, 3)]
    found = {r.word: r.score for r in toxicity.word_scores(spark.createDataFrame(rows, "word string, t long, c long"), 30, 10_000).collect()}
    assert list(found) == ["zork"] and found["zork"] == pytest.approx(0.31, abs=0.01)


def test_common_words_that_barely_lean_do_not_count(spark):
    rows = [("the", 5813, 5749), ("in", 6439, 6160), ("zork", 2832, 0)]
    found = toxicity.word_scores(spark.createDataFrame(rows, "word string, t long, c long"), 9331, 9709).collect()
    assert [r.word for r in found] == ["zork"]


def test_insignificant_passages_do_not_add_up_in_long_texts():
    # Made-up words: "foul" leans strongly towards toxic texts, "odd" barely.
    model = toxicity.ToxicityModel({"foul": 3.0, "odd": 0.2})
    plain, foul = "odd a b c d e f g " * 5, "a b foul foul c d"
    model.calibrate(np.array([40.0] * 40 + [6.0] * 40), [np.full(5, 0.15)] * 40 + [np.array([5.9])] * 40, np.array([0.0] * 40 + [1.0] * 40))
    assert model.judge(plain * 200)[0] < 0.5 < model.judge(foul)[0]
    assert model.judge(plain * 200)[1] == []
    assert [passage[:2] for passage in model.judge(foul)[1]] == [(2, 2)]


def test_filter_of_repeated_ngrams_grows_with_them(spark):
    draw = np.random.default_rng(4)
    # Made-up texts: all words of the first half occur in two documents, those of the second in one.
    texts = [" ".join(map(str, draw.integers(0, 1 << 60, 3000))) for _ in range(40)]
    found = ngram_join.find_repeated(spark.createDataFrame([(t,) for t in texts[:20] * 2 + texts[20:]], "text string").repartition(4), 256)
    single = np.concatenate([found.level(ngram_join.ngram_hashes(t)) for t in texts[20:]])
    assert all((found.level(ngram_join.ngram_hashes(t)) > 0).all() for t in texts[:20])
    assert (single > 0).mean() < 0.05
    assert 50_000 < len(found.unpacked[0][0]) < 70_000
