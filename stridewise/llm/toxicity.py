"""Toxicity scores from passages whose words lean towards labelled toxic documents.

Every word gets its log-odds between toxic and clean documents, smoothed by a
Dirichlet prior.  A linear scan finds all maximal-scoring passages of a text.
How high such passages score by chance follows an extreme-value distribution;
what a document has beyond that becomes its score.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.llm.ngram_join import near_duplicates
from stridewise.llm.pieces import PartMemo, balanced, strings
from stridewise.llm.tables import read_table
from stridewise.session import stored

# Labelled documents the model is fitted on, at most, of each class.
SAMPLE_ROWS = 10_000
PRIOR_WEIGHT = 500.0
# Each word costs this much, so that passages end where toxic words do.
WORD_COST = 0.05
# Standard errors taken off a word's log-odds, so that rare words of a few similar documents weigh little.
CAUTION = 2.0
# Words count if they are this many times as likely in toxic documents.  In a large sample even small
# differences are certain, such as those of common words between longer and shorter texts.
LEAST_LEAN = 2.0
# Chance passages of one typical word that the fit assumes besides those of the clean documents.
CHANCE_PASSAGES = 30
PASSAGE = pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("score", pa.float64())])


@dataclass
class ToxicityModel:
    """Positive word scores, the chance distribution of passage scores, and the calibration."""

    words: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    intercept: float = -4.0
    slope: float = 1.0
    memo: PartMemo = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        self.memo = PartMemo(self._score, most=200_000)

    def __reduce__(self):
        return ToxicityModel, (self.words, self.decay, self.rate, self.intercept, self.slope)

    def calibrate(self, n: np.ndarray, passages: list[np.ndarray], toxic: np.ndarray) -> None:
        """Fits chance scores to the clean documents' best passages, and the score to what exceeds them.

        ``passages`` has the passage scores of each document.  ``n`` words make
        a best passage above x with chance 1 - exp(-rate n exp(-decay x)).
        """
        clean, best = toxic == 0, np.array([max(scores, default=0.0) for scores in passages])
        above = best[clean & (best > 0)]
        typical = np.mean(list(self.words.values()))
        self.decay = (len(above) + CHANCE_PASSAGES) / (above.sum() + CHANCE_PASSAGES * typical)
        self.rate = 1 / np.mean(np.maximum(n[clean], 1) * np.exp(-self.decay * best[clean]))
        evidence = [self.beyond_chance(words, scores).sum() for words, scores in zip(n, passages, strict=True)]
        self.intercept, self.slope = fit_logistic(np.log1p(evidence), toxic)

    def beyond_chance(self, n: int, scores: np.ndarray) -> np.ndarray:
        """By how much each passage exceeds what a text of ``n`` words reaches by chance, 0 if it doesn't.

        Passages are judged one by one, as the sum of insignificant ones grows with the text.
        """
        return np.maximum(0.0, self.decay * scores - math.log(max(1.0, self.rate * n)))

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-self.intercept - self.slope * math.log1p(evidence)))

    def _score(self, chunk: str) -> float:
        return self.words.get(bare_word(chunk), 0.0) - WORD_COST

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Word count, and the first word, word count and score of each maximal passage."""
        chunks = text.split()
        scores = np.fromiter(map(self.memo.__getitem__, chunks), np.float64, len(chunks))
        return len(chunks), maximal_segments(scores)

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's score from 0 to 1, and the passages that chance doesn't explain."""
        n, found = self.passages(text)
        beyond = self.beyond_chance(n, np.array([score for _, _, score in found]))
        return self.score(float(beyond.sum())), [found[k] for k in np.flatnonzero(beyond)]


def bare_word(chunk: str) -> str:
    return chunk.lower().strip(string.punctuation)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All disjoint maximal-scoring segments, as start, length and score, in linear time.

    Runs of scores that aren't positive only count through their sum, so the
    scan steps from one positive score to the next.  Each segment knows the
    last one before it with a smaller total ahead, so no search passes the
    same segments twice.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    segments: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, last segment with less before
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, left, right = at, at + 1, total[at], total[at + 1]
        k = len(segments) - 1
        while True:
            while k >= 0 and segments[k][2] >= left:
                k = segments[k][4]
            if k < 0 or segments[k][3] >= right:
                break
            start, _, left, _, before = segments[k]
            del segments[k:]
            k = before
        segments.append((start, end, left, right, k))
    return [(start, end - start, float(right - left)) for start, end, left, right, _ in segments]


def word_scores(counts: DataFrame, toxic: int, clean: int) -> DataFrame:
    """``word`` and ``score``, a lower bound of the log-odds, of words that lean towards toxic documents.

    ``counts`` has each word's number of toxic and clean documents, ``t`` and
    ``c``, copies counted once; ``toxic`` and ``clean`` are those of all words.
    The prior is the word's share of all documents, weighted as
    ``PRIOR_WEIGHT`` documents.
    """
    prior = (F.col("t") + F.col("c") + 1) * (PRIOR_WEIGHT / (toxic + clean + 2))
    # By plain shares, as the prior draws the odds of small samples together.
    leaning = (F.col("t") + 0.5) / (toxic + 1) >= LEAST_LEAN * (F.col("c") + 0.5) / (clean + 1)
    held = counts.where(leaning).select("word", (F.col("t") + prior).alias("a"), (F.col("c") + prior).alias("b"))
    rest = [F.greatest(F.lit(1.0), F.lit(n + PRIOR_WEIGHT) - F.col(k)) for n, k in ((toxic, "a"), (clean, "b"))]
    odds = F.log(F.col("a") / rest[0]) - F.log(F.col("b") / rest[1])
    sure = odds - CAUTION * F.sqrt(1 / F.col("a") + 1 / F.col("b"))
    return held.select("word", sure.alias("score")).where(F.col("score") > WORD_COST)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method with a small ridge; the slope isn't negative."""
    points, weights = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ weights, -30, 30)))
        step = np.linalg.solve((points * (p * (1 - p))[:, None]).T @ points + 0.01 * np.eye(2), points.T @ (y - p) - 0.01 * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), max(0.0, float(weights[1]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the documents' texts.

    At most ``sample_rows`` labelled documents of each class are used, chosen
    by a hash of their id.  Without documents of both classes, every text gets
    a score below one half.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    chosen = [chosen.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for kind in (0, 1)]
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").where("text is not null")
    texts = texts.select("text", "toxic").persist()
    try:
        # Words of copies would weigh as often as they were copied, so each group of copies counts once in each class.
        keyed = texts.withColumn("doc_id", F.xxhash64("text"))
        groups = near_duplicates(keyed.select("doc_id", "text").dropDuplicates(["doc_id"])).select("doc_id", "component_id")
        grouped = keyed.join(F.broadcast(stored(groups, "label-groups")), "doc_id")
        size = {r["toxic"]: r["n"] for r in grouped.groupBy("toxic").agg(F.countDistinct("component_id").alias("n")).collect()}
        if len(size) < 2:
            return ToxicityModel({})
        words = F.transform(F.split(F.lower("text"), r"(?U)\s+"), lambda word: F.btrim(word, F.lit(string.punctuation)))
        held = grouped.select("toxic", "component_id", F.explode(F.array_distinct(words)).alias("word")).distinct()
        counts = held.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        model = ToxicityModel({row.word: row.score for row in word_scores(counts, size[1], size[0]).collect()})
        if not model.words:
            return model
        found = texts.select("toxic", _passage_scores(F.col("text"), model).alias("found")).select("toxic", "found.*").toPandas()
    finally:
        texts.unpersist()
    model.calibrate(found["n"].to_numpy(dtype=float), [np.asarray(scores, float) for scores in found["scores"]], found["toxic"].to_numpy(dtype=float))
    return model


def _passage_scores(text: Column, model: ToxicityModel) -> Column:
    """Word count of each text, and the scores of its passages."""

    @F.arrow_udf("n int, scores array<double>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in strings(texts):
            n, passages = model.passages(text)
            rows.append({"n": n, "scores": [score for _, _, score in passages]})
        return pa.array(rows, pa.struct([("n", pa.int32()), ("scores", pa.list_(pa.float64()))]))

    return found(text)


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """``score`` from 0 to 1 for each text, and its significant ``passages`` by first word, word count and score.

    Missing and empty texts score as texts without any toxic word.
    """

    @F.arrow_udf("score double, passages array<struct<first_word: int, words: int, score: double>>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for part in balanced(batch):
                model.memo.trimmed()
                for text in strings(part):
                    score, found = model.judge(text)
                    rows.append({"score": score, "passages": [dict(zip(("first_word", "words", "score"), passage, strict=True)) for passage in found]})
            yield pa.array(rows, pa.struct([("score", pa.float64()), ("passages", pa.list_(PASSAGE))]))

    return judged(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from labels of four fifths of the ids."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(documents, read_table(spark, folder, "labels").where(~held_out))
    return documents.withColumn("toxicity", score_toxicity(F.col("text"), model)).select(
        "doc_id", held_out.alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.passages"
    )
