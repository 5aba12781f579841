"""Severity of toxic language by cumulative-link ordinal regression."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.llm.common import settled

SAMPLE = 20_000  # labelled texts used for fitting, chosen by a hash of their ids
LEAD = 4  # standard errors between the shares of toxic and harmless texts that hold a telling word
GRADES = (3, 5)  # a toxic text with so many telling words is of the second, of the third grade
WORD = re.compile(r"[^\W\d_]+")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(row: np.ndarray, word: np.ndarray, words: int, grade: np.ndarray, steps: int = 600, rate: float = 0.05,
               shrink: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds with P(grade > k) = sigmoid(sum of a text's weights - threshold k).

    Text ``row[i]`` holds word ``word[i]`` of ``words``; only such pairs are
    kept. One weight for each word serves all thresholds. Fitted by gradient
    steps with momentum on the mean log-likelihood less ``shrink`` times the
    squared weights.
    """
    levels = int(grade.max()) if len(grade) else 0
    free = np.zeros(words + levels)  # weights, first threshold, logarithms of the gaps
    if not levels:
        return free, np.full(1, 40.0)
    free[words] = np.log((grade == 0).sum() + 1) - np.log((grade > 0).sum() + 1)
    mean, square = np.zeros_like(free), np.zeros_like(free)
    each = np.arange(len(grade))
    for t in range(1, steps + 1):
        w, first, gaps = free[:words], free[words], np.exp(free[words + 1:])
        cuts = first + np.concatenate([[0.0], np.cumsum(gaps)])
        total = np.bincount(row, w[word], len(grade))
        below = np.column_stack([np.zeros(len(grade)), sigmoid(cuts - total[:, None]), np.ones(len(grade))])
        low, high = below[each, grade], below[each, grade + 1]
        chance = np.maximum(high - low, 1e-12)
        by_cut = np.zeros((len(grade), levels + 2))
        by_cut[each, grade + 1] += high * (1 - high) / chance
        by_cut[each, grade] -= low * (1 - low) / chance
        cut = by_cut[:, 1:-1].mean(0)
        later = cut[::-1].cumsum()[::-1]
        pull = np.bincount(word, (low + high - 1)[row], words) / len(grade)
        slope = np.concatenate([pull - 2 * shrink * w, later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        free = free + rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return free[:words], free[words] + np.concatenate([[0.0], np.cumsum(np.exp(free[words + 1:]))])


def learn_severity(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], np.ndarray]:
    """Word weights and thresholds from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels say only whether a text is toxic. Toxic texts are graded by how many
    distinct words they hold that occur mostly in toxic texts. Texts of the same
    words count once, and every word that tells toxic texts from others has a
    weight, so that many copies of one text don't displace the words of others.
    """
    spread = F.xxhash64(F.lit(3), "doc_id")
    sample = settled(labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
                     .agg(F.max("toxic").alias("toxic")).orderBy(spread, "doc_id").limit(SAMPLE), "labelled")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    texts = settled(docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                    .select("toxic", F.array_sort(words).alias("words")).distinct(), "samples")
    n = dict(texts.groupBy("toxic").count().collect())
    bad, good = n.get(1, 0), n.get(0, 0)
    if not bad or not good:
        return {}, np.full(1, 40.0)
    counts = texts.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    rate = (F.col("bad") + F.col("good")) / (bad + good)
    lead = (F.col("bad") / bad - F.col("good") / good) / F.sqrt(rate * (1 - rate) * (1 / bad + 1 / good) + 1e-12)
    told = counts.withColumn("lead", lead).where(F.abs("lead") >= LEAD).orderBy("word").collect()
    place = {r["word"]: i for i, r in enumerate(told)}
    telling = np.array([r["lead"] > 0 and r["bad"] > r["good"] for r in told], bool)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[place[w] for w in own if w in place] for own in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(found, pa.list_(pa.int32()))],
                                             ["toxic", "places"])

    held = texts.mapInArrow(look_up, "toxic int, places array<int>").toArrow()
    places = held.column("places").combine_chunks()
    row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    word = places.flatten().to_numpy().astype(np.int64)
    found = np.bincount(row, telling[word], len(places))
    grade = held.column("toxic").to_numpy() * (1 + sum((found >= g).astype(int) for g in GRADES))
    weights, cuts = fit_grades(row, word, len(place), np.unique(grade, return_inverse=True)[1])
    return {w: float(weights[i]) for w, i in place.items()}, cuts


class Scale:
    """Scores texts with fitted word weights and thresholds."""

    def __init__(self, weights: dict[str, float], cuts: np.ndarray):
        self.weights, self.cuts = weights, cuts

    def total(self, text: str | None) -> float:
        """Sum of the weights of a text's distinct words; its words are not kept."""
        own = set(WORD.findall(text.lower())) if text else ()
        return sum(self.weights[w] for w in self.weights.keys() & own) if own else -np.inf

    def over(self, texts: pa.Array) -> np.ndarray:
        """The chance that a text's grade is over 0, 1 and so on, a row for each text."""
        total = np.array([self.total(t.as_py()) for t in texts], np.float64)
        return np.where(np.isinf(total)[:, None], 0, sigmoid(total[:, None] - self.cuts))


def score_severity(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Severity of each text of ``docs`` (``doc_id``, ``text``), learned from ``labels``.

    Returns ``doc_id``, ``severity`` (the expected grade, from 0), ``grade``
    (the likeliest) and ``toxic`` (a grade over 0 has a chance of ``limit`` or
    more), one row for each input row. Null and blank texts have no severity: 0
    and not toxic. Without toxic and harmless labelled texts nothing is toxic.
    """
    scale = Scale(*learn_severity(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            over = scale.over(batch.column("text"))
            chance = np.column_stack([np.ones(len(over)), over]) - np.column_stack([over, np.zeros(len(over))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(over.sum(1)), pa.array(chance.argmax(1).astype(np.int32)),
                 pa.array(over[:, 0] >= limit)], ["doc_id", "severity", "grade", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, severity double, grade int, toxic boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``score_severity`` doesn't call toxic, in one pass and without a join."""
    scale = Scale(*learn_severity(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scale.over(batch.column("text"))[:, 0] < limit))

    return docs.mapInArrow(keep, docs.schema)
