"""Results don't depend on how work is cut: portions of a benchmark, kinds of tables, sums of draws."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from rankpanel.llm import decontamination, language_id, mixing


def test_portions_of_a_benchmark_change_no_similarity(spark, monkeypatch):
    """Made-up items share words, so a shingle's weight depends on how many items are counted."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(9000)}" for _ in range(400)]
    items = [base[a:a + 30] + [f"own{i}x{j}" for j in range(10)] for i, a in enumerate(range(0, 360, 9))]
    docs = []
    for i, item in enumerate(items):
        text = list(item)
        text[rng.choice([0, 1, -2, -1])] = "other"
        docs.append((i, " ".join(["start"] * 9 + text)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    whole = sorted(map(tuple, decontamination.find_benchmark_passages(docs, bench).collect()))
    monkeypatch.setattr(decontamination, "PORTION_BYTES", 4000)
    assert sorted(map(tuple, decontamination.find_benchmark_passages(docs, bench).collect())) == whole
    assert len(whole) >= 30


def test_many_letters_stay_small_and_parse_alike(monkeypatch):
    """A made-up script of 3,000 letters beside a small alphabet."""
    rng = random.Random(2)
    samples = {"few": ["".join(rng.choice("abcdef ") for _ in range(4000))],
               "many": ["".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(9000))]}
    texts = [language_id.code_points(samples[k][0][a:a + 700] + "zq") for k in samples for a in (0, 50, 900)]
    sparse = language_id.Languages(samples)
    assert sparse.automata[0].table.nbytes < 1e6 and sparse.automata[1].table is None and sparse.automata[1].keys.nbytes < 1e6
    monkeypatch.setattr(language_id, "WIDE", 10**6)
    assert (language_id.Languages(samples).phrases(texts) == sparse.phrases(texts)).all()
    assert sparse.phrases(texts).argmin(1).tolist() == [0, 0, 0, 1, 1, 1]


def test_a_long_text_gives_an_even_share():
    texts = ["a" * 10, "b" * 100_000 + "c" * 100_000, "d" * 500]
    out = language_id.even_sample(texts, 3000)
    assert out[:2] == ["a" * 10, "d" * 500] and 2000 < len(out[2]) < 2600
    assert abs(out[2].count("b") - out[2].count("c")) < 400


def test_large_means_are_poisson_numbers(spark):
    """One source in six parts of characters gets half of a mix twenty times as large."""
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                    F.when(F.col("id") % 6 == 0, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0)], "source string, weight double")
    out = mixing.mix_sources(docs, weights, size=20.0).groupBy("source", "doc_id").count().collect()
    for source, mean, n in (("small", 60, 1000), ("large", 12, 5000)):
        counts = np.array([r["count"] for r in out if r.source == source])
        counts = np.append(counts, np.zeros(n - len(counts)))
        assert abs(counts.mean() - mean) < 5 * (mean / n) ** 0.5
        assert abs(counts.var() / mean - 1) < 0.25
