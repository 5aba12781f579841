"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from rankpanel.llm import periodic_runs as P

DOCS = "doc_id long, text string, runs string"


def plain_runs(words):
    """All runs by the definition: start, length, period."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def plain_text(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts():
    """Made-up texts of few and of many different words, with runs of all periods, nested, touching and cut off."""
    rng = random.Random(12)
    some = lambda n, pool: [f"w{rng.randrange(pool)}" for _ in range(n)]
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 500, ["b", *["a"] * 40, "b"] * 5]
    for i in range(250):
        text = some(rng.randrange(40), rng.choice([2, 500]))
        for _ in range(rng.randrange(1, 4)):
            unit = some(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100]), rng.choice([2, 3, 500]))
            length = int(len(unit) * rng.uniform(2.5, 6)) + rng.randrange(3)
            text += (unit * 7)[:length] + some(rng.randrange(30), rng.choice([2, 500]))
        texts.append(text)
    return texts


def test_runs_equal_a_search_of_every_period(spark):
    texts = made_texts()
    rows = [(i, " \n"[i % 2].join(t), "clash") for i, t in enumerate(texts)]
    rows += [(1000, None, ""), (1001, " \t", ""), (None, "a " * 30, ""), (4, rows[4][1], "again")]
    df = P.collapse_runs(spark.createDataFrame(rows, DOCS).repartition(3))
    got = [(r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in df.collect()]
    want = []
    for i, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        want.append((i, plain_text(words, runs), runs))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(len(r) for *_, r in want) > 300

    told = {r.doc_id: r for r in P.sum_up(df).where(F.col("doc_id").isNotNull()).collect()}
    for i, text, runs in want:
        if i is None:
            continue
        r = told[i]
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{length},{q}\n" for s, length, q in sorted(runs, key=lambda x: (x[0], x[2])))
        assert (r.runs_sha256, r.collapsed_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (lines, text))


def test_no_documents(spark):
    assert P.collapse_runs(spark.createDataFrame([], DOCS)).collect() == []
