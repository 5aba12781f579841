"""Fitted weights and word classes against likelihoods summed up plainly."""

from __future__ import annotations

import math
import random

import numpy as np

from rankpanel.llm import class_model, toxicity


def grade_likelihood(texts: list[set[int]], grades: list[int], weights, cuts, shrink: float) -> float:
    over = lambda total, k: 1.0 if k < 0 else 0.0 if k == len(cuts) else 1 / (1 + math.exp(cuts[k] - total))
    logs = 0.0
    for words, grade in zip(texts, grades, strict=True):
        total = sum(weights[w] for w in words)
        logs += math.log(over(total, grade - 1) - over(total, grade))
    return logs / len(texts) - shrink * sum(w * w for w in weights)


def test_severity_weights_lie_at_the_top_of_the_likelihood():
    rng = random.Random(4)
    texts = [{w for w in range(6) if rng.random() < 0.4} for _ in range(300)]
    grades = [min(3, max(0, sum(w < 3 for w in t) - (rng.random() < 0.3))) for t in texts]
    row, word = np.array([(i, w) for i, t in enumerate(texts) for w in sorted(t)]).T
    weights, cuts = toxicity.fit_grades(row, word, 6, np.array(grades), steps=3000, rate=0.02, shrink=1e-2)
    assert (np.diff(cuts) > 0).all() and weights[:3].min() > 1 > np.abs(weights[3:]).max()

    found = np.concatenate([weights, cuts])
    value = lambda x: grade_likelihood(texts, grades, x[:6].tolist(), x[6:].tolist(), 1e-2)
    steps = np.eye(len(found)) * 1e-4
    slopes = [(value(found + s) - value(found - s)) / 2e-4 for s in steps]
    assert np.abs(slopes).max() < 1e-3


def class_likelihood(table: np.ndarray, own: list[int], classes: int) -> float:
    """Log-likelihood of the groups before the words, given the words' classes."""
    total = 0.0
    for c in range(classes):
        counts = [sum(int(row[w]) for w in range(len(own)) if own[w] == c) for row in table]
        total += sum(n * math.log(n / sum(counts)) for n in counts if n)
    return total


def moved(own, word: int, to: int) -> list[int]:
    return [to if w == word else int(c) for w, c in enumerate(own)]


def test_no_single_word_can_choose_a_better_class():
    rng = np.random.default_rng(6)
    table = rng.poisson(rng.gamma(0.3, 4, (7, 15))) + np.eye(7, 15, dtype=int)
    table[0] += 1  # every word comes after some other
    own = class_model.exchange(table.astype(float), 4, rounds=100)
    best = class_likelihood(table, own.tolist(), 4)
    assert best > class_likelihood(table, [w % 4 for w in range(15)], 4)
    assert all(class_likelihood(table, moved(own, w, c), 4) <= best + 1e-9 for w in range(15) for c in range(4))


def test_words_that_choose_at_once_take_their_best_class():
    rng = np.random.default_rng(9)
    table = rng.poisson(rng.gamma(0.3, 4, (7, 15)))
    table[0] += 1
    own = rng.integers(0, 4, 15)
    joint = np.zeros((7, 4))
    np.add.at(joint.T, own, table.T)
    item, group = np.nonzero(table.T)
    chosen = class_model.choose(joint, np.searchsorted(item, np.arange(15)), group, table.T[item, group].astype(float), own)
    for w in range(15):
        choices = [class_likelihood(table, moved(own, w, c), 4) for c in range(4)]
        assert math.isclose(choices[chosen[w]], max(choices), rel_tol=1e-12)
