"""Language identification by cross-parsing with suffix automata."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 24  # labelled texts per language from which its automaton is built
SAMPLE_CHARS = 60_000  # characters taken from them together
PIECES = 8  # places of a long text from which its share is taken
WIDE = 512  # letters of a language from which on its transitions are looked up instead of laid out
PIECE = 512  # characters parsed as one lane
BREAK = np.uint32(1 << 31)  # marks a transition that begins a new phrase


@cache
def letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def code_points(text: str) -> np.ndarray:
    """Lower-cased letters; every run of other characters becomes one zero."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).copy()
    points[~letters()[points]] = 0
    return points[(points != 0) | np.concatenate([[True], points[:-1] != 0])[:len(points)]]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``symbols``."""
    step, length, link, last = [{}], [0], [-1], 0
    for c in symbols:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = twin
                    p = link[p]
        last = new
    return step


def even_sample(texts: list[str], chars: int = SAMPLE_CHARS) -> list[str]:
    """Up to ``chars`` characters, an equal share from each text.

    What short texts leave of their share goes to the longer ones. These give
    pieces from places spread evenly over the whole text.
    """
    out = []
    for done, text in enumerate(sorted(texts, key=len)):
        share = chars // (len(texts) - done)
        if len(text) > share:
            size = max(share // PIECES, 1)
            text = " ".join(text[a:a + size] for a in np.linspace(0, len(text) - size, PIECES).astype(int))
        out.append(text)
        chars -= min(len(text), share)
    return out


class Transitions:
    """A language's automaton over its own letters, as a table or, with very many letters, as a sorted list."""

    def __init__(self, coded: np.ndarray, alphabet: np.ndarray):
        own = np.unique(np.append(coded, 0))
        self.width = len(own) + 2  # the last two: letters not in the sample, and the filling after a text
        at = np.minimum(np.searchsorted(own, alphabet), len(own) - 1)
        self.symbol = np.append(np.where(own[at] == alphabet, at, self.width - 2), [self.width - 2, self.width - 1]).astype(np.uint32)
        steps = suffix_automaton(np.searchsorted(own, coded).tolist())
        self.root = np.full(self.width, BREAK)
        for c, to in steps[0].items():
            self.root[c] = np.uint32(to * self.width) | BREAK
        self.root[-1] = 0
        self.table = self.keys = None
        if self.width <= WIDE:
            table = np.tile(self.root, (len(steps), 1))
            for state, out in enumerate(steps):
                for c, to in out.items():
                    table[state, c] = to * self.width
            self.table = table.ravel()
        else:
            known = np.array([(state * self.width + c, to * self.width) for state, out in enumerate(steps) for c, to in out.items()], np.uint32)
            self.keys, self.to = known[np.argsort(known[:, 0])].T

    def follow(self, state: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The next state of each lane; where no phrase goes on, a new one begins and ``BREAK`` is set."""
        if self.keys is None:
            return self.table.take(state + row)
        at = np.minimum(np.searchsorted(self.keys, state + row), len(self.keys) - 1)
        return np.where(self.keys[at] == state + row, self.to[at], self.root[row])


class Languages:
    """Parses texts into the longest phrases that occur in each language's sample."""

    def __init__(self, samples: dict[str, list[str]]):
        self.names = sorted(samples)
        coded = {name: np.concatenate([np.append(code_points(t), 0) for t in samples[name]]) for name in self.names}
        self.alphabet = np.unique(np.concatenate([[0], *coded.values()]))
        self.automata = [Transitions(coded[name], self.alphabet) for name in self.names]
        self.scale = [np.log(len(coded[name]) + 1) for name in self.names]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Normalised number of phrases of each text in each language."""
        lanes = np.array([max(1, -(-len(t) // PIECE)) for t in texts])
        first = np.cumsum(lanes) - lanes
        letters = len(self.alphabet)
        grid = np.full(int(lanes.sum()) * PIECE, letters + 1, np.uint32)
        for start, text in zip(first, texts, strict=True):
            at = np.minimum(np.searchsorted(self.alphabet, text), letters - 1)
            grid[start * PIECE:start * PIECE + len(text)] = np.where(self.alphabet[at] == text, at, letters)
        grid = np.ascontiguousarray(grid.reshape(-1, PIECE).T)
        out = np.empty((len(texts), len(self.names)))
        for k, automaton in enumerate(self.automata):
            state, count = np.zeros(grid.shape[1], np.uint32), np.ones(grid.shape[1], np.uint32)
            for row in grid:
                state = automaton.follow(state, automaton.symbol[row])
                count += state >> np.uint32(31)
                state &= ~BREAK
            out[:, k] = np.add.reduceat(count, first) * self.scale[k]
        return out


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of each text of ``docs`` (``doc_id``, ``text``).

    ``labelled`` (``doc_id``, ``text``, ``lang``) gives a few sample texts for
    each language, chosen by a hash of their ids (``SAMPLE`` texts give up to
    ``SAMPLE_CHARS`` characters, in equal shares from all over each text). A suffix automaton of a sample reads the
    longest phrase that occurs in it; a text is cut into such phrases, and the
    language that needs the fewest, weighted by the logarithm of its sample's
    size, wins. Texts are parsed whole, in pieces.

    Returns ``doc_id``, ``lang_pred`` and ``score``, one row for each input row.
    ``score`` is the lead over the second language, from 0 to 1. Texts that are
    null or have no letter are ``und`` with score 0, and so is every text when
    nothing is labelled. Ties go to the first language by name.
    """
    spark = docs.sparkSession
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE))
    chosen = (usable.groupBy("lang", slot.alias("slot"))
              .agg(F.min_by("doc_id", F.xxhash64(F.lit(5), "doc_id")).alias("doc_id")).collect())
    samples: dict[str, list[str]] = {}
    for row in usable.where(F.col("doc_id").isin([r["doc_id"] for r in chosen])).select("lang", "text", "doc_id").orderBy("doc_id", "text").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    samples = {lang: even_sample(texts) for lang, texts in samples.items()}
    model = spark.sparkContext.broadcast(Languages(samples) if samples else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [code_points(t or "") for t in batch.column("text").to_pylist()]
                langs, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
                some = [i for i, t in enumerate(texts) if t.any()] if known else []
                if some:
                    n = known.phrases([texts[i] for i in some])
                    langs[some] = np.array(known.names, object)[n.argmin(1)]
                    low = np.sort(n, axis=1)
                    scores[some] = 1 - low[:, 0] / low[:, 1] if n.shape[1] > 1 else 1.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
