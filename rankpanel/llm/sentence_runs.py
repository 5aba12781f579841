"""Removal of passages that occurred earlier, sentence by sentence."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.llm.common import scramble, settled, utf8

WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")  # a word and what separates it from the next
ENDS = frozenset(b".!?")  # a word ending in one of these ends a sentence
LEAST = 39  # words of a span
WINDOW = 12  # most spans of a stretch
ORDER = ("doc_id", "digest", "place")
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


def sentence_ends(words: list[bytes]) -> np.ndarray:
    """Whether each word is the last of its sentence."""
    return np.fromiter((w[-1] in ENDS for w in words), bool, len(words))


def run_hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words from ``start`` up to ``end``, from the running total of ``totals``."""
    return scramble((total[end] - total[start]) * np.cumprod(np.full(len(total), BACK))[start])


def totals(words: list[bytes]) -> np.ndarray:
    """Running total of the word hashes, each times a power of its place."""
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * np.cumprod(np.full(len(h), STEP)))])


def stretches(words: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """All spans of a text, that is every ``least`` words in a row, in stretches of up to ``WINDOW`` spans.

    Of the shorter runs inside a span, the one with the smallest hash is its
    mark, so equal spans have equal marks. Neighbouring spans marked by the
    same run are a stretch. Returns the first and the last span of each
    stretch, its mark, and the hash of all its words.
    """
    n = len(words)
    if n < least:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    window = min(WINDOW, least // 2 + 1)
    size = least - window + 1
    total = totals(words)
    places = np.arange(n - size + 1)
    runs = run_hashes(total, places, places + size)
    mark = np.lib.stride_tricks.sliding_window_view(runs, window).argmin(1) + np.arange(n - least + 1)
    new = np.flatnonzero(np.diff(mark)) + 1
    first, last = np.concatenate([[0], new]), np.concatenate([new, [len(mark)]]) - 1
    return first, last, runs[mark[first]], run_hashes(total, first, last + least)


def spans(words: list[bytes], firsts: list[int], lasts: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of every span of some stretches."""
    starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(firsts, lasts, strict=True)])
    return starts, run_hashes(totals(words), starts, starts + least)


def without_spans(text: bytes, starts: list[int], least: int) -> tuple[bytes, int]:
    """A text without the words of some spans, and how many sentences lost any.

    Of a sentence that goes for the greater part, a rest of fewer than ``WINDOW`` words goes too.
    """
    words = WORD.findall(text)
    depth = np.zeros(len(words) + 1, np.int64)
    at = np.array(starts, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + least, -1)
    gone = depth.cumsum()[:-1] > 0
    ends = sentence_ends(text.split())
    sentence = np.cumsum(ends) - ends
    lost, size = np.bincount(sentence, gone), np.bincount(sentence)
    gone |= ((lost > size - lost) & (size - lost < WINDOW))[sentence]
    head = text[:len(text) - sum(map(len, words))]
    return head + b"".join([words[i] for i in np.flatnonzero(~gone).tolist()]), int((lost > 0).sum())


def drop_repeated_spans(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Remove the sentences, or parts of them, of passages that occurred earlier.

    A span is any run of ``least`` words, wherever it starts. Every span but the
    first of its kind (smallest ``doc_id``, then place in the text) is removed.
    So of any passage of ``least`` words or more that occurred before, all words go.

    Neighbouring spans are compared as one stretch first. A stretch that occurred
    before goes whole. Only where stretches have a mark in common but differ
    are their spans compared one by one, in the first stretch of each kind.

    Only hashes are shuffled to find the repeated ones, and counts are summed
    up before. What is left is written before it is joined, so that a very
    frequent passage can be split over tasks.

    Returns the columns of ``docs`` with the shortened ``text``, and
    ``sentences_removed``, the number of sentences removed whole or in part.
    White space between words does not count. Null and empty texts stay as they
    are. Rows equal in id and text are one document and get the same result. A
    column already called ``sentences_removed`` is replaced.
    """
    docs = docs.drop("sentences_removed")
    key = F.struct("doc_id", F.xxhash64("text").alias("digest"))

    def found(batch: pa.RecordBatch, parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
        row = pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts]), pa.int64())
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.empty(0, np.int64)] * len(names)
        return pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), batch.column("digest").take(row),
                                           *[pa.array(c.view(np.int64)) for c in columns]], ["doc_id", "digest", *names])

    def in_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield found(batch, [stretches((t or b"").split(), least) for t in utf8(batch.column("text"))], ["place", "last", "mark", "hash"])

    def in_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(utf8(batch.column("text")), batch.column("firsts").to_pylist(), batch.column("lasts").to_pylist(), strict=True)
            yield found(batch, [spans(t.split(), a, b, least) for t, a, b in rows], ["place", "hash"])

    def with_first(rows: DataFrame, kind: list[str], name: str) -> tuple[DataFrame, DataFrame]:
        """The first row of each kind, and all rows that come later."""
        firsts = settled(rows.groupBy(*kind).agg(F.min(at).alias("first")), name)
        return firsts, rows.join(firsts, kind).where(F.struct(*[F.col(c) for c in ORDER]) > F.struct(*[F.col("first")[c] for c in ORDER]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    at = F.struct(*ORDER, "last")
    every = settled(docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
                    .mapInArrow(in_stretches, f"doc_id {kind}, digest long, place long, last long, mark long, hash long"), "stretches")
    often = settled(every.groupBy("mark").count().where("count > 1").select("mark"), "often")
    repeated = settled(every.join(often, "mark", "left_semi"), "repeated")
    firsts, whole = with_first(repeated, ["mark", "hash"], "firsts")

    unlike = firsts.groupBy("mark").count().where("count > 1")
    pieces = (firsts.join(unlike, "mark", "left_semi").groupBy(F.struct("first.doc_id", "first.digest").alias("doc"))
              .agg(F.collect_list("first.place").alias("firsts"), F.collect_list("first.last").alias("lasts")))
    single = settled(docs.select(key.alias("doc"), "text").join(pieces, "doc").select("doc.*", "text", "firsts", "lasts")
                     .mapInArrow(in_spans, f"doc_id {kind}, digest long, place long, hash long").withColumn("last", F.col("place")), "spans")
    _, parts = with_first(single, ["hash"], "first-spans")
    # The first and the last span of a stretch overlap, so together they hold all its words.
    later = (whole.select("doc_id", "digest", F.explode(F.array("place", "last")).alias("place")).union(parts.select(*ORDER))
             .groupBy(F.struct("doc_id", "digest").alias("doc")).agg(F.collect_set("place").alias("starts")))

    @F.pandas_udf("struct<text string, removed int>")
    def cut(texts, starts):
        import pandas as pd

        out = [(t, 0) if s is None else without_spans(t.encode(), s, least) for t, s in zip(texts, starts, strict=True)]
        return pd.DataFrame([(t.decode() if isinstance(t, bytes) else t, n) for t, n in out], columns=["text", "removed"])

    return (docs.select(F.struct("*").alias("row"), key.alias("doc")).join(later, "doc", "left")
            .withColumn("cut", cut("row.text", "starts"))
            .select(*[F.col("cut.text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns],
                    F.col("cut.removed").alias("sentences_removed")))
