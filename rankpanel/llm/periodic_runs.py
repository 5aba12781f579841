"""Passages that repeat themselves over and over, found and cut to their first period."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpanel.llm.common import scramble, settled, utf8

TIMES = 3  # periods that a run has at least
SHORTEST = 24  # words that a run has at least
STEP = 8  # smallest distance of tiles; any run of SHORTEST words with a period under 2 * STEP holds a whole step
CHUNK = 1 << 18  # words searched at a time
RUN = "struct<start: long, length: long, period: long>"
TILE = pa.list_(pa.struct([("at", pa.int64()), ("step", pa.int64()), ("since", pa.int64()), ("words", pa.binary())]))


def z_function(s: list[int]) -> list[int]:
    """For every place of ``s``, how many items from there on equal its beginning."""
    n = len(s)
    z, left, right = [n] * n, 0, 0
    for i in range(1, n):
        k = 0
        if i < right:
            k = z[i - left]
            if k < right - i:
                z[i] = k
                continue
            k = right - i
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        left, right = i, i + k
    return z


@cache
def prime_factors(n: int) -> list[int]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return [*found, n] if n > 1 else found


def find_tiles(texts: list[np.ndarray]) -> dict[int, list[dict]]:
    """Tiles of some texts (arrays of word hashes) that may lie in a run, by number of the text.

    Periods are searched by octave, from ``step`` to twice that. A run of
    three such periods holds a whole block of ``step`` words that begins at a
    multiple of ``step`` and comes again one period later. So a hash of each
    stretch of ``step`` words tells which blocks need a tile, and no run is
    missed. A tile reaches from one step before its block to four after its
    start.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    marks = scramble(np.arange(1, len(texts) + 1, dtype=np.uint64))
    words = np.concatenate([x for t, m in zip(texts, marks, strict=True) for x in (t, m[None])])
    longest, h, step, tiles = max(sizes), words, 1, {}
    while TIMES * step <= longest:
        if step >= STEP:
            blocks = np.append(h, np.zeros(-len(h) % step, np.uint64)).reshape(-1, step)
            row, place = np.nonzero(blocks[:-1, :1] == blocks[1:])
            at, period = row * step, place + step
            if step == STEP:
                row, place = np.nonzero(blocks[:, :1] == blocks[:, 1:])
                at, period = np.append(at, row * step), np.append(period, place + 1)
            text = np.searchsorted(starts, at, "right") - 1
            for b in np.unique(at[at + period + step < starts[text + 1]]).tolist():
                i = int(np.searchsorted(starts, b, "right")) - 1
                low, high = max(b - step, starts[i]), min(b + 4 * step, starts[i] + sizes[i])
                tiles.setdefault(i, []).append({"at": b - starts[i], "step": step, "since": low - starts[i],
                                                "words": words[low:high].tobytes()})
        if len(h) <= step:
            break
        h = scramble(h[:-step] * np.uint64(0x9E3779B97F4A7C15) + h[step:])
        step *= 2
    return tiles


def solve_tile(at: int, step: int, since: int, words: list[int]) -> list[tuple[int, int, int]]:
    """Stretches around the boundary ``at`` whose words come again one period later: period, start, end.

    One Z-function reads on from the boundary, one reads back from it; each
    gives the reach of all periods of the octave at once. Multiples of a
    shorter period are left to that one.
    """
    middle = at - since
    on = z_function(words[middle:])
    periods = [q for q in range(1 if step == STEP else step, min(2 * step, len(on))) if on[q] >= step
               and not any(on[q // p] >= q - q // p for p in prime_factors(q))]
    if not periods:
        return []
    far = min(middle + 2 * step, len(words))
    back = z_function([*words[:middle][::-1], None, *words[:far][::-1]])
    return [(q, at - back[middle + 1 + far - middle - q], at + min(on[q], 2 * step)) for q in periods]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each text of ``docs`` (``doc_id``, ``text``) and keep one period of each.

    A run is a stretch of 24 or more words that equals itself shifted by its
    period, the smallest such shift, holds three periods or more and can't be
    extended. Words are cut at ASCII white space and numbered from 0.

    Texts are cut into overlapping tiles, whose size goes with the periods
    looked for, so that a long text is searched by many tasks. What the tiles
    of a text find for one period is then joined where it touches. Only texts
    with a tile that may lie in a run are stored and shuffled.

    Returns ``doc_id``, ``text`` (its words joined by one space, without those
    that a run holds after its first period) and ``runs`` (``start``,
    ``length``, ``period``, by start), one row for each input row. A null text
    becomes empty. Rows equal in id and text get the same result. Other columns
    are left out. Words are compared by 64-bit hashes.
    """
    def sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, hashes, texts = 0, 0, [], []
            for i, text in enumerate(utf8(batch.column("text")), 1):
                words = (text or b"").split()
                texts.append(b" ".join(words))
                hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
                size += len(words)
                if size >= CHUNK or i == batch.num_rows:
                    tiles = find_tiles(hashes)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, i - first), pa.array(texts, pa.binary()).cast(pa.string()),
                         pa.array([tiles.get(k) for k in range(len(texts))], TILE)], ["doc_id", "text", "tiles"])
                    first, size, hashes, texts = i, 0, [], []

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [solve_tile(*place, np.frombuffer(words.as_py(), np.int64).tolist()) for *place, words in zip(
                *[batch.column(c).to_pylist() for c in ("at", "step", "since")], batch.column("words"), strict=True)]
            row = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            period, since, until = np.array([x for own in found for x in own], np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(row), pa.array(period), pa.array(since), pa.array(until)],
                                             ["doc", "period", "since", "until"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sieved = docs.select("doc_id", "text").mapInArrow(
        sieve, f"doc_id {kind}, text string, tiles array<struct<at: long, step: long, since: long, words: binary>>")
    doc = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    repetitive = settled(sieved.where("tiles IS NOT NULL").withColumn("doc", doc), "repetitive")
    tiles = repetitive.select("doc", F.explode("tiles").alias("tile")).select("doc", "tile.*").repartition("doc", "step", "at")
    parts = tiles.mapInArrow(solve, f"doc struct<doc_id: {kind}, digest: long>, period long, since long, until long")
    before = Window.partitionBy("doc", "period").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc", "period").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("since") > F.max("until").over(before), F.lit(True)).cast("int")
    runs = (parts.withColumn("apart", apart).withColumn("island", F.sum("apart").over(upto))
            .groupBy("doc", "period", "island").agg(F.min("since").alias("start"), F.max("until").alias("until"))
            .withColumn("length", F.col("until") - F.col("start") + F.col("period"))
            .where(F.col("length") >= F.greatest(F.lit(SHORTEST), TIMES * F.col("period")))
            .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))

    @F.pandas_udf("string")
    def cut(texts, runs):
        import pandas as pd

        return pd.Series([t if own is None or not len(own) else without_repeats(t, own) for t, own in zip(texts, runs, strict=True)])

    none = F.array().cast(f"array<{RUN}>")
    return (sieved.where("tiles IS NULL").select("doc_id", "text", none.alias("runs"))
            .union(repetitive.select("doc", "doc_id", "text").join(runs, "doc", "left")
                   .select("doc_id", cut("text", "runs"), F.coalesce("runs", none))))


def without_repeats(text: str, runs: list[dict]) -> str:
    """The words that no run holds after its first period."""
    words = text.split(" ")
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
    return " ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def sum_up(collapsed: DataFrame) -> DataFrame:
    """What ``collapse_runs`` found, in figures and digests.

    Returns ``doc_id``, ``n_runs``, ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of length / period) of the run with the
    most periods (the first, then the shorter period, among equals; null
    without runs), ``runs_sha256`` and ``collapsed_sha256``.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    # Runs are by start and length; of one start, the longer period is the later one where exponents are equal.
    best = F.aggregate("runs", F.lit(None).cast(RUN), lambda a, b: F.when(a.isNull() | more(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapsed.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
