"""Benchmark passages in documents: SimHash windows, Hamming blocks, exact similarity."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.llm.common import SHINGLE_WORDS, settled, shingles, utf8, word_hashes

BITS = 64
PORTION_BYTES = 8 << 20  # benchmark text searched for in one pass over the documents


def signs(h: np.ndarray) -> np.ndarray:
    """The bits of each hash as -1 and 1, a row for each hash."""
    return np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1


def packed(sums: np.ndarray) -> np.ndarray:
    """Fingerprints from the weighted sums of signs."""
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


class HammingBlocks:
    """Finds all fingerprints within ``radius`` bits.

    The bits are cut into ``radius`` + 1 blocks. Two fingerprints that differ in
    at most ``radius`` bits agree in one block at least, so looking up each
    block misses none.
    """

    def __init__(self, prints: np.ndarray, radius: int):
        edges = np.linspace(0, BITS, radius + 2).astype(int)
        self.prints, self.radius = prints, radius
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        self.tables = []
        for shift, mask in self.blocks:
            values = (prints >> shift) & mask
            order = np.argsort(values, kind="stable")
            self.tables.append((values[order], order))

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, fingerprint and distance of all pairs within the radius, closest first."""
        pairs = []
        for (shift, mask), (values, order) in zip(self.blocks, self.tables, strict=True):
            wanted = (queries >> shift) & mask
            low, high = np.searchsorted(values, wanted), np.searchsorted(values, wanted, "right")
            n = high - low
            query = np.repeat(np.arange(len(queries)), n)
            item = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
            pairs.append(query * len(self.prints) + item)
        query, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))
        gap = np.bitwise_count(queries[query] ^ self.prints[item])
        keep = np.flatnonzero(gap <= self.radius)
        keep = keep[np.argsort(gap[keep], kind="stable")]
        return query[keep], item[keep], gap[keep]


class BenchmarkIndex:
    """Fingerprints of benchmark items by their length in words, and what verifies them."""

    def __init__(self, items: list[tuple[int, bytes]], spread: dict[int, int], total: int, threshold: float, radius: int):
        """``spread`` tells in how many of all ``total`` items each shingle of ``items`` occurs."""
        sets = [(i, len(w), shingles(w)) for i, text in items if len(w := word_hashes(text))]
        self.threshold = threshold
        self.known = np.array(sorted(spread), np.uint64)
        self.weights = np.array([math.log(1 + total / spread[int(s)]) for s in self.known], np.float32)
        self.foreign = np.float32(math.log(1 + total))
        self.sieve = np.zeros(1 << 20, bool)  # for the first bits of a shingle, whether the benchmark has such a one
        self.sieve[self.known >> np.uint64(44)] = True
        self.items: dict[int, tuple[list, HammingBlocks]] = {}
        by_length = defaultdict(list)
        for i, length, own in sets:
            by_length[length].append((i, own))
        for length, group in by_length.items():
            prints = np.concatenate([packed((signs(own) * self.weigh(own)[0][:, None]).sum(0, keepdims=True)) for _, own in group])
            bags = [(i, Counter(own.tolist())) for i, own in group]
            self.items[length] = (bags, HammingBlocks(prints, radius))

    def weigh(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight of each shingle, and whether the benchmark has it. Rare ones weigh more, foreign ones most."""
        if not len(self.known):
            return np.full(len(own), self.foreign), np.zeros(len(own), bool)
        at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        hit = self.known[at] == own
        return np.where(hit, self.weights[at], self.foreign), hit

    def similarity(self, window: np.ndarray, bag: Counter) -> float:
        """Weighted Jaccard similarity of a window's shingles and an item's."""
        own = Counter(window.tolist())
        every = np.array(list(own | bag), np.uint64)
        weight = dict(zip(every.tolist(), self.weigh(every)[0].tolist(), strict=True))
        return (sum(weight[s] * n for s, n in (own & bag).items())
                / sum(weight[s] * n for s, n in (own | bag).items()))

    def search(self, own: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Items in a text given by its shingles: id, similarity, first word, words."""
        likely = own[self.sieve[own >> np.uint64(44)]]
        if not len(likely) or not self.weigh(likely)[1].any():
            return
        weight, hit = self.weigh(own)
        total = np.concatenate([[0], np.cumsum(weight, dtype=np.float64)])
        shared = np.concatenate([[0], np.cumsum(weight * hit, dtype=np.float64)])
        summed = None
        for length, (bags, index) in self.items.items():
            size = min(max(length - SHINGLE_WORDS + 1, 1), len(own))
            # A window can't be more similar to any item than its share of benchmark shingles.
            bound = shared[size:] - shared[:-size] >= self.threshold * (total[size:] - total[:-size]) - 1e-6
            starts = np.flatnonzero(bound)
            if not len(starts):
                continue
            if summed is None:
                summed = np.concatenate([np.zeros((1, BITS)), np.cumsum(signs(own) * weight[:, None], axis=0, dtype=np.float64)])
            prints = packed(summed[starts + size] - summed[starts])
            found = set()
            for query, item, _ in zip(*index.near(prints), strict=True):
                start, (item_id, bag) = int(starts[query]), bags[item]
                if item not in found and (s := self.similarity(own[start:start + size], bag)) >= self.threshold:
                    found.add(item)
                    yield item_id, s, start, min(length, size + SHINGLE_WORDS - 1)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75,
                            radius: int = 20) -> DataFrame:
    """Find documents that contain benchmark items, whole or slightly changed.

    Every text is read as windows as long as each item. Windows whose share of
    benchmark shingles is too low for any match are left out; the others get a
    SimHash of their weighted word shingles, Hamming blocks find all items
    within ``radius`` bits, and the exact weighted Jaccard similarity decides.
    At a similarity of 0.75 fingerprints differ in about 11 of 64 bits.

    ``benchmark`` (``item_id``, ``text``) is searched for in portions of a fixed
    size, each in one pass over ``docs``. Returns ``doc_id``, ``item_id``,
    ``similarity``, ``first_word`` and ``n_words`` of the closest window, one row
    for each document and item found. Null and empty texts match nothing. An item
    of fewer than five words is one shingle, which only a text of the same words
    has. Repeated rows give one row.
    """
    spark = docs.sparkSession
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = size // PORTION_BYTES + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingles(word_hashes(t))) for t in utf8(batch.column("text"))]
            row = pa.array(np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
            yield pa.RecordBatch.from_arrays([batch.column("portion").take(row), pa.array(
                np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64))], ["portion", "shingle"])

    # A shingle's weight comes from all items, so that it doesn't depend on the portions.
    items = settled(items.distinct().withColumn("portion", F.pmod(F.xxhash64("item_id"), F.lit(portions))), "items")
    held = items.select("portion", "text").mapInArrow(cut, "portion long, shingle long")
    spread = settled(held.groupBy("shingle").agg(F.count("*").alias("n"), F.collect_set("portion").alias("portions")), "spread")
    total = items.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).count()

    def one(number: int) -> DataFrame:
        own = spread.where(F.array_contains("portions", F.lit(number).cast("long"))).select("shingle", "n").toArrow()
        known = dict(zip(own.column("shingle").to_numpy().view(np.uint64).tolist(), own.column("n").to_pylist(), strict=True))
        part = items.where(F.col("portion") == number).select("item_id", "text").collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex([(r[0], r[1].encode()) for r in part], known, total, threshold, radius))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row, *match) for row, text in enumerate(utf8(batch.column("text"))) if text
                         for match in index.value.search(shingles(word_hashes(text)))]
                row, item, similarity, first, words = zip(*found, strict=True) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()),
                     pa.array(similarity, pa.float64()), pa.array(first, pa.int32()), pa.array(words, pa.int32())],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        return texts.mapInArrow(search, f"doc_id {kind}, item_id long, similarity double, first_word int, n_words int")

    found = one(0)
    for number in range(1, portions):
        found = found.union(one(number))
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct(
        "similarity", -F.col("first_word"), "n_words")).alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best")["col2"]).alias("first_word"), "best.n_words")
