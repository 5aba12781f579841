"""Helpers shared by the operators: word and shingle hashes, stored tables, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.session import work_dir

SHINGLE_WORDS = 5
# Odd multipliers, one for each word of a shingle, so that word order counts.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder once and read it back.

    This cuts the lineage, survives lost executors, and tells the planner the
    true size, so that it broadcasts a side only when that side is small.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, A-Z lower-cased, cut at ASCII white space."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of a string column as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingles(words: np.ndarray, k: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``k`` words; a shorter text is one shingle, an empty one has none."""
    n = len(words)
    if n == 0:
        return words
    if n < k:
        return scramble((words * MIX[:n]).sum(keepdims=True) + np.uint64(n))
    total = words[:n - k + 1] * MIX[0]
    for i in range(1, k):
        total += words[i:n - k + 1 + i] * MIX[i]
    return scramble(total)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches sorted by ``key`` into one table for each key; no group is ever split."""
    kept: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if kept and kept[-1].column(key)[0].as_py() != keys[0]:
            yield pa.concat_tables(kept)
            kept = []
        for a, b in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.concat_tables([*kept, table.slice(a, b - a)])
            kept = []
        kept.append(table.slice(cuts[-2]))
    if kept:
        yield pa.concat_tables(kept)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each of ``n`` nodes reaches over the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root, new)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links ``a``-``b`` (long ids).

    Large-star and small-star steps alternate until nothing changes: first all
    larger neighbours of a node, then all smaller ones, are tied to the
    smallest node around it. Every step is a grouped minimum and a join, so a
    component of any size is spread over many tasks. Returns ``node`` and
    ``root``, the smallest id reachable, for every node but the roots; nodes
    without links are absent.
    """
    hi, lo = F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    ties, before = links.where("a != b").select(hi, lo).distinct(), None
    while True:
        around = ties.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            ties.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        low = around.groupBy("node").agg(F.min("other").alias("low"))
        large = (around.where("other > node").join(low, "node")
                 .select(F.col("other").alias("hi"), F.least("low", "node").alias("lo")).distinct())
        low = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = (large.join(low, "hi").where("lo != low")
                 .select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
                 .union(low.select("hi", "low")).distinct())
        ties = settled(small, "ties")
        now = tuple(ties.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
        if now == before:
            return ties.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = now
