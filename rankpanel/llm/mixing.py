"""Mixing of sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.llm.common import settled


SMALL = 8  # largest mean drawn at once


def poisson_steps(rate: F.Column, most: int) -> F.Column:
    """Cumulative probabilities P(X <= k) of a Poisson variable for k = 0 .. ``most``."""
    return F.transform(F.sequence(F.lit(0), F.lit(most)), lambda k: F.aggregate(
        F.sequence(F.lit(0), k), F.lit(0.0),
        lambda total, i: total + F.exp(i * F.log(rate) - rate - F.element_at(
            F.array(*[F.lit(math.lgamma(j + 1)) for j in range(most + 1)]), i + 1))))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.7,
                size: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    ``weights`` holds ``source`` and ``weight``, the wanted shares of the mix by
    characters; without it a source weighs its share to the ``power``, which
    lifts small sources. The mix has about ``size`` times the characters of the
    input. The mean number of copies of a document is the wanted over the
    present size of its source; the number itself comes from the inverse
    Poisson distribution at a hash of id, text and ``seed``, so a rerun repeats
    it. A mean over ``SMALL`` is drawn as the sum of several such numbers with
    equal smaller means, which is a Poisson number too.

    Returns the columns of ``docs`` and ``copy`` (from 1), dealt to partitions
    and sorted by a hash: a global shuffle. A null source is a source of its
    own; a source without a weight, and a null or empty text, which adds
    nothing to a source's size, come out by the same rule (a source with no
    characters keeps a mean of 1). A column already called ``copy`` is replaced.
    """
    docs = docs.drop("copy")
    name = F.struct("source").alias("key")
    sizes = docs.groupBy(name).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("chars"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("chars", F.lit(power)))
    else:
        wanted = sizes.join(weights.select(name, F.col("weight").cast("double").alias("weight")), "key", "left")
    wanted = settled(wanted, "sources")
    chars, weight = wanted.agg(F.sum("chars"), F.sum("weight")).first()
    mean = F.when(F.col("chars") > 0, F.coalesce(F.col("weight"), F.lit(0.0)) / F.lit(weight or 1.0)
                  * F.lit((chars or 0.0) * size) / F.col("chars")).otherwise(1.0)
    draws = F.greatest(F.ceil(mean / SMALL), F.lit(1)).cast("int")
    rates = settled(wanted.select("key", draws.alias("draws"), poisson_steps(F.greatest(mean / draws, F.lit(1e-12)), 40).alias("steps")), "rates")
    chance = lambda i: F.pmod(F.xxhash64("hash", i), F.lit(1 << 52)) / float(1 << 52)
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0),
                         lambda total, i: total + F.size(F.filter("steps", lambda p: p <= chance(i))))
    order = F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy", "row.text")
    return (docs.select(F.struct("*").alias("row"), name).join(rates, "key")
            .withColumn("hash", F.xxhash64(F.lit(seed), "row.doc_id", "row.text")).withColumn("copies", copies).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .withColumn("order", order).repartition("order").sortWithinPartitions("order")
            .select("row.*", "copy"))
