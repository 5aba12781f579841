"""Exact Jaccard join of documents on word shingles, by grouped prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.llm.common import SHINGLE_WORDS, components, settled, shingles, utf8, word_hashes

RANKED = 1 << 17  # frequent shingles that are moved to the end of the common order
NEED = 2  # common shingles that a pair must show, where its sizes allow, before it is verified
OFTEN = 3  # texts of one batch that make a shingle worth counting


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles of the collection, most frequent last.

    They only set the order in which prefixes are taken; any order gives the
    same links, a rare-first order gives fewer candidates. A shingle that is
    frequent overall is frequent in some batch, so each batch reports its own.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingles(word_hashes(t))) for t in utf8(batch.column("text")) if t]
            values, counts = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
            often = counts >= OFTEN
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["token", "n"])

    top = (docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "token").limit(RANKED).toPandas())
    return top["token"].to_numpy(np.int64)[::-1].view(np.uint64)


def link_documents(docs: DataFrame, percent: int = 75, k: int = SHINGLE_WORDS) -> DataFrame:
    """Link texts whose sets of ``k``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are cut at ASCII white space and A-Z lower-cased; a text with fewer
    than ``k`` words is one shingle. The join is exact:

    1. Texts with equal sets are collapsed, then sets with the same size and
       the same prefix (the part of the set that every partner must touch, in
       an order common to all) become one group.
    2. Groups that share a prefix shingle with a first group of about their
       size are verified against it, which joins large families of copies.
    3. Every remaining pair of groups in different components that can still
       reach the similarity is expanded to its sets and verified.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable over links, for each row. Null and blank texts have
    0 shingles and link with nothing, as do rows without an id. Several rows
    with one ``doc_id`` are one node, which links where any of its texts does.
    Sets are compared by 64-bit hashes of shingles.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    last = spark.sparkContext.broadcast(frequent_shingles(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.argsort(last.value)
        known = last.value[rank]
        for batch in batches:
            sizes, copies, heads, prefixes, seen = [], [], [], [], set()
            for has_id, text in zip(batch.column("doc_id").is_valid().to_pylist(), utf8(batch.column("text")), strict=True):
                own = np.unique(shingles(word_hashes(text or b""), k))
                n = len(own)
                sizes.append(n)
                copies.append(xxhash.xxh3_128_digest(own.tobytes()))
                if n:
                    length = prefix_length(n, percent)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                        late = known[at] == own
                        if late.any():
                            own = np.concatenate([own[~late], own[late][np.argsort(rank[at[late]])]])
                    own = own[:length]
                prefixes.append(xxhash.xxh3_64_intdigest(own.tobytes(), n))
                # Texts of one group have the same prefix, so it is written once for a batch.
                new = has_id and prefixes[-1] not in seen
                heads.append(own if new else own[:0])
                if new:
                    seen.add(prefixes[-1])
            offsets = np.cumsum([0, *map(len, heads)]).astype(np.int32)
            head = pa.ListArray.from_arrays(offsets, np.concatenate([*heads, np.empty(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(copies, pa.binary()), head,
                 pa.array(np.array(prefixes, np.uint64).view(np.int64))], ["doc_id", "n", "copy", "head", "prefix"])

    texts = settled(docs.mapInArrow(describe, "doc_id long, n int, copy binary, head array<long>, prefix long"), "sets")
    usable = texts.where("n > 0 AND doc_id IS NOT NULL")
    sets = usable.groupBy("n", "copy", "prefix").agg(F.min("doc_id").alias("set_id"))
    groups = sets.groupBy("n", "prefix").agg(F.min("set_id").alias("grp"))
    members = settled(sets.join(groups, ["n", "prefix"]).select("set_id", "grp", "n"), "members")
    # Most shingles are in one group only; they go before anything else is looked up.
    entries = (texts.select("prefix", "n", F.posexplode("head").alias("pos", "token"))
               .repartition("token"))
    shared = (entries.groupBy("token").agg(F.min("prefix").alias("low"), F.max("prefix").alias("high"))
              .where("low < high").select("token"))
    entries = settled(entries.join(shared, "token", "left_semi").distinct().join(groups, ["n", "prefix"]).drop("prefix"), "entries")

    # Two sets link with ``overlap`` common shingles or more, of which their prefixes show ``enough``.
    overlap = f"ceil({percent} * (a_n + b_n) / {100 + percent})"
    enough = f"{overlap} - ceil({percent} * greatest(a_n, b_n) / 100) + 1"
    # Families of copies: each group against the first group of about its size under the same shingles.
    # Not all that a pair shares counts here, so a quarter of ``enough`` will do; pairs that
    # show less are left for the next step, which misses none.
    step = F.floor(F.log("n") / F.log(F.lit(100 / percent)))
    first = entries.groupBy("token", step.alias("step")).agg(F.min(F.struct("grp", "n")).alias("b"))
    stars = (entries.withColumn("step", step).join(first, ["token", "step"]).where("grp != b.grp")
             .groupBy(F.col("grp").alias("a"), F.col("n").alias("a_n"), F.col("b.grp").alias("b"), F.col("b.n").alias("b_n"))
             .agg(F.count("*").alias("common")).where(f"4 * common >= {enough}")
             .groupBy("a").agg(F.max_by("b", F.struct("common", -F.col("b"))).alias("b"))
             .union(members.where("set_id != grp").select("set_id", "grp")))
    links = verified(stars, docs, percent, k)
    placed = settled(members.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
                     .withColumn("root", F.coalesce("root", "set_id")), "placed")

    # What is left: groups of different families. A group whose sets are not yet
    # in one component is a family of its own, numbered as no component is.
    families = placed.groupBy("grp").agg(
        (F.min("root") != F.max("root")).alias("mixed"), F.min("root").alias("root")).select(
        "grp", F.struct("mixed", F.when(F.col("mixed"), F.col("grp")).otherwise(F.col("root"))).alias("family"))
    entries = entries.join(families, "grp").select("token", "family", "n", "pos", "grp")
    # The first ``need`` common shingles of a link lie before this place in either set.
    # Families are compared by place first, so that a large one counts few times.
    kinds = entries.select("token", "family", "n", "pos").distinct()
    sides = [kinds.select("token", *[F.col(c).alias(f"{s}_{c}") for c in ("family", "n", "pos")]) for s in "ab"]
    meeting = (sides[0].join(sides[1], "token").where("a_family < b_family")
               .where(f"100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n)")
               .withColumn("need", F.expr(f"least({NEED}, {enough})"))
               .where(f"a_pos < a_n - {overlap} + need AND b_pos < b_n - {overlap} + need"))
    for s in "ab":
        meeting = meeting.join(entries.select("token", *[F.col(c).alias(f"{s}_{c}") for c in ("family", "n", "pos")],
                                              F.col("grp").alias(s)), ["token", f"{s}_family", f"{s}_n", f"{s}_pos"])
    met = meeting.groupBy("a", "b", "need").agg(F.count("*").alias("common")).where("common >= need")
    inside = placed.groupBy("grp").agg(F.countDistinct("root").alias("roots")).where("roots > 1")
    open_groups = met.select("a", "b").union(inside.select("grp", "grp"))
    for s in "ab":
        open_groups = open_groups.join(placed.select(F.col("grp").alias(s), F.col("set_id").alias(f"{s}_set"),
                                                     F.col("root").alias(f"{s}_root")), s)
    more = verified(open_groups.where("a_root != b_root").select(
        F.least("a_set", "b_set").alias("a"), F.greatest("a_set", "b_set").alias("b")), docs, percent, k)
    roots = components(links.union(more))
    classes = (sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .groupBy("n", "copy").agg(F.min(F.coalesce("root", "set_id")).alias("root")))
    return (texts.select("doc_id", "n", "copy").join(classes, ["n", "copy"], "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")))


def prefix_length(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` must hold one that any partner shares."""
    return n - -(-n * percent // 100) + 1


def verified(pairs: DataFrame, docs: DataFrame, percent: int, k: int) -> DataFrame:
    """The pairs ``a``-``b`` of document ids whose texts reach the similarity."""
    pairs = settled(pairs.select("a", "b").distinct(), "pairs")
    ids = settled(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
    texts = settled(docs.join(ids, "doc_id", "left_semi"), "texts")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = other = None
        for batch in batches:
            good = []
            for b, one, two in zip(batch.column("b").to_pylist(), utf8(batch.column("one")),
                                   utf8(batch.column("two")), strict=True):
                if (b, two) != last:
                    last, other = (b, two), np.unique(shingles(word_hashes(two or b""), k))
                own = np.unique(shingles(word_hashes(one or b""), k))
                both = len(own) + len(other)
                union = len(np.unique(np.concatenate([own, other])))
                good.append(union > 0 and 100 * (both - union) >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("two"))
    return settled(pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two")
                   .mapInArrow(check, "a long, b long"), "links")
