"""Near-duplicate vectors by random hyperplanes, exact cosines and components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.llm.common import components, local_roots, settled, whole_groups

BUCKET = 32  # vectors expected in a bucket
BLOCK = 1024  # vectors of a bucket compared in one piece


def plan_tables(n: int, min_cosine: float, miss: float) -> tuple[int, int]:
    """Sign bits of a table and number of tables for ``n`` vectors.

    Two vectors at exactly ``min_cosine`` agree in one sign with probability
    1 - angle/pi; the tables are as many as leave a chance of at most ``miss``
    that such a pair shares no bucket. Closer pairs are missed far less often.
    """
    bits = min(30, max(4, math.ceil(math.log2(max(n, 2) / BUCKET))))
    agree = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - agree))


def link_vectors(vectors: DataFrame, min_cosine: float = 0.95, miss: float = 1e-3,
                 seed: int = 11) -> DataFrame:
    """Link all vectors (``vec_id``, ``embedding``) with a cosine of ``min_cosine`` or more.

    Equal vectors are collapsed first and count with their number. The rest get
    sign hashes in several tables; vectors that share a bucket are compared in
    double precision, large buckets in pairs of blocks, and each pair counts in
    the first table that joins it. Blocks return counts and a spanning forest,
    never their pairs.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept``. Every input row gives
    one row, repeated rows too, which link with each other. Rows without an id,
    and vectors that are null, empty, all zero or hold null, NaN or infinite
    components, link with nothing; so do vectors of different lengths.
    """
    fine = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    rows = vectors.select("vec_id", F.when(
        F.col("vec_id").isNotNull() & F.forall("embedding", fine)
        & F.exists("embedding", lambda x: x != 0), F.col("embedding")).alias("vec"))
    reps = settled(rows.where("vec IS NOT NULL").groupBy("vec").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    n, dims = reps.agg(F.count("*"), F.max(F.size("vec"))).first()
    bits, tables = plan_tables(n, min_cosine, miss)
    planes = np.random.default_rng(seed).standard_normal((dims or 1, tables * bits))
    powers = 1 << np.arange(bits)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vec = batch.column("vec")
            sizes = np.diff(vec.offsets.to_numpy())
            flat = vec.flatten().to_numpy(zero_copy_only=False).astype(float)
            dense = np.zeros((len(sizes), len(planes)))
            dense[np.arange(len(planes)) < sizes[:, None]] = flat
            signs = ((dense @ planes > 0).reshape(-1, tables, bits) @ powers).astype(np.int32)
            offsets = np.arange(0, signs.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, signs.ravel())],
                [*batch.schema.names, "signs"])

    kind = reps.schema["vec"].dataType.simpleString()
    signed = reps.mapInArrow(sign, f"vec {kind}, rep long, copies long, signs array<int>")
    dealt = signed.select("*", F.posexplode("signs").alias("tab", "sign")).withColumn(
        "bucket", F.xxhash64("tab", "sign", F.size("vec")))
    full = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("parts"),
                                       F.count("*").alias("n")).where("n > 1").drop("n")
    part = F.pmod(F.xxhash64("rep"), "parts")
    placed = (dealt.drop("sign").join(full, "bucket").withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("cell", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
              .select("cell", "tab", "rep", "copies", "vec", "signs",
                      (F.col("part") > F.col("other")).alias("second"),
                      (F.col("part") == F.col("other")).alias("inner")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "cell"):
            if group.num_rows < 2:
                continue
            group = group.combine_chunks().sort_by("rep").combine_chunks()
            rep, copies = (group.column(c).to_numpy() for c in ("rep", "copies"))
            square = lambda c: group.column(c).combine_chunks().flatten().to_numpy().reshape(len(rep), -1)
            vec, signs = square("vec").astype(float), square("signs")
            tab = group.column("tab")[0].as_py()
            second, inner = (group.column(c).to_numpy() for c in ("second", "inner"))
            unit = vec / np.abs(vec).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            a, b = np.nonzero(np.triu(unit @ unit.T >= min_cosine, 1))
            new = inner[a] | (second[a] != second[b])
            for t in range(tab):
                new &= signs[a, t] != signs[b, t]
            a, b = a[new], b[new]
            if not len(a):
                continue
            links = (np.bincount(a, copies[b], len(rep)) + np.bincount(b, copies[a], len(rep))).astype(np.int64)
            root, some = rep[local_roots(len(rep), a, b)], links > 0
            yield pa.RecordBatch.from_arrays([pa.array(rep[some]), pa.array(links[some]), pa.array(root[some])],
                                             ["rep", "links", "root"])

    found = settled(placed.repartition("cell").sortWithinPartitions("cell")
                    .mapInArrow(compare, "rep long, links long, root long"), "links")
    roots = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    classes = (reps.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
               .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
               .select(F.col("vec"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "rep").alias("component_id")))
    return rows.join(classes, "vec", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
