"""Prefix tree of conversations: which share their first turns, and what sharing saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.llm.common import settled
from rankpanel.llm.running import in_ranges, running

PATH = ["depth", "h", "g"]  # length and two hashes of a sequence of turns


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix tree of all conversations (``conv_id`` long, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns; the root is the empty one.
    Its members are the conversations that begin with it. ``conversations``
    (``conv_id``) adds conversations that may have no turns.

    1. Running hashes of each conversation name its prefixes; equal ones are
       counted as one node.
    2. The Euler tour passes every node twice, by an arc in and an arc out, with
       children in order of ``conv_id``. The arc in carries what the node adds.
    3. Ranking the tour as a linked list gives the sums from each arc to the
       end; what lies between a node's arcs is its subtree.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (over the subtree, UTF-8 bytes of a node's last
    text for every member but one) and ``ends_sha256`` (of the comma-joined ids
    of the members that end here).

    Turns are in order of ``turn``, nulls first; ties go by a hash of role and
    text, and rows that are equal are turns of their own. A null role or text
    is empty. Rows without ``conv_id`` are left out. Without any conversation
    there is no node. Other columns are ignored. Turns are compared by two
    64-bit hashes.
    """
    turns = turns.where("conv_id IS NOT NULL")
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
                        F.octet_length(said[1]).cast("long").alias("bytes"))
    order = [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    rows = running(in_ranges(rows, "conv_id", order), "conv_id", order, F.sum, depth=F.lit(1).cast("long"))
    own = {"h": F.xxhash64("depth", "a"), "g": F.xxhash64("depth", "b")}
    rows = running(rows, "conv_id", order, F.bit_xor, **own)
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id").where("conv_id IS NOT NULL"))).distinct()
    nothing = F.lit(0).cast("long")
    prefixes = settled(rows.select("conv_id", *PATH, *[F.col(k).bitwiseXOR(v).alias(f"up_{k}") for k, v in own.items()], "bytes")
                       .union(ids.select("conv_id", *[nothing] * 6)), "prefixes")

    nodes = prefixes.groupBy(*PATH).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                        *[F.max(c).alias(c) for c in ("up_h", "up_g", "bytes")])
    nodes = settled(nodes.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
                    .withColumn("id", F.monotonically_increasing_id()), "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h").alias("up_h"), F.col("g").alias("up_g"),
                         F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").join(above, ["depth", "up_h", "up_g"]).select("parent", "parent_conv_id", "conv_id", "id")
    by_id = [F.col("conv_id")]
    children = settled(running(in_ranges(children, "parent", by_id), "parent", by_id, F.sum, place=F.lit(1)), "children")

    following = children.select("parent", (F.col("place") - 1).alias("place"), F.col("id").alias("sibling"))
    beside = children.join(following, ["parent", "place"], "left").select("id", "parent", "parent_conv_id", "sibling")
    below = children.groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"), F.min_by("id", "place").alias("child"))
    tree = settled(nodes.join(beside, "id", "left").join(below, "id", "left").withColumns({
        "n_children": F.coalesce("n_children", nothing),
        "after_in": F.coalesce(2 * F.col("child"), 2 * F.col("id") + 1),
        "after_out": F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1, F.lit(-1))}), "tree")
    sums = subtree_sums(tree.select("id", "after_in", "after_out", (F.col("n_children") == 0).cast("long").alias("leaves"),
                                    ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")))
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*PATH)).alias("path")).select("path.*", "conv_id")
    return (tree.join(sums, "id").join(joined_ids(ends), PATH, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def joined_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ``conv_id`` values of each path, ascending; ids stream through the digest."""
    names = [*PATH, "ends_sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = sha = None
        for batch in batches:
            done = []
            for *path, conv_id in zip(*[batch.column(c).to_pylist() for c in (*PATH, "conv_id")], strict=True):
                if path != now:
                    done += [(*now, sha.hexdigest())] if now else []
                    now, sha = path, hashlib.sha256(str(conv_id).encode())
                else:
                    sha.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done], schema)
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*now, sha.hexdigest()), strict=True))] if now else [], schema)

    schema = pa.schema([*[(c, pa.int64()) for c in PATH], ("ends_sha256", pa.string())])
    return (ends.repartition(*PATH).sortWithinPartitions(*PATH, "conv_id")
            .mapInArrow(digest, "depth long, h long, g long, ends_sha256 string"))


def subtree_sums(tree: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the subtree of each node ``id``, from the Euler tour.

    The arc into a node is numbered 2 * id, the arc out of it 2 * id + 1;
    ``after_in`` and ``after_out`` are the arcs that follow them, -1 the end.
    Every task ranks the stretches of the tour that run inside its range of
    nodes. Only whole stretches are then ranked across tasks, by doubling the
    distance that each looks ahead.
    """
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        t = pa.Table.from_batches(parts).sort_by("id")
        node, after_in, after_out, leaves, saved = (t.column(c).to_numpy() for c in ("id", "after_in", "after_out", "leaves", "saved"))
        n = 2 * len(node)
        arc, after, sums = np.empty(n, np.int64), np.empty(n, np.int64), np.zeros((n + 1, 2), np.int64)
        arc[::2], arc[1::2], after[::2], after[1::2] = 2 * node, 2 * node + 1, after_in, after_out
        sums[:n:2, 0], sums[:n:2, 1] = leaves, saved
        at = np.minimum(np.searchsorted(arc, after), n - 1)
        inside = arc[at] == after
        jump = np.append(np.where(inside, at, n), n)  # n: the stretch ends here
        last = np.arange(n + 1)
        while (jump[:n] < n).any():
            sums += sums[jump]
            last = np.where(jump < n, last[jump], last)
            jump = jump[jump]
        first = np.ones(n, bool)
        first[at[inside]] = False
        follows = after[last[:n]]
        apart = last[:n:2] != last[1:n:2]
        within = sums[:n:2] - sums[1:n:2]
        head = np.flatnonzero(first)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(len(node) + len(head)) >= len(node)),
            pa.array(np.concatenate([node, arc[head]])), *[pa.array(np.concatenate([within[:, i], sums[head, i]])) for i in (0, 1)],
            pa.array(np.concatenate([np.where(apart, follows[::2], -1), follows[head]])),
            pa.array(np.concatenate([np.where(apart, follows[1::2], -1), np.full(len(head), -1)]))],
            ["stretch", "id", "leaves", "saved", "after", "after_out"])

    ranked = settled(tree.repartitionByRange("id").mapInArrow(
        stretches, "stretch boolean, id long, leaves long, saved long, after long, after_out long"), "stretches")
    rest = settled(ranked.where("stretch").select("id", "leaves", "saved", "after"), "rest")
    for _ in range(rest.count().bit_length()):
        ahead = rest.select(F.col("id").alias("after"), *[F.col(c).alias(f"{c}_ahead") for c in ("leaves", "saved")],
                            F.col("after").alias("then"))
        rest = settled(rest.where("after = -1").union(rest.where("after != -1").join(ahead, "after").select(
            "id", F.col("leaves") + F.col("leaves_ahead"), F.col("saved") + F.col("saved_ahead"), "then")), "rest")

    nodes = ranked.where("NOT stretch")
    together = nodes.where("after = after_out").select("id", "leaves", "saved")
    apart = nodes.where("after != after_out")
    for side, sign in (("after", 1), ("after_out", -1)):
        more = rest.select(F.col("id").alias(side), *[(sign * F.col(c)).alias(f"{c}_more") for c in ("leaves", "saved")])
        apart = apart.join(more, side, "left").withColumns(
            {c: F.col(c) + F.coalesce(f"{c}_more", F.lit(0)) for c in ("leaves", "saved")}).drop("leaves_more", "saved_more")
    return together.union(apart.select("id", "leaves", "saved"))
