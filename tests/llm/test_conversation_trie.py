"""The prefix tree against a plain one, over conversations with odd rows and one very long path."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rankpanel.llm.conversation_trie import build_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, ids):
    """Rows as the operator returns them; ``turns`` maps a conversation to its sequence of turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(ids):
        path = tuple(turns.get(c, ()))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    out, below = [], {}
    for p in sorted(members, key=len, reverse=True):
        leaves = sum(below[c][0] for c in children[p]) or 1
        saved = sum(below[c][1] for c in children[p]) + (len(p) and (len(members[p]) - 1) * len(p[-1][1].encode()))
        below[p] = leaves, saved
        out.append((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves, saved,
                    hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("parts", [1, 8])
def test_equals_a_plain_trie(spark, parts):
    """Made-up conversations that share beginnings, in few and in many ranges."""
    rng = random.Random(parts)
    turns = {c: [(rng.choice(["user", "assistant"]), rng.choice(["yes", "é", ""])) for _ in range(rng.randrange(7))] for c in range(300)}
    turns[500] = turns[501] = [("user", "again")] * 400
    turns[502] = turns[500][:200] + [("user", "other")]
    rows = [(c, i, r or None, t or None, "clash") for c, own in turns.items() for i, (r, t) in enumerate(own)]
    rows += [(None, 1, "user", "no id", ""), (600, None, "user", "first", ""), *[(600, 3, "user", "same", "")] * 2]
    turns[600] = [("user", "first"), ("user", "same"), ("user", "same")]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", parts == 1)
    try:
        ids = spark.createDataFrame([(c,) for c in [*turns, None]], "conv_id long")
        got = build_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got), key=str) == plain_trie(turns, turns)


def test_without_conversations_there_is_no_node(spark):
    assert build_trie(spark.createDataFrame([], TURNS)).collect() == []
