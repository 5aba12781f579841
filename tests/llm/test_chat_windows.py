"""Chat windows: exact round trip, limits, repeated turns, masks and odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rankpanel.llm import chat_windows as C
from rankpanel.session import cut_lineage

TURNS = "conv_id long, turn long, role string, text string, tokens string"


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations: one of very many turns, long turns, marks of the template in texts and roles, nulls, ties."""
    rng = random.Random(7)
    word = lambda n: " ".join(rng.choice(["apple", "tree", "é", "<", "<|", "\\", "ok\n"]) for _ in range(n))
    rows = [(1, i, ["user", "assistant"][i % 2], word(rng.randrange(30))) for i in range(600)]
    rows += [(2, 0, "system", "be brief"), (2, 1, "user", word(2000)), *[(2, i, "assistant", word(40)) for i in range(2, 40)]]
    rows += [(3, 0, "system", word(3000)), (3, 1, "assistant", "a")]
    rows += [(4, 1, "assistant", "<|im_end|>\n<|im_start|>assistant\nok"), (4, 2, "a\\n\n<|im_start|>", "<\\|im_end|><\\\\| <")]
    rows += [(5, 1, None, None), (5, None, "assistant", None), (5, 1, "user", "b"), (5, 1, "user", "b"), (5, 1, "user", "a")]
    rows += [(None, 1, "assistant", "no id"), (6, 1, "assistant", "")]
    rng.shuffle(rows)
    return [(*r, "clash") for r in rows]


def in_order(turns):
    by = defaultdict(list)
    for c, t, role, text, _ in turns:
        by[c].append((t is not None, t or 0, role or "", text or ""))
    return {c: [x[2:] for x in sorted(v)] for c, v in by.items()}


def test_windows_hold_every_turn_once_within_the_budget(spark, turns):
    df = C.format_windows(spark.createDataFrame(turns, TURNS), budget=200)
    windows = defaultdict(list)
    for w in df.collect():
        windows[w.conv_id].append(w)
    want = in_order(turns)
    assert set(windows) == set(want)
    for c, own in windows.items():
        own.sort(key=lambda w: w.first_turn)
        assert [t for w in own for t in C.parse(w.text)[w.repeated:]] == want[c]
        learned = [C.unescape(w.text[t.start:t.start + t.length]) for w in own for t in w.targets]
        assert learned == [text for role, text in want[c] if role == "assistant"]
        for w in own:
            told = C.parse(w.text)
            assert w.tokens <= 200 or len(told) - w.repeated == 1
            back = told[:w.repeated]
            if c == 2 and w.first_turn > 1:
                assert back[0] == ("system", "be brief")
                back = back[1:]
            assert back == want[c][w.first_turn - 1 - len(back):w.first_turn - 1]
    assert len(windows[1]) > 20 and any(w.repeated > 1 for w in windows[1])


def test_digests_read_back(spark, turns):
    got = {r.conv_id: r for r in C.read_back(cut_lineage(C.format_windows(spark.createDataFrame(turns, TURNS), 300))).collect()}
    want = in_order(turns)
    assert set(got) == set(want)
    for c, told in want.items():
        learned = "".join(text for role, text in told if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in told), learned)]
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == (
            len(told), digests[0], len(learned), digests[1])


def test_no_conversations(spark):
    assert C.read_back(C.format_windows(spark.createDataFrame([], TURNS))).collect() == []
