"""Chat conversations as training texts of a limited number of tokens, with a loss mask."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rankpanel.llm.running import in_ranges, running

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
MARKS = 4  # tokens of a turn besides role and text: both marks and both line breaks


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, so that no text holds a mark of the template.

    Where backslashes stand there already, one more is added; ``unescape``
    takes one away, so every text comes back.
    """
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """As ``escape``, and on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@cache
def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def render(turns: list[dict]) -> tuple[str, list[dict]]:
    """The text of some turns, and the places in it of the assistant texts that aren't repeated."""
    pieces, targets, at = [], [], 0
    for turn in turns:
        head, text = f"{START}{escape_role(turn['role'])}\n", escape(turn["text"])
        if turn["role"] == "assistant" and not turn["repeated"]:
            targets.append({"start": at + len(head), "length": len(text)})
        pieces.append(f"{head}{text}{END}\n")
        at += len(pieces[-1])
    return "".join(pieces), targets


def parse(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    return [(unescape_role(role), unescape(said)) for role, said in TURN.findall(text)]


def format_windows(turns: DataFrame, budget: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) as texts of up to ``budget`` tokens.

    The running sum of a conversation's tokens is cut into stretches of half
    the budget. The turns that lie in one stretch make a window; a turn that
    reaches into the next stretch makes one of its own. So windows begin and
    end with whole turns, and each is found without looking at the others. In
    front of its own turns a window repeats the conversation's system turn and
    the last turns before it, each within a quarter of the budget. Only a
    window that is a single turn of over half the budget can exceed it.

    Returns ``conv_id``, ``first_turn`` (the number, from 1, of the first turn
    that is not repeated), ``repeated`` (how many turns in front are),
    ``tokens``, ``text`` and ``targets``: start and length, in characters of
    ``text``, of what counts for the loss, which is every text of the assistant
    once.

    Turns are in order of ``turn``, nulls first; ties go by role and text, and
    rows that are equal are turns of their own. A null role or text is empty.
    Rows without ``conv_id`` are one conversation. Other columns are ignored.
    ``tokenizer`` is the file of a tokenizer that every executor can read; by
    default ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stretch, extra = max(budget // 2, 1), budget // 4

    @F.pandas_udf("long")
    def count(role: pd.Series, text: pd.Series) -> pd.Series:
        both = [*map(escape_role, role), *map(escape, text)]
        sizes = [len(x.ids) for x in load_tokenizer(path).encode_batch(both, add_special_tokens=False)]
        return pd.Series([MARKS + a + b for a, b in zip(sizes[:len(role)], sizes[len(role):], strict=True)])

    said = turns.select(F.struct("conv_id").alias("conv"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    said = running(in_ranges(said, "conv", order, tokens=count("role", "text")), "conv", order, F.sum,
                   place=F.lit(1), until=F.col("tokens"))
    block = F.floor((F.col("until") - F.col("tokens")) / stretch)
    said = said.select("conv", "place", "role", "text", "tokens", "until", (F.col("until") - F.col("tokens")).alias("since"),
                       (2 * block + (F.floor((F.col("until") - 1) / stretch) > block).cast("int")).alias("span"))

    spans = said.groupBy("conv", "span").agg(F.min("since").alias("begin"))
    ahead = F.explode(F.sequence(2 * F.floor(F.col("until") / stretch), 2 * F.floor((F.col("since") + extra) / stretch) + 1))
    repeats = (said.where(F.col("tokens") <= extra).withColumn("own", F.col("span")).withColumn("span", ahead)
               .where("span > own").join(spans, ["conv", "span"]).where(F.col("begin").between(F.col("until"), F.col("since") + extra)))
    turn = F.struct("place", "role", "text", "tokens", "repeated")
    kept = ["conv", "span", "place", "role", "text", "tokens"]
    windows = (said.select(*kept, F.lit(False).alias("repeated")).union(repeats.select(*kept, F.lit(True)))
               .groupBy("conv", "span").agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    system = said.where((F.col("place") == 1) & (F.col("role") == "system") & (F.col("tokens") <= extra)).select(
        "conv", F.struct("place", "role", "text", "tokens", F.lit(True).alias("repeated")).alias("system"))
    windows = windows.join(system, "conv", "left").withColumn("turns", F.when(
        F.col("system").isNotNull() & (F.col("turns")[0]["place"] > 1), F.concat(F.array("system"), "turns")).otherwise(F.col("turns")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, targets = zip(*(render(x.as_py()) for x in batch.column("turns")), strict=True) if batch.num_rows else ((), ())
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("conv_id", "first_turn", "repeated", "tokens")], pa.array(texts, pa.string()),
                 pa.array(targets, spans_type)], ["conv_id", "first_turn", "repeated", "tokens", "text", "targets"])

    repeated = F.filter("turns", lambda t: t["repeated"])
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (windows.select(
        "conv.conv_id", F.get("turns", F.size(repeated))["place"].cast("long").alias("first_turn"), F.size(repeated).alias("repeated"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("tokens"), "turns")
        .mapInArrow(write, f"conv_id {kind}, first_turn long, repeated int, tokens long, text string, "
                           "targets array<struct<start: long, length: long>>"))


class Digest:
    """What the windows of one conversation hold, read in order; texts are not kept."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, repeated: int, targets: list[dict]) -> None:
        own = parse(text)[repeated:]
        self.turns += len(own)
        self.chars += len(text)
        for role, said in own:
            self.said.update(f"{role}\n{said}\n".encode())
        for t in targets:
            learned = unescape(text[t["start"]:t["start"] + t["length"]])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def read_back(windows: DataFrame) -> DataFrame:
    """Parse formatted texts and sum up each conversation, to compare them with their source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text and line break of each turn), ``loss_chars`` and ``loss_sha256`` (of
    all text under the loss mask) and ``formatted_chars``. Repeated turns count
    for the last only. The windows of a conversation stream through one task,
    one at a time, as a digest has to take them in order.
    """
    columns = {"conv_id": windows.schema["conv_id"].dataType.simpleString(), "n_turns": "long", "turns_sha256": "string",
               "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}
    kinds = [to_arrow_type(windows.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def table(done: list[Digest]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
            zip(*[d.row() for d in done], strict=True) if done else [()] * len(columns), kinds, strict=True)], list(columns))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, repeated, text, targets in zip(*[batch.column(c) for c in ("conv_id", "repeated", "text", "targets")], strict=True):
                if now is None or conv_id.as_py() != now.conv_id:
                    done += [now] if now else []
                    now = Digest(conv_id.as_py())
                now.add(text.as_py(), repeated.as_py(), targets.as_py())
            yield table(done)
        yield table([now] if now else [])

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn")
            .mapInArrow(digest, ", ".join(f"{k} {v}" for k, v in columns.items())))
