"""Class-based bigram language model with exchange clustering."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankpanel.llm.common import settled, utf8

END = b""  # counted after each text; no word is empty
CLASSES = 32
FOUNDERS = 1 << 14  # most frequent words that exchange classes first; all other words then join these classes
CONTEXTS = 128  # most frequent words before them that the founders' first classes go by; later all words count
LISTED = 1 << 17  # most frequent words sent to every task; counts and classes of rarer words are joined
ROUNDS = 2  # times that each other word chooses its class
BLOCK = 512  # words that choose at once
FLUSH = 1_000_000  # distinct words a task counts before it hands them on
SMALL = 0.1  # added to every count


class Listed(dict):
    """Places of the listed words; the number of listed words for any other."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words)), strict=True))
        self.rest = len(words)

    def __missing__(self, word: bytes) -> int:
        return self.rest

    def of(self, text: bytes | None) -> tuple[list[bytes], np.ndarray]:
        words = [*(text or b"").lower().split(), END]
        return words, np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        give = lambda: pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in utf8(batch.column("text")):
                seen.update((text or b"").lower().split())
                if len(seen) > FLUSH:
                    yield give()
                    seen.clear()
            seen[END] += batch.num_rows
        if seen:
            yield give()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, listed, group: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How often group ``group[v]`` of a word v comes before group ``other[w]`` of the next word w.

    The first word of a text follows the end of another. Words with group -1
    are left out. The table is of fixed size, whatever the texts.
    """
    shape = int(group.max()) + 1, int(other.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[0] * shape[1], np.int64)
        words = listed.value
        end = words[END]
        for batch in batches:
            places = [words.of(t)[1] for t in utf8(batch.column("text"))]
            if not places:
                continue
            now = np.concatenate(places)
            before = np.concatenate([[end], now[:-1]])  # the word before a first word is the end of the last text
            a, b = group[before], other[now]
            total += np.bincount((a * shape[1] + b)[(a >= 0) & (b >= 0)], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "n"])

    found = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(shape[0] * shape[1])
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(shape)


def exchange(table: np.ndarray, classes: int, rounds: int = 5, own: np.ndarray | None = None) -> np.ndarray:
    """Assign words (columns) to classes so that classes are best predicted by the word before (rows).

    Each word in turn moves to the class that raises the log-likelihood of the
    class bigrams most, until a round moves none. ``own`` has the classes to start from.
    """
    x_log = lambda x: x * np.log(np.maximum(x, 1))
    own = np.arange(table.shape[1]) % classes if own is None else own.copy()
    joint = np.zeros((len(table), classes))
    np.add.at(joint.T, own, table.T)
    size = joint.sum(0)
    for _ in range(rounds):
        moved = 0
        for w, column in enumerate(table.T):
            rows = np.flatnonzero(column)
            n = column[rows]
            total = n.sum()
            joint[rows, own[w]] -= n
            size[own[w]] -= total
            part = joint[rows]
            gain = (x_log(part + n[:, None]) - x_log(part)).sum(0) - x_log(size + total) + x_log(size)
            best = int(gain.argmax())
            moved += best != own[w]
            own[w] = best
            joint[rows, best] += n
            size[best] += total
        if not moved:
            break
    return own


def choose(joint: np.ndarray, first: np.ndarray, group: np.ndarray, n: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The class of each word that raises the log-likelihood of the class bigrams most.

    ``joint`` counts the groups of words before (rows) each class. Word i came
    ``n[j]`` times after ``group[j]``, for j from ``first[i]`` to the next
    word's; it is in class ``own[i]``, or in none yet if that is -1.
    """
    x_log = lambda x: x * np.log(np.maximum(x, 1))
    item = np.repeat(np.arange(len(first)), np.diff(first, append=len(n)))
    total, kinds = np.add.reduceat(n, first)[:, None], np.arange(joint.shape[1])
    part = joint[group] - (own[item, None] == kinds) * n[:, None]
    size = joint.sum(0) - (own[:, None] == kinds) * total
    gain = np.add.reduceat(x_log(part + n[:, None]) - x_log(part), first)
    return (gain - x_log(size + total) + x_log(size)).argmax(1)


def join_classes(table: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Let words (columns) choose classes by the groups of words before them (rows).

    ``own`` has the classes of the first words, which keep them.
    """
    own = np.append(own, np.full(table.shape[1] - len(own), -1))
    founders = int((own >= 0).sum())
    joint = np.zeros((len(table), CLASSES))
    np.add.at(joint.T, own[:founders], table.T[:founders])
    for _ in range(ROUNDS):
        for a in range(founders, len(own), BLOCK):
            some = table.T[a:a + BLOCK]
            item, group = np.nonzero(some)
            first, old = np.searchsorted(item, np.arange(len(some))), own[a:a + BLOCK]  # every word comes after some other
            new = choose(joint, first, group, some[item, group], old)
            np.add.at(joint.T, old[old >= 0], -some[old >= 0])
            np.add.at(joint.T, new, some)
            own[a:a + BLOCK] = new
    return own


def rare_words(docs: DataFrame, listed, classes: np.ndarray) -> DataFrame:
    """Each place of a word that isn't listed, with the classes of the words around it.

    ``before`` is ``CLASSES`` if the word before isn't listed either; ``prior``
    is that word then. ``ahead`` is null if the next word isn't listed.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = listed.value
        for batch in batches:
            row, word, prior, before, ahead = [], [], [], [], []
            for i, text in enumerate(utf8(batch.column("text"))):
                own, at = known.of(text)
                rare = np.flatnonzero(at == known.rest)  # never the last, which is the end
                if not len(rare):
                    continue
                group = np.append(classes[at], classes[known[END]])  # the place before the first is the last
                row += [i] * len(rare)
                word += [own[j] for j in rare.tolist()]
                before.append(group[rare - 1])
                ahead.append(group[rare + 1])
                prior += [own[j - 1] if g == CLASSES else None for j, g in zip(rare.tolist(), before[-1].tolist(), strict=True)]
            at = pa.array(row, pa.int64())
            after = np.concatenate([*ahead, np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("held_out").take(at), pa.array(word, pa.binary()),
                 pa.array(prior, pa.binary()), pa.array(np.concatenate([*before, np.empty(0, np.int64)]), pa.int32()),
                 pa.array(after, pa.int32(), mask=after == CLASSES)], ["doc_id", "held_out", "word", "prior", "before", "ahead"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {kind}, held_out boolean, word binary, prior binary, before int, ahead int")


def class_rare_words(rare: DataFrame, joint: np.ndarray) -> DataFrame:
    """``word``, its count ``n`` and its class ``own`` for all words of ``rare``, by exchange against the class totals ``joint``."""
    seen = (rare.select("word", "before").repartition("word").groupBy("word", "before").agg(F.count("*").alias("n"))
            .groupBy("word").agg(F.sum("n").alias("n"), F.collect_list("before").alias("groups"),
                                 F.collect_list("n").alias("times"), F.lit(-1).alias("own")))
    fixed = joint
    for _ in range(ROUNDS):
        def assign(batches: Iterator[pa.RecordBatch], joint: np.ndarray = joint) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a in range(0, batch.num_rows, BLOCK):
                    some = batch.slice(a, BLOCK)
                    groups, times = some.column("groups"), some.column("times")
                    sizes = groups.value_lengths().to_numpy()
                    own = choose(joint, np.cumsum(sizes) - sizes, groups.flatten().to_numpy(),
                                 times.flatten().to_numpy().astype(float), some.column("own").to_numpy())
                    yield pa.RecordBatch.from_arrays([some.column("word"), some.column("n"), groups, times, pa.array(own, pa.int32())],
                                                     ["word", "n", "groups", "times", "own"])

        seen = settled(seen.mapInArrow(assign, "word binary, n long, groups array<int>, times array<long>, own int"), "classes")
        joint = fixed.copy()
        cells = seen.select("own", F.explode(F.arrays_zip("groups", "times")).alias("c")).groupBy("c.groups", "own").agg(F.sum("c.times"))
        for group, own, n in cells.collect():
            joint[group, own] += n
    return seen.select("word", "n", "own")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) that aren't ``held_out``; score all.

    Words are cut at ASCII white space, A-Z lower-cased, with one end after each
    text. The probability of a word is that of its class after the class of the
    word before, times that of the word in its class, each with a small count
    added. All counts cover all training texts, and every word of them has a class
    learned from the words before it: frequent words are looked up in the tasks,
    counts and classes of the others are joined. Words never seen are a class.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words only) and
    ``score``, both log10 probabilities of the text. A null text is empty and has
    only its end. Rows that share a ``doc_id`` are parts of one document and
    give one row; ``held_out`` must depend on ``doc_id`` alone, and null counts
    as false.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = docs.where("NOT held_out").select("text")
    counts = settled(count_words(train), "words")
    tokens, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    tokens = tokens or 0
    top = counts.orderBy(F.length("word") > 0, F.desc("n"), "word").limit(LISTED).toArrow()  # the end is always listed
    words, number = top["word"].to_pylist(), np.append(top["n"].to_numpy().astype(float), 0)
    if not tokens:
        words, number = [END], np.zeros(2)
    listed = spark.sparkContext.broadcast(Listed(words))

    rank = np.arange(len(words) + 1)
    founders = min(FOUNDERS, len(words))
    own = exchange(count_pairs(train, listed, np.minimum(rank, CONTEXTS), np.where(rank < founders, rank, -1)), CLASSES)
    classes = np.full(len(words) + 1, CLASSES)
    classes[:len(own)] = own
    table = count_pairs(train, listed, classes, np.where(rank < len(words), rank, -1))
    own = exchange(table[:, :founders], CLASSES, own=own)  # now by the classes of all words before them
    classes[:-1] = join_classes(table, own)
    del table, top
    pairs = count_pairs(train, listed, classes, np.where(classes < CLASSES, classes, -1))
    joint = np.zeros((CLASSES + 1, CLASSES))
    joint[:len(pairs), :pairs.shape[1]] = pairs

    rare = settled(rare_words(docs, listed, classes), "rare")
    others = class_rare_words(rare.where("NOT held_out"), joint)
    never = F.lit(CLASSES)
    places = settled(rare.join(others, "word", "left").select(
        "doc_id", "held_out", "prior", "before", "ahead", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("own", never).alias("own")), "places")
    alone = places.where("prior IS NULL").drop("prior")
    paired = (places.where("prior IS NOT NULL").join(others.select(F.col("word").alias("prior"), F.col("own").alias("class")), "prior", "left")
              .select("doc_id", "held_out", F.coalesce("class", never).alias("before"), "ahead", "n", "own"))
    places = alone.union(paired)

    full = np.zeros((CLASSES + 1, CLASSES + 1))
    full[:CLASSES, :CLASSES] = joint[:CLASSES]
    for before, own, ahead, n in places.where("NOT held_out").groupBy("before", "own", "ahead").count().collect():
        full[before, own] += n
        if ahead is not None:
            full[own, ahead] += n
    move = np.log10((full + SMALL) / (full.sum(1, keepdims=True) + SMALL * len(full)))
    size = np.bincount(classes[:-1], number[:-1], CLASSES + 1)
    kinds = np.bincount(classes, minlength=CLASSES + 1)  # the last is for words never seen
    for own, n, k in others.groupBy("own").agg(F.sum("n"), F.count("*")).collect():
        size[own] += n
        kinds[own] += k
    room = np.log10(size + SMALL * np.maximum(kinds, 1))
    base_room = float(np.log10(tokens + SMALL * (distinct + 1)))
    log = np.log10(number + SMALL)
    base, emit = log - base_room, log - room[classes]
    base[-1] = emit[-1] = 0  # joined below
    inside = np.pad(move[:CLASSES, :CLASSES], (0, 1))  # moves from and to other words are joined below
    tables = spark.sparkContext.broadcast((classes, inside, base, emit, number > 0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = listed.value
        classes, inside, base, emit, seen = tables.value
        for batch in batches:
            sums = []
            for text in utf8(batch.column("text")):
                at = known.of(text)[1]
                group = classes[at]
                before = np.concatenate([[classes[known[END]]], group[:-1]])
                sums.append((len(at), int(seen[at].sum()), base[at].sum(), emit[at].sum() + inside[before, group].sum()))
            columns = zip(*sums, strict=True) if sums else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64(), pa.float64()], strict=True)]],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    moved = lambda a, b: F.get(F.lit(move.ravel().tolist()), F.col(a) * (CLASSES + 1) + F.col(b))
    log_n = F.log10(F.col("n") + SMALL)
    joined = places.select(
        "doc_id", F.lit(0).cast("long").alias("n_tokens"), (F.col("n") > 0).cast("long").alias("n_known"), (log_n - base_room).alias("base_score"),
        (log_n - F.get(F.lit(room.tolist()), "own") + moved("before", "own") + F.coalesce(moved("own", "ahead"), F.lit(0.0))).alias("score"))
    return (parts.union(joined).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                    F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))
