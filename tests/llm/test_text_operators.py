"""Operators on documents and vectors against brute force, planted passages and odd rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankpanel.llm import (
    class_model,
    decontamination,
    language_id,
    line_runs,
    mixing,
    sentence_runs,
    shingle_join,
    toxicity,
    vector_links,
)
from rankpanel.llm.common import components

DOCS = "doc_id long, text string, lang string, source string, component_id string"


def smallest(ids, links):
    """Smallest id reachable from each, by repeated passes."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def words(rng, n, pool=4000):
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: families of edited copies, exact copies, short, blank, null and very long ones."""
    rng = random.Random(4)
    rows, base = [], [words(rng, n) for n in (40, 80, 300)]
    for i in range(60):
        text = list(base[i % 3])
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
        rows.append(" ".join(text))
    rows += [" ".join(words(rng, rng.randrange(1, 60))) for _ in range(40)]
    rows += ["one two", "One  TWO", "", "  \n", None, None, "É é", "é é", " ".join(words(rng, 20000))]
    return spark.createDataFrame([(i, t, None, f"s{i % 4}", "clash") for i, t in enumerate(rows)], DOCS)


def shingle_set(text):
    own = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_shingle_join_equals_brute_force(docs):
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = smallest(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_documents(docs).collect()}
    assert len(links) > 50
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_shingle_join_of_an_empty_table_and_rows_without_id(spark, docs):
    assert shingle_join.link_documents(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    got = sorted(map(tuple, shingle_join.link_documents(rows).collect()), key=str)
    assert got == [(1, 2, 1), (1, 2, 1), (None, 2, None)]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    near = base[rng.integers(0, 12, 150)] + rng.standard_normal((150, 16)) * 0.03
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([base, near, base[:5], base[:5]]))]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16),
           (904, [float("inf")] * 16), (905, []), (906, [1.0, 2.0]), (None, rows[0][1])]
    v = np.array([r[1] for r in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = (v @ v.T >= 0.95) & ~np.eye(len(v), dtype=bool)
    root = smallest(range(len(v)), np.argwhere(linked).tolist())
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(table).collect()}
    assert {i: got[i] for i in range(len(v))} == {i: (linked[i].sum(), root[i]) for i in range(len(v))}
    assert all(got[i] == (0, i) for i, _ in odd)
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    random.Random(2).shuffle(chain)
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_repeated_lines_go_and_single_short_lines_stay(spark):
    long = "a long line " * 20
    rows = [(1, "a\nb\nc\nkeep"), (2, "x\na\n\n b\r\nc\ny"), (3, f"{long}\nz"), (4, f"q\n{long}"), (5, "keep"),
            (6, None), (7, ""), (8, "m\nn\nm\nn"), (9, "a\nb"), (9, "a\nb")]
    table = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, gone string")
    got = sorted(((r.doc_id, r.text, r.lines_removed) for r in line_runs.drop_repeated_runs(table).collect()), key=str)
    assert got == [(1, "a\nb\nc\nkeep", 0), (2, "x\n\ny", 3), (3, f"{long}\nz", 0), (4, "q", 1), (5, "keep", 0),
                   (6, None, 0), (7, "", 0), (8, "m\nn", 2), (9, "", 2), (9, "", 2)]


def test_carriage_returns_change_no_result(spark):
    """The blank line between Hi and bar is no line of a run, whatever ends it."""
    texts = ["Hi\n\nfoo", "Hi\n\nbar", "a\n\t\nb", "a\nb\n \nHi"]
    for end in ("\n", "\r\n"):
        table = spark.createDataFrame([(i, t.replace("\n", end)) for i, t in enumerate(texts)], "doc_id long, text string")
        got = [r.text.replace("\r", "") for r in line_runs.drop_repeated_runs(table).orderBy("doc_id").collect()]
        assert got == [*texts[:3], " \nHi"]


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(9)
    texts = ["\n".join(rng.choice("abcdef") * 3 for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    seen, wanted = set(), []
    for text in texts:
        lines, gone = text.split("\n"), set()
        for i, pair in enumerate(itertools.pairwise(lines)):
            if pair in seen:
                gone |= {i, i + 1}
            seen.add(pair)
        wanted.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in line_runs.drop_repeated_runs(table).orderBy("doc_id").collect()] == wanted


def test_repeated_passages_lose_their_later_sentences(spark):
    passage = "First one here. Second one, too! Is this the third?"  # ten words
    rows = [(1, f"Intro. {passage} Outro."), (2, f"Other start.\n{passage}\nOther end."), (3, "First one here. Alone."),
            (4, None), (5, ""), (6, "No end")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.sentences_removed) for r in sentence_runs.drop_repeated_spans(table, 10).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Other start.\nOther end.", 3), 3: (rows[2][1], 0), 4: (None, 0),
                   5: ("", 0), 6: ("No end", 0)}


def test_repeated_long_sentences_and_parts_of_them_go(spark):
    rng = random.Random(12)
    some = lambda n: " ".join(words(rng, n, 10**6))
    one, left, right, inner = some(60), some(30), some(25), some(50)
    ahead, behind = some(300), some(200)
    rows = [(1, f"Start. {one}. {left}. {right}. End."), (2, f"Other. {one}. Rest."), (3, f"New. {left}. {right}. Last."),
            (4, f"Alone. {left}. Here."), (5, f"{some(90)} {inner} {some(70)}"), (6, f"{ahead} {inner} {behind}"), (7, inner)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.sentences_removed) for r in sentence_runs.drop_repeated_spans(table).collect()}
    assert [got[i] for i in (1, 2, 3, 4, 5)] == [(rows[0][1], 0), ("Other. Rest.", 1), ("New. Last.", 2), (rows[3][1], 0), (rows[4][1], 0)]
    assert got[6][0].startswith(ahead) and got[6][0].endswith(behind) and got[6][1] == 1
    assert len(got[6][0].split()) <= 500 + 50 - sentence_runs.LEAST
    assert got[7] == ("", 1)


def test_long_repeats_go_and_short_ones_stay(spark):
    """Made-up texts share passages of all lengths, cut anywhere; every stretch of words is compared with all earlier ones."""
    rng = random.Random(21)
    said = lambda n: [w + rng.choice(["", "", "", "", "", ".", "!"]) for w in words(rng, n, 10**6)]
    base, texts = said(900), []
    for _ in range(60):
        text = said(rng.randrange(30))
        for third in (0, 300, 600):
            a = third + rng.randrange(200)
            text += base[a:a + rng.randrange(20, 100)] + said(rng.randrange(60))
        texts.append(text)
    rows = [(i, rng.choice([" ", "\n", "  "]).join(t)) for i, t in enumerate(texts)]
    out = {r.doc_id: r for r in sentence_runs.drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    runs = lambda t, n: [tuple(t[i:i + n]) for i in range(len(t) - n + 1)]
    seen, caught = {n: set() for n in (sentence_runs.LEAST, 51)}, 0
    for i, text in enumerate(texts):
        left = set(out[i].text.split())
        share = {n: [j for j, r in enumerate(runs(text, n)) if r in known] for n, known in seen.items()}
        if not share[sentence_runs.LEAST]:
            assert (out[i].text, out[i].sentences_removed) == (rows[i][1], 0)
        for j in share[51]:
            assert not left & set(text[j + 12:j + 39])
            caught += 1
        for n, known in seen.items():
            known.update(runs(text, n))
    assert caught > 500


def test_every_repeat_of_the_least_length_goes_wherever_it_starts(spark):
    """Made-up texts without sentences share exactly the least number of words, or one fewer."""
    rng = random.Random(33)
    least = sentence_runs.LEAST
    rows, left = [], {}
    for i in range(0, 240, 2):
        shared = words(rng, least - i // 2 % 2, 10**9)
        ahead, behind = words(rng, 100 + rng.randrange(50), 10**9), words(rng, 150, 10**9)
        rows += [(i, " ".join(words(rng, rng.randrange(90), 10**9) + shared + words(rng, 60, 10**9))), (i + 1, " ".join(ahead + shared + behind))]
        left |= {i: rows[-2][1], i + 1: " ".join(ahead + behind) if len(shared) == least else rows[-1][1]}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in sentence_runs.drop_repeated_spans(table).collect()} == left


@pytest.mark.parametrize("text", ["", "a", "a.b c. d", "x!? y\n\nz...", " . . ", "3.14 is\nit. Ok", "." * 50, "é. ü"])
def test_a_text_without_repeats_stays_as_it_is(text):
    assert sentence_runs.without_spans(text.encode(), [], 5) == (text.encode(), 0)


def test_benchmark_passages_are_found_whole_and_changed(spark):
    rng = random.Random(3)
    items = [words(rng, n) for n in (15, 30, 55, 4)]
    changed = list(items[2])
    changed[20] = "other"
    filler = lambda: words(rng, 200)
    rows = [(1, filler() + items[0] + filler()), (2, items[1]), (3, filler() + changed + filler()),
            (4, filler()), (5, items[3]), (6, items[2][:25] + filler())]
    docs = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in rows] + [(7, None), (8, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_passages(docs, bench).collect()}
    assert set(got) == {(1, 0), (2, 1), (3, 2), (5, 3)}
    assert (got[1, 0].first_word, got[1, 0].n_words, got[1, 0].similarity) == (200, 15, 1.0)
    assert decontamination.find_benchmark_passages(docs, bench.limit(0)).count() == 0


def test_hamming_blocks_find_everything_within_the_radius():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**64, 50, dtype=np.uint64)
    queries = prints.repeat(6) ^ np.array([sum(1 << int(b) for b in rng.choice(64, k, replace=False))
                                           for k in range(6) for _ in range(50)], np.uint64)
    query, item, gap = decontamination.HammingBlocks(prints, 4).near(queries)
    every = np.bitwise_count(queries[:, None] ^ prints)
    assert set(zip(query.tolist(), item.tolist())) == set(map(tuple, np.argwhere(every <= 4).tolist()))
    assert (gap == every[query, item]).all()


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    parts = {"aa": ["tion", "ing", "the", "er"], "bb": ["schö", "ung", "der", "ein"], "cc": ["eau", "ré", "le", "oux"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40))
    rows = [(i, make(lang), lang) for i, lang in enumerate(sorted(parts) * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, None), (901, "12 %", "aa"), (902, "", "bb")], table.schema)
    got = language_id.identify_languages(table.union(odd), table.where("doc_id < 60")).collect()
    held = [r for r in got if 60 <= r.doc_id < 900]
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in held]) > 0.95
    assert all((r.lang_pred, r.score) == ("und", 0) for r in got if r.doc_id >= 900)
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language_id.identify_languages(table, table.limit(0)).collect()} == {"und"}


def test_suffix_automaton_reads_substrings_only():
    text = [0, 1, 1, 0, 2, 1, 1, 2]
    steps = language_id.suffix_automaton(text)
    inside = {tuple(text[a:b]) for a in range(8) for b in range(a + 1, 9)}
    for size in range(1, 5):
        for word in itertools.product(range(3), repeat=size):
            state = 0
            for c in word:
                state = steps[state].get(c) if state is not None else None
            assert (state is not None) == (word in inside)


def test_class_model_counts_and_gain(spark):
    rng = random.Random(8)
    pools = [[f"{p}{i}" for i in range(30)] for p in "ab"]
    rows = [(i, " ".join(rng.choices(pools[i % 2], k=60))) for i in range(200)] + [(200, None), (201, "Unseen")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in class_model.score_texts(table, F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    seen = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(seen.values())
    for i, t in tokens.items():
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in seen for w in t), total)
        assert got[i].base_score == pytest.approx(base)
    held = [r for i, r in got.items() if i % 5 == 0 and i < 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 10 * len(held)
    assert class_model.score_texts(table.limit(0), F.lit(False)).count() == 0


def test_rare_words_have_learned_classes(spark, monkeypatch):
    """Probabilities recomputed word by word, and words beyond the listed ones told apart by the word before."""
    for name, value in (("CLASSES", 4), ("FOUNDERS", 5), ("LISTED", 7)):
        monkeypatch.setattr(class_model, name, value)
    rng = random.Random(3)
    draw = lambda: " ".join(f"{a} {a}{rng.randrange(40)} {a}{rng.randrange(40)}x" for a in rng.choices("pq", k=20))
    rows = [(i, draw()) for i in range(300)] + [(300, "p unseen1 unseen2 q")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in class_model.score_texts(table, F.col("doc_id") % 5 == 0).collect()}
    seen = Counter(w for i, t in rows if i % 5 for w in [*t.split(), None])
    for i, t in rows:
        own = [*t.split(), None]
        base = sum(math.log10((seen[w] + 0.1) / (sum(seen.values()) + 0.1 * (len(seen) + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(w in seen for w in own))
        assert got[i].base_score == pytest.approx(base)
    held = [r for i, r in got.items() if i % 5 == 0 and i < 300]
    # Knowing p from q after the word before is worth log10(2) for each of the 20 words that follow one.
    assert sum(r.score - r.base_score for r in held) > 20 * math.log10(2) * len(held)


def test_severity_of_held_out_texts(spark):
    """The telling words are made up for the test."""
    rng = random.Random(5)
    bad = [f"rude{c}" for c in "abcdefgh"]
    plain = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(plain, k=50) + (rng.sample(bad, rng.randrange(2, 8)) if i % 6 == 0 else [])))
            for i in range(900)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_severity(docs, labels).collect()}
    assert np.mean([got[i].toxic == (i % 6 == 0) for i in range(600, 900)]) > 0.97
    count = lambda i: sum(w in bad for w in rows[i][1].split())
    mild, strong = ([got[i].severity for i in range(600, 900) if count(i) in n] for n in ({2}, {6, 7}))
    assert np.mean(mild) + 0.5 < np.mean(strong)
    assert (got[900].severity, got[900].toxic, got[901].toxic) == (0, False, False)
    assert toxicity.drop_toxic(docs, labels).count() == sum(not r.toxic for r in got.values())
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_copies_of_a_long_toxic_text_leave_other_toxic_words_their_weight(spark):
    """The telling words and the copied text are made up for the test."""
    rng = random.Random(7)
    bad = [f"rude{c}" for c in "abcdefgh"]
    plain = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = [" ".join(rng.choices(plain, k=50) + (rng.sample(bad, 3) if i % 6 == 0 else [])) for i in range(900)]
    long = ["long" + "".join(rng.choices("klmnopqrst", k=6)) for _ in range(700)]
    copies = [" ".join([*long, *rng.choices(plain, k=i % 3)]) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(rows + copies)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0 or i >= 900)) for i in [*range(600), *range(900, 1200)]],
                                   "doc_id long, toxic int")
    got = {r.doc_id: r.toxic for r in toxicity.score_severity(docs, labels).collect()}
    assert np.mean([got[i] == (i % 6 == 0) for i in range(600, 900)]) > 0.97
    assert all(got[i] for i in range(900, 1200))


def test_mixing_reaches_the_target_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else "small") for i in range(6000)] + [(6000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 0.5), ("small", 0.5), ("absent", 3.0)], "source string, weight double")
    out = mixing.mix_sources(docs, weights.where("source != 'absent'"))
    n = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert n["small"] == pytest.approx(3000, rel=0.06) and n["big"] == pytest.approx(3000, rel=0.06)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, mixing.mix_sources(docs, weights.limit(2)).collect()), key=str)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_poisson_steps(spark):
    got = spark.range(1).select(mixing.poisson_steps(F.lit(2.5), 6)).first()[0]
    assert got == pytest.approx(np.cumsum([math.exp(-2.5) * 2.5**k / math.factorial(k) for k in range(7)]).tolist())
